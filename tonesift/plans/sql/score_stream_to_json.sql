-- uses: scored_records
SELECT value, prediction::FLOAT AS prediction, p0, p1 FROM scored_records
