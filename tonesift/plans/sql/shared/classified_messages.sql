-- uses: scored_records
SELECT DISTINCT * FROM scored_records
