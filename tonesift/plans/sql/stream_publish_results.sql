-- uses: scored_records
SELECT msg_partition, msg_offset, thread, prediction::FLOAT AS prediction, p1 FROM scored_records
