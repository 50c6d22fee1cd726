-- uses: scored_records
SELECT DISTINCT ON (msg_partition, msg_key, msg_value, msg_time)
       msg_partition, thread, msg_time, msg_value, prediction, p1
FROM scored_records
