-- uses: scored_records
SELECT coalesce('class_' || prediction, 'quarantine') AS route, msg_partition, msg_offset, comment, p1,
       if(comment IS NULL, kind, NULL) AS reason, if(comment IS NULL, msg_value, NULL) AS raw_value
FROM scored_records
