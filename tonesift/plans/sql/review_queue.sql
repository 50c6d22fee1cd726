-- uses: scored_messages
SELECT msg_day,
       row_number() OVER (PARTITION BY msg_day ORDER BY round(abs(p1 - 0.3), 9), msg_partition, msg_offset)::INT AS place,
       msg_partition, msg_offset, comment, p1, prediction
FROM scored_messages
QUALIFY place <= 20
