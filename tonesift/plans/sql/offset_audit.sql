WITH steps AS (
    SELECT topic, msg_partition, msg_offset,
           greatest(msg_offset - lag(msg_offset) OVER (PARTITION BY topic, msg_partition ORDER BY msg_offset) - 1, 0) AS gap
    FROM topic_messages
)
SELECT topic, msg_partition, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       count(DISTINCT msg_offset) AS n_messages, count(*) - n_messages AS n_repeats,
       count(*) FILTER (gap > 0) AS n_gaps, sum(gap)::BIGINT AS n_missing, max(gap) AS longest_gap
FROM steps
GROUP BY topic, msg_partition
