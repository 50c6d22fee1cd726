WITH delays AS (
    SELECT msg_partition,
           max(epoch_us(msg_time)) OVER (PARTITION BY msg_partition ORDER BY msg_offset) - epoch_us(msg_time) AS late_us
    FROM (SELECT DISTINCT * FROM topic_messages WHERE topic = 'incoming-order')
)
SELECT msg_partition, count(*) AS n_messages, count(*) FILTER (late_us > 60e6) AS over_minute,
       count(*) FILTER (late_us > 3600e6) AS over_hour, count(*) FILTER (late_us > 86400e6) AS over_day,
       max(late_us) // 1000 AS max_late_ms
FROM delays
GROUP BY msg_partition
