-- uses: classified_messages
WITH paused AS (
    SELECT thread, msg_time, prediction,
           epoch_us(msg_time) - lag(epoch_us(msg_time)) OVER (PARTITION BY thread ORDER BY msg_time) > 1800e6 AS is_start
    FROM classified_messages
    WHERE thread IS NOT NULL
)
SELECT thread, min(msg_time) AS first_time, max(msg_time) AS last_time, count(*) AS n_messages,
       count(*) FILTER (prediction = 0) AS n_class0, count(*) FILTER (prediction = 1) AS n_class1
FROM (SELECT *, count(*) FILTER (is_start) OVER (PARTITION BY thread ORDER BY msg_time) AS burst_no FROM paused)
GROUP BY thread, burst_no
