-- uses: classified_messages
WITH first_listings AS (
    SELECT * FROM forum_threads QUALIFY row_number() OVER (PARTITION BY base_url ORDER BY thread_id) = 1
), placed AS (
    SELECT coalesce(board, '(none)') AS board, msg_day, prediction, p1
    FROM classified_messages LEFT JOIN first_listings ON base_url = thread
)
SELECT CASE grouping(board, msg_day) WHEN 0 THEN 'day' WHEN 1 THEN 'board' ELSE 'total' END AS grain,
       board, msg_day, count(*) AS n_messages, count(*) FILTER (prediction IS NULL) AS n_failed,
       count(*) FILTER (prediction = 1) AS n_class1, avg(prediction) AS class1_share, avg(p1) AS mean_p1
FROM placed
GROUP BY ROLLUP (board, msg_day)
