-- uses: scored_messages
SELECT thread, to_timestamp((floor(epoch(msg_time) / 900) - steps_back) * 900) AS window_start,
       count(*) AS n_scored, count(*) FILTER (prediction = 0) AS n_class0
FROM (SELECT *, unnest(range(4)) AS steps_back FROM scored_messages WHERE thread IS NOT NULL)
GROUP BY thread, window_start
HAVING n_scored >= 10 AND 4 * n_class0 >= 3 * n_scored
