-- uses: classified_messages
SELECT to_timestamp(floor(epoch(msg_time) / 3600) * 3600) AS hour_start,
       count(*) FILTER (prediction = 0) AS n_class0, count(*) FILTER (prediction = 1) AS n_class1,
       count(*) FILTER (prediction IS NULL) AS n_failed, avg(p1) AS mean_p1
FROM classified_messages
GROUP BY hour_start
