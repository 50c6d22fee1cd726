-- uses: scored_messages
SELECT msg_day, count(*) AS n_scored,
       count(*) FILTER (v2.prediction > v1.prediction) AS n_up, count(*) FILTER (v2.prediction < v1.prediction) AS n_down,
       avg(abs(v2.p1 - v1.p1)) AS mean_shift, max(abs(v2.p1 - v1.p1)) AS max_shift,
       1 - (n_up + n_down) / n_scored AS agreement
FROM scored_messages AS v1 JOIN text_scores AS v2 ON text = comment AND model_name = 'v2'
GROUP BY msg_day
