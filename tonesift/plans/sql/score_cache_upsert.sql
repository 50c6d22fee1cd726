-- uses: scored_messages
SELECT comment, prediction, p1, count(*) AS n_seen, min(msg_time) AS first_seen, max(msg_time) AS last_seen,
       date_trunc('week', min(msg_day))::DATE AS scored_week
FROM scored_messages
GROUP BY comment, prediction, p1
