-- uses: both.texts, scored_messages, scored_reviews
WITH days AS (
    SELECT msg_day, count(*) AS n_scored, avg(prediction) AS class1_share, unnest(range(10)) AS bin_no
    FROM scored_messages
    GROUP BY msg_day
), baseline AS (
    SELECT least(floor(10 * p1), 9) AS bin_no, count(*) AS n_base FROM scored_reviews WHERE model_name = 'v1' GROUP BY ALL
), shares AS (
    SELECT days.*, (coalesce(n_day, 0) + 1) / (n_scored + 10) AS d,
           (coalesce(n_base, 0) + 1) / ((SELECT coalesce(sum(n_base), 0) FROM baseline) + 10) AS b
    FROM days
    LEFT JOIN baseline USING (bin_no)
    LEFT JOIN (
        SELECT msg_day, least(floor(10 * p1), 9) AS bin_no, count(*) AS n_day FROM scored_messages GROUP BY ALL
    ) USING (msg_day, bin_no)
)
SELECT msg_day, n_scored, class1_share, sum((d - b) * ln(d / b)) AS drift FROM shares GROUP BY ALL
