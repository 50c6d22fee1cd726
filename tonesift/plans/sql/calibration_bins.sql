-- uses: scored_reviews
SELECT model_name, least(floor(10 * p1), 9)::INT AS bin_no, count(*) AS n_files, avg(p1) AS mean_p1,
       avg(label) AS pos_share, avg((p1 - label) ** 2) AS brier
FROM scored_reviews
GROUP BY ALL
