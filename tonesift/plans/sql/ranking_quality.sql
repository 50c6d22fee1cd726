-- uses: scored_reviews
WITH ranked AS (
    SELECT model_name, split, label,
           avg(label) OVER (PARTITION BY model_name, split ORDER BY round(p1, 9) DESC) AS precision_here,
           sum(1 - label) OVER (PARTITION BY model_name, split ORDER BY round(p1, 9))
           - sum(1 - label) OVER (PARTITION BY model_name, split, round(p1, 9)) / 2 AS negatives_beaten
    FROM scored_reviews
)
SELECT model_name, split, count(*) FILTER (label = 1) AS n_pos, count(*) FILTER (label = 0) AS n_neg,
       sum(negatives_beaten) FILTER (label = 1) / nullif(n_pos * n_neg, 0) AS roc_auc,
       avg(precision_here) FILTER (label = 1) AS average_precision
FROM ranked
GROUP BY model_name, split
