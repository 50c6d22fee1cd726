-- uses: scored_reviews
WITH points AS (
    SELECT model_name, round(p1, 6) AS threshold, split, label FROM scored_reviews
    UNION ALL SELECT model_name, unnest([0, 0.3])::DOUBLE, NULL, NULL FROM model_heads
), curve AS (
    SELECT model_name, threshold, split,
           coalesce(2 * count(*) FILTER (split = 'train' AND label = 1) OVER flagged
                    / nullif(count(*) FILTER (split = 'train') OVER flagged
                             + count(*) FILTER (split = 'train' AND label = 1) OVER model, 0), 0) AS train_f1,
           coalesce(2 * count(*) FILTER (split = 'test' AND label = 1) OVER flagged
                    / nullif(count(*) FILTER (split = 'test') OVER flagged
                             + count(*) FILTER (split = 'test' AND label = 1) OVER model, 0), 0) AS test_f1
    FROM points
    WINDOW model AS (PARTITION BY model_name),
           flagged AS (PARTITION BY model_name ORDER BY threshold DESC GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT model_name, threshold, train_f1, test_f1, default_test_f1
FROM curve
JOIN (SELECT DISTINCT model_name, test_f1 AS default_test_f1 FROM curve WHERE threshold = 0.3) USING (model_name)
WHERE split = 'train' OR threshold = 0
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY train_f1 DESC, threshold) = 1
