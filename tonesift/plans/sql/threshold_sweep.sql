-- uses: scored_reviews
WITH decisions AS (
    SELECT model_name, threshold_pct, label, p1 > threshold_pct / 100 AS flagged
    FROM (SELECT model_name, unnest(range(101))::INT AS threshold_pct FROM model_heads)
    LEFT JOIN scored_reviews USING (model_name)
)
SELECT model_name, threshold_pct,
       count(*) FILTER (label = 1 AND flagged) AS tp, count(*) FILTER (label = 0 AND flagged) AS fp,
       count(*) FILTER (label = 1 AND NOT flagged) AS fn, count(*) FILTER (label = 0 AND NOT flagged) AS tn,
       tp / nullif(tp + fp, 0) AS precision1, tp / nullif(tp + fn, 0) AS recall1,
       fp / nullif(fp + tn, 0) AS false_alarm_rate
FROM decisions
GROUP BY model_name, threshold_pct
