-- uses: classified_reviews
SELECT model_name, split, count(*) FILTER (prediction IS NULL) AS n_failed,
       count(*) FILTER (label = 1 AND prediction = 1) AS tp, count(*) FILTER (label = 0 AND prediction = 1) AS fp,
       count(*) FILTER (label = 1 AND prediction = 0) AS fn, count(*) FILTER (label = 0 AND prediction = 0) AS tn,
       (tp + tn) / nullif(tp + fp + fn + tn, 0) AS accuracy, tp / nullif(tp + fp, 0) AS precision1,
       tp / nullif(tp + fn, 0) AS recall1, 2 * tp / nullif(2 * tp + fp + fn, 0) AS f1
FROM classified_reviews
GROUP BY model_name, split
