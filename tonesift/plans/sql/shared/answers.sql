-- The outside server's distinct answers, labelled.
WITH judged AS (
    SELECT DISTINCT *, len(logits) = 2 AND logits[1] IS NOT NULL AND logits[2] IS NOT NULL AS is_pair,
           is_pair AND isfinite(greatest(logits[1], logits[2])) AS is_defined
    FROM raw_logits
)
SELECT request_id, msg_partition, msg_offset, answered_at,
       CASE WHEN is_defined THEN 1 / (1 + exp(logits[2] - logits[1])) END AS p0,
       CASE WHEN is_defined THEN 1 / (1 + exp(logits[1] - logits[2])) END AS p1,
       CASE WHEN is_pair THEN coalesce(p1 > 0.3, false)::INT END AS prediction
FROM judged
