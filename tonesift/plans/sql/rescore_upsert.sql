-- uses: classified_messages
WITH placed AS (
    SELECT *, CASE WHEN lead_us <= 0 THEN 'inserted' WHEN lead_us <= 7 * 86400e6 THEN 'updated' ELSE 'kept' END AS outcome
    FROM (
        SELECT *, (SELECT epoch_us(live_from) FROM model_heads WHERE model_name = 'v2') - epoch_us(msg_time) AS lead_us
        FROM classified_messages
    )
)
SELECT msg_partition, msg_offset, outcome, if(outcome = 'kept', 'v1', 'v2') AS model_name,
       if(outcome = 'kept', placed.prediction, fresh.prediction) AS prediction,
       if(outcome = 'kept', placed.p1, fresh.p1) AS p1,
       if(outcome = 'updated', placed.prediction, NULL) AS old_prediction
FROM placed LEFT JOIN text_scores AS fresh ON text = comment AND fresh.model_name = 'v2'
