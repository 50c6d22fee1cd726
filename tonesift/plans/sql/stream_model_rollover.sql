-- uses: records, topic.texts, text_scores
WITH assigned AS (
    SELECT msg_partition, msg_offset, comment AS text,
           coalesce(model_name, (SELECT arg_min(model_name, live_from) FROM model_heads)) AS model_name
    FROM records ASOF LEFT JOIN model_heads ON msg_time >= live_from
)
SELECT msg_partition, msg_offset, model_name, prediction, p1 FROM assigned LEFT JOIN text_scores USING (text, model_name)
