-- uses: classified_messages, answers
WITH latest AS (
    SELECT *, count(*) OVER (PARTITION BY msg_partition, msg_offset) AS n_requests
    FROM answers
    QUALIFY row_number() OVER (PARTITION BY msg_partition, msg_offset ORDER BY answered_at DESC, request_id DESC) = 1
)
SELECT msg_partition,
       CASE WHEN msg_time IS NULL THEN 'no_message'
            WHEN request_id IS NULL THEN 'no_answer'
            WHEN latest.prediction IS NULL THEN 'answer_failed'
            WHEN sent.prediction IS NULL THEN 'message_failed'
            WHEN latest.prediction = sent.prediction THEN 'agree'
            ELSE 'disagree' END AS status,
       count(*) AS n_records, count(*) FILTER (n_requests > 1) AS n_retried
FROM classified_messages AS sent FULL JOIN latest USING (msg_partition, msg_offset)
GROUP BY ALL
