-- uses: answers
SELECT sent.msg_partition, sent.msg_offset, request_id,
       floor((epoch_us(answered_at) - epoch_us(msg_time)) / 1000)::BIGINT AS wait_ms, prediction
FROM (SELECT DISTINCT * FROM topic_messages WHERE topic = 'incoming-order') AS sent
LEFT JOIN answers
    ON sent.msg_partition = answers.msg_partition AND sent.msg_offset = answers.msg_offset
    AND epoch_us(answered_at) - epoch_us(msg_time) BETWEEN -60e6 AND 600e6
