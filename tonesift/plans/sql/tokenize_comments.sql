-- uses: messages, topic.texts, text_tokens
SELECT msg_partition, msg_offset, token_ids, len(list_filter(token_ids, lambda id: id = unknown_id))::INT AS n_unknown
FROM (SELECT *, (SELECT token_id FROM subword_vocab WHERE piece = '<unk>') AS unknown_id FROM messages)
JOIN text_tokens ON text = comment
