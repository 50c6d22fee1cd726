-- uses: reviews, corpus.texts, text_tokens
WITH framed AS (
    SELECT file_path, coalesce(token_ids, []) AS ids,
           (SELECT token_id FROM subword_vocab WHERE piece = '<pad>') AS pad_id,
           [(SELECT token_id FROM subword_vocab WHERE piece = '<s>')] || ids[:254]
           || [(SELECT token_id FROM subword_vocab WHERE piece = '</s>')] AS used
    FROM reviews LEFT JOIN text_tokens ON text = cleaned
)
SELECT file_path, list_resize(used, 256, pad_id) AS input_ids,
       list_transform(range(256), lambda place: (place < len(used))::INT) AS attention_mask,
       len(ids) > 254 AS truncated
FROM framed
