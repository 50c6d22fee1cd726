-- uses: messages, topic.texts, word_tokens
WITH spelled AS (
    SELECT word, count(*)::INT AS n_tokens, count(*) FILTER (piece = '<unk>')::INT AS n_unknown
    FROM word_tokens JOIN subword_vocab USING (token_id)
    GROUP BY word
)
SELECT word, count(*) AS n_messages, n_tokens, n_unknown
FROM (SELECT unnest(list_distinct($words(comment))) AS word FROM messages) JOIN spelled USING (word)
WHERE n_unknown > 0
GROUP BY ALL
ORDER BY n_messages DESC, word
LIMIT 100
