-- The token ids of each non-empty text.
-- uses: word_tokens
WITH numbered AS (
    SELECT text, row_number() OVER (ORDER BY text) AS text_no, $words(text) AS words FROM texts WHERE text <> ''
), encoded AS (
    SELECT text_no, list(token_id ORDER BY word_no, piece_no) AS token_ids
    FROM (SELECT text_no, unnest(words) AS word, generate_subscripts(words, 1) AS word_no FROM numbered)
    JOIN word_tokens USING (word)
    GROUP BY text_no
)
SELECT text, text_no, coalesce(token_ids, []) AS token_ids FROM numbered LEFT JOIN encoded USING (text_no)
