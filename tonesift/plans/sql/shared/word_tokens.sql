-- The token ids of each word of `texts`. In a spelling, every piece has a space on either side.
WITH RECURSIVE spellings AS (
    SELECT word, ' ' || array_to_string(string_split(word, ''), '  ') || '</w> ' AS spelling
    FROM (SELECT DISTINCT unnest($words(text)) AS word FROM texts)
    UNION ALL
    SELECT word, arg_min(replace(spelling, ' ' || left_piece || '  ' || right_piece || ' ',
                                 ' ' || left_piece || right_piece || ' '), merge_rank)
    FROM (
        SELECT word, spelling, unnest(pieces[:-2]) AS left_piece, unnest(pieces[2:]) AS right_piece
        FROM (SELECT *, string_split(spelling[2:-2], '  ') AS pieces FROM spellings)
    )
    JOIN subword_merges USING (left_piece, right_piece)
    GROUP BY word
), merged AS (
    SELECT word, string_split(arg_min(spelling, strlen(spelling))[2:-2], '  ') AS pieces
    FROM spellings
    GROUP BY word
)
SELECT word, piece_no, coalesce(token_id, (SELECT token_id FROM subword_vocab WHERE piece = '<unk>')) AS token_id
FROM (SELECT word, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS piece_no FROM merged)
LEFT JOIN subword_vocab USING (piece)
