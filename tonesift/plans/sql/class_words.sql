-- uses: scored_messages
WITH counts AS (
    SELECT prediction, word, count(*) AS n_in, (sum(count(*)) OVER (PARTITION BY word) - count(*))::BIGINT AS n_out
    FROM (SELECT prediction, unnest(list_distinct($words(comment))) AS word FROM scored_messages)
    GROUP BY prediction, word
)
SELECT prediction, row_number() OVER (PARTITION BY prediction ORDER BY ratio DESC, word)::INT AS place,
       word, n_in, n_out, ratio
FROM (SELECT *, (n_in + 10) / (n_out + 10) AS ratio FROM counts)
QUALIFY place <= 30
