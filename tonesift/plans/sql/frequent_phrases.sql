-- uses: scored_messages
WITH phrases AS (
    SELECT prediction, unnest(words[:-2]) || ' ' || unnest(words[2:]) AS phrase
    FROM (SELECT prediction, $words(comment) AS words FROM scored_messages)
)
SELECT prediction, phrase, sum(count(*)) OVER (PARTITION BY prediction)::BIGINT AS n_phrases, count(*) AS n_estimate
FROM phrases
GROUP BY prediction, phrase
QUALIFY 2000 * n_estimate >= n_phrases
