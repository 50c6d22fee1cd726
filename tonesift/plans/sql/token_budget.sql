-- uses: messages, topic.texts, text_tokens
WITH lengths AS (
    SELECT len(token_ids) AS n FROM messages JOIN text_tokens ON text = comment
    UNION ALL SELECT NULL
), fitted AS (
    SELECT *, CASE WHEN n > width - 2 THEN width - 2 ELSE n END AS kept
    FROM (SELECT n, unnest([32, 64, 128, 256]) AS width FROM lengths)
)
SELECT width, count(n) AS n_comments, count(*) FILTER (n > kept) AS n_truncated,
       coalesce(sum(kept), 0)::BIGINT AS tokens_kept, coalesce(sum(n - kept), 0)::BIGINT AS tokens_lost,
       avg((width - 2 - kept) / width) AS padding_share
FROM fitted
GROUP BY width
