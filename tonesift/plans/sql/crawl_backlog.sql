-- uses: manifest
WITH latest AS (
    SELECT *, count(DISTINCT page_id) OVER (PARTITION BY url) AS n_fetches
    FROM forum_pages
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) = 1
)
SELECT url, thread_id, CASE WHEN page_id IS NULL THEN 'missing' ELSE 'failed' END AS reason,
       coalesce(n_fetches, 0) AS n_fetches, fetched_at AS last_fetched_at
FROM (SELECT url, min(thread_id) AS thread_id FROM manifest GROUP BY url)
LEFT JOIN latest USING (url)
WHERE http_status IS DISTINCT FROM 200 OR coalesce(html, '') = ''
