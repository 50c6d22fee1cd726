SELECT thread_id, page_no::INT AS page_no, base_url || '/page-' || page_no AS url
FROM (SELECT *, unnest(generate_series(1, num_pages)) AS page_no FROM forum_threads)
