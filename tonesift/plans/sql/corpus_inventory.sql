-- uses: reviews
SELECT regexp_replace(file_path, '/?[^/]*$', '') AS folder,
       count(*) AS n_files, sum(octet_length(file_bytes))::BIGINT AS n_bytes,
       count(comment) AS n_loaded, count(*) FILTER (comment = '') AS n_empty,
       min(length(comment))::INT AS min_chars, median(length(comment))::DOUBLE AS median_chars,
       max(length(comment))::INT AS max_chars
FROM review_files LEFT JOIN reviews USING (file_path)
GROUP BY folder
