-- uses: reviews
SELECT unicode(symbol) AS code_point, count(*) AS n_deleted, count(DISTINCT file_path) AS n_files,
       count(DISTINCT file_path) FILTER (label = 1) AS n_pos_files
FROM (SELECT file_path, label, unnest(string_split(comment, '')) AS symbol FROM reviews WHERE comment <> '')
WHERE $clean(symbol) = ''
GROUP BY code_point
