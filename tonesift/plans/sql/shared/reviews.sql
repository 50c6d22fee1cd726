-- The review files, decoded, stripped and cleaned.
WITH files AS (
    SELECT file_path, string_split(file_path, '/') AS parts, octet_length(file_bytes) AS n_bytes,
           regexp_replace($utf8(file_bytes), '\r\n?', chr(10), 'g') AS content
    FROM review_files
    WHERE ends_with(file_path, '.txt') AND parts[-2] IN ('neg', 'pos')
)
SELECT file_path, n_bytes, parts[-3] AS split, (parts[-2] = 'pos')::INT AS label,
       $strip(content) AS comment, $clean(comment) AS cleaned
FROM files
