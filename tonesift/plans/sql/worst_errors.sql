-- uses: scored_reviews
SELECT model_name, label,
       row_number() OVER (PARTITION BY model_name, label ORDER BY (2 * label - 1) * round(p1, 9), file_path)::INT AS place,
       file_path, p1, comment
FROM scored_reviews
WHERE prediction <> label
QUALIFY place <= 50
