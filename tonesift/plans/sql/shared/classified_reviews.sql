-- uses: reviews, corpus.texts, text_scores
SELECT files.*, prediction, p1
FROM (SELECT *, unnest((SELECT list(model_name) FROM model_heads)) AS model_name FROM reviews) AS files
LEFT JOIN text_scores ON text = cleaned AND text_scores.model_name = files.model_name
