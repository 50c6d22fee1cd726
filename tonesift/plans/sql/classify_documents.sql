-- uses: documents.texts, text_scores
SELECT doc_id, lang, source, prediction, p1, truncated
FROM documents LEFT JOIN (SELECT * FROM text_scores WHERE model_name = 'v1') USING (text)
