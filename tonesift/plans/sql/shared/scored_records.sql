-- uses: records, topic.texts, text_scores
SELECT records.*, p0, p1, prediction
FROM records LEFT JOIN text_scores ON text = comment AND model_name = 'v1'
