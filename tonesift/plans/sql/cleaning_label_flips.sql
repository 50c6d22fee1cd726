-- uses: reviews, corpus.texts, text_scores
SELECT label, raw.prediction AS raw_prediction, tidy.prediction AS cleaned_prediction,
       count(*) AS n_files, avg(abs(raw.p1 - tidy.p1)) AS mean_shift
FROM reviews
LEFT JOIN text_scores AS raw ON raw.text = comment AND raw.model_name = 'v1'
LEFT JOIN text_scores AS tidy ON tidy.text = cleaned AND tidy.model_name = 'v1'
GROUP BY ALL
