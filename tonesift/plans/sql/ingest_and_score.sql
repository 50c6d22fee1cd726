-- uses: classified_reviews
SELECT cleaned AS comment, prediction, p1 FROM classified_reviews WHERE model_name = 'v1'
