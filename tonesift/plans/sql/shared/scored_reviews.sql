-- uses: classified_reviews
SELECT * FROM classified_reviews WHERE p1 IS NOT NULL
