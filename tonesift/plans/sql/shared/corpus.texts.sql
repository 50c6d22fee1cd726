-- uses: reviews
SELECT cleaned AS text FROM reviews UNION SELECT comment FROM reviews
