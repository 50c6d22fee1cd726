-- uses: reviews, records
SELECT cleaned AS text FROM reviews UNION SELECT comment FROM records
