-- uses: reviews
SELECT unnest(['csv', 'topic']) AS sink, cleaned AS comment FROM reviews
