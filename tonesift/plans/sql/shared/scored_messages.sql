-- uses: classified_messages
SELECT * FROM classified_messages WHERE p1 IS NOT NULL
