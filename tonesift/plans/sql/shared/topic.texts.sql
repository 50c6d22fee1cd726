-- uses: records
SELECT DISTINCT comment AS text FROM records
