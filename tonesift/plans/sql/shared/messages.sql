-- uses: records
SELECT DISTINCT * FROM records
