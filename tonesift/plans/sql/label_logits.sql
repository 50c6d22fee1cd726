-- uses: answers
SELECT request_id, prediction, p0, p1 FROM answers
