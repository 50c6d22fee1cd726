-- uses: manifest
SELECT thread_id, page_no, url FROM manifest
