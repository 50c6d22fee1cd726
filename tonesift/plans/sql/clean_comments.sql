-- uses: reviews
SELECT file_path, cleaned, (length(comment) - length(cleaned))::INT AS n_deleted FROM reviews
