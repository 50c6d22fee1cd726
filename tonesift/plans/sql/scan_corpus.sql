-- uses: reviews
SELECT file_path, split, label, comment FROM reviews
