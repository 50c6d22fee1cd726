-- uses: classified_reviews
SELECT file_path, model_name, split, label, prediction, p1 FROM classified_reviews
