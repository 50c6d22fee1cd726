SELECT DISTINCT text FROM documents
