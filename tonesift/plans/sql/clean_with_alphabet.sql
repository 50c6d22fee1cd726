SELECT doc_id, lang,
       CASE lang
           WHEN 'fr' THEN regexp_replace(text, '[^a-zA-Z\t-\r\x1C-\x1F\x85\pZàâæçéèêëîïôœùûüÿ]', '', 'g')
           WHEN 'de' THEN regexp_replace(text, '[^a-zA-Z\t-\r\x1C-\x1F\x85\pZäöüß]', '', 'g')
           WHEN 'es' THEN regexp_replace(text, '[^a-zA-Z\t-\r\x1C-\x1F\x85\pZáéíñóúü]', '', 'g')
           ELSE regexp_replace(text, '[^a-zA-Z\t-\r\x1C-\x1F\x85\pZ]', '', 'g')
       END AS cleaned,
       (length(text) - length(cleaned))::INT AS n_deleted
FROM documents
