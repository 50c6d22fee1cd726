-- uses: archive
SELECT topic, msg_day, kind, count(*) AS n_messages, count(*) FILTER (msg_key IS NULL) AS n_unkeyed,
       count(*) FILTER (encode(value) <> msg_value) AS n_invalid_utf8,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS n_bytes,
       count(*) / sum(count(*)) OVER (PARTITION BY topic, msg_day) AS day_share
FROM (SELECT DISTINCT * FROM archive)
GROUP BY topic, msg_day, kind
