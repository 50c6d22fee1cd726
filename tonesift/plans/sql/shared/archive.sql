-- Every archived row, decoded. DuckDB's JSON reader also accepts trailing commas and other
-- spellings of the non-finite numbers, so those are looked for outside the strings.
WITH decoded AS (
    SELECT *, $utf8(msg_value) AS value, $utf8(msg_key) AS thread,
           make_timestamp(epoch_us(msg_time))::DATE AS msg_day
    FROM topic_messages
), parsed AS (
    SELECT *, regexp_replace(value, '"(?:[^"\\]|\\.)*"|true|false|null|NaN|-?Infinity', '#', 'g') AS outline,
           CASE WHEN json_valid(value) AND NOT regexp_matches(outline, ',\s*[\]}]|[nNiI]|-#')
                THEN value END AS document
    FROM decoded
), members AS (
    SELECT *, list_position(list_reverse(json_keys(document)), 'comment') AS from_end,
           CASE WHEN json_type(document, '$.*')[-from_end] = 'VARCHAR'
                THEN nullif(json_extract_string(document, '$.*')[-from_end], '') END AS member
    FROM parsed
)
SELECT * EXCLUDE (outline, document, from_end, member),
       CASE WHEN value IS NULL THEN 'null'
            WHEN value = '' THEN 'empty'
            WHEN document IS NULL THEN 'plain'
            WHEN json_type(document) <> 'OBJECT' THEN 'not_object'
            WHEN member IS NOT NULL THEN 'json'
            ELSE 'no_comment' END AS kind,
       CASE WHEN document IS NULL THEN nullif(value, '') ELSE member END AS comment
FROM members
