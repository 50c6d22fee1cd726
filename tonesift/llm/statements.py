"""DuckDB reference SQL for a subset of the queries, using the same table names."""

from tonesift.llm.quality_rules import STOP_WORDS, SYMBOLS
from tonesift.llm.words import WORD_PATTERN

_WORDS_SQL = f"SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '{WORD_PATTERN}') AS words FROM documents"

QUALITY_RULE_RESULTS_SQL = f"""
WITH split AS ({_WORDS_SQL}),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT doc_id, place,
        list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 4 FOLLOWING) AS five
    FROM placed),
repeated AS (FROM windows WHERE len(five) = 5 QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1),
covered AS (SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(5) AS steps(step) GROUP BY doc_id),
measured AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[ \\t-\\r]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '{SYMBOLS}')) AS n_symbols,
        list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '{WORD_PATTERN}')) AS lines,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
        len(list_filter(words, lambda word: word IN {tuple(sorted(STOP_WORDS))})) AS n_stop_words,
        concat_ws(',',
            CASE WHEN 2 * len(regexp_extract_all(body, '[A-Z]')) > word_chars THEN 'capitals' END,
            CASE WHEN n_stop_words < n_words // 50 THEN 'few_stop_words' END,
            CASE WHEN 2 * n_dup_lines > len(lines) THEN 'repeated_lines' END,
            CASE WHEN 5 * n_repeat_words > n_words THEN 'repeated_passages' END,
            CASE WHEN 10 * n_symbols > n_words THEN 'symbols' END,
            CASE WHEN n_words < 10 THEN 'too_short' END,
            CASE WHEN word_chars NOT BETWEEN 3 * n_words AND 10 * n_words THEN 'word_length' END) AS failed_rules
    FROM split LEFT JOIN covered USING (doc_id))
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed, failed_rules = '' AS kept, failed_rules
FROM measured
"""

NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS whole FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)),
scored AS (
    SELECT asking.vec_id AS query_id, offered.vec_id, list_dot_product(asking.whole, offered.whole)::BIGINT AS score
    FROM vectors AS asking JOIN vectors AS offered ON asking.vec_id <> offered.vec_id WHERE asking.vec_id % 100 = 0)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 10
"""

SUBSTRING_DEDUP_STATS_SQL = f"""
WITH split AS ({_WORDS_SQL}),
placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT *,
        string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 34 FOLLOWING) AS run
    FROM placed),
starts AS (SELECT *, place + 34 <= n_words AND count(*) OVER (PARTITION BY run) > 1 AS repeats FROM windows),
marked AS (SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS goes FROM starts)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (goes) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""
