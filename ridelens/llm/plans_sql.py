"""Brute-force DuckDB reference implementations of the exact queries in `plans`, used by tests to verify results."""

_WORDS_EXPR = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

EXACT_DUPLICATES = r"""
WITH normalised AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content FROM documents
)
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = min(doc_id) OVER copies AS kept, sha256(content) AS text_sha256
FROM normalised WINDOW copies AS (PARTITION BY content)
"""

SIMILAR_DOCUMENT_GROUPS = f"""
WITH RECURSIVE lowered AS (
    SELECT doc_id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text FROM documents
), words AS (
    SELECT doc_id, unnest(list) AS word, generate_subscripts(list, 1) AS place, len(list) AS size
    FROM (SELECT doc_id, {_WORDS_EXPR} AS list FROM lowered)
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id,
           concat_ws(' ', word, lead(word, 1) OVER ahead, lead(word, 2) OVER ahead, lead(word, 3) OVER ahead) AS shingle
    FROM words WINDOW ahead AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(size - 3, 1)
), sizes AS (
    SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS here, b.doc_id AS there, count(*) AS size
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT here, there FROM shared JOIN sizes a ON a.doc_id = here JOIN sizes b ON b.doc_id = there
    WHERE 100 * shared.size >= 85 * (a.size + b.size - shared.size)
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT doc_id, there FROM reached JOIN links ON here = other
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(other) AS component_id
FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY ALL
"""

REPEATED_PASSAGES = f"""
WITH texts AS (
    SELECT doc_id, {_WORDS_EXPR} AS list FROM documents
), words AS (
    SELECT doc_id, unnest(list) AS word, generate_subscripts(list, 1) AS place, len(list) AS size FROM texts
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 49 FOLLOWING)
              AS passage
    FROM words
), judged AS (
    SELECT doc_id, place, word, place + 49 <= size AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeated
    FROM windows
), marked AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""

HOST_RULES = rf"""
WITH words AS (
    SELECT doc_id, unnest(list) AS word, generate_subscripts(list, 1) AS place, len(list) AS size
    FROM (SELECT doc_id, {_WORDS_EXPR} AS list FROM documents)
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 7 FOLLOWING)
              AS passage
    FROM words
), judged AS (
    SELECT *, place + 7 <= size AND count(*) OVER (PARTITION BY doc_id, passage) > 1 AS repeated FROM windows
), by_word AS (
    SELECT doc_id, count(*) AS n_words, sum(length(word))::BIGINT AS word_chars,
           count(*) FILTER (covered) AS n_repeat_words
    FROM (SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 7 PRECEDING) AS covered FROM judged)
    GROUP BY doc_id
), by_line AS (
    SELECT doc_id, count(*) AS n_lines, count(*) - count(DISTINCT line) AS n_dup_lines
    FROM (SELECT doc_id, unnest(string_split(text, chr(10))) AS line FROM documents)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]') GROUP BY doc_id
), measured AS (
    SELECT doc_id, source AS host, coalesce(n_words, 0) AS n_words, coalesce(word_chars, 0) AS word_chars,
           len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols, coalesce(n_lines, 0) AS n_lines,
           coalesce(n_dup_lines, 0) AS n_dup_lines, coalesce(n_repeat_words, 0) AS n_repeat_words
    FROM documents LEFT JOIN by_word USING (doc_id) LEFT JOIN by_line USING (doc_id)
), ruled AS MATERIALIZED (
    SELECT *, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
           base_failed OR 2 * n_symbols > n_words OR 2 * n_dup_lines > n_lines
               OR word_chars NOT BETWEEN 2 * n_words AND 20 * n_words AS failed
    FROM measured
), hosts AS (
    SELECT host, count(*) AS n, count(*) FILTER (failed) AS k FROM ruled WHERE host IS NOT NULL GROUP BY host
), moments AS (
    SELECT avg(k / n) AS mean, avg(k * (k - 1) / (n * (n - 1))) - mean * mean AS spread FROM hosts WHERE n > 1
), prior AS (
    SELECT coalesce(mean, 0.5) AS centre,
           CASE WHEN mean IS NULL THEN 2 WHEN spread <= 0 THEN 1000
                ELSE least(greatest(mean * (1 - mean) / spread - 1, 2), 1000) END AS strength
    FROM moments
), rates AS (
    SELECT host, (SELECT (k + centre * strength) / (n + strength) FROM prior) AS host_failure_rate FROM hosts
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       NOT base_failed AND coalesce(host_failure_rate <= 0.5, true) AS kept, host, host_failure_rate
FROM ruled LEFT JOIN rates USING (host)
"""
