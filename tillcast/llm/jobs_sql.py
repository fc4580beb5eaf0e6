"""Reference DuckDB queries used to test the corpus jobs that have an exact result."""

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"

# The columns of quality_rule_verdicts that do not depend on the fitted ratios.
BASE_QUALITY_MEASURES = f"""
WITH docs AS (
    SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), {_WORD_PATTERN}) AS words,
           list_filter(string_split(coalesce(text, ''), chr(10)), lambda line: regexp_matches(line, {_WORD_PATTERN})) AS lines
    FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs),
windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER in_text || ' ' || lead(word, 2) OVER in_text AS spelled
    FROM words WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)),
repeated AS (
    SELECT doc_id, place FROM windows WHERE spelled IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, spelled) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest(range(place, place + 3)) AS place FROM repeated) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\\x20\\x09-\\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words, len(words) < 50 OR 100 * coalesce(n, 0) > 50 * len(words) AS base_failed
FROM docs LEFT JOIN covered USING (doc_id)
"""

REPEATED_PASSAGES = f"""
WITH docs AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), {_WORD_PATTERN}) AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs),
windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS spelled, count(*) OVER ahead = 13 AS is_whole
    FROM words WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)),
judged AS (SELECT *, is_whole AND min(doc_id) OVER (PARTITION BY spelled) < doc_id AS repeats FROM windows),
marked AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS removed FROM judged)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM docs LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE docs AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), {_WORD_PATTERN}) AS words
    FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER ahead AS shingle
    FROM words WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
    QUALIFY place = 1 OR count(*) OVER ahead = 3),
sizes AS (SELECT doc_id, count(shingle) AS n FROM docs LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
in_common AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle) WHERE a.doc_id <> b.doc_id GROUP BY ALL),
links AS MATERIALIZED (
    SELECT one, other FROM in_common JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 85 * (a.n + b.n - shared)),
reach AS (
    SELECT doc_id, doc_id AS reached FROM docs
    UNION SELECT doc_id, other FROM reach JOIN links ON reached = one)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n
"""
