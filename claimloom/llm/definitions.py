"""Brute-force DuckDB SQL reference implementations of two corpus queries, used to validate the Spark results."""

NEAR_DUPLICATE_COMPONENTS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
    ) AS shingle
    FROM placed QUALIFY place <= greatest(n_words - 4, 1)
), sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT one.doc_id AS one_id, other.doc_id AS other_id, count(*) AS n_shared
    FROM shingles one JOIN shingles other USING (shingle) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT one_id, other_id
    FROM shared JOIN sizes one ON one.doc_id = one_id JOIN sizes other ON other.doc_id = other_id
    WHERE 100 * n_shared >= 75 * (one.n_shingles + other.n_shingles - n_shared)
), reached AS (
    SELECT doc_id, doc_id AS target FROM documents
    UNION
    SELECT doc_id, other_id FROM reached JOIN links ON one_id = target
)
SELECT doc_id, n_shingles, min(target) AS component_id, doc_id = min(target) AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n_shingles
"""

QUALITY_RULE_VERDICTS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text FROM documents
), split AS MATERIALIZED (
    SELECT doc_id, text, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM texts
), runs AS (
    SELECT doc_id, place, word || ' ' || lead(word, 1) OVER later || ' ' || lead(word, 2) OVER later AS run
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
    WINDOW later AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, count(DISTINCT place + step) AS n_repeated
    FROM (SELECT * FROM runs QUALIFY count(run) OVER (PARTITION BY doc_id, run) > 1), range(3) steps(step)
    GROUP BY doc_id
), measured AS (
    SELECT *, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n_repeated, 0) AS n_repeat_words
    FROM split LEFT JOIN repeated USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       NOT (base_failed
            OR n_symbols > n_words / 4
            OR n_dup_lines > greatest(2, len(lines) / 2)
            OR word_chars / n_words NOT BETWEEN 2 AND 12
            OR len(regexp_extract_all(text, '\p{Lu}')) > word_chars / 2
            OR len(regexp_extract_all(text, '[0-9]')) > word_chars / 3
            OR 5 * len([word FOR word IN words IF regexp_matches(word, '\p{L}')]) < 3 * n_words
            OR len(list_distinct(words)) < 2 * sqrt(n_words)
            OR len(lines) > 4 AND 10 * len(regexp_extract_all(text, '(?m)^[ \t]*[-*•] ')) > 9 * len(lines)
            OR len(lines) > 4 AND 3 * len(regexp_extract_all(text, '(?m)(\.\.\.|…)[ \t\r]*$')) > len(lines)) AS kept
FROM measured
"""
