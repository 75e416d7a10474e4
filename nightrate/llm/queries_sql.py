"""Brute-force DuckDB SQL reference implementations of the queries with the same names."""

_WORD_PATTERN = r"'[^ \t\n\x0B\f\r]+'"

REPEATED_PASSAGES = f"""
WITH texts AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), {_WORD_PATTERN}) AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS passage FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
    QUALIFY count(*) OVER ahead = 35),
repeated AS (SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY passage) > 1),
removed AS (SELECT DISTINCT doc_id, place + step AS place FROM repeated, range(35) AS steps(step)),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
    FROM words ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(kept_text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""

NEAR_DUPLICATE_CLASSES = f"""
WITH RECURSIVE lowered AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents),
texts AS (SELECT doc_id, regexp_extract_all(text, {_WORD_PATTERN}) AS words FROM lowered),
sets AS (
    SELECT doc_id, list_distinct(list_transform(
        generate_series(1, greatest(len(words) - 3, least(len(words), 1))),
        lambda place: array_to_string(words[place : place + 3], ' '))) AS shingles
    FROM texts),
entries AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT one.doc_id, other.doc_id AS partner
    FROM entries AS one JOIN entries AS other ON one.shingle = other.shingle AND one.doc_id <> other.doc_id
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 85 * (one.size + other.size - count(*))),
reached AS (
    SELECT doc_id, doc_id AS via FROM documents
    UNION SELECT reached.doc_id, partner FROM reached JOIN links ON links.doc_id = via)
SELECT doc_id, len(shingles) AS n_shingles,
    (SELECT min(via) FROM reached WHERE reached.doc_id = sets.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = sets.doc_id) AS n_links
FROM sets
"""
