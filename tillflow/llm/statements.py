"""Independent DuckDB reference queries over ``documents`` for three deduplication plans."""

EXACT_DUPLICATES_SQL = r"""
WITH normalised AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content
    FROM documents)
SELECT doc_id,
       min(doc_id) OVER equal AS keep_id,
       count(*) OVER equal AS group_size,
       doc_id = min(doc_id) OVER equal AS kept,
       sha256(content) AS text_sha256
FROM normalised
WINDOW equal AS (PARTITION BY content)
"""

REPEATED_PASSAGES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT *, if(count(*) OVER ahead = 50, string_agg(word, ' ') OVER ahead, NULL) AS passage
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)),
judged AS (
    SELECT doc_id, place, word,
           passage IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeated
    FROM windows),
marked AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS gone
    FROM judged)
SELECT doc_id,
       count(word) AS n_words,
       count(*) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM split LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""

NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[place : place + 2], ' ')
        FOR place IN generate_series(1, greatest(len(words) - 2, least(len(words), 1)))
    ]) AS shingles
    FROM split),
members AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT one.doc_id AS a, other.doc_id AS b
    FROM members AS one JOIN members AS other USING (shingle)
    GROUP BY a, b, one.size, other.size
    HAVING 100 * count(*) >= 90 * (one.size + other.size - count(*))),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sets
    UNION
    SELECT doc_id, b FROM reached JOIN links ON other = a)
SELECT doc_id, len(shingles) AS n_shingles, min(other) AS component_id
FROM sets JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
"""
