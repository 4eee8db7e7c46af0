"""Brute-force DuckDB reference queries for the corpus jobs that produce exact results."""

import string

_LOWERCASE_TEXT_SQL = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
_ALPHANUMERIC_WORDS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
_WHITESPACE_TOKENS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+')"
)
_COMPONENTS_CTE = """
    reach(id, other) AS (
        SELECT id, id FROM ids
        UNION SELECT reach.id, links.b FROM reach JOIN links ON links.a = reach.other),
    components AS (SELECT id, min(other) AS component_id FROM reach GROUP BY id)"""

SIMILAR_EMBEDDINGS = f"""
WITH RECURSIVE
    ids AS (SELECT vec_id AS id FROM embeddings),
    usable AS MATERIALIZED (
        SELECT vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
        WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
            AND len(list_filter(embedding, lambda x: x <> 0)) > 0),
    links AS MATERIALIZED (
        SELECT x.vec_id AS a, y.vec_id AS b
        FROM usable x JOIN usable y ON x.label = y.label AND x.vec_id <> y.vec_id
        WHERE CASE WHEN len(x.v) = len(y.v) THEN list_cosine_similarity(x.v, y.v) >= 0.98 END),
    {_COMPONENTS_CTE}
SELECT id AS vec_id, (SELECT count(*) FROM links WHERE a = id) AS n_links, component_id,
    id = component_id AS kept
FROM components"""

NEAR_DUPLICATES = f"""
WITH RECURSIVE
    ids AS (SELECT doc_id AS id, {_WHITESPACE_TOKENS_SQL} AS words FROM documents),
    shingles AS MATERIALIZED (
        SELECT DISTINCT id, unnest(list_transform(
            range(1, greatest(len(words) - 3, least(len(words), 1)) + 1),
            lambda at_word: array_to_string(words[at_word:at_word + 3], ' '))) AS shingle
        FROM ids),
    sizes AS MATERIALIZED (SELECT id, count(*) AS size FROM shingles GROUP BY id),
    common AS (
        SELECT x.id AS a, y.id AS b, count(*) AS shared
        FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL),
    links AS MATERIALIZED (
        SELECT a, b FROM common JOIN sizes x ON x.id = a JOIN sizes y ON y.id = b
        WHERE 100 * shared >= 80 * (x.size + y.size - shared)),
    {_COMPONENTS_CTE}
SELECT id AS doc_id, coalesce(size, 0) AS n_shingles, component_id, id = component_id AS kept
FROM components LEFT JOIN sizes USING (id)"""

CONTAMINATION = f"""
WITH
    docs AS (SELECT doc_id, {_ALPHANUMERIC_WORDS_SQL} AS words FROM documents),
    items AS (SELECT item_id, {_ALPHANUMERIC_WORDS_SQL} AS words, least(len(words), 10) AS n FROM benchmark),
    windows AS (
        SELECT item_id, n, unnest(list_transform(
            range(1, len(words) - n + 2),
            lambda i: array_to_string(words[i:i + n - 1], ' '))) AS run
        FROM items WHERE n > 0),
    runs AS (
        SELECT doc_id, unnest(range(1, len(words) - n + 2)) AS start, unnest(list_transform(
            range(1, len(words) - n + 2),
            lambda i: array_to_string(words[i:i + n - 1], ' '))) AS run
        FROM docs, (SELECT DISTINCT n FROM windows)),
    hits AS (
        SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + n)) AS word
        FROM runs JOIN windows USING (run)),
    totals AS (
        SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
            string_agg(DISTINCT item, ',' ORDER BY item) AS listed
        FROM hits GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256, totals.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN totals USING (doc_id)"""
