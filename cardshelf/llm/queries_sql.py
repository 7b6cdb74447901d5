"""Brute-force DuckDB SQL reference implementations of some queries in :mod:`cardshelf.llm.queries`."""

from string import ascii_lowercase, ascii_uppercase

_LOWER_ASCII = f"'{ascii_uppercase}', '{ascii_lowercase}'"
_WORDS = rf"regexp_extract_all(translate(coalesce(text, ''), {_LOWER_ASCII}), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_CONTAMINATION = f"""
WITH texts AS MATERIALIZED (SELECT row_number() OVER () AS number, doc_id, {_WORDS} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item_id, {_WORDS} AS words, least(len(words), 10) AS width FROM benchmark),
windows AS (
    SELECT item_id, width, unnest([words[start:start + width - 1] FOR start IN range(1, len(words) - width + 2)]) AS run
    FROM items WHERE width > 0),
places AS (
    SELECT number, unnest(range(1, len(words) - width + 2)) AS start,
           unnest([words[place:place + width - 1] FOR place IN range(1, len(words) - width + 2)]) AS run
    FROM texts, (SELECT DISTINCT width FROM windows)),
hits AS (
    SELECT number, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM (SELECT number, item_id, unnest(range(start, start + width)) AS word FROM places JOIN windows USING (run))
    GROUP BY number)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(item_ids, '')) AS items_sha256, hits.number IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits ON hits.number = texts.number"""

LINE_DEDUP = rf"""
WITH lines AS MATERIALIZED (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'), {_LOWER_ASCII}) AS key
    FROM (SELECT number, doc_id, document, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
          FROM (SELECT row_number() OVER () AS number, doc_id, dense_rank() OVER (ORDER BY doc_id, text) AS document,
                       string_split(coalesce(text, ''), chr(10)) AS parts
                FROM documents))),
frequent AS (SELECT key, true AS goes FROM lines WHERE key <> '' GROUP BY key HAVING count(DISTINCT document) >= 10)
SELECT doc_id, count(*) AS n_lines, count(goes) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (goes IS NULL), '')) AS kept_sha256
FROM lines LEFT JOIN frequent USING (key) GROUP BY number, doc_id"""

EMBEDDING_DUPLICATES = """
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x <> 0]) > 0),
links AS (
    SELECT a.vec_id, b.vec_id AS other_id FROM usable a JOIN usable b USING (label)
    WHERE a.vec_id <> b.vec_id AND try(list_cosine_similarity(a.vector, b.vector)) >= 0.98),
reached AS (
    SELECT vec_id, vec_id AS origin FROM embeddings
    UNION SELECT other_id, origin FROM reached JOIN links USING (vec_id))
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(origin) AS component_id, min(origin) = vec_id AS kept
FROM reached GROUP BY vec_id"""
