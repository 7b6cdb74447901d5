"""DuckDB SQL reference queries for :mod:`cardshelf.plans.audits`."""

from cardshelf.plans.shared_sql import (
    LINES,
    NULLS_AS_EMPTY,
    PAGES,
    SNAPSHOTS,
    declared_keys,
)
from cardshelf.schemas import DECLARED_FIELDS

_DECLARED_KEYS = (
    f"if(kind = 'cards', {declared_keys('cards')}, {declared_keys('translations')})"
)

_TEXT_CELLS = " UNION ALL ".join(
    f"""SELECT '{kind}' AS kind, snapshot_date, '{key.lower()}' AS column_name, "{key}" AS cell FROM {table}"""
    for kind, table in (("cards", "card_rows"), ("translations", "translation_rows"))
    for key, data_type in DECLARED_FIELDS[kind].items()
    if data_type == "string"
)

PAGE_AUDIT = f"""
WITH {PAGES}
SELECT run_date, page, requests, http_status,
       CASE WHEN coalesce(body, '') = '' THEN 'no_body'
            WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
            WHEN NOT good THEN 'no_cards'
            WHEN json_array_length(document, '$.cards') = 0 THEN 'empty'
            ELSE 'ok' END AS page_state,
       (SELECT count(*) FROM page_cards x WHERE x.run_date = p.run_date AND x.page = p.page) AS card_records,
       (SELECT count(*) FROM page_translations x WHERE x.run_date = p.run_date AND x.page = p.page)
           AS translation_records
FROM checked_pages p"""

PAGE_REFETCH_RANGES = f"""
WITH {PAGES},
recorded AS (SELECT run_date, page, good FROM checked_pages WHERE page >= 1),
fences AS (
    SELECT run_date, page FROM recorded WHERE good
    UNION ALL
    SELECT run_date, max(page) + 1 FROM recorded GROUP BY run_date),
gaps AS (
    SELECT run_date, lag(page, 1, 0) OVER (PARTITION BY run_date ORDER BY page) + 1 AS first_page, page - 1 AS last_page
    FROM fences)
SELECT g.run_date, first_page, last_page, count(page) AS failed_pages,
       last_page - first_page + 1 - count(page) AS missing_pages
FROM gaps g LEFT JOIN recorded r ON r.run_date = g.run_date AND page BETWEEN first_page AND last_page
WHERE first_page <= last_page
GROUP BY g.run_date, first_page, last_page"""

FETCH_HEALTH = """
WITH judged AS (
    SELECT *, CASE WHEN json_valid(body) THEN body END AS document,
           coalesce(json_type(document, '$.cards') = 'ARRAY', false) AS good,
           json_array_length(document, '$.cards') AS card_count
    FROM api_pages),
responses AS (
    SELECT *, request_id = max(request_id) OVER same_page AS is_last,
           count(DISTINCT good) OVER same_page = 2 AS had_both
    FROM judged WINDOW same_page AS (PARTITION BY run_date, page))
SELECT run_date, count(*) AS requests, count(*) FILTER (http_status IS NULL) AS timeouts,
       count(*) FILTER (http_status <> 200) AS http_errors,
       count(*) FILTER (http_status = 200 AND NOT good) AS unusable_bodies,
       count(*) FILTER (is_last) AS page_count, count(*) FILTER (is_last AND NOT good) AS failed_pages,
       count(*) FILTER (is_last AND had_both AND good) AS recovered_pages,
       count(*) FILTER (is_last AND had_both AND NOT good) AS spoiled_pages,
       max(page) FILTER (is_last AND good AND card_count > 0) AS last_filled_page,
       coalesce(arg_max(card_count, page) FILTER (is_last AND good) = 0, false) AS reached_end
FROM responses GROUP BY run_date"""

PAGE_OVERLAPS = f"""
WITH {PAGES}
SELECT run_date, id, count(DISTINCT page) AS page_count, min(page) AS first_page, max(page) AS last_page,
       count(*) AS records
FROM (SELECT run_date, page, record ->> 'id' AS id FROM page_cards)
WHERE id IS NOT NULL GROUP BY run_date, id HAVING page_count > 1"""

FIELD_CENSUS = f"""
WITH {PAGES},
fields AS (
    SELECT run_date, kind, unnest(json_keys(record)) AS key_name, unnest(json_type(record, '$.*')) AS found
    FROM (SELECT run_date, 'cards' AS kind, record FROM page_cards
          UNION ALL
          SELECT run_date, 'translations', record FROM page_translations))
SELECT run_date, kind, key_name,
       CASE WHEN found = 'VARCHAR' THEN 'string'
            WHEN found IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(found) END AS json_type,
       count(*) AS records, list_contains({_DECLARED_KEYS}, key_name) AS declared
FROM fields GROUP BY ALL"""

LANDED_LINE_AUDIT = f"""
WITH {LINES}
SELECT line_id, run_date, kind,
       CASE WHEN blank THEN 'blank'
            WHEN record IS NULL THEN 'broken'
            WHEN (record ->> if(kind = 'cards', 'id', 'cardid')) IS NULL THEN 'no_id'
            WHEN list_has_any(
                [lower(k) FOR k IN json_keys(record) IF strlen(k) = length(k) AND NOT list_contains({_DECLARED_KEYS}, k)],
                [lower(k) FOR k IN {_DECLARED_KEYS}]) THEN 'key_case' END AS fault
FROM parsed_lines WHERE fault IS NOT NULL"""

CARD_SIGHTINGS = f"""
WITH {SNAPSHOTS}, {PAGES}, {LINES},
sightings AS (
    SELECT 'line' AS origin, run_date AS seen, record ->> 'id' AS id, record ->> 'name' AS name
    FROM parsed_lines WHERE kind = 'cards'
    UNION ALL
    SELECT 'snapshot', snapshot_date, id, name FROM card_rows
    UNION ALL
    SELECT 'page', run_date, record ->> 'id', record ->> 'name' FROM page_cards)
SELECT id, min(seen) AS first_seen, max(seen) AS last_seen, count(DISTINCT seen) AS days_seen,
       count(*) FILTER (origin = 'line') AS line_records, count(*) FILTER (origin = 'snapshot') AS snapshot_records,
       count(*) FILTER (origin = 'page') AS page_records, count(DISTINCT name) AS name_count
FROM sightings WHERE id IS NOT NULL GROUP BY id"""

REFRESH_FUNNEL = f"""
WITH {SNAPSHOTS},
joined AS (
    SELECT c.snapshot_date, t.language
    FROM card_rows c JOIN translation_rows t ON t.snapshot_date = c.snapshot_date AND t.cardid = c.id),
stages AS (
    SELECT snapshot_date, 1 AS stage FROM card_rows
    UNION ALL SELECT snapshot_date, 2 FROM translation_rows
    UNION ALL SELECT snapshot_date, 3 FROM joined
    UNION ALL SELECT snapshot_date, 4 FROM joined WHERE language = 'German'
    UNION ALL SELECT snapshot_date, 5 FROM reduced
    UNION ALL SELECT snapshot_date, 6 FROM (SELECT DISTINCT snapshot_date, {NULLS_AS_EMPTY} FROM reduced))
SELECT snapshot_date, count(*) FILTER (stage = 1) AS card_rows, count(*) FILTER (stage = 2) AS translation_rows,
       count(*) FILTER (stage = 3) AS joined_rows, count(*) FILTER (stage = 4) AS german_rows,
       count(*) FILTER (stage = 5) AS image_rows, count(*) FILTER (stage = 6) AS served_rows
FROM stages GROUP BY snapshot_date"""

COLUMN_PROFILE = f"""
WITH {SNAPSHOTS}
SELECT kind, snapshot_date, column_name, count(*) AS row_count, count(*) FILTER (cell IS NULL) AS "nulls",
       count(*) FILTER (cell = '') AS empties, count(DISTINCT cell) AS distinct_values,
       max(length(cell))::INT AS max_chars
FROM ({_TEXT_CELLS}) GROUP BY ALL"""

REPEATED_CARDS = f"""
WITH {SNAPSHOTS},
versions AS (SELECT *, count(*) AS repeats FROM card_rows WHERE id IS NOT NULL GROUP BY ALL),
repeated AS (
    SELECT snapshot_date, id, sum(repeats)::BIGINT AS copies, count(*) AS versions
    FROM versions GROUP BY ALL HAVING copies > 1),
partners AS (SELECT snapshot_date, cardid AS id, count(*) AS partner_rows FROM translation_rows GROUP BY ALL)
SELECT snapshot_date, id, copies, versions, coalesce(partner_rows, 0) AS translation_rows,
       (copies - 1) * coalesce(partner_rows, 0) AS surplus_rows
FROM repeated LEFT JOIN partners USING (snapshot_date, id)"""

ORPHAN_TRANSLATIONS = f"""
WITH {SNAPSHOTS},
orphans AS (
    SELECT t.snapshot_date, cardid, count(*) AS orphan_rows,
           count(*) FILTER (language = 'German' AND t.imageurl <> '') AS german_images
    FROM translation_rows t ANTI JOIN card_rows c ON c.snapshot_date = t.snapshot_date AND c.id = t.cardid
    GROUP BY ALL)
SELECT o.*, max(c.snapshot_date) FILTER (c.snapshot_date < o.snapshot_date) AS card_last_seen,
       min(c.snapshot_date) FILTER (c.snapshot_date > o.snapshot_date) AS card_next_seen
FROM orphans o LEFT JOIN card_rows c ON c.id = o.cardid GROUP BY ALL"""

MULTIVERSEID_CONFLICTS = f"""
WITH {SNAPSHOTS}
SELECT multiverseid, count(DISTINCT id) AS card_count, count(DISTINCT id) FILTER (own) AS by_cards,
       count(DISTINCT id) FILTER (NOT own) AS by_translations, min(id) AS first_card, max(id) AS last_card
FROM (SELECT multiverseid, id, true AS own FROM newest_cards
      UNION ALL
      SELECT multiverseid, cardid, false FROM newest_translations)
WHERE multiverseid <> '' GROUP BY multiverseid HAVING card_count > 1"""

SERVING_DRIFT = f"""
WITH {SNAPSHOTS},
images AS (
    FROM (SELECT DISTINCT {NULLS_AS_EMPTY}, true AS in_service FROM serving_cards)
    FULL JOIN (SELECT DISTINCT {NULLS_AS_EMPTY}, true AS in_catalog FROM newest_reduced)
    USING (name, multiverseid, imageurl))
SELECT name, multiverseid,
       CASE WHEN count(in_service) = 0 THEN 'unserved' WHEN count(in_catalog) = 0 THEN 'withdrawn'
            ELSE 'outdated' END AS drift,
       count(*) FILTER (in_service AND in_catalog) AS current_images,
       count(*) - count(in_catalog) AS stale_images, count(*) - count(in_service) AS missing_images
FROM images GROUP BY name, multiverseid HAVING current_images < count(*)"""
