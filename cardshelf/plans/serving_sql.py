"""DuckDB reference SQL for the queries in :mod:`cardshelf.plans.serving`."""

from cardshelf.plans.shared_sql import NULLS_AS_EMPTY, SNAPSHOTS, EXCEEDS_COLUMN_WIDTH

SERVING_PUBLISH = f"""
WITH {SNAPSHOTS},
wide AS (SELECT * FROM newest_reduced WHERE {EXCEEDS_COLUMN_WIDTH})
SELECT {NULLS_AS_EMPTY} FROM newest_reduced WHERE NOT EXISTS (FROM wide)
UNION ALL
SELECT {NULLS_AS_EMPTY} FROM serving_cards WHERE EXISTS (FROM wide)"""

SERVING_PUBLISH_HISTORY = f"""
WITH {SNAPSHOTS},
attempts AS (
    SELECT snapshot_date, count(id) AS reduced_rows, count(*) FILTER ({EXCEEDS_COLUMN_WIDTH}) AS wide_rows,
           wide_rows = 0 AS published
    FROM card_days LEFT JOIN reduced USING (snapshot_date) GROUP BY snapshot_date)
SELECT *, max(snapshot_date) FILTER (published) OVER so_far AS serving_date,
       coalesce(arg_max(reduced_rows, snapshot_date) FILTER (published) OVER so_far,
                (SELECT count(*) FROM serving_cards)) AS serving_rows
FROM attempts WINDOW so_far AS (ORDER BY snapshot_date)"""

SERVING_MERGE = f"""
WITH {SNAPSHOTS},
sources AS (SELECT DISTINCT snapshot_date, {NULLS_AS_EMPTY} FROM reduced),
targets AS (
    SELECT d.snapshot_date, name, multiverseid, imageurl
    FROM card_days d JOIN sources s ON s.snapshot_date = d.previous_date WHERE NOT {EXCEEDS_COLUMN_WIDTH}
    UNION
    SELECT (SELECT min(snapshot_date) FROM card_days), {NULLS_AS_EMPTY} FROM serving_cards WHERE EXISTS (FROM cards))
SELECT *, 'delete' AS action FROM (FROM targets EXCEPT FROM sources)
UNION ALL
SELECT *, if({EXCEEDS_COLUMN_WIDTH}, 'reject', 'insert') FROM (FROM sources EXCEPT FROM targets)"""

SERVED_CATALOG = f"SELECT DISTINCT {NULLS_AS_EMPTY} FROM serving_cards"

SERVED_CATALOG_PAGES = f"""
SELECT row_number() OVER (ORDER BY lower(name), name, multiverseid, imageurl) AS row_no,
       (row_no - 1) // 150 + 1 AS page, *
FROM ({SERVED_CATALOG})"""

WIDTH_VIOLATIONS = f"""
WITH {SNAPSHOTS},
checked AS (
    SELECT c.snapshot_date, c.id, t.language, unnest(['name', 'multiverseid', 'imageurl']) AS column_name,
           unnest([c.name, c.multiverseid, t.imageurl]) AS wide_value, unnest([60, 10, 150]) AS max_chars
    FROM card_rows c JOIN translation_rows t ON t.snapshot_date = c.snapshot_date AND t.cardid = c.id
    WHERE t.imageurl <> '')
SELECT DISTINCT * EXCLUDE (max_chars), length(wide_value)::INT AS chars, max_chars
FROM checked WHERE length(wide_value) > max_chars"""
