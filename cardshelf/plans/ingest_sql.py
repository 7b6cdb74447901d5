"""DuckDB reference SQL for the queries in :mod:`cardshelf.plans.ingest`."""

from cardshelf.plans.shared_sql import (
    LINES,
    NULLS_AS_EMPTY,
    PAGES,
    SNAPSHOTS,
    EXCEEDS_COLUMN_WIDTH,
    declared_columns,
    lists_as_text,
)

_RUNS = f"""{PAGES},
run_rows AS (
    SELECT c.run_date, coalesce(c.record ->> 'name', '') AS name,
           coalesce(c.record ->> 'multiverseid', '') AS multiverseid, t.record ->> 'imageUrl' AS imageurl
    FROM page_cards c JOIN page_translations t ON t.run_date = c.run_date AND t.cardid = (c.record ->> 'id')
    WHERE (t.record ->> 'language') = 'German' AND (t.record ->> 'imageUrl') <> ''),
runs AS (
    SELECT run_date, count(*) AS page_count, bool_and(good) AS landed,
           CASE WHEN NOT bool_and(good) THEN 'bad_page'
                WHEN run_date IN (SELECT run_date FROM run_rows WHERE {EXCEEDS_COLUMN_WIDTH}) THEN 'too_wide'
                ELSE 'published' END AS outcome
    FROM checked_pages GROUP BY run_date)"""


def _loaded_table_sql(kind: str) -> str:
    return f"""
    WITH {LINES},
    accepted AS (
        SELECT run_date FROM parsed_lines WHERE kind = '{kind}'
        GROUP BY run_date HAVING bool_and(blank OR record IS NOT NULL))
    SELECT {declared_columns(kind)}, year(run_date)::INT AS partition_year,
           month(run_date)::INT AS partition_month, day(run_date)::INT AS partition_day
    FROM parsed_lines
    WHERE kind = '{kind}' AND NOT blank AND run_date = (SELECT max(run_date) FROM accepted)"""


DAILY_REFRESH = f"""
WITH {_RUNS}
SELECT name, multiverseid, imageurl, count(*) AS copies FROM run_rows
WHERE run_date = (SELECT max(run_date) FROM runs WHERE outcome = 'published')
GROUP BY ALL"""

DAILY_REFRESH_RESTART = f"""
WITH {_RUNS}
SELECT run_date, outcome, page_count,
       (SELECT count(*) FROM page_cards x WHERE r.landed AND x.run_date = r.run_date) AS card_rows,
       (SELECT count(*) FROM page_translations x WHERE r.landed AND x.run_date = r.run_date) AS translation_rows,
       (SELECT count(*) FROM run_rows x WHERE r.landed AND x.run_date = r.run_date) AS reduced_rows,
       (SELECT count(*) FROM run_rows x WHERE x.run_date = r.in_service) AS serving_rows
FROM (SELECT *, max(run_date) FILTER (outcome = 'published') OVER (ORDER BY run_date) AS in_service FROM runs) r"""

PAGED_SCAN = """
WITH attempts AS (
    SELECT *, row_number() OVER (PARTITION BY run_date, page ORDER BY request_id) AS attempt,
           coalesce(http_status = 200 AND body IS NOT NULL, false) AS success
    FROM api_pages QUALIFY attempt <= 3),
outcomes AS (
    SELECT run_date, page, coalesce(min(attempt) FILTER (success), max(attempt))::INT AS tries,
           bool_or(success) AS fetched, arg_min(body, attempt) FILTER (success) AS body
    FROM attempts GROUP BY ALL)
SELECT * EXCLUDE (body), length(body) AS body_chars, sha256(body) AS body_sha256 FROM outcomes"""

CATALOG_DOWNLOAD = f"""
WITH {_RUNS},
records AS (
    SELECT run_date, 'cards' AS kind, record ->> 'id' AS card_id,
           json_merge_patch(record, json_object('foreignNames', NULL)) AS record
    FROM page_cards
    UNION ALL
    SELECT run_date, 'translations', cardid, json_merge_patch(record, json_object('cardid', cardid))
    FROM page_translations)
SELECT run_date, kind, card_id, record ->> 'name' AS name, record ->> 'multiverseid' AS multiverseid,
       record ->> 'imageUrl' AS imageurl,
       coalesce(array_to_string(list_sort(json_keys(json_merge_patch('{{}}', record))), ','), '') AS key_names
FROM records WHERE run_date IN (SELECT run_date FROM runs WHERE landed)"""

CARDS_SNAPSHOT_LOAD = f"SELECT {lists_as_text()} FROM ({_loaded_table_sql('cards')})"

TRANSLATIONS_SNAPSHOT_LOAD = _loaded_table_sql("translations")

SNAPSHOT_ARCHIVE = """
SELECT kind, partition_year, partition_month, partition_day,
       printf('%s/%04d/%02d/%02d', kind, partition_year, partition_month, partition_day) AS location,
       count(*) AS row_count, count(DISTINCT id) AS card_ids
FROM (SELECT 'cards' AS kind, partition_year, partition_month, partition_day, id FROM cards
      UNION ALL
      SELECT 'translations', partition_year, partition_month, partition_day, cardid FROM translations)
GROUP BY ALL"""

LOCALIZED_CATALOG = (
    f"WITH {SNAPSHOTS} SELECT name, multiverseid, imageurl FROM newest_reduced"
)

REDUCED_CSV_REBUILD = f"""
WITH {SNAPSHOTS}
SELECT {NULLS_AS_EMPTY}
FROM (SELECT c.name, c.multiverseid, t.imageurl
      FROM newest_cards c JOIN newest_translations t ON t.cardid = c.id WHERE t.language = 'German')"""
