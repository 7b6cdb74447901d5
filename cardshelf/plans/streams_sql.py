"""DuckDB reference SQL for the final results of the queries in :mod:`cardshelf.plans.streams`."""

from cardshelf.plans.shared_sql import SEARCH_CONDITION, PAGES, SERVED, SNAPSHOTS, TERMS

PAGE_INGEST = f"""
WITH {PAGES}
SELECT run_date, page, cardid, record ->> 'language' AS language, record ->> 'name' AS name,
       record ->> 'multiverseid' AS multiverseid, record ->> 'imageUrl' AS imageurl
FROM page_translations"""

LOCALIZED_CATALOG = f"WITH {SNAPSHOTS} SELECT DISTINCT * FROM reduced"

IMAGE_UPSERT = f"""
WITH {SNAPSHOTS}
SELECT cardid, language, last(imageurl ORDER BY snapshot_date, imageurl) AS imageurl,
       min(snapshot_date) AS first_date, max(snapshot_date) AS last_date
FROM translation_rows WHERE cardid IS NOT NULL AND language IS NOT NULL AND imageurl <> ''
GROUP BY cardid, language"""

SEARCH_TRAFFIC = f"""
WITH {TERMS}
SELECT time_bucket(INTERVAL 15 MINUTE, make_timestamp(epoch_us(typed_at))) - to_minutes(earlier) AS window_start,
       mode, count(*) AS keystroke_count,
       count(*) FILTER (epoch_us(received_at) - epoch_us(typed_at) > 600000000) AS late_count
FROM (SELECT *, unnest([0, 15, 30, 45]) AS earlier FROM typed) GROUP BY ALL"""

SEARCH_VISITS = """
WITH steps AS (
    SELECT *, epoch_us(typed_at) - epoch_us(lag(typed_at) OVER (PARTITION BY session_id ORDER BY typed_at)) AS gap
    FROM (SELECT DISTINCT * FROM keystrokes WHERE session_id IS NOT NULL)),
numbered AS (
    SELECT *, count(*) FILTER (gap > 1800000000) OVER (PARTITION BY session_id ORDER BY typed_at) AS visit FROM steps)
SELECT session_id, make_timestamp(epoch_us(min(typed_at))) AS started_at,
       make_timestamp(epoch_us(max(typed_at))) AS ended_at, count(*) AS keystroke_count,
       count(*) FILTER (coalesce(term, '') = '') AS clears
FROM numbered GROUP BY session_id, visit"""

SEARCH_MISSES = f"""
WITH {TERMS}, {SERVED},
unanswered AS (FROM (SELECT DISTINCT mode, prefix FROM typed WHERE mode <> 'empty') ANTI JOIN served ON {SEARCH_CONDITION})
SELECT make_timestamp(epoch_us(typed_at))::DATE AS typed_date, mode, prefix, count(*) AS misses,
       make_timestamp(epoch_us(min(typed_at))) AS first_typed_at
FROM typed JOIN unanswered USING (mode, prefix) GROUP BY ALL HAVING misses >= 3"""
