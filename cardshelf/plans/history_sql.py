"""DuckDB reference SQL for the queries in :mod:`cardshelf.plans.history`."""

from cardshelf.plans.shared_sql import NULLS_AS_EMPTY, SNAPSHOTS
from cardshelf.schemas import CARD_COLUMNS

_COMPARED_COLUMNS = sorted(set(CARD_COLUMNS) - {"id"})
_VALUE_SETS = ", ".join(
    f'list_sort(list(DISTINCT ["{name}"])) AS "{name}"' for name in _COMPARED_COLUMNS
)
_CHANGED_COLUMNS = ", ".join(
    f"""if(a."{name}" IS DISTINCT FROM b."{name}", '{name}', NULL)"""
    for name in _COMPARED_COLUMNS
)

CATALOG_BACKFILL = f"""
WITH {SNAPSHOTS}
SELECT snapshot_date, {NULLS_AS_EMPTY}, count(*) AS copies FROM reduced GROUP BY ALL"""

CARD_MASTER_UPSERT = f"""
WITH {SNAPSHOTS},
winners AS (
    SELECT snapshot_date, id, name, multiverseid, rarity, imageurl, [name, multiverseid, rarity, imageurl] AS state
    FROM card_rows WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY snapshot_date, id
        ORDER BY name DESC NULLS LAST, multiverseid DESC NULLS LAST, rarity DESC NULLS LAST, imageurl DESC NULLS LAST
    ) = 1),
merges AS (SELECT *, lag(state) OVER (PARTITION BY id ORDER BY snapshot_date) AS earlier FROM winners)
SELECT id, name, multiverseid, rarity, imageurl, min(snapshot_date) OVER card AS first_seen, snapshot_date AS last_seen,
       count(earlier) FILTER (earlier IS DISTINCT FROM state) OVER card AS updates,
       snapshot_date = (SELECT max(snapshot_date) FROM card_days) AS active
FROM merges WINDOW card AS (PARTITION BY id)
QUALIFY snapshot_date = max(snapshot_date) OVER card"""

CARD_CHANGES = f"""
WITH {SNAPSHOTS},
states AS (SELECT snapshot_date, id, {_VALUE_SETS} FROM card_rows WHERE id IS NOT NULL GROUP BY snapshot_date, id),
later AS (SELECT s.* FROM states s JOIN card_days USING (snapshot_date) WHERE previous_date IS NOT NULL),
earlier AS (
    SELECT d.snapshot_date, s.* EXCLUDE (snapshot_date)
    FROM states s JOIN card_days d ON d.previous_date = s.snapshot_date)
SELECT snapshot_date, id,
       CASE WHEN a.id IS NULL THEN 'added' WHEN b.id IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
       CASE WHEN change_type = 'changed' THEN concat_ws(',', {_CHANGED_COLUMNS}) END AS changed_columns
FROM earlier a FULL JOIN later b USING (snapshot_date, id)
WHERE changed_columns IS DISTINCT FROM ''"""

LEGALITY_CHANGES = f"""
WITH {SNAPSHOTS},
statuses AS (
    SELECT snapshot_date, id, entry.format AS format, min(entry.legality) AS legality
    FROM (SELECT snapshot_date, id, unnest(legalities) AS entry FROM card_rows)
    WHERE entry.format IS NOT NULL AND entry.legality IS NOT NULL GROUP BY ALL),
stayed AS (
    SELECT DISTINCT d.snapshot_date, d.previous_date, b.id
    FROM card_days d JOIN card_rows b ON b.snapshot_date = d.snapshot_date
    SEMI JOIN card_rows a ON a.snapshot_date = d.previous_date AND a.id = b.id)
SELECT c.snapshot_date, c.id, format, min(legality) FILTER (s.snapshot_date = c.previous_date) AS old_legality,
       min(legality) FILTER (s.snapshot_date = c.snapshot_date) AS new_legality
FROM stayed c JOIN statuses s ON s.id = c.id
GROUP BY ALL HAVING old_legality IS DISTINCT FROM new_legality"""

IMAGE_HISTORY = f"""
WITH {SNAPSHOTS},
calendar AS (
    SELECT snapshot_date, row_number() OVER days AS day_number, lead(snapshot_date) OVER days AS next_date
    FROM (SELECT DISTINCT snapshot_date FROM translation_rows) WINDOW days AS (ORDER BY snapshot_date)),
listings AS (
    SELECT *, day_number - row_number() OVER (PARTITION BY cardid, language, imageurl ORDER BY day_number) AS stretch
    FROM (SELECT DISTINCT cardid, language, imageurl, snapshot_date FROM translation_rows)
    JOIN calendar USING (snapshot_date)
    WHERE cardid IS NOT NULL AND language IS NOT NULL AND imageurl <> '')
SELECT cardid, language, imageurl, min(snapshot_date) AS valid_from, last(next_date ORDER BY day_number) AS valid_to,
       count(*)::INT AS snapshots
FROM listings GROUP BY cardid, language, imageurl, stretch"""

SNAPSHOT_DROPOUTS = f"""
WITH {SNAPSHOTS},
steps AS (
    SELECT id, snapshot_date AS seen_before,
           lead(snapshot_date) OVER (PARTITION BY id ORDER BY snapshot_date) AS seen_after
    FROM (SELECT DISTINCT id, snapshot_date FROM card_rows WHERE id IS NOT NULL))
SELECT id, snapshot_date AS missed_date, seen_before, seen_after
FROM steps JOIN card_days ON snapshot_date > seen_before AND snapshot_date < seen_after"""

TRANSLATION_LAG = f"""
WITH {SNAPSHOTS},
new_cards AS (
    SELECT id, min(snapshot_date) AS debut FROM card_rows WHERE id IS NOT NULL
    GROUP BY id HAVING debut > (SELECT min(snapshot_date) FROM card_days)),
lags AS (
    SELECT language, greatest(min(snapshot_date) - debut, 0) AS waited
    FROM new_cards JOIN translation_rows ON cardid = id
    WHERE language IS NOT NULL AND imageurl <> '' GROUP BY id, debut, language)
SELECT language, count(*) AS illustrated, (SELECT count(*) FROM new_cards) - count(*) AS waiting,
       count(*) FILTER (waited = 0) AS same_day, avg(waited) AS mean_days, max(waited)::INT AS max_days
FROM lags GROUP BY language"""

STALE_TRANSLATIONS = f"""
WITH {SNAPSHOTS},
english AS (
    SELECT snapshot_date, id, field, max(wording) AS english
    FROM (UNPIVOT card_rows ON name, type, text, flavor INTO NAME field VALUE wording)
    WHERE wording <> '' GROUP BY ALL),
translated AS (
    SELECT snapshot_date, cardid AS id, language, field, max(wording) AS local_value
    FROM (UNPIVOT translation_rows ON name, type, text, flavor INTO NAME field VALUE wording)
    WHERE wording <> '' AND language IS NOT NULL GROUP BY ALL),
worded AS (SELECT * FROM english JOIN translated USING (snapshot_date, id, field))
SELECT id, language, field, min(early.snapshot_date) AS translated_on,
       arg_min(early.english, early.snapshot_date) AS english_then, now.english AS english_now, now.local_value
FROM worded now JOIN worded early USING (id, language, field)
WHERE now.snapshot_date = (SELECT max(snapshot_date) FROM card_days) AND NOT EXISTS (
    FROM worded later
    WHERE (later.id, later.language, later.field) = (now.id, now.language, now.field)
      AND later.snapshot_date >= early.snapshot_date AND later.local_value <> now.local_value)
GROUP BY id, language, field, english_now, now.local_value HAVING english_then <> english_now"""

CARD_WAREHOUSE_LOAD = f"""
WITH {SNAPSHOTS},
lists AS (
    SELECT snapshot_date, id, [name] AS name, [setname] AS setname, [artist] AS artist, [rarity] AS rarity,
           colors, types, subtypes, printings
    FROM card_rows WHERE id IS NOT NULL),
links AS (
    SELECT DISTINCT snapshot_date, id, dimension, unnest(members) AS member
    FROM (UNPIVOT lists ON COLUMNS(* EXCLUDE (snapshot_date, id)) INTO NAME dimension VALUE members))
SELECT dimension, member, row_number() OVER (PARTITION BY dimension ORDER BY min(snapshot_date), member) AS member_key,
       min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen, count(*) AS link_count,
       count(*) FILTER (snapshot_date = (SELECT max(snapshot_date) FROM card_days)) AS current_cards
FROM links WHERE member IS NOT NULL GROUP BY dimension, member"""

SNAPSHOT_COMPACTION = f"""
WITH {SNAPSHOTS},
versions AS (
    SELECT *, count(*) AS copies
    FROM (SELECT 'cards' AS kind, snapshot_date, id AS card_id,
                 to_json(struct_pack(*COLUMNS(* EXCLUDE (snapshot_date)))) AS version
          FROM (SELECT * REPLACE (if(cmc = 0, 0, cmc) AS cmc) FROM card_rows)
          UNION ALL
          SELECT 'translations', snapshot_date, cardid, to_json(struct_pack(*COLUMNS(* EXCLUDE (snapshot_date))))
          FROM translation_rows)
    GROUP BY ALL),
days AS (
    SELECT *, lead(snapshot_date) OVER (PARTITION BY kind ORDER BY snapshot_date) AS next_date
    FROM (SELECT DISTINCT kind, snapshot_date FROM versions)),
compared AS (
    SELECT kind, snapshot_date, card_id, version, sum(today) AS today, sum(before) AS before
    FROM (SELECT kind, snapshot_date, card_id, version, copies AS today, 0 AS before FROM versions
          UNION ALL
          SELECT kind, next_date, card_id, version, 0, copies
          FROM versions JOIN days USING (kind, snapshot_date) WHERE next_date IS NOT NULL)
    GROUP BY ALL)
SELECT kind, snapshot_date, card_id, sum(greatest(today - before, 0))::BIGINT AS gained,
       sum(greatest(before - today, 0))::BIGINT AS lost, sum(today)::BIGINT AS restored_rows,
       count(*) FILTER (today > 0) AS restored_versions
FROM compared GROUP BY ALL"""

_NON_NULL_COUNT = " + ".join(f'("{name}" IS NOT NULL)::INT' for name in CARD_COLUMNS)

SNAPSHOT_REPAIR = f"""
WITH {SNAPSHOTS},
winners AS (
    SELECT snapshot_date AS source_date, id, name, multiverseid, rarity,
           count(*) OVER (PARTITION BY id, snapshot_date) AS copies
    FROM card_rows WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id, snapshot_date
        ORDER BY {_NON_NULL_COUNT} DESC, name DESC NULLS LAST, multiverseid DESC NULLS LAST, rarity DESC NULLS LAST
    ) = 1),
lives AS (
    SELECT id, snapshot_date
    FROM (SELECT id, min(source_date) AS first_date, max(source_date) AS last_date FROM winners GROUP BY id)
    JOIN card_days ON snapshot_date BETWEEN first_date AND last_date),
owners AS (
    SELECT imageurl, min(cardid) AS owner FROM translation_rows
    WHERE imageurl <> '' GROUP BY imageurl HAVING count(DISTINCT cardid) = 1),
counted AS (
    SELECT snapshot_date AS day, cardid, count(*) AS translation_rows,
           count(*) FILTER (language = 'German' AND imageurl <> '') AS german_rows
    FROM (SELECT DISTINCT t.* REPLACE (coalesce(cardid, owner) AS cardid)
          FROM translation_rows t LEFT JOIN owners USING (imageurl))
    GROUP BY ALL)
SELECT snapshot_date, l.id, if(source_date = snapshot_date, copies, 0) AS copies, source_date, name, multiverseid,
       rarity, coalesce(own.translation_rows, lent.translation_rows, 0) AS translation_rows,
       coalesce(own.german_rows, lent.german_rows, 0) AS german_rows
FROM lives l ASOF JOIN winners w ON w.id = l.id AND snapshot_date >= source_date
LEFT JOIN counted own ON own.cardid = l.id AND own.day = snapshot_date
LEFT JOIN counted lent ON lent.cardid = l.id AND lent.day = source_date"""
