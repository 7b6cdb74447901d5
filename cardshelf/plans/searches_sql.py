"""DuckDB reference SQL for the queries in :mod:`cardshelf.plans.searches`."""

from cardshelf.plans.shared_sql import SEARCH_CONDITION, SERVED, SNAPSHOTS, TERMS

_WORD_PATTERN = r"'[\pL\p{Nd}]+'"

_NAME_PREFIXES = """
name_prefixes AS (
    SELECT search_name, unnest([search_name[:n] FOR n IN generate_series(1, length(search_name))]) AS prefix
    FROM served_names),
prefix_counts AS (SELECT prefix, count(*) AS name_count FROM name_prefixes GROUP BY prefix)"""

TERM_MODES = f"WITH {TERMS} SELECT term, mode, prefix FROM terms"

SEARCH_BY_NAME = (
    f"WITH {SERVED} SELECT * FROM served WHERE starts_with(lower(name), 'ka')"
)

SEARCH_BY_ID = (
    f"WITH {SERVED} SELECT * FROM served WHERE starts_with(multiverseid, '12')"
)

SEARCH_BATCH = f"WITH {TERMS}, {SERVED} SELECT term_id, mode, served.* FROM saved JOIN served ON {SEARCH_CONDITION}"

SEARCH_TRANSLATED_NAMES = f"""
WITH {TERMS}, {SNAPSHOTS}
SELECT term_id, t.language, t.name AS local_name, c.name, count(DISTINCT c.id) AS printing_count
FROM saved JOIN newest_translations t ON mode = 'name' AND starts_with(lower(t.name), prefix)
JOIN newest_cards c ON c.id = t.cardid GROUP BY ALL"""

RULES_TEXT_SEARCH = f"""
WITH {SNAPSHOTS},
texts AS (
    SELECT name, regexp_extract_all(lower(min(text)), {_WORD_PATTERN}) AS words
    FROM newest_cards WHERE name IS NOT NULL GROUP BY name HAVING len(words) > 0),
postings AS (
    SELECT name, size, word, count(*) AS f, count(*) OVER (PARTITION BY word) AS n
    FROM (SELECT name, len(words) AS size, unnest(words) AS word FROM texts) GROUP BY name, size, word),
scores AS (
    SELECT term_id, name,
           sum(ln(1 + ((SELECT count(*) FROM texts) - n + 0.5) / (n + 0.5))
               * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * size / (SELECT avg(len(words)) FROM texts)))) AS score
    FROM (SELECT DISTINCT term_id, unnest(regexp_extract_all(lower(term), {_WORD_PATTERN})) AS word FROM search_terms)
    JOIN postings USING (word) GROUP BY term_id, name)
SELECT term_id, row_number() OVER (PARTITION BY term_id ORDER BY round(score, 6) DESC, name)::INT AS place, name, score
FROM scores QUALIFY place <= 10"""

AUTOCOMPLETE_INDEX = f"""
WITH {SERVED}, {_NAME_PREFIXES}
SELECT prefix, row_number() OVER (PARTITION BY prefix ORDER BY images DESC, name)::INT AS place, name, images,
       count(*) OVER (PARTITION BY prefix) AS name_count
FROM (SELECT name, count(*) AS images FROM served GROUP BY name) JOIN name_prefixes ON search_name = lower(name)
WHERE length(prefix) <= 8 QUALIFY place <= 10"""

SHORTEST_UNIQUE_PREFIX = f"""
WITH {SERVED}, {_NAME_PREFIXES}
SELECT search_name, min(prefix) FILTER (name_count = 1) AS prefix,
       (min(length(prefix)) FILTER (name_count = 1))::INT AS chars
FROM name_prefixes JOIN prefix_counts USING (prefix) GROUP BY search_name"""

SPELLING_SUGGESTIONS = f"""
WITH {TERMS}, {SERVED}, {_NAME_PREFIXES},
misses AS (
    SELECT prefix AS miss, count(*) AS keystroke_count FROM typed
    WHERE mode = 'name' AND length(prefix) >= 4 AND prefix NOT IN (SELECT prefix FROM prefix_counts) GROUP BY prefix),
alike AS (
    SELECT * FROM misses JOIN prefix_counts ON miss[:2] = prefix[:2] WHERE abs(length(miss) - length(prefix)) <= 1
    UNION
    SELECT * FROM misses JOIN prefix_counts ON miss[-2:] = prefix[-2:] WHERE abs(length(miss) - length(prefix)) <= 1)
SELECT miss AS typed, prefix AS suggestion, name_count, keystroke_count FROM alike
WHERE list_bool_or([
    miss[:n] = prefix[:n]
    AND (miss[n + 2:] = prefix[n + 2:] OR miss[n + 1:] = prefix[n + 2:] OR miss[n + 2:] = prefix[n + 1:])
    FOR n IN generate_series(0, length(miss))])
QUALIFY row_number() OVER (PARTITION BY miss ORDER BY name_count DESC, length(prefix) DESC, prefix) = 1"""

KEYSTROKE_HITS = f"""
WITH {TERMS}, {SERVED},
answers AS (
    SELECT mode, prefix, count(*) AS hits, min(name) AS first_name
    FROM (SELECT DISTINCT mode, prefix FROM typed) JOIN served ON {SEARCH_CONDITION} GROUP BY ALL)
SELECT keystroke_id, mode, coalesce(hits, 0) AS hits, first_name FROM typed LEFT JOIN answers USING (mode, prefix)"""

SEARCH_AS_OF = f"""
WITH {TERMS}, {SNAPSHOTS},
stamped AS (
    SELECT keystroke_id, mode, prefix,
           (SELECT max(snapshot_date) FROM card_days
            WHERE epoch_us(snapshot_date + TIME '18:56:00') <= epoch_us(typed_at)) AS snapshot_date
    FROM typed),
answers AS (
    SELECT s.snapshot_date, mode, prefix, count(*) AS hits
    FROM (SELECT DISTINCT snapshot_date, mode, prefix FROM stamped) s
    JOIN (SELECT DISTINCT snapshot_date, name, coalesce(multiverseid, '') AS multiverseid, imageurl FROM reduced) r
      ON r.snapshot_date = s.snapshot_date AND {SEARCH_CONDITION}
    GROUP BY ALL)
SELECT keystroke_id, snapshot_date, coalesce(hits, 0) AS hits
FROM stamped LEFT JOIN answers USING (snapshot_date, mode, prefix)"""

SETTLED_SEARCHES = """
WITH steps AS (
    SELECT *, lag(term) OVER typing AS term_before,
           coalesce(lag(term) OVER typing <> ''
                    AND epoch_us(typed_at) - epoch_us(lag(typed_at) OVER typing) <= 5000000, false) AS goes_on
    FROM (SELECT DISTINCT * FROM keystrokes WHERE session_id IS NOT NULL)
    WINDOW typing AS (PARTITION BY session_id ORDER BY typed_at, keystroke_id)),
numbered AS (
    SELECT *, count(*) FILTER (NOT goes_on) OVER (PARTITION BY session_id ORDER BY typed_at, keystroke_id) AS search_no
    FROM steps WHERE term <> '')
SELECT first(keystroke_id ORDER BY typed_at, keystroke_id) AS first_keystroke_id, session_id,
       make_timestamp(epoch_us(min(typed_at))) AS started_at, make_timestamp(epoch_us(max(typed_at))) AS ended_at,
       count(*) AS keystroke_count, last(term ORDER BY typed_at, keystroke_id) AS final_term,
       count(*) FILTER (goes_on AND length(term) < length(term_before)) AS deletions
FROM numbered GROUP BY session_id, search_no"""

UNSERVED_DEMAND = f"""
WITH {TERMS}, {SERVED}, {SNAPSHOTS},
in_vain AS (
    SELECT prefix FROM (SELECT DISTINCT prefix FROM typed WHERE mode = 'name')
    ANTI JOIN served_names ON starts_with(search_name, prefix)),
leads AS (
    SELECT prefix, search_name FROM in_vain
    JOIN (SELECT DISTINCT lower(name) AS search_name FROM newest_cards) ON starts_with(search_name, prefix))
SELECT search_name, count(*) AS keystroke_count, count(DISTINCT session_id) AS session_count,
       make_timestamp(epoch_us(max(typed_at))) AS last_typed_at
FROM typed JOIN leads USING (prefix) WHERE mode = 'name' GROUP BY search_name"""
