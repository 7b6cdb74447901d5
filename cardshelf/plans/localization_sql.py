"""DuckDB reference SQL for the queries in :mod:`cardshelf.plans.localization`."""

from cardshelf.plans.shared_sql import SNAPSHOTS, VARIATION_LINKS

CATALOG_ALL_LANGUAGES = f"""
WITH {SNAPSHOTS}
SELECT DISTINCT t.language, c.name, c.multiverseid, t.name AS local_name, t.imageurl
FROM newest_cards c JOIN newest_translations t ON t.cardid = c.id
WHERE t.language <> '' AND t.imageurl <> ''"""

CATALOG_IMAGE_FALLBACK = f"""
WITH {SNAPSHOTS},
choices AS (
    SELECT id, name,
           (SELECT imageurl FROM newest_german g WHERE g.id = n.id) AS own,
           (SELECT min(imageurl) FROM newest_german JOIN newest_names o USING (id)
            WHERE o.name = n.name AND o.id <> n.id) AS reprint,
           (SELECT min(imageurl) FROM newest_cards c WHERE c.id = n.id AND imageurl <> '') AS english
    FROM newest_names n)
SELECT id, name,
       CASE WHEN own IS NOT NULL THEN 'german' WHEN reprint IS NOT NULL THEN 'reprint'
            WHEN english IS NOT NULL THEN 'english' ELSE 'none' END AS image_source,
       coalesce(own, reprint, english) AS imageurl
FROM choices"""

NEAREST_GERMAN_VARIATION = f"""
WITH RECURSIVE {SNAPSHOTS}, {VARIATION_LINKS},
nearest(id, hops, donor_id) USING KEY (id) AS (
    SELECT id, 0, id FROM newest_german
    UNION ALL
    SELECT neighbour, min(hops) + 1, min(donor_id)
    FROM nearest JOIN links ON node = nearest.id
    WHERE neighbour NOT IN (SELECT id FROM recurring.nearest)
    GROUP BY neighbour)
SELECT n.id, hops, donor_id, imageurl
FROM newest_names n LEFT JOIN nearest USING (id) LEFT JOIN newest_german g ON g.id = donor_id"""

MISSING_GERMAN_CARDS = f"""
WITH {SNAPSHOTS}
SELECT n.id, n.name,
       CASE WHEN bool_or(language = 'German') THEN 'no_image'
            WHEN bool_or(lower(trim(language, ' ')) = 'german') THEN 'language_spelling'
            WHEN count(cardid) > 0 THEN 'other_languages' ELSE 'untranslated' END AS reason,
       count(DISTINCT language) AS languages
FROM newest_names n LEFT JOIN newest_translations t ON t.cardid = n.id
WHERE n.id NOT IN (SELECT id FROM newest_german)
GROUP BY n.id, n.name"""

TRANSLATION_COVERAGE = f"""
WITH {SNAPSHOTS},
cells AS (
    SELECT setname, id,
           unnest((SELECT list(DISTINCT language) FROM newest_translations WHERE language <> '')) AS language
    FROM (SELECT DISTINCT setname, id FROM newest_cards WHERE setname IS NOT NULL AND id IS NOT NULL))
SELECT setname, c.language, count(DISTINCT id) AS card_count, count(DISTINCT cardid) AS translated,
       count(DISTINCT cardid) FILTER (imageurl <> '') AS illustrated, illustrated / card_count AS coverage
FROM cells c LEFT JOIN newest_translations t ON t.cardid = c.id AND t.language = c.language
GROUP BY setname, c.language"""

NAME_GLOSSARY = f"""
WITH {SNAPSHOTS},
tallies AS (
    SELECT c.name, t.language, t.name AS local_name, count(DISTINCT c.id) AS votes
    FROM newest_cards c JOIN newest_translations t ON t.cardid = c.id
    WHERE c.name <> '' AND t.language <> '' AND t.name <> '' GROUP BY ALL)
SELECT *, count(*) OVER (PARTITION BY name, language) AS variants FROM tallies
QUALIFY row_number() OVER (PARTITION BY name, language ORDER BY votes DESC, local_name) = 1"""

CARD_DOCUMENTS = f"""
WITH {SNAPSHOTS},
local_names AS (
    SELECT DISTINCT cardid AS id, language, name AS local_name FROM newest_translations
    WHERE language IS NOT NULL AND name IS NOT NULL)
SELECT id, name, count(language)::INT AS entries,
       coalesce(string_agg(language || '=' || local_name, '|' ORDER BY language, local_name), '') AS foreign_names
FROM newest_names LEFT JOIN local_names USING (id) GROUP BY id, name"""

WIDTH_QUANTILES = """
WITH lengths AS (
    SELECT language, column_name, list(length(cell)::INT ORDER BY length(cell)) AS ascending, count(*) AS n
    FROM (SELECT language, unnest(['name', 'text', 'flavor', 'multiverseid', 'imageurl']) AS column_name,
                 unnest([name, text, flavor, multiverseid, imageurl]) AS cell
          FROM translations)
    WHERE cell IS NOT NULL GROUP BY ALL)
SELECT language, column_name, n AS value_count, ascending[(50 * n + 99) // 100] AS p50,
       ascending[(95 * n + 99) // 100] AS p95, ascending[(99 * n + 99) // 100] AS p99, ascending[n] AS max_chars
FROM lengths"""

_LEXICON_PASSES = ",".join(f"""
pass_{iteration} AS MATERIALIZED (
    SELECT local_word, english_word, sum(share) / sum(sum(share)) OVER (PARTITION BY local_word) AS probability
    FROM (SELECT local_word, english_word,
                 english_times * local_times * probability
                     / sum(local_times * probability) OVER (PARTITION BY pair, english_word) AS share
          FROM meetings JOIN pass_{iteration - 1} USING (local_word, english_word))
    GROUP BY local_word, english_word)""" for iteration in range(1, 11))

RULES_LEXICON = rf"""
WITH {SNAPSHOTS},
pairs AS MATERIALIZED (
    SELECT row_number() OVER () AS pair, regexp_extract_all(lower(COLUMNS(*)), '[\pL\p{{Nd}}]+')
    FROM (SELECT DISTINCT c.text AS english, t.text AS german
          FROM newest_cards c JOIN newest_translations t ON t.cardid = c.id WHERE t.language = 'German')),
english AS (
    SELECT *, count(*) AS english_times FROM (SELECT pair, unnest(english) AS english_word FROM pairs) GROUP BY ALL),
german AS (SELECT *, count(*) AS local_times FROM (SELECT pair, unnest(german) AS local_word FROM pairs) GROUP BY ALL),
meetings AS MATERIALIZED (SELECT * FROM english JOIN german USING (pair)),
pass_0 AS (SELECT DISTINCT local_word, english_word, 1::DOUBLE AS probability FROM meetings),{_LEXICON_PASSES}
SELECT local_word, english_word, probability, pair_count
FROM pass_10 JOIN (SELECT local_word, count(DISTINCT pair) AS pair_count FROM meetings GROUP BY ALL) USING (local_word)
QUALIFY row_number() OVER (PARTITION BY local_word ORDER BY round(probability, 6) DESC, english_word) = 1"""
