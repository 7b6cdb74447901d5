"""DuckDB reference SQL for the queries in :mod:`cardshelf.plans.insights`."""

from cardshelf.plans.shared_sql import SNAPSHOTS, VARIATION_LINKS

FORMAT_POOLS = f"""
WITH {SNAPSHOTS}
SELECT entry.format AS format, entry.legality AS legality, count(DISTINCT id) AS printing_count,
       count(DISTINCT name) AS name_count, count(DISTINCT id) FILTER (shown) AS german_printings,
       count(DISTINCT name) FILTER (shown) AS german_names
FROM (SELECT id, name, id IN (SELECT id FROM newest_german) AS shown, unnest(legalities) AS entry FROM newest_cards)
WHERE id IS NOT NULL AND entry.format IS NOT NULL AND entry.legality IS NOT NULL GROUP BY ALL"""

COST_CURVE = f"""
WITH {SNAPSHOTS}
SELECT grouping(setname, rarity, color_group)::INT AS grouping_level, setname, rarity, color_group,
       count(*) AS card_count, avg(cmc) AS mean_cmc, median(cmc) AS median_cmc
FROM (SELECT DISTINCT id, setname, rarity, cmc::DOUBLE AS cmc,
             coalesce(array_to_string(list_sort(list_distinct(colors)), '|'), '') AS color_group
      FROM newest_cards WHERE id IS NOT NULL AND isfinite(cmc))
GROUP BY CUBE (setname, rarity, color_group) HAVING card_count > 0"""

REPRINT_SUMMARY = f"""
WITH {SNAPSHOTS}
SELECT name, count(DISTINCT id) AS printing_count, count(DISTINCT setname) AS set_count,
       count(DISTINCT artist) AS artist_count,
       coalesce(string_agg(DISTINCT rarity, '|' ORDER BY rarity), '') AS rarities,
       count(DISTINCT id) FILTER (text <> originaltext) AS reworded,
       rank() OVER (ORDER BY count(DISTINCT id) DESC) AS reprint_rank
FROM newest_cards WHERE id IS NOT NULL AND name IS NOT NULL GROUP BY name"""

SET_OVERLAP = f"""
WITH {SNAPSHOTS},
holdings AS (
    SELECT name, code, count(*) OVER (PARTITION BY code) AS held
    FROM (SELECT DISTINCT name, unnest(printings) AS code FROM newest_cards WHERE name IS NOT NULL))
SELECT a.code AS set_a, b.code AS set_b, count(*) AS shared_names, a.held AS names_a, b.held AS names_b,
       count(*) / (a.held + b.held - count(*)) AS overlap
FROM holdings a JOIN holdings b ON a.name = b.name AND a.code < b.code
GROUP BY a.code, b.code, a.held, b.held"""

VARIATION_GROUPS = f"""
WITH RECURSIVE {SNAPSHOTS}, {VARIATION_LINKS},
reachable(id, other) AS (
    SELECT id, id FROM newest_names
    UNION
    SELECT id, neighbour FROM reachable JOIN links ON node = other)
SELECT id, min(other) AS group_id, count(*) AS group_size FROM reachable GROUP BY id"""

TRAIT_ITEMSETS = f"""
WITH RECURSIVE {SNAPSHOTS},
holders AS (
    SELECT trait, list(DISTINCT name) AS holding
    FROM (SELECT name, unnest(list_concat(
              ['color:' || x FOR x IN colors], ['type:' || x FOR x IN types], ['subtype:' || x FOR x IN subtypes],
              ['legal:' || x.format FOR x IN legalities IF x.legality = 'Legal'])) AS trait
          FROM newest_cards)
    WHERE name IS NOT NULL AND trait IS NOT NULL GROUP BY trait HAVING count(DISTINCT name) >= 5),
everyone AS (SELECT list(DISTINCT name) AS holding FROM newest_cards WHERE name IS NOT NULL),
itemsets(items, holding, total) AS (
    SELECT []::VARCHAR[], holding, len(holding) FROM everyone
    UNION ALL
    SELECT list_append(items, trait), list_intersect(i.holding, h.holding) AS remaining, total
    FROM itemsets i JOIN holders h ON trait > coalesce(items[-1], '')
    WHERE len(remaining) >= 5 AND 50 * len(remaining) >= total)
SELECT array_to_string(items, '|') AS traits, len(items)::INT AS trait_count, len(holding) AS name_count,
       len(holding) / total AS support
FROM itemsets WHERE len(items) > 0"""
