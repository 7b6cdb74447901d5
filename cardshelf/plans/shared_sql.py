"""Common table expressions and SQL fragments shared by the DuckDB reference queries."""

from cardshelf.schemas import DECLARED_FIELDS

SNAPSHOTS = """
card_rows AS (
    SELECT make_date(partition_year, partition_month, partition_day) AS snapshot_date,
           * EXCLUDE (partition_year, partition_month, partition_day)
    FROM cards),
translation_rows AS (
    SELECT make_date(partition_year, partition_month, partition_day) AS snapshot_date,
           * EXCLUDE (partition_year, partition_month, partition_day)
    FROM translations),
card_days AS (
    SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date
    FROM (SELECT DISTINCT snapshot_date FROM card_rows)),
newest_cards AS (SELECT * FROM card_rows WHERE snapshot_date = (SELECT max(snapshot_date) FROM card_rows)),
newest_translations AS (
    SELECT * FROM translation_rows WHERE snapshot_date = (SELECT max(snapshot_date) FROM card_rows)),
newest_names AS (SELECT id, min(name) AS name FROM newest_cards WHERE id IS NOT NULL GROUP BY id),
newest_german AS (
    SELECT cardid AS id, min(imageurl) AS imageurl FROM newest_translations
    WHERE language = 'German' AND imageurl <> '' AND cardid IS NOT NULL GROUP BY cardid),
reduced AS (
    SELECT c.snapshot_date, c.id, c.name, c.multiverseid, t.imageurl
    FROM card_rows c JOIN translation_rows t ON t.snapshot_date = c.snapshot_date AND t.cardid = c.id
    WHERE t.language = 'German' AND t.imageurl <> ''),
newest_reduced AS (SELECT * FROM reduced WHERE snapshot_date = (SELECT max(snapshot_date) FROM card_rows))"""

PAGES = """
last_responses AS (
    SELECT *, count(*) OVER (PARTITION BY run_date, page) AS requests,
           CASE WHEN json_valid(body) THEN body END AS document
    FROM api_pages
    QUALIFY request_id = max(request_id) OVER (PARTITION BY run_date, page)),
checked_pages AS (
    SELECT *, coalesce(json_type(document, '$.cards') = 'ARRAY', false) AS good FROM last_responses),
page_cards AS (
    SELECT run_date, page, unnest(json_extract(document, '$.cards[*]')) AS record FROM checked_pages WHERE good),
page_translations AS (
    SELECT run_date, page, record ->> 'id' AS cardid, unnest(json_extract(record, '$.foreignNames[*]')) AS record
    FROM page_cards)"""

LINES = r"""
stripped_lines AS (SELECT *, regexp_replace(line_text, ',\s*$', '') AS stripped FROM landed_lines),
parsed_lines AS (
    SELECT *, regexp_full_match(line_text, ' *') AS blank,
           CASE WHEN json_valid(stripped) AND regexp_matches(stripped, '^\s*\{') THEN stripped END AS record
    FROM stripped_lines)"""

TERMS = r"""
trimmed_terms AS (
    SELECT term, regexp_replace(term, '^[\t-\r\x{FEFF}\pZ]+|[\t-\r\x{FEFF}\pZ]+$', '', 'g') AS core
    FROM (SELECT term FROM search_terms UNION SELECT term FROM keystrokes)),
term_kinds AS (
    SELECT *, regexp_extract(core, '^[+-]?(\d+)', 1) AS digits,
           CASE WHEN coalesce(term, '') = '' THEN 'empty'
                WHEN core = '' OR regexp_full_match(core, '[+-]?(Infinity|(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)')
                  OR regexp_full_match(core, '0[xX][0-9a-fA-F]+|0[oO][0-7]+|0[bB][01]+') THEN 'id'
                ELSE 'name' END AS mode
    FROM trimmed_terms),
terms AS (
    SELECT term, mode,
           CASE WHEN mode = 'empty' THEN NULL
                WHEN mode = 'name' THEN lower(term)
                WHEN lower(core) LIKE '0x%' THEN list_reduce(
                    [(instr('0123456789abcdef', digit) - 1)::HUGEINT FOR digit IN string_split(lower(core[3:]), '')],
                    lambda high, low: high * 16 + low)::VARCHAR
                WHEN digits = '' THEN 'NaN'
                WHEN ltrim(digits, '0') = '' THEN '0'
                ELSE if(core LIKE '-%', '-', '') || ltrim(digits, '0') END AS prefix
    FROM term_kinds),
saved AS (SELECT term_id, mode, prefix FROM search_terms s JOIN terms t ON s.term IS NOT DISTINCT FROM t.term),
typed AS (
    SELECT k.*, mode, prefix
    FROM (SELECT DISTINCT * FROM keystrokes) k JOIN terms t ON k.term IS NOT DISTINCT FROM t.term)"""

SERVED = """
served AS (SELECT DISTINCT name, multiverseid, imageurl FROM serving_cards),
served_names AS (SELECT DISTINCT lower(name) AS search_name FROM serving_cards WHERE name <> '')"""

VARIATION_LINKS = """
listed AS (SELECT id AS node, unnest(variations) AS neighbour FROM newest_cards WHERE id IS NOT NULL),
known AS (SELECT * FROM listed WHERE neighbour IN (SELECT id FROM newest_names)),
links AS (SELECT node, neighbour FROM known UNION SELECT neighbour, node FROM known)"""

NULLS_AS_EMPTY = "coalesce(name, '') AS name, coalesce(multiverseid, '') AS multiverseid, coalesce(imageurl, '') AS imageurl"
EXCEEDS_COLUMN_WIDTH = (
    "(length(name) > 60 OR length(multiverseid) > 10 OR length(imageurl) > 150)"
)
SEARCH_CONDITION = "starts_with(CASE mode WHEN 'name' THEN lower(name) WHEN 'id' THEN multiverseid END, prefix)"


def declared_keys(kind: str) -> str:
    """Return the declared JSON keys for a record kind as a SQL list literal."""
    return str(list(DECLARED_FIELDS[kind]))


def declared_columns(kind: str) -> str:
    """Build a select list that extracts the declared columns for ``kind`` from the JSON ``record`` column."""
    templates_by_type = {
        "string": "record ->> '{}'",
        "float": "(record ->> '{}')::FLOAT",
        "array<string>": "(record -> '{}')::VARCHAR[]",
    }
    legalities_template = """from_json(record -> '{}', '[{{"format": "VARCHAR", "legality": "VARCHAR"}}]')"""
    return ", ".join(
        f'{templates_by_type.get(data_type, legalities_template).format(key)} AS "{key.lower()}"'
        for key, data_type in DECLARED_FIELDS[kind].items()
    )


def lists_as_text() -> str:
    """Build a select list of all card columns, with arrays serialized as pipe-delimited strings."""
    element_exprs = {
        key.lower(): "item"
        for key, data_type in DECLARED_FIELDS["cards"].items()
        if "array" in data_type
    }
    element_exprs["legalities"] = "concat(item.format, ':', item.legality)"
    replacements = (
        f'CASE WHEN "{name}" IS NOT NULL THEN '
        f"""coalesce(array_to_string([{expr} FOR item IN "{name}" IF item IS NOT NULL], '|'), '') END AS "{name}\""""
        for name, expr in element_exprs.items()
    )
    return f"* REPLACE ({', '.join(replacements)})"
