"""DuckDB reference SQL for the queries in :mod:`cardshelf.plans.steps`."""

from cardshelf.plans.shared_sql import PAGES, SNAPSHOTS, TERMS

_PRINTINGS = (
    f"WITH {SNAPSHOTS} SELECT snapshot_date, id, name, multiverseid FROM card_rows"
)


def _record_summary_sql(source_cte: str, id_expr: str, keys_expr: str) -> str:
    return f"""
    WITH {PAGES}
    SELECT run_date, page, {id_expr}, record ->> 'name' AS name,
           coalesce(array_to_string(list_sort(list_distinct({keys_expr})), ','), '') AS key_names
    FROM {source_cte}"""


EXTRACT_RECORDS = _record_summary_sql(
    "page_cards", "record ->> 'id' AS id", "json_keys(record)"
)

DROP_NESTED = _record_summary_sql(
    "page_cards",
    "record ->> 'id' AS id",
    "[k FOR k IN json_keys(record) IF k <> 'foreignNames']",
)

EXPLODE_CHILDREN = _record_summary_sql(
    "page_translations", "cardid", "list_append(json_keys(record), 'cardid')"
)

UNION_PAGES = f"({DROP_NESTED}) UNION ALL BY NAME ({EXPLODE_CHILDREN})"

JSON_ENCODE = """
SELECT json_merge_patch('{}', json_object('name', name, 'multiverseid', multiverseid, 'imageUrl', imageurl))::VARCHAR
           AS line
FROM serving_cards"""

DATE_PARTS = """
SELECT line_id, run_date, year(run_date)::INT AS partition_year, month(run_date)::INT AS partition_month,
       day(run_date)::INT AS partition_day
FROM landed_lines"""

SNAPSHOT_PATH = "SELECT request_id, run_date, strftime(run_date, 'pages/%Y/%m/%d') AS location FROM api_pages"

SNAPSHOT_SELECT = """
SELECT * FROM translations
QUALIFY rank() OVER (ORDER BY partition_year DESC, partition_month DESC, partition_day DESC) = 1"""

FILTER_LANGUAGE = "SELECT * FROM translations WHERE language = 'German'"

FILTER_NONEMPTY = "SELECT * FROM translations WHERE imageurl <> ''"

JOIN_TRANSLATIONS = f"""
WITH {SNAPSHOTS}
SELECT c.snapshot_date, c.id, c.name, t.language, t.name AS local_name
FROM card_rows c JOIN translation_rows t ON t.snapshot_date = c.snapshot_date AND t.cardid = c.id"""

PROJECT_REDUCED = f"""
WITH {SNAPSHOTS}
SELECT c.name, c.multiverseid, t.imageurl FROM newest_cards c JOIN newest_translations t ON t.cardid = c.id"""

DISTINCT_ROWS = "SELECT DISTINCT name, multiverseid, imageurl FROM serving_cards"

TERM_MODE = f"WITH {TERMS} SELECT keystroke_id, term, mode FROM typed"

TERM_ID_PREFIX = (
    f"WITH {TERMS} SELECT keystroke_id, term, prefix FROM typed WHERE mode = 'id'"
)

SEARCH_NAME = f"{_PRINTINGS} WHERE starts_with(lower(name), 'ka')"

SEARCH_ID = f"{_PRINTINGS} WHERE starts_with(multiverseid, '12')"

SEARCH = f"{_PRINTINGS} WHERE starts_with(multiverseid, '1')"
