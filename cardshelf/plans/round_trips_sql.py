"""DuckDB reference SQL for the queries in :mod:`cardshelf.plans.round_trips`."""

from cardshelf.plans.shared_sql import (
    LINES,
    NULLS_AS_EMPTY,
    SNAPSHOTS,
    declared_columns,
    lists_as_text,
)


def _readable_records_sql(kind: str) -> str:
    return f"""
WITH {LINES}
SELECT {declared_columns(kind)} FROM parsed_lines WHERE kind = '{kind}' AND record IS NOT NULL"""


ALL_TRANSLATIONS = "SELECT * FROM translations"

UNDATED_TRANSLATIONS = "SELECT * EXCLUDE (partition_year, partition_month, partition_day) FROM translations"

TRANSLATIONS_WITHOUT_NULLS = (
    f"SELECT coalesce(COLUMNS(*), '') FROM ({UNDATED_TRANSLATIONS})"
)

FLAT_CARDS = f"""
SELECT {lists_as_text()} FROM (SELECT * EXCLUDE (partition_year, partition_month, partition_day) FROM cards)"""

LANDED_LINES = "SELECT kind, run_date, line_text AS line FROM landed_lines"

READABLE_CARDS = f"SELECT {lists_as_text()} FROM ({_readable_records_sql('cards')})"

READABLE_TRANSLATIONS = _readable_records_sql("translations")

NEWEST_REDUCED_ROWS = f"WITH {SNAPSHOTS} SELECT {NULLS_AS_EMPTY} FROM newest_reduced"

SERVING_ROWS = f"SELECT {NULLS_AS_EMPTY} FROM serving_cards"

DISTINCT_SERVING_ROWS = f"SELECT DISTINCT * FROM ({SERVING_ROWS})"

COUNTED_SERVING_ROWS = (
    f"SELECT *, count(*) AS copies FROM ({SERVING_ROWS}) GROUP BY ALL"
)

SERVING_ROWS_PER_NAME = (
    f"SELECT name, count(*) AS copies FROM ({SERVING_ROWS}) GROUP BY name"
)
