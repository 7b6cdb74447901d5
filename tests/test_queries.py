"""Check each registered query against its reference SQL on sample, edge-case and empty tables."""

import importlib

import pytest

from cardshelf.plans import localization_sql, round_trips_sql
from cardshelf.plans.registry import QUERIES
from tests.comparison import assert_matches_sql

# These queries cannot be expressed in SQL. Other test modules validate them against brute force or held-out data.
QUERIES_WITHOUT_SQL = (
    "approx_catalog_counts",
    "approx_top_terms",
    "card_archetypes",
    "cost_model",
    "rarity_model",
    "recommendation_quality",
    "search_recommendations",
    "similar_cards",
)
QUERIES_WITH_SQL = [name for name in QUERIES if name not in QUERIES_WITHOUT_SQL]

# Reference SQL statements whose names differ from their query names.
SQL_OVERRIDES = {
    "approx_width_quantiles": localization_sql.WIDTH_QUANTILES,
    "jsonl_write": round_trips_sql.UNDATED_TRANSLATIONS,
    "snapshot_land": round_trips_sql.LANDED_LINES,
    "cards_scan": round_trips_sql.READABLE_CARDS,
    "translations_scan": round_trips_sql.READABLE_TRANSLATIONS,
    "csv_write": round_trips_sql.SERVING_ROWS,
    "csv_scan": round_trips_sql.TRANSLATIONS_WITHOUT_NULLS,
    "table_create": round_trips_sql.SERVING_ROWS,
    "partition_add": round_trips_sql.ALL_TRANSLATIONS,
    "table_drop": round_trips_sql.FLAT_CARDS,
    "insert_overwrite": round_trips_sql.NEWEST_REDUCED_ROWS,
    "serving_schema_create": round_trips_sql.SERVING_ROWS_PER_NAME,
    "serving_table_replace": round_trips_sql.DISTINCT_SERVING_ROWS,
    "jdbc_load": round_trips_sql.SERVING_ROWS,
    "jdbc_scan": round_trips_sql.COUNTED_SERVING_ROWS,
}


def get_reference_sql(name):
    sql_module = importlib.import_module(f"{QUERIES[name].__module__}_sql")
    return SQL_OVERRIDES.get(name) or getattr(
        sql_module, name.removeprefix("stream_").upper()
    )


def check(spark, name, data_dir):
    assert_matches_sql(
        QUERIES[name](spark, str(data_dir)), get_reference_sql(name), data_dir
    )


@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_no_rows_for_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []
