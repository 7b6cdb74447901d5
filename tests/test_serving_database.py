from dataclasses import replace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from cardshelf.sources import jdbc
from cardshelf.sources.jdbc import (
    RowCountMismatchError,
    ServingTable,
    ColumnWidthError,
    jdbc_scan,
    recover_swap,
    row_count,
    serving_schema_create,
    serving_table_replace,
)
from cardshelf.workspace import run_concurrently
from tests.samples import SERVED_ROWS, make_catalog_df, collect_sorted_rows


@pytest.fixture
def loaded(spark, serving):
    serving_table_replace(make_catalog_df(spark, SERVED_ROWS), serving)
    return serving


def test_unloaded_table_reads_as_empty(spark, serving):
    assert row_count(spark, serving) == 0
    assert jdbc_scan(spark, serving).collect() == []


@pytest.mark.parametrize("name", ["short", "🕯" * 60])
def test_new_database_schema_is_independent_of_data(spark, serving, name):
    new_table = replace(serving, database=f"new_{serving.name}")
    serving_table_replace(make_catalog_df(spark, [(name, "1", "i")]), new_table)
    schema = spark.read.jdbc(new_table.url, new_table.sql_name).schema
    column_types = {
        field.name: field.metadata["__CHAR_VARCHAR_TYPE_STRING"] for field in schema
    }
    assert column_types == {
        "name": "varchar(120)",
        "multiverseid": "varchar(20)",
        "imageUrl": "varchar(300)",
    }


def test_mysql_uses_character_widths_and_dialect_specific_predicates():
    table = ServingTable("jdbc:mysql://db.example", connections=2)
    assert table.column_types() == {
        "name": "varchar(60)",
        "multiverseid": "varchar(10)",
        "imageUrl": "varchar(150)",
    }
    row_hash = "CRC32(CONCAT_WS('', `name`, `multiverseid`, `imageUrl`))"
    assert table.scan_predicates() == [
        f"MOD({row_hash}, 2) = 0",
        f"MOD({row_hash}, 2) = 1",
    ]
    assert replace(table, name_splits=["M"]).scan_predicates() == [
        "(`name` < 'M' OR `name` IS NULL)",
        "`name` >= 'M'",
    ]
    with pytest.raises(ValueError, match="letters and digits"):
        replace(table, name_splits=["'"])


@pytest.mark.parametrize("splits", [["A", "As", "Z"], ["Z", "As", "A"]])
def test_range_scan_reads_each_row_once_regardless_of_split_order(
    spark, loaded, splits
):
    assert (
        collect_sorted_rows(jdbc_scan(spark, replace(loaded, name_splits=splits)))
        == SERVED_ROWS
    )


def test_load_appends_to_existing_rows(spark, loaded):
    jdbc.jdbc_load(make_catalog_df(spark, SERVED_ROWS[:1]), loaded)
    assert collect_sorted_rows(jdbc_scan(spark, loaded)) == [
        SERVED_ROWS[0],
        *SERVED_ROWS,
    ]


def test_concurrent_jobs_can_create_same_database(spark, serving):
    for attempt in range(10):
        new_table = replace(serving, database=f"race_{attempt}_{serving.name}")
        run_concurrently(
            spark, lambda table: serving_schema_create(spark, table), [new_table] * 4
        )
    assert serving_table_replace(make_catalog_df(spark, SERVED_ROWS), new_table) == len(
        SERVED_ROWS
    )


@pytest.mark.parametrize("failures", [2, jdbc.CREATE_ATTEMPTS])
def test_database_creation_retries_up_to_attempt_limit(
    spark, serving, monkeypatch, failures
):
    new_table = replace(serving, database=f"busy_{serving.name}")
    original_sql = spark.sql
    failure_flags = iter([True] * failures)

    def flaky_sql(statement):
        if next(failure_flags, False):
            raise AnalysisException("The database is busy.")
        return original_sql(statement)

    monkeypatch.setattr(spark, "sql", flaky_sql)
    if failures < jdbc.CREATE_ATTEMPTS:
        assert serving_table_replace(
            make_catalog_df(spark, SERVED_ROWS), new_table
        ) == len(SERVED_ROWS)
    else:
        with pytest.raises(AnalysisException, match="busy"):
            serving_schema_create(spark, new_table)


def test_load_preserves_max_width_values_and_converts_nulls_to_empty_strings(
    spark, loaded
):
    rows = [("a ", "1" * 10, "i" * 150), ("🕯" * 60, " ", "i")]
    assert (
        serving_table_replace(
            make_catalog_df(spark, [(None, None, None), *rows]), loaded
        )
        == 3
    )
    assert collect_sorted_rows(jdbc_scan(spark, loaded)) == [("", "", ""), *rows]


@pytest.mark.parametrize(
    "row", [("n" * 60 + " ", None, None), ("n", "1" * 11, "i"), (None, "1", "i" * 151)]
)
def test_oversized_value_is_rejected_without_modifying_table(spark, loaded, row):
    with pytest.raises(ColumnWidthError, match="1 of 2 rows"):
        serving_table_replace(make_catalog_df(spark, [row, ("fits", "1", "i")]), loaded)
    assert collect_sorted_rows(jdbc_scan(spark, loaded)) == SERVED_ROWS


def test_interrupted_load_preserves_existing_rows_and_can_be_retried(
    spark, loaded, monkeypatch
):
    new_df = make_catalog_df(spark, [("new", "1", "i"), ("new", "2", "i")])
    original_load = jdbc.jdbc_load

    def fail_after_partial_load(catalog, table):
        original_load(catalog.limit(1), table)
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(jdbc, "jdbc_load", fail_after_partial_load)
        serving_table_replace(new_df, loaded)
    assert collect_sorted_rows(jdbc_scan(spark, loaded)) == SERVED_ROWS

    serving_table_replace(new_df, loaded)
    assert collect_sorted_rows(jdbc_scan(spark, loaded)) == collect_sorted_rows(new_df)


@pytest.mark.parametrize("faulty_loads", [1, jdbc.LOAD_ATTEMPTS])
def test_duplicates_from_task_retries_are_never_published(
    spark, loaded, monkeypatch, faulty_loads
):
    new_df = make_catalog_df(spark, [("new", "1", "i")])
    original_load = jdbc.jdbc_load
    duplicate_flags = iter([True] * faulty_loads + [False])
    monkeypatch.setattr(
        jdbc,
        "jdbc_load",
        lambda df, table: original_load(
            df.union(df) if next(duplicate_flags) else df, table
        ),
    )
    if faulty_loads < jdbc.LOAD_ATTEMPTS:
        serving_table_replace(new_df, loaded)
        assert collect_sorted_rows(jdbc_scan(spark, loaded)) == collect_sorted_rows(
            new_df
        )
    else:
        with pytest.raises(RowCountMismatchError):
            serving_table_replace(new_df, loaded)
        assert collect_sorted_rows(jdbc_scan(spark, loaded)) == SERVED_ROWS


def test_swap_interrupted_between_renames_is_rolled_back(spark, serving):
    serving_table_replace(
        make_catalog_df(spark, SERVED_ROWS), serving.sibling("retired")
    )
    recover_swap(spark, serving)
    assert collect_sorted_rows(jdbc_scan(spark, serving)) == SERVED_ROWS


def test_scan_is_partitioned_across_all_connections(spark, serving):
    serving_table_replace(
        make_catalog_df(
            spark, [("n" * (n % 50), str(n), f"img/{n}") for n in range(400)]
        ),
        serving,
    )
    partition_sizes = [
        row["count"]
        for row in jdbc_scan(spark, serving)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert (len(partition_sizes), sum(partition_sizes)) == (serving.connections, 400)


def test_repr_omits_credentials():
    # Dummy password used only in this test.
    table = ServingTable(
        "jdbc:mysql://db.example/?password=made-up", properties={"password": "made-up"}
    )
    assert "made-up" not in repr(table)
    assert table.sql_name == "`cardshelf`.`cards`"
