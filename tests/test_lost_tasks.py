"""Tests that results are unchanged when tasks fail midway and are retried, as after executor loss."""

from pyspark import TaskContext
from pyspark.sql import functions as F
from cardshelf.operators.joins import skew_join
from cardshelf.operators.ordering import number_rows
from cardshelf.sources.jdbc import jdbc_scan, serving_table_replace
from cardshelf.sources.merge_table import MergeTable
from tests.samples import SERVED_ROWS, make_catalog_df, collect_sorted_rows


def fail_first_task_attempt(df):
    """Return the same rows, making each task's first attempt fail after it has emitted all its rows."""

    def inject_failure(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError

    return df.mapInArrow(inject_failure, df.schema)


def test_jdbc_load_writes_rows_exactly_once_on_retry(spark, serving):
    serving_table_replace(
        fail_first_task_attempt(make_catalog_df(spark, SERVED_ROWS)), serving
    )
    assert collect_sorted_rows(jdbc_scan(spark, serving)) == SERVED_ROWS


def test_merge_writes_rows_exactly_once_on_retry(spark, tmp_path):
    table = MergeTable(spark, str(tmp_path), "id bigint", F.col("id") % 3)
    table.merge(
        fail_first_task_attempt(spark.range(100)),
        0,
        lambda _existing_df, batch_df: batch_df,
    )
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(spark.range(100))


def test_salted_join_preserves_all_matches_on_retry(spark, as_if_large):
    facts_df = spark.range(300).select(
        "id", F.least(F.col("id") % 7, F.lit(3)).alias("key")
    )
    keys_df = spark.range(4).toDF("key")
    assert collect_sorted_rows(
        skew_join(fail_first_task_attempt(facts_df), keys_df, ["key"])
    ) == collect_sorted_rows(facts_df.join(keys_df, "key"))


def test_row_numbers_are_stable_on_retry(spark, as_if_large):
    numbered_df = fail_first_task_attempt(
        number_rows(fail_first_task_attempt(spark.range(200)), ["id"], "number")
    )
    assert collect_sorted_rows(numbered_df) == [
        (value + 1, value) for value in range(200)
    ]
