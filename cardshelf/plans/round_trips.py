"""Round-trip queries for each storage backend: write a table, then read it back.

They are used to verify that a file system, metastore or database preserves the card text, and to measure its cost.
"""

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardshelf.functions.cards import serialize_list_columns
from cardshelf.functions.json_text import is_record_line, remove_line_breaks
from cardshelf.operators.catalog import count_duplicates, localized_catalog
from cardshelf.operators.records import json_encode
from cardshelf.operators.snapshots import distinct_days
from cardshelf.schemas import (
    CARD_COLUMNS,
    CARD_FIELDS,
    CARDS,
    KINDS,
    REDUCED_FIELDS,
    TRANSLATION_FIELDS,
    TRANSLATIONS,
)
from cardshelf.sources import external, files, jdbc
from cardshelf.sources.tables import read_snapshot, read_table
from cardshelf.sources.warehouse import REDUCED, open_warehouse
from cardshelf.workspace import run_concurrently, materialize, scratch_folder


def jsonl_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all translations as JSON Lines and read them back."""
    path = scratch_folder(spark, "jsonl")
    files.jsonl_write(json_encode(read_table(spark, data_dir, "translations")), path)
    return files.translations_scan(spark, path)


def snapshot_land(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw lines to one landing directory per kind and run date, and read them back."""
    lines_df = read_table(spark, data_dir, "landed_lines").withColumnRenamed(
        "line_text", "line"
    )
    warehouse = open_warehouse(spark)
    run_dates = distinct_days(lines_df, "run_date")
    partitions = [(kind, run_date) for kind in KINDS for run_date in run_dates]

    def write_partition(partition: tuple[str, date]) -> None:
        kind, run_date = partition
        warehouse.land(
            kind,
            lines_df.filter((F.col("kind") == kind) & (F.col("run_date") == run_date)),
            run_date,
        )

    run_concurrently(spark, write_partition, partitions)
    return warehouse.landed_lines(partitions)


def cards_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid card lines from all run dates with the declared schema, serializing arrays to strings."""
    return files.cards_scan(
        spark, _write_readable_lines(spark, data_dir, CARDS)
    ).withColumns(serialize_list_columns())


def translations_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid translation lines from all run dates with the declared schema."""
    return files.translations_scan(
        spark, _write_readable_lines(spark, data_dir, TRANSLATIONS)
    )


def csv_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the serving rows as CSV and read them back."""
    path = scratch_folder(spark, "csv")
    files.csv_write(read_table(spark, data_dir, "serving_cards"), path)
    return files.csv_scan(spark, path)


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all translations, including multiline and non-Latin text, as CSV and read them back."""
    path = scratch_folder(spark, "csv")
    fields = {key.lower(): "string" for key in TRANSLATION_FIELDS}
    files.csv_write(read_table(spark, data_dir, "translations").select(*fields), path)
    return files.csv_scan(spark, path, fields)


def table_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the serving rows as CSV, create an external table over the files and read it."""
    warehouse = open_warehouse(spark)
    table = warehouse.table_name("served")
    path = warehouse.folder("served")
    files.csv_write(read_table(spark, data_dir, "serving_cards"), path)
    external.table_create(
        spark, table, REDUCED_FIELDS, "csv", path, options=files.CSV_OPTIONS
    )
    return spark.table(table).fillna("")


def partition_add(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all translations, add each snapshot date as a partition of a new table and read it."""
    warehouse = open_warehouse(spark)
    snapshot_dates = warehouse.archive(
        TRANSLATIONS, read_table(spark, data_dir, "translations")
    )
    warehouse.drop(TRANSLATIONS)
    warehouse.register(TRANSLATIONS)
    external.partition_add(
        spark,
        warehouse.table_name(TRANSLATIONS),
        snapshot_dates,
        warehouse.folder(TRANSLATIONS),
    )
    return warehouse.table(TRANSLATIONS)


def table_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all cards to an external table, drop it and read its data files, serializing arrays to strings."""
    warehouse = open_warehouse(spark)
    table = warehouse.table_name(CARDS)
    path = warehouse.folder(CARDS)
    external.table_create(spark, table, CARD_FIELDS, "json", path)
    external.insert_overwrite(
        read_table(spark, data_dir, "cards").select(*CARD_COLUMNS), table
    )
    external.table_drop(spark, table)
    return files.cards_scan(spark, path).withColumns(serialize_list_columns())


def insert_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the serving rows into the reduced table, overwrite them with the latest catalog and read it back."""
    warehouse = open_warehouse(spark)
    warehouse.replace_reduced(read_table(spark, data_dir, "serving_cards"))
    external.insert_overwrite(
        localized_catalog(*read_snapshot(spark, data_dir)),
        warehouse.table_name(REDUCED),
    )
    return warehouse.table(REDUCED).fillna("")


def serving_schema_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and load a new serving database, then count rows per name. The empty database is not dropped."""
    with jdbc.scratch_table(spark, database=f"cardshelf_{uuid.uuid4().hex}") as table:
        jdbc.serving_schema_create(spark, table)
        jdbc.serving_table_create(spark, table)
        jdbc.jdbc_load(read_table(spark, data_dir, "serving_cards"), table)
        return materialize(
            count_duplicates(jdbc.jdbc_scan(spark, table).select("name"))
        )


def serving_table_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the serving table by replacing it with its distinct rows, and read it back."""
    with jdbc.scratch_table(spark) as table:
        jdbc.serving_table_replace(read_table(spark, data_dir, "serving_cards"), table)
        jdbc.serving_table_replace(
            materialize(jdbc.jdbc_scan(spark, table).distinct()), table
        )
        return materialize(jdbc.jdbc_scan(spark, table))


def jdbc_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load half of the serving rows over JDBC, append the rest and read them all back, including duplicates."""
    first_half_df, second_half_df = jdbc.split_by_hash(
        read_table(spark, data_dir, "serving_cards"), 2
    )
    with jdbc.scratch_table(spark) as table:
        jdbc.serving_table_replace(first_half_df, table)
        jdbc.jdbc_load(second_half_df, table)
        return materialize(jdbc.jdbc_scan(spark, table))


def jdbc_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the serving rows over parallel JDBC connections and return each distinct row with its ``copies`` count."""
    with jdbc.scratch_table(spark) as table:
        jdbc.serving_table_replace(read_table(spark, data_dir, "serving_cards"), table)
        return materialize(count_duplicates(jdbc.jdbc_scan(spark, table)))


def _write_readable_lines(spark: SparkSession, data_dir: str, kind: str) -> str:
    """Write the valid record lines for ``kind``, preserving trailing commas, and return the output path."""
    path = scratch_folder(spark, kind)
    lines_df = read_table(spark, data_dir, "landed_lines").filter(
        (F.col("kind") == kind) & is_record_line("line_text")
    )
    files.jsonl_write(
        lines_df.withColumn("line", remove_line_breaks("line_text")), path
    )
    return path
