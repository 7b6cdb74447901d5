"""Readers and writers for JSON Lines and CSV, and the options for each file format."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardshelf.functions.dates import date_partition_path
from cardshelf.schemas import CARD_FIELDS, REDUCED_FIELDS, TRANSLATION_FIELDS, ddl

# Without FAILFAST a malformed line would silently become a row of nulls.
JSON_OPTIONS = {"mode": "FAILFAST"}

# Comma-separated, double-quoted and without a header. The explicit line separator preserves carriage
# returns inside values. Multiline CSV is not splittable, so the number of records per file is capped.
CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "quoteAll": "true",
    "header": "false",
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "maxRecordsPerFile": "1000000",
}

# For Parquet tables of API page bodies, each of which can be a megabyte. Parquet's default sizes would make every
# task buffer hundreds of them. Readers load at most one row group at a time, so row groups are kept small.
BODY_OPTIONS = {
    "parquet.block.size": str(2 * 2**20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "16",
    "parquet.enable.dictionary": "false",
}


def lower_case_columns(df: DataFrame) -> DataFrame:
    """Normalize column names from the API's casing to lowercase."""
    return df.toDF(*(name.lower() for name in df.columns))


def jsonl_write(lines: DataFrame, path: str) -> None:
    """Overwrite ``path`` with the ``line`` column, one record per line."""
    lines.select("line").write.mode("overwrite").text(path)


def lines_scan(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read text files as one unparsed ``line`` per row, with its source path in ``file``."""
    return (
        spark.read.schema("line string")
        .text(paths)
        .select("line", F.col("_metadata.file_path").alias("file"))
    )


def snapshot_land(lines: DataFrame, root: str, day: date) -> str:
    """Overwrite the ``root/YYYY/MM/DD`` partition for ``day``, even if ``lines`` is empty, and return its path."""
    partition_path = date_partition_path(root, day)
    jsonl_write(lines, partition_path)
    return partition_path


def cards_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read landed card files with the declared 25-column schema. Lines may have a trailing comma."""
    return _json_scan(spark, path, CARD_FIELDS)


def translations_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read landed translation files with the declared 8-column schema. Lines may have a trailing comma."""
    return _json_scan(spark, path, TRANSLATION_FIELDS)


def csv_write(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with quoted CSV. Nulls are written as empty strings."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def csv_scan(
    spark: SparkSession, path: str, fields: Mapping[str, str] = REDUCED_FIELDS
) -> DataFrame:
    """Read quoted CSV files. CSV cannot distinguish null from empty, so null strings are read as empty."""
    return spark.read.schema(ddl(fields)).options(**CSV_OPTIONS).csv(path).fillna("")


def _json_scan(spark: SparkSession, path: str, fields: Mapping[str, str]) -> DataFrame:
    return lower_case_columns(
        spark.read.schema(ddl(fields)).options(**JSON_OPTIONS).json(path)
    )
