"""Export derived tables and documents. Each export fully overwrites the previous one."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardshelf.operators.localization import (
    NAME_ENTRIES,
    card_documents,
    catalog_all_languages,
)
from cardshelf.operators.ordering import number_rows
from cardshelf.schemas import NESTED_TRANSLATIONS, SERVED_COLUMNS, to_api_key

ROWS_PER_PAGE = 150

_LANGUAGE_CATALOG_SCHEMA = "language string, name string, multiverseid string, local_name string, imageurl string, language_folder string"
_DOCUMENT_SCHEMA = f"id string, name string, {NESTED_TRANSLATIONS} {NAME_ENTRIES}"
_PAGE_SCHEMA = "page bigint, first_row bigint, data array<struct<name:string,multiverseid:string,imageUrl:string>>"
_MAX_FOLDER_CHARS = 64


def export_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``df`` and return the written table."""
    df.write.parquet(path, "overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def export_language_catalogs(
    cards: DataFrame, translations: DataFrame, path: str
) -> None:
    """Write the image catalogs for all languages as one table partitioned by language."""
    (
        catalog_all_languages(cards, translations)
        .withColumn("language_folder", _safe_partition_value(F.col("language")))
        .hint("rebalance", "language_folder")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("language_folder")
        .parquet(path)
    )


def read_language_catalogs(
    spark: SparkSession, path: str, language: str | None = None
) -> DataFrame:
    """Read the exported catalogs, optionally pruned to the partition for one ``language``."""
    df = spark.read.schema(_LANGUAGE_CATALOG_SCHEMA).parquet(path)
    if language is not None:
        df = df.filter(
            (df.language_folder == _safe_partition_value(F.lit(language)))
            & (df.language == language)
        )
    return df.drop("language_folder")


def export_card_documents(cards: DataFrame, translations: DataFrame, path: str) -> None:
    """Write one JSON document per card, with its translated names nested under it."""
    card_documents(cards, translations).write.json(
        path, "overwrite", ignoreNullFields=False
    )


def read_card_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read the exported card documents."""
    return spark.read.json(path, _DOCUMENT_SCHEMA, mode="FAILFAST")


def export_catalog_pages(
    serving_df: DataFrame, path: str, rows_per_page: int = ROWS_PER_PAGE
) -> None:
    """Write the distinct serving rows in name order, as one JSON document per page with its rows under ``data``."""
    numbered_df = number_rows(
        serving_df.fillna("").distinct(), [F.lower("name"), *SERVED_COLUMNS], "row_no"
    )
    page = F.call_function("div", F.col("row_no") - 1, F.lit(rows_per_page)) + 1
    row = F.struct(*(F.col(name).alias(to_api_key(name)) for name in SERVED_COLUMNS))
    sorted_rows = F.sort_array(F.collect_list(F.struct("row_no", row.alias("row"))))[
        "row"
    ]
    pages = numbered_df.groupBy(page.alias("page")).agg(
        F.min("row_no").alias("first_row"), sorted_rows.alias("data")
    )
    pages.write.json(path, "overwrite")


def read_catalog_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read the exported pages and flatten them into rows, each with its ``row_no`` and ``page``."""
    pages = spark.read.json(path, _PAGE_SCHEMA, mode="FAILFAST")
    return pages.select(
        "page", "first_row", F.posexplode("data").alias("offset", "row")
    ).select(
        (F.col("first_row") + F.col("offset")).alias("row_no"),
        "page",
        *(F.col("row")[to_api_key(name)].alias(name) for name in SERVED_COLUMNS),
    )


def _safe_partition_value(language: Column) -> Column:
    """Convert a free-text language to a partition value, hashing it if it is not a portable directory name."""
    is_path_safe = language.rlike(rf"\A[A-Za-z][A-Za-z ()-]{{0,{_MAX_FOLDER_CHARS}}}\z")
    return F.when(is_path_safe, F.replace(language, F.lit(" "), F.lit("_"))).otherwise(
        F.sha2(language, 256)
    )
