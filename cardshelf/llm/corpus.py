"""Shared operator helpers for computing document keys and joining results back to documents."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardshelf.workspace import store

# IDs may be null or duplicated, so results use a composite key of the ID and the text hash.
DOC_KEY = ("doc_id", "text_hash")
DOC_KEY_SCHEMA = "doc_id bigint, text_hash bigint"


def doc_key() -> list[Column]:
    """Return the ``DOC_KEY`` columns, computed from ``doc_id`` and ``text``."""
    return [F.col("doc_id").cast("bigint"), F.xxhash64("text").alias("text_hash")]


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes."""
    return F.col("text").cast("binary")


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Select each document's key and its ``text`` as bytes."""
    return docs.select(*doc_key(), text_bytes())


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. False for a null ID."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def with_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as columns, replacing existing columns with the same names."""
    return df.withColumns(
        {name: struct[name] for name in df.select(struct).schema[0].dataType.names}
    )


def join_on_doc_key(docs: DataFrame, annotations: DataFrame) -> DataFrame:
    """Left join ``annotations``, which must have at most one row per ``DOC_KEY``. Unmatched documents get nulls.

    Neither side is pre-partitioned by the join keys, so Spark can split partitions that are skewed
    by heavily duplicated documents.
    """
    annotation_cols = annotations.drop(*DOC_KEY).columns
    docs = docs.drop(*annotation_cols)
    same_id = F.col("document.doc_id").eqNullSafe(F.col("fact.doc_id"))
    same_text = F.xxhash64("document.text") == F.col("fact.text_hash")
    joined = docs.alias("document").join(
        annotations.alias("fact"), same_id & same_text, "left"
    )
    return joined.select("document.*", *(f"fact.{name}" for name in annotation_cols))


def transform_preserving_columns(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a ``transform`` that filters ``docs`` or rewrites their text, and return exactly the original columns.

    The transform receives ``doc_id``, ``text`` and an ``others`` struct of passthrough columns, so any
    columns it adds cannot overwrite the passthrough values.
    """
    quoted = {name: f"`{name.replace('`', '``')}`" for name in docs.columns}
    passthrough = F.struct(*(quoted[name] for name in docs.drop("text").columns)).alias(
        "others"
    )
    return (
        transform(docs.select("doc_id", "text", passthrough))
        .select("others.*", "text")
        .select(*quoted.values())
    )


def materialize_with_row_ids(df: DataFrame) -> DataFrame:
    """Materialize ``df`` with a unique ID in ``row``. Once written, the IDs are stable across executor failures."""
    return store(df.withColumn("row", F.monotonically_increasing_id()))
