"""Deduplicate rows across micro-batches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardshelf.operators.joins import can_broadcast_ids
from cardshelf.sources.merge_table import MergeTable

# ID of the batch in which a row was first seen.
_BATCH_ID_COLUMN = "_batch"


def append_to_dedup_log(
    batch: DataFrame, batch_id: int, path: str, partition: Column
) -> tuple[DataFrame, DataFrame]:
    """Append a batch's unseen rows to the deduplication log at ``path``. A replay returns the same result.

    A streaming ``dropDuplicates`` would send every duplicate of a row to one task. Here duplicates are
    aggregated before the shuffle, and a small batch shuffles only the logged rows that it matches.

    Args:
        partition: the log's partition expression. A batch should span few partitions.

    Returns:
        The rows first seen in this batch, and the previously seen rows in the batch's partitions.
    """
    log = MergeTable(
        batch.sparkSession,
        path,
        f"{batch.schema.toDDL()}, {_BATCH_ID_COLUMN} bigint",
        partition,
    )
    partitions = log.partitions_of(batch)
    candidates = batch.withColumn(_BATCH_ID_COLUMN, F.lit(batch_id).cast("bigint"))
    if partitions & log.partitions:
        existing, _ = can_broadcast_ids(log.read(partitions), batch, batch.columns)
        candidates = candidates.unionByName(existing)
    deduplicated = candidates.groupBy(batch.columns).agg(
        F.min(_BATCH_ID_COLUMN).alias(_BATCH_ID_COLUMN)
    )
    is_new = F.col(_BATCH_ID_COLUMN) == batch_id
    log.append(deduplicated.filter(is_new), partitions, batch_id)
    logged = log.read(partitions)
    return logged.filter(is_new).drop(_BATCH_ID_COLUMN), logged.filter(~is_new).drop(
        _BATCH_ID_COLUMN
    )
