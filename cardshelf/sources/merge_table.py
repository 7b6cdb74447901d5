"""A Parquet table with atomic, idempotent commits that are safe against crashes and replays."""

import time
from collections import Counter
from collections.abc import Callable, Sequence, Set
from datetime import timedelta
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardshelf.sources.storage import ProgressCheckpoint
from cardshelf.workspace import create_small_df

DEFAULT_BUCKETS = 64
# Compaction threshold. Without it, a partition would accumulate small files with every micro-batch.
MAX_FOLDERS_PER_PARTITION = 8
DEFAULT_RETENTION = timedelta(hours=6)

# Takes the existing rows of the affected partitions and the changes; returns those partitions' new rows.
MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


def hash_bucket(keys: Sequence[str], buckets: int = DEFAULT_BUCKETS) -> Column:
    """Return a hash bucket for a table with no natural partition key. Never change ``buckets`` for a table."""
    return F.pmod(F.xxhash64(*keys), F.lit(buckets))


class MergeTable:
    """A single-writer Parquet table updated through commits with increasing version numbers.

    A commit writes the affected partitions to an unused folder and then saves a manifest that maps
    folders to partitions. Commits are atomic for readers, unaffected partitions are not rewritten,
    and a folder is retired once all of its partitions are superseded. A commit whose version is not
    greater than the table's is a no-op.

    Args:
        partition: a low-cardinality integer expression, such as a day, derived from a row's
            key columns. Omit it if every commit rewrites the whole table.
        retention: the minimum time before a retired folder is reused. A DataFrame from :meth:`read`
            stays readable at least this long, regardless of later commits.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition: Column | None = None,
        retention: timedelta = DEFAULT_RETENTION,
    ) -> None:
        self._spark = spark
        self._retention = retention
        self._rows = f"{path}/rows"
        self._schema = schema
        self._is_partitioned = partition is not None
        self._partition = (
            (partition if self._is_partitioned else F.lit(0))
            .cast("int")
            .alias("_partition")
        )
        self._progress = ProgressCheckpoint(spark, f"{path}/_progress")

    @property
    def version(self) -> int:
        """The latest committed version, or -1 before the first commit."""
        return self._progress.load().get("version", -1)

    @property
    def partitions(self) -> set[int]:
        """The partitions that have been written."""
        return set().union(*self._contents().values())

    def partitions_of(self, df: DataFrame) -> set[int]:
        """Return the partitions that the rows of ``df`` belong to."""
        return (
            set(df.agg(F.collect_set(self._partition)).first()[0])
            if self._is_partitioned
            else {0}
        )

    def read(self, partitions: Set[int] | None = None) -> DataFrame:
        """Read the latest committed version, optionally restricted to ``partitions``."""
        manifest = self._contents(partitions)
        if not manifest:
            return create_small_df(self._spark, [], self._schema)
        is_current = " OR ".join(
            f"_folder = {folder} AND _partition IN ({', '.join(map(str, ids))})"
            for folder, ids in manifest.items()
        )
        reader = self._spark.read.schema(
            f"{self._schema}, _partition int, _folder int"
        ).option("basePath", self._rows)
        return (
            reader.parquet(*map(self._folder_path, manifest))
            .filter(is_current)
            .drop("_folder", "_partition")
        )

    def merge(self, changes: DataFrame, version: int, merge_fn: MergeFunction) -> None:
        """Merge ``changes`` into the affected partitions. It is evaluated twice if the table is partitioned."""
        if version > self.version:
            affected_partitions = self.partitions_of(changes)
            self.overwrite(
                merge_fn(self.read(affected_partitions), changes),
                affected_partitions,
                version,
            )

    def overwrite(self, df: DataFrame, partitions: Set[int], version: int) -> None:
        """Overwrite ``partitions`` with ``df``."""
        self._commit(df, partitions, version, replaced=partitions)

    def append(self, df: DataFrame, partitions: Set[int], version: int) -> None:
        """Append ``df``, whose rows belong to ``partitions``, compacting any that span too many folders."""
        folder_counts = Counter(
            partition
            for ids in self._contents(partitions).values()
            for partition in ids
        )
        fragmented = {
            partition
            for partition, n in folder_counts.items()
            if n >= MAX_FOLDERS_PER_PARTITION
        }
        if fragmented:
            df = df.unionByName(self.read(fragmented))
        self._commit(df, partitions, version, replaced=fragmented)

    def _commit(
        self, df: DataFrame, partitions: Set[int], version: int, replaced: Set[int]
    ) -> None:
        if version <= self.version:
            return
        previous = self._contents()
        retained = self._retained()
        target = next(
            folder
            for folder in count()
            if folder not in previous and folder not in retained
        )
        if partitions:
            df = df.select("*", self._partition)
            # Sorted files let readers skip the partitions that they filter out.
            df = df.sortWithinPartitions("_partition") if len(partitions) > 1 else df
            df.write.parquet(self._folder_path(target), "overwrite")
        updated = {folder: ids - replaced for folder, ids in previous.items()} | {
            target: partitions
        }
        manifest = {folder: sorted(ids) for folder, ids in updated.items() if ids}
        retired = retained | dict.fromkeys(
            previous.keys() - manifest.keys(), time.time()
        )
        self._progress.save(
            {"version": version, "contents": manifest, "retired": retired}
        )

    def _retained(self) -> dict[int, float]:
        """Map each retired folder still within the retention period to its retirement timestamp."""
        cutoff = time.time() - self._retention.total_seconds()
        return {
            int(folder): ts
            for folder, ts in self._progress.load().get("retired", {}).items()
            if ts > cutoff
        }

    def _contents(self, partitions: Set[int] | None = None) -> dict[int, set[int]]:
        """Load the manifest, which maps each active folder to the IDs of its current partitions."""
        manifest = {
            int(folder): set(ids)
            for folder, ids in self._progress.load().get("contents", {}).items()
        }
        if partitions is None:
            return manifest
        return {
            folder: ids & partitions
            for folder, ids in manifest.items()
            if ids & partitions
        }

    def _folder_path(self, folder: int) -> str:
        return f"{self._rows}/_folder={folder}"
