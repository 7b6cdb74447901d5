"""A Parquet table built incrementally, one or more full daily partitions at a time."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardshelf.sources.storage import Folder, ProgressCheckpoint

DAYS_PER_JOB = 32


class DailyTable:
    """A table partitioned by ``snapshot_date`` that tracks completed days in a checkpoint.

    A day is complete only once its write has been committed and checkpointed. Files left by an
    interrupted job are excluded from reads, and the next ``fill`` overwrites them.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._progress = ProgressCheckpoint(spark, f"{path}/_progress")
        Folder(spark, path).create()

    def complete_days(self) -> list[date]:
        """Return the completed days, including those with no rows."""
        return [
            date.fromisoformat(day) for day in self._progress.load().get("days", [])
        ]

    def read(self) -> DataFrame:
        """Read all completed partitions."""
        df = (
            self._spark.read.schema(self._schema)
            .parquet(self._path)
            .filter(snapshot_date_in(self.complete_days()))
        )
        return df.select("snapshot_date", *df.drop("snapshot_date").columns)

    def fill(
        self,
        days: Sequence[date],
        build_batch: Callable[[list[date]], DataFrame],
        days_per_job: int = DAYS_PER_JOB,
    ) -> list[date]:
        """Backfill any of ``days`` that are not yet complete, and return those days.

        Args:
            build_batch: takes a batch of days in ascending order and returns their rows.
            days_per_job: maximum number of days per write, which limits the work lost to an interruption.
        """
        missing_days = sorted(set(days) - set(self.complete_days()))
        for start in range(0, len(missing_days), days_per_job):
            batch = missing_days[start : start + days_per_job]
            self.put(batch, build_batch(batch))
        return missing_days

    def put(self, days: Sequence[date], df: DataFrame) -> None:
        """Write ``df`` as the partitions for ``days`` and checkpoint them. The days must not already be complete."""
        writer = df.hint("rebalance", "snapshot_date").write.partitionBy(
            "snapshot_date"
        )
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self._path
        )
        self._progress.save(
            {"days": sorted(day.isoformat() for day in [*self.complete_days(), *days])}
        )


def snapshot_date_in(days: Sequence[date]) -> Column:
    """Return a predicate that is true where ``snapshot_date`` is in ``days``."""
    return F.col("snapshot_date").isin(list(days))
