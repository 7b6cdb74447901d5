"""Compact a raw table's daily full snapshots into diffs from which any day can be restored."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from cardshelf.functions.cards import fingerprint
from cardshelf.operators import joins
from cardshelf.operators.snapshots import dated, select_days, snapshot_days
from cardshelf.schemas import CARDS, DECLARED_FIELDS, ddl
from cardshelf.sources.daily_table import DailyTable
from cardshelf.workspace import store

# Heavily duplicated rows are restored in chunks of this many copies.
_COPIES_AT_ONCE = 10_000


class RestoreMismatchError(RuntimeError):
    """Raised when a restored snapshot does not match the original."""


class SnapshotDiffStore:
    """Stores the rows added or removed between consecutive snapshots of one record kind.

    Each stored row has a SHA-256 ``digest`` of all its columns and a ``change``: the number of copies added,
    or removed if negative. Data columns are populated only for added rows.
    """

    def __init__(self, spark: SparkSession, path: str, kind: str) -> None:
        self._spark = spark
        self._columns = [key.lower() for key in DECLARED_FIELDS[kind]]
        self._card_id = "id" if kind == CARDS else "cardid"
        row_schema = ddl(DECLARED_FIELDS[kind]).lower()
        schema = f"snapshot_date date, digest binary, change bigint, card_id string, {row_schema}"
        self._table = DailyTable(spark, path, schema)

    def days(self) -> list[date]:
        """Return the snapshot dates that can be restored, oldest first."""
        return self._table.complete_days()

    def add(self, snapshots: DataFrame) -> None:
        """Diff each new snapshot of a raw table against the store, then write and verify the diffs.

        Raises:
            ValueError: a new snapshot predates a stored one, whose diff it would invalidate.
            RestoreMismatchError: an added snapshot fails :meth:`verify`.
        """
        stored_days = self.days()
        new_days = sorted(set(snapshot_days(snapshots)) - set(stored_days))
        if new_days and stored_days and new_days[0] < stored_days[-1]:
            raise ValueError(f"{new_days[0]} cannot be added after {stored_days[-1]}")
        self._table.fill(
            new_days, lambda days: self._differences(snapshots, *days), days_per_job=1
        )
        self.verify(snapshots, new_days)

    def restore(self, day: date) -> DataFrame:
        """Reconstruct the snapshot for ``day``, including all columns and duplicate rows."""
        if day not in self.days():
            raise LookupError(f"{day} is not in the store")
        return self._restored([day], F.struct(*self._columns)).select("row.*")

    def verify(self, snapshots: DataFrame, days: Sequence[date]) -> None:
        """Raise unless the restored rows for ``days`` match ``snapshots``, including all columns and duplicates."""
        # Rehash the stored columns, because the stored digest would not reveal corruption in them.
        digest = fingerprint(self._columns).alias("row")
        count_diffs = (
            self._restored(days, digest)
            .withColumn("surplus", F.lit(1))
            .unionByName(
                dated(select_days(snapshots, days)).select(
                    "snapshot_date", digest, F.lit(-1).alias("surplus")
                )
            )
            .groupBy("row", "snapshot_date")
            .agg(F.sum("surplus").alias("surplus"))
        )
        mismatch_count, first_day = (
            count_diffs.filter(F.col("surplus") != 0)
            .agg(F.count("*"), F.min("snapshot_date"))
            .first()
        )
        if mismatch_count:
            raise RestoreMismatchError(
                f"{mismatch_count} restored rows differ from their snapshots, first on {first_day}"
            )

    def turnover(self) -> DataFrame:
        """Count rows ``gained`` and ``lost``, and restored rows and versions, per snapshot date and ``card_id``."""
        change = F.when(F.col("snapshot_date") == F.col("since"), F.col("change"))
        counts = {
            "gained": F.sum(F.when(change > 0, change)),
            "lost": F.sum(F.when(change < 0, -change)),
            "restored_rows": F.sum("copies"),
            "restored_versions": F.count_if(F.col("copies") > 0),
        }
        return (
            self._versions(self.days(), F.struct(*self._columns))
            .groupBy("snapshot_date", "card_id")
            .agg(*(F.zeroifnull(count).alias(name) for name, count in counts.items()))
        )

    def _differences(self, snapshots: DataFrame, day: date) -> DataFrame:
        """Diff a snapshot against the store by digest, then join the data columns back for the few added rows."""
        hashed_df = select_days(snapshots, [day]).select(
            fingerprint(self._columns).alias("digest"),
            F.col(self._card_id).alias("card_id"),
            *self._columns,
        )
        stored_changes = self._table.read().select(
            "digest", "card_id", F.col("change").alias("held")
        )
        change = F.col("change")
        duplicate_stats = Observation()
        changes = store(
            hashed_df.select("digest", "card_id", F.lit(1).alias("copy"))
            .unionByName(stored_changes, allowMissingColumns=True)
            .groupBy("digest", "card_id")
            .agg(
                F.count("copy").alias("copies"),
                F.zeroifnull(F.sum("held")).alias("held"),
            )
            .observe(duplicate_stats, F.max("copies").alias("most"))
            .select(
                "digest", "card_id", (F.col("copies") - F.col("held")).alias("change")
            )
            .filter(change != 0)
        )
        # Hot key detection rescans and rehashes the whole snapshot, so skip it unless a key could be skewed.
        skew_candidates = (
            hashed_df
            if duplicate_stats.get["most"] > joins.MIN_SLICE_ROWS
            else hashed_df.limit(0)
        )
        added_df = joins.skew_join(
            hashed_df,
            changes.filter(change > 0).drop("card_id"),
            ["digest"],
            left_keys=skew_candidates,
        )
        removed_df = changes.filter(change < 0)
        return (
            added_df.distinct()
            .unionByName(removed_df, allowMissingColumns=True)
            .withColumn("snapshot_date", F.lit(day))
        )

    def _versions(self, days: Sequence[date], row_expr: Column) -> DataFrame:
        """Return the distinct rows for each of ``days`` with their ``copies``: 0 on the day the last copy is removed.

        Each row has its latest ``change`` and its effective date, ``since``. A digest has at most one change per day.

        Args:
            row_expr: the projection of a row's columns. It is evaluated once per stored row, not once per day.
        """
        history_window = Window.partitionBy("digest").orderBy("snapshot_date")
        requested_days = F.lit(list(days)).cast("array<date>")
        since, until = F.col("since"), F.col("until")

        def is_effective_on(day: Column) -> Column:
            return (day == since) | (
                (F.col("copies") > 0) & (day > since) & (until.isNull() | (day < until))
            )

        return (
            self._table.read()
            .filter(F.col("snapshot_date") <= max(days, default=None))
            .select(
                F.col("snapshot_date").alias("since"),
                "card_id",
                "change",
                F.sum("change").over(history_window).alias("copies"),
                F.lead("snapshot_date").over(history_window).alias("until"),
                F.first(F.struct(*self._columns)).over(history_window).alias("stored"),
            )
            .select("*", "stored.*")
            .select(since, until, "card_id", "change", "copies", row_expr.alias("row"))
            .withColumn(
                "snapshot_date", F.explode(F.filter(requested_days, is_effective_on))
            )
        )

    def _restored(self, days: Sequence[date], row_expr: Column) -> DataFrame:
        chunk_starts = F.sequence(F.lit(1), "copies", F.lit(_COPIES_AT_ONCE))
        copy_numbers = F.sequence(
            "first", F.least(F.col("first") + _COPIES_AT_ONCE - 1, "copies")
        )
        active_df = self._versions(days, row_expr).filter(F.col("copies") > 0)
        exploded_df = active_df.withColumn("first", F.explode(chunk_starts)).withColumn(
            "copy", F.explode(copy_numbers)
        )
        return exploded_df.select("snapshot_date", "row")
