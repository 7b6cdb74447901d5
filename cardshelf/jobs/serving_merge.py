"""Incrementally update a stored copy of the served catalog by merging each day's changes."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardshelf.operators.catalog import daily_pairs
from cardshelf.operators.joins import broadcast_if_small
from cardshelf.operators.snapshots import (
    dated,
    select_days,
    snapshot_calendar,
    snapshot_days,
)
from cardshelf.operators.widths import is_too_wide
from cardshelf.schemas import (
    REDUCED_FIELDS,
    SERVED_COLUMNS,
    SERVED_LANGUAGE,
    SERVING_WIDTHS,
    ddl,
)
from cardshelf.sources.daily_table import DailyTable, snapshot_date_in
from cardshelf.sources.merge_table import DEFAULT_BUCKETS, MergeTable, hash_bucket

# Number of days diffed per batch. Each day uses one bit of a bigint bitmask.
_DAYS_PER_COMPARISON = 32


class ServingMerge:
    """Maintains the served catalog (``target``) and its ``insert``/``delete`` log (``changes``) under ``root``.

    A row that exceeds the column width limits is logged untruncated as a ``reject`` and does not block the merge.

    Args:
        served: initial contents of the target. Ignored if the target already exists.
    """

    def __init__(
        self, served: DataFrame, root: str, buckets: int = DEFAULT_BUCKETS
    ) -> None:
        spark = served.sparkSession
        schema = ddl(REDUCED_FIELDS)
        self.target = MergeTable(
            spark, f"{root}/target", schema, hash_bucket(SERVED_COLUMNS, buckets)
        )
        self.changes = DailyTable(
            spark, f"{root}/changes", f"snapshot_date date, {schema}, action string"
        )
        self.target.overwrite(
            served.fillna("").distinct(), set(range(buckets)), version=0
        )

    def merge(
        self,
        cards: DataFrame,
        translations: DataFrame,
        language: str = SERVED_LANGUAGE,
        widths: Mapping[str, int] = SERVING_WIDTHS,
    ) -> None:
        """Merge all raw snapshots newer than the last merged one, oldest first.

        Changes are logged before they are applied, so an interrupted merge resumes by replaying the log.
        """
        self._apply_logged_changes()
        pending_days = self._unmerged(snapshot_days(cards))
        for start in range(0, len(pending_days), _DAYS_PER_COMPARISON):
            days = pending_days[start : start + _DAYS_PER_COMPARISON]
            sources = daily_pairs(
                dated(select_days(cards, days)),
                dated(select_days(translations, days)),
                language,
            )
            self.changes.put(
                days, _differences(self.target.read(), sources, days, widths)
            )
            self._apply_logged_changes()

    def _apply_logged_changes(self) -> None:
        """Apply pending changes in one commit per date, so each target version matches that date's catalog."""
        for day in self._unmerged(self.changes.complete_days()):
            daily_changes = self.changes.read().filter(
                snapshot_date_in([day]) & (F.col("action") != "reject")
            )
            self.target.merge(
                daily_changes.drop("snapshot_date"), day.toordinal(), _apply_changes
            )

    def _unmerged(self, days: Sequence[date]) -> list[date]:
        last_merged = self.target.version
        return [day for day in days if day.toordinal() > last_merged]


def _differences(
    target: DataFrame,
    sources: DataFrame,
    days: Sequence[date],
    widths: Mapping[str, int],
) -> DataFrame:
    """Compute the ``action`` for each row and day, using a single shuffle for all days.

    ``seen`` is a bitmask: bit 0 is set if the row is in the current target, and each higher bit if it is in
    that day's source. ``held`` is the corresponding bitmask for presence in the target after each day.
    """
    seen_mask = F.col("seen")
    target_mask = F.col("held")
    indexed_sources = sources.join(
        snapshot_calendar(target.sparkSession, days), "snapshot_date"
    )
    # An oversized row is retained only if it is already in the target, and only until it first leaves the source.
    contiguous_mask = seen_mask.bitwiseAND(F.bitwise_not(seen_mask + 1))
    current_bit = F.col("position") + 1
    previous_bit = F.col("position")
    action = (
        F.when(
            F.bit_get(target_mask, current_bit) > F.bit_get(target_mask, previous_bit),
            "insert",
        )
        .when(
            F.bit_get(target_mask, current_bit) < F.bit_get(target_mask, previous_bit),
            "delete",
        )
        .when(
            F.bit_get(seen_mask, current_bit) > F.bit_get(target_mask, current_bit),
            "reject",
        )
    )
    return (
        indexed_sources.select(
            *SERVED_COLUMNS, F.expr("shiftleft(2L, position)").alias("seen")
        )
        .unionByName(target.withColumn("seen", F.lit(1)))
        .groupBy(*SERVED_COLUMNS)
        .agg(F.bit_or(seen_mask).alias("seen"))
        .withColumn(
            "held", F.when(is_too_wide(widths), contiguous_mask).otherwise(seen_mask)
        )
        .select("*", F.posexplode(F.lit(list(days))).alias("position", "snapshot_date"))
        .select("snapshot_date", *SERVED_COLUMNS, action.alias("action"))
        .dropna(subset="action")
    )


def _apply_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    unchanged = stored.join(
        broadcast_if_small(changes), list(SERVED_COLUMNS), "left_anti"
    )
    return unchanged.unionByName(
        changes.filter(F.col("action") == "insert").drop("action")
    )
