"""Normalize card snapshots into dimension and link tables with surrogate keys, for tools that cannot query arrays."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardshelf.operators.joins import skew_join
from cardshelf.operators.ordering import number_rows
from cardshelf.operators.snapshots import dated, select_days, snapshot_days
from cardshelf.sources.daily_table import DailyTable, snapshot_date_in
from cardshelf.workspace import materialize

VALUE_DIMENSIONS = ("name", "setname", "artist", "rarity")
LIST_DIMENSIONS = ("colors", "types", "subtypes", "printings")

_MEMBER_COLUMNS = ["member", "dimension"]
_MEMBER_KEY_COLUMNS = ["member_key", "dimension"]


class ReferentialIntegrityError(RuntimeError):
    """Raised when a stored link references a missing or duplicate member key."""


class CardDimensions:
    """Dimension member and link tables under ``root``, both partitioned by ``snapshot_date``.

    ``members`` holds each dimension value with its surrogate ``member_key``, in the partition of its
    first-seen date. Keys are assigned from 1 in order of that date and then of value, and never change.
    ``links`` maps cards to member keys for each snapshot date.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        key_schema = "snapshot_date date, dimension string, member_key bigint"
        self.members = DailyTable(
            spark, f"{root}/members", f"{key_schema}, member string"
        )
        self.links = DailyTable(spark, f"{root}/links", f"{key_schema}, id string")

    def load(self, cards: DataFrame) -> None:
        """Incrementally load the raw card table, reading only snapshots that are not loaded yet.

        Raises:
            ReferentialIntegrityError: the newly loaded links fail :meth:`check`.
        """
        days = snapshot_days(cards)
        self.members.fill(
            days,
            lambda new_days: self._new_members(
                _explode_dimension_members(cards, new_days)
            ),
        )
        self.check(
            self.links.fill(
                days,
                lambda new_days: self._keyed(
                    _explode_dimension_members(cards, new_days)
                ),
            )
        )

    def check(self, days: Sequence[date]) -> None:
        """Raise unless every link for ``days`` references exactly one member."""
        referenced_keys = (
            self.links.read()
            .filter(snapshot_date_in(days))
            .select(_MEMBER_KEY_COLUMNS)
            .distinct()
        )
        valid_keys = (
            self.members.read()
            .groupBy(_MEMBER_KEY_COLUMNS)
            .count()
            .filter(F.col("count") == 1)
        )
        if invalid_count := referenced_keys.join(
            valid_keys, _MEMBER_KEY_COLUMNS, "left_anti"
        ).count():
            raise ReferentialIntegrityError(
                f"{invalid_count} keys in the links do not have exactly one member"
            )

    def usage(self) -> DataFrame:
        """Return each member's key, first and last seen dates, link count, and card count on the latest loaded day."""
        latest_day = max(self.links.complete_days(), default=None)
        key_stats = (
            self.links.read()
            .groupBy(_MEMBER_KEY_COLUMNS)
            .agg(
                F.min("snapshot_date").alias("first_seen"),
                F.max("snapshot_date").alias("last_seen"),
                F.count("*").alias("link_count"),
                F.count_if(F.col("snapshot_date") == latest_day).alias("current_cards"),
            )
        )
        usage_df = self.members.read().join(key_stats, _MEMBER_KEY_COLUMNS)
        return usage_df.select(
            "dimension",
            "member",
            "member_key",
            *key_stats.drop(*_MEMBER_KEY_COLUMNS).columns,
        )

    def _new_members(self, card_members: DataFrame) -> DataFrame:
        existing_df = self.members.read()
        first_seen_df = card_members.groupBy(_MEMBER_COLUMNS).agg(
            F.min("snapshot_date").alias("snapshot_date")
        )
        new_df = materialize(
            first_seen_df.join(existing_df, _MEMBER_COLUMNS, "left_anti")
        )
        numbered_df = number_rows(
            new_df, ["dimension", "snapshot_date", "member"], "number"
        )
        # One offset per dimension, so that new keys continue from its highest existing key.
        key_offsets = materialize(
            numbered_df.unionByName(existing_df, allowMissingColumns=True)
            .groupBy("dimension")
            .agg(
                (F.zeroifnull(F.max("member_key")) + 1 - F.min("number")).alias("shift")
            )
        )
        joined_df = numbered_df.join(F.broadcast(key_offsets), "dimension")
        return joined_df.withColumn(
            "member_key", F.col("number") + F.col("shift")
        ).select(existing_df.columns)

    def _keyed(self, card_members: DataFrame) -> DataFrame:
        joined_df = skew_join(
            card_members,
            self.members.read().drop("snapshot_date"),
            _MEMBER_COLUMNS,
            "left",
        )
        return joined_df.drop("member").distinct()


def _explode_dimension_members(cards: DataFrame, days: Sequence[date]) -> DataFrame:
    """Explode each card row for ``days`` into one row per ``dimension`` and ``member``, keeping duplicates."""
    members = {name: F.array(name) for name in VALUE_DIMENSIONS} | {
        name: F.col(name) for name in LIST_DIMENSIONS
    }
    by_dimension = F.map_from_arrays(F.lit(list(members)), F.array(*members.values()))
    return (
        dated(select_days(cards, days))
        .select(
            "snapshot_date", "id", F.explode(by_dimension).alias("dimension", "member")
        )
        .withColumn("member", F.explode("member"))
        .dropna()
    )
