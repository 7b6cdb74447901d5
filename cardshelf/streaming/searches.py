"""Real-time search page metrics, computed from the keystroke stream.

Keystrokes are pre-aggregated within each task before the shuffle, so a popular term or a busy
session contributes only a few rows.
"""

from abc import abstractmethod
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardshelf.functions.dates import elapsed_micros, to_micros, period_number, utc_date
from cardshelf.operators.joins import can_broadcast_ids
from cardshelf.operators.search import (
    SEARCH_KEY,
    classify_terms,
    search_keys,
    term_mode,
    explode_prefixes,
)
from cardshelf.operators.search_log import VISIT_GAP, join_visits, visit_pieces
from cardshelf.sources.merge_table import MergeTable
from cardshelf.streaming.arrivals import append_to_dedup_log
from cardshelf.streaming.job import StreamingJob
from cardshelf.workspace import materialize, store

_DAY = timedelta(days=1)


class _KeystrokeJob(StreamingJob):
    """Base class for jobs that deduplicate redelivered keystrokes so each is counted exactly once."""

    INPUTS = {
        "keystrokes": ("keystroke_id", "session_id", "typed_at", "received_at", "term")
    }

    def _prepare(self, keystrokes: DataFrame) -> DataFrame:
        return keystrokes.select(*self.INPUTS["keystrokes"])

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        """Deduplicate and count a batch. Redeliveries are exact copies, so only their original arrival hour is checked."""
        hour = period_number("received_at", timedelta(hours=1))
        new_keystrokes, _ = append_to_dedup_log(
            batch, batch_id, f"{self.root}/arrivals", hour
        )
        self._count(new_keystrokes, batch_id)

    @abstractmethod
    def _count(self, keystrokes: DataFrame, batch_id: int) -> None:
        """Update the output table with the batch's previously unseen keystrokes."""


class SearchTraffic(_KeystrokeJob):
    """Counts total and late-arriving keystrokes per search mode over sliding event-time windows."""

    WINDOW = "1 hour"
    SLIDE = "15 minutes"
    LATE_AFTER = timedelta(minutes=10)

    _SCHEMA = (
        "window_start timestamp, mode string, keystroke_count bigint, late_count bigint"
    )

    def __init__(
        self, spark: SparkSession, root: str, interval: str | None = None
    ) -> None:
        super().__init__(spark, root, interval)
        self._table = MergeTable(
            spark, f"{root}/table", self._SCHEMA, period_number("window_start", _DAY)
        )

    def result(self) -> DataFrame:
        return self._table.read()

    def _count(self, keystrokes: DataFrame, batch_id: int) -> None:
        """Pre-aggregate per slide interval, so only the counts are expanded into the overlapping windows."""
        is_late = elapsed_micros("typed_at", "received_at") > to_micros(self.LATE_AFTER)
        batch_counts = (
            term_mode(keystrokes)
            .groupBy(
                F.window("typed_at", self.SLIDE)["start"].alias("slide_start"), "mode"
            )
            .agg(
                F.count("*").alias("keystroke_count"),
                F.count_if(is_late).alias("late_count"),
            )
            .withColumn(
                "window_start",
                F.window("slide_start", self.WINDOW, self.SLIDE)["start"],
            )
            .drop("slide_start")
        )
        self._table.merge(materialize(batch_counts), batch_id, self._add_up)

    @staticmethod
    def _add_up(existing_counts: DataFrame, batch_counts: DataFrame) -> DataFrame:
        totals = (F.sum(name).alias(name) for name in ("keystroke_count", "late_count"))
        return (
            existing_counts.unionByName(batch_counts)
            .groupBy("window_start", "mode")
            .agg(*totals)
        )


class SearchVisits(_KeystrokeJob):
    """Groups each session's keystrokes into search page visits. A late keystroke may extend a visit or merge two."""

    _SCHEMA = "session_id bigint, started_at timestamp, ended_at timestamp, keystroke_count bigint, clears bigint"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        interval: str | None = None,
        gap: timedelta = VISIT_GAP,
    ) -> None:
        super().__init__(spark, root, interval)
        self._gap = gap
        self._table = MergeTable(
            spark, f"{root}/table", self._SCHEMA, period_number("ended_at", _DAY)
        )

    def result(self) -> DataFrame:
        return self._table.read()

    def _count(self, keystrokes: DataFrame, batch_id: int) -> None:
        """Rebuild only the daily partitions that contain new keystrokes or the end of a visit they could merge with."""
        partial_visits = materialize(visit_pieces(keystrokes, self._gap))
        min_start_micros = partial_visits.agg(
            F.min(F.unix_micros("started_at"))
        ).first()[0]
        if min_start_micros is None:
            return
        first_day = (min_start_micros - to_micros(self._gap)) // to_micros(_DAY)
        recent_visits = self._table.read(
            {day for day in self._table.partitions if day >= first_day}
        )
        days = self._table.partitions_of(
            recent_visits.join(partial_visits, "session_id", "left_semi").unionByName(
                partial_visits
            )
        )
        self._table.overwrite(
            join_visits(self._table.read(days).unionByName(partial_visits), self._gap),
            days,
            batch_id,
        )


class SearchMisses(_KeystrokeJob):
    """Alerts on prefixes that have no match in ``serving_cards`` at least ``min_misses`` times in a day."""

    LOOKUPS = ("serving_cards",)

    _SCHEMA = "typed_date date, mode string, prefix string, misses bigint, first_typed_at timestamp"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        serving_cards: DataFrame,
        interval: str | None = None,
        min_misses: int = 3,
    ) -> None:
        super().__init__(spark, root, interval)
        day = F.unix_date("typed_date")
        self._min_misses = min_misses
        self._answered = store(
            explode_prefixes(
                search_keys(serving_cards).select("mode", "key").distinct(), "key"
            ).distinct()
        )
        self._misses = MergeTable(spark, f"{root}/misses", self._SCHEMA, day)
        self._alerts = MergeTable(spark, f"{root}/table", self._SCHEMA, day)

    def result(self) -> DataFrame:
        return self._alerts.read()

    def _count(self, keystrokes: DataFrame, batch_id: int) -> None:
        """Update misses and alerts. Aggregating before the lookup reduces even a hot prefix to one row per day."""
        prefix_counts = materialize(
            classify_terms(keystrokes)
            .dropna(subset="prefix")
            .groupBy(*SEARCH_KEY, utc_date("typed_at").alias("typed_date"))
            .agg(
                F.count("*").alias("misses"), F.min("typed_at").alias("first_typed_at")
            )
        )
        known_prefixes, _ = can_broadcast_ids(self._answered, prefix_counts, SEARCH_KEY)
        days = self._misses.partitions_of(prefix_counts)
        misses = (
            self._misses.read(days)
            .unionByName(prefix_counts.join(known_prefixes, SEARCH_KEY, "left_anti"))
            .groupBy(*SEARCH_KEY, "typed_date")
            .agg(
                F.sum("misses").alias("misses"),
                F.min("first_typed_at").alias("first_typed_at"),
            )
        )
        self._misses.overwrite(misses, days, batch_id)
        self._alerts.overwrite(
            self._misses.read(days).filter(F.col("misses") >= self._min_misses),
            days,
            batch_id,
        )
