"""Helpers for listing and selecting the daily snapshots of a raw table."""

import operator
from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardshelf.functions.dates import partition_values, snapshot_date
from cardshelf.schemas import PARTITION_FIELDS
from cardshelf.workspace import create_small_df


def distinct_days(df: DataFrame, date_column: Column | str) -> list[date]:
    """Collect the distinct values of a date column, oldest first. One value per day keeps the result small."""
    return sorted(row[0] for row in df.select(date_column).distinct().collect())


def snapshot_days(df: DataFrame) -> list[date]:
    """Return the snapshot dates present in a raw table, oldest first."""
    return distinct_days(df, snapshot_date())


def snapshot_select(df: DataFrame, day: date | None) -> DataFrame:
    """Filter to one snapshot using partition pruning. Return no rows if ``day`` is ``None``."""
    return select_days(df, [day] if day else [])


def select_days(df: DataFrame, days: Sequence[date]) -> DataFrame:
    """Filter to ``days`` directly on the three partition columns, so the predicate is pushed down to the scan."""
    day_predicates = [
        reduce(
            operator.and_,
            (F.col(column) == value for column, value in partition_values(day).items()),
        )
        for day in days
    ]
    return df.filter(reduce(operator.or_, day_predicates, F.lit(False)))


def get_latest_day(df: DataFrame) -> date | None:
    """Return the latest snapshot date of a raw table, or ``None`` if it is empty."""
    return df.agg(F.max(snapshot_date())).first()[0]


def dated(df: DataFrame) -> DataFrame:
    """Replace the three partition columns with a single ``snapshot_date`` column."""
    return df.select(
        snapshot_date(), *(name for name in df.columns if name not in PARTITION_FIELDS)
    )


def snapshot_calendar(spark: SparkSession, days: Sequence[date]) -> DataFrame:
    """Build a lookup of each ``snapshot_date``, its zero-based ``position`` and the ``next_date`` with a snapshot.

    The result has only one row per day, so it carries a broadcast hint.
    """
    rows = zip(days, range(len(days)), [*days[1:], None], strict=False)
    return F.broadcast(
        create_small_df(spark, rows, "snapshot_date date, position int, next_date date")
    )


def date_parts(df: DataFrame, date_column: str) -> DataFrame:
    """Add the three integer partition columns, derived from a date or ``YYYY-MM-DD`` string column."""
    day = F.to_date(date_column)
    return df.withColumns(
        dict(
            zip(
                PARTITION_FIELDS,
                (F.year(day), F.month(day), F.dayofmonth(day)),
                strict=True,
            )
        )
    )


def snapshot_path(df: DataFrame, root: str, date_column: str) -> DataFrame:
    """Add a ``location`` column with each date's zero-padded partition path, ``root/YYYY/MM/DD``."""
    return df.withColumn(
        "location",
        F.concat(
            F.lit(f"{root}/"), F.date_format(F.to_date(date_column), "yyyy/MM/dd")
        ),
    )
