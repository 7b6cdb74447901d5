"""Helpers for timestamps, snapshot dates and date partitions."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardshelf.schemas import PARTITION_FIELDS


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds, the resolution of Spark timestamps."""
    return duration // timedelta(microseconds=1)


def period_number(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the index of the tumbling window that contains a timestamp, counted from the Unix epoch."""
    epoch_micros = F.unix_micros(timestamp)
    period_micros = F.lit(to_micros(duration))
    return F.call_function(
        "div", epoch_micros - F.pmod(epoch_micros, period_micros), period_micros
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        period_number(timestamp, timedelta(days=1)).cast("int")
    )


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds elapsed from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def snapshot_date() -> Column:
    """Build the snapshot date from a raw table's three partition columns."""
    return F.make_date(*PARTITION_FIELDS).alias("snapshot_date")


def partition_values(day: date) -> dict[str, int]:
    """Return the partition column values for a date."""
    return dict(zip(PARTITION_FIELDS, (day.year, day.month, day.day), strict=True))


def date_partition_path(root: str, day: date) -> str:
    """Return the partition path ``root/YYYY/MM/DD`` for a date."""
    return f"{root}/{day.year:04d}/{day.month:02d}/{day.day:02d}"
