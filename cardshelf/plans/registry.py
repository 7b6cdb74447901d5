"""Registry of built-in queries, keyed by function name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cardshelf.plans import (
    audits,
    history,
    insights,
    localization,
    round_trips,
    searches,
    steps,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    searches,
    audits,
    history,
    localization,
    insights,
    streams,
    steps,
    round_trips,
)

QUERIES: dict[str, Query] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
