"""Base class that defines the storage location, trigger and startup of streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


class StreamingJob(ABC):
    """A streaming query and the output table that it maintains.

    Args:
        interval: the processing-time trigger interval, such as ``"1 minute"``. If omitted, the
            query processes all available data and then stops.
    """

    # Streaming input tables, in argument order, mapped to the columns read from each.
    INPUTS: ClassVar[Mapping[str, Sequence[str]]]
    # Static lookup tables passed to the constructor after ``root``.
    LOOKUPS: ClassVar[Sequence[str]] = ()

    def __init__(
        self, spark: SparkSession, root: str, interval: str | None = None
    ) -> None:
        self.spark = spark
        self.root = root
        self._trigger = (
            {"processingTime": interval} if interval else {"availableNow": True}
        )

    def start(self, *streams: DataFrame) -> StreamingQuery:
        """Start the query on one stream per input, or resume it from its checkpoint."""
        writer = (
            self._prepare(*streams)
            .writeStream.foreachBatch(self._apply)
            .trigger(**self._trigger)
        )
        return writer.option("checkpointLocation", f"{self.root}/_checkpoint").start()

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output table as of the last completed micro-batch."""

    @abstractmethod
    def _prepare(self, *streams: DataFrame) -> DataFrame:
        """Transform the inputs into the single stream whose micro-batches are applied to the table."""

    @abstractmethod
    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to the table. Must be idempotent, since a batch may be replayed."""
