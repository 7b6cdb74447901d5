"""Resumable download of a large catalog into a response log.

Large downloads always have some failed pages and are likely to be interrupted. The log lets a
retry request only the missing pages. It has the columns of the ``api_pages`` table, so the page
audits can read it.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardshelf.operators.records import has_records
from cardshelf.sources.files import BODY_OPTIONS
from cardshelf.sources.paged import (
    PagedService,
    Transport,
    over_http,
    page_range,
    request_pages,
)
from cardshelf.sources.storage import Folder, RunLock
from cardshelf.sources.tables import TABLE_SCHEMAS
from cardshelf.workspace import store

PAGES_PER_BLOCK = 10_000


class ResponseLog:
    """An append-only Parquet table of API responses at ``path``.

    Args:
        pages_per_block: maximum pages per write, which bounds refetching after an interruption or executor loss.
    """

    def __init__(
        self, spark: SparkSession, path: str, pages_per_block: int = PAGES_PER_BLOCK
    ) -> None:
        self._spark = spark
        self._path = path
        self._pages_per_block = pages_per_block
        Folder(spark, path).create()

    def read(self) -> DataFrame:
        """Read all responses. ``is_good`` indicates whether the body contains an array of cards."""
        schema = f"{TABLE_SCHEMAS['api_pages']}, is_good boolean, first_request bigint"
        return self._spark.read.schema(schema).parquet(self._path).drop("first_request")

    def fetch_missing(
        self, service: PagedService, run_date: date, transport: Transport = over_http
    ) -> None:
        """Fetch the pages that have no valid response for ``run_date`` and log the last attempt for each.

        Raises:
            AlreadyRunningError: another download is writing to this log.
        """
        with RunLock(self._spark, f"{self._path}/_lock") as lock:
            missing = self._missing_pages(service, run_date)
            first_request_id = (
                self.read().agg(F.max("request_id")).first()[0] or 0
            ) + 1
            for block in sorted(missing.agg(F.collect_set("block")).first()[0]):
                pages = missing.filter(F.col("block") == block)
                self._add(
                    request_pages(pages, service, transport), run_date, first_request_id
                )
                first_request_id += self._pages_per_block
                lock.confirm()

    def _missing_pages(self, service: PagedService, run_date: date) -> DataFrame:
        completed = self.read().filter(
            (F.col("run_date") == run_date) & F.col("is_good")
        )
        missing = page_range(self._spark, service).join(completed, "page", "left_anti")
        pages_by_block = missing.withColumn(
            "block", F.floor(F.col("page") / self._pages_per_block)
        )
        return store(pages_by_block.repartition("block"), partition_by=["block"])

    def _add(self, responses: DataFrame, run_date: date, first_request_id: int) -> None:
        """Write responses to their own folder, so that files left by a crashed write are never committed."""
        folder = f"{self._path}/run_date={run_date}/first_request={first_request_id}"
        responses.select(
            (first_request_id + F.pmod("page", F.lit(self._pages_per_block))).alias(
                "request_id"
            ),
            F.lit(run_date).alias("run_date"),
            "page",
            "fetched_at",
            "http_status",
            "body",
            has_records().alias("is_good"),
        ).write.options(**BODY_OPTIONS).parquet(folder, "overwrite")
