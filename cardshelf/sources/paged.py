"""Fetch pages from a paginated API on the executors, either live or from recorded responses."""

import http.client
import logging
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from itertools import count, islice
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardshelf.operators.ordering import top_per_group
from cardshelf.operators.records import classify_pages, is_valid_page, union_pages
from cardshelf.sources.files import BODY_OPTIONS
from cardshelf.workspace import materialize, store

logger = logging.getLogger(__name__)

FIRST_PAGE = 1
PAGE_SIZE = 150

# Minimum block size when the page count is unknown. Blocks grow to a quarter of the pages fetched so far.
MIN_BLOCK_PAGES = 128
# Empty pages required to detect the end of the catalog, since a single one may be a transient error.
EMPTY_PAGES_AT_END = 2

# Maximum time, in seconds, that a ``Retry-After`` header may block a task.
LONGEST_ASKED_PAUSE = 600

_RESULT_FIELDS = "url string, tries int, fetched boolean, fetched_at timestamp, http_status int, body string"
# Response bodies can be large, so return them to Spark in small batches.
_PAGES_PER_BATCH = 32

# HTTP status and body; both are ``None`` if no response was received.
Response = tuple[int | None, str | None]


@dataclass(frozen=True)
class PagedService:
    """Endpoint, pagination and retry settings for a paginated API.

    Attributes:
        url_template: a URL with the placeholders ``{page}`` and ``{page_size}``.
        last_page: inclusive. If omitted, all pages of the live service or recording are read.
        tries: the maximum number of attempts per page.
        timeout: the request timeout in seconds.
        backoff: the delay in seconds before the first retry; it doubles with each further retry.
        concurrency: the maximum number of concurrent requests across the cluster.
    """

    url_template: str
    first_page: int = FIRST_PAGE
    last_page: int | None = None
    page_size: int = PAGE_SIZE
    tries: int = 3
    timeout: float = 30.0
    backoff: float = 1.0
    concurrency: int = 8


# Lazily requests a page, yielding one response per attempt.
Transport = Callable[[str, Mapping[str, Any], PagedService], Iterator[Response]]


def over_http(
    url: str, _address: Mapping[str, Any], service: PagedService
) -> Iterator[Response]:
    """Yield responses from repeated requests to ``url``, using exponential backoff and ``Retry-After``.

    ``file:`` URLs are also supported.
    """
    for attempt in count():
        delay = service.backoff * 2**attempt
        try:
            with urllib.request.urlopen(url, timeout=service.timeout) as http_response:
                response = (
                    http_response.status or http.client.OK,
                    http_response.read().decode("utf-8"),
                )
        except urllib.error.HTTPError as error:
            response = error.code, None
            if (retry_after := error.headers.get("Retry-After", "")).isdecimal():
                delay = max(delay, min(int(retry_after), LONGEST_ASKED_PAUSE))
        except (OSError, http.client.HTTPException, UnicodeDecodeError):
            response = None, None
        yield response
        time.sleep(delay)


def from_recording(
    _url: str, address: Mapping[str, Any], _service: PagedService
) -> Iterator[Response]:
    """Replay a page's recorded responses in order."""
    return (
        (response["http_status"], response["body"]) for response in address["responses"]
    )


def page_range(spark: SparkSession, service: PagedService) -> DataFrame:
    """Return one row per ``page`` number from the first page to the last, inclusive."""
    if service.last_page is None:
        raise ValueError("A range needs a last page.")
    return spark.range(service.first_page, service.last_page + 1).toDF("page")


def fetch_all_pages(
    service: PagedService, fetch_range: Callable[[PagedService], DataFrame]
) -> DataFrame:
    """Fetch pages through ``service.last_page`` or, if unset, through the empty page after the last card.

    If a block has no valid pages, fetching stops and the result includes the invalid pages, so that
    an outage is never mistaken for the end of the catalog.

    Args:
        fetch_range: returns ``page`` and ``body`` for an inclusive range, persisted so that it can be read twice.
    """
    if service.last_page is not None:
        return fetch_range(service)
    blocks, start_page = [], service.first_page
    while True:
        block_size = max(
            MIN_BLOCK_PAGES, service.concurrency, (start_page - service.first_page) // 4
        )
        blocks.append(
            fetch_range(
                replace(
                    service,
                    first_page=start_page,
                    last_page=start_page + block_size - 1,
                )
            )
        )
        valid_pages = materialize(
            classify_pages(blocks[-1]).select("page", "page_state")
        ).where(is_valid_page())
        nonempty_page = F.when(F.col("page_state") == "ok", F.col("page"))
        valid_count, last_nonempty = valid_pages.agg(
            F.count("*"), F.max(nonempty_page)
        ).first()
        trailing_pages = (
            valid_pages
            if last_nonempty is None
            else valid_pages.where(F.col("page") > last_nonempty)
        )
        empty_count, end_page = trailing_pages.agg(F.count("*"), F.min("page")).first()
        if empty_count >= EMPTY_PAGES_AT_END:
            return union_pages(*blocks).where(F.col("page") <= end_page)
        if not valid_count:
            return union_pages(*blocks)
        start_page += block_size


def request_pages(
    pages: DataFrame, service: PagedService, transport: Transport = over_http
) -> DataFrame:
    """Fetch each ``page``, adding ``url``, ``tries``, ``fetched``, ``fetched_at``, ``http_status`` and ``body``.

    An attempt succeeds if it returns status 200 and a body. The body is null if all attempts fail. Every
    action on the result repeats the requests, so write it out once or use :func:`paged_scan`.
    """
    return _fetch(
        pages.repartition(service.concurrency, "page"), ["page"], service, transport
    )


def paged_scan(
    spark: SparkSession, service: PagedService, transport: Transport = over_http
) -> DataFrame:
    """Fetch all pages and persist the result, so that later actions do not repeat the requests."""

    def fetch_range(block: PagedService) -> DataFrame:
        return store(
            request_pages(page_range(spark, block), block, transport),
            options=BODY_OPTIONS,
        )

    return _report_failures(fetch_all_pages(service, fetch_range))


def recorded_scan(responses: DataFrame, service: PagedService) -> DataFrame:
    """Like :func:`paged_scan`, but replay the logged responses of each ``run_date`` instead of calling the API."""
    keys = ["run_date", "page"]
    if service.last_page is not None:
        responses = responses.where(
            F.col("page").between(service.first_page, service.last_page)
        )
    response_struct = F.struct("request_id", "http_status", "body")
    # Responses beyond the attempt limit are never replayed, so drop them before collecting.
    attempts = top_per_group(responses, keys, ["request_id"], service.tries)
    requests = attempts.groupBy(keys).agg(
        F.sort_array(F.collect_list(response_struct)).alias("responses")
    )
    return _report_failures(
        store(_fetch(requests, keys, service, from_recording), options=BODY_OPTIONS)
    )


def _fetch(
    requests: DataFrame,
    keys: Sequence[str],
    service: PagedService,
    transport: Transport,
) -> DataFrame:
    schema = StructType(
        [*requests.select(*keys).schema, *StructType.fromDDL(_RESULT_FIELDS)]
    )
    arrow_schema = to_arrow_schema(schema)

    def fetch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = (address for batch in batches for address in batch.to_pylist())
        results = (
            address | _fetch_page(address, service, transport) for address in pending
        )
        while rows := list(islice(results, _PAGES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    # Each task makes one request at a time, so the task count caps concurrency.
    return requests.coalesce(service.concurrency).mapInArrow(fetch_batches, schema)


def _report_failures(pages: DataFrame) -> DataFrame:
    failed = (
        pages.where(~F.col("fetched"))
        .agg(F.count("*").alias("pages"), F.min("page").alias("lowest"))
        .first()
    )
    if failed["pages"]:
        logger.warning("Could not fetch %d pages, the lowest being page %d", *failed)
    return pages


def _fetch_page(
    address: Mapping[str, Any], service: PagedService, transport: Transport
) -> dict[str, Any]:
    url = service.url_template.format(page_size=service.page_size, **address)
    result = {"url": url, "tries": 0, "fetched": False}
    for attempt, (status, body) in enumerate(
        islice(transport(url, address, service), service.tries), start=1
    ):
        result |= {
            "tries": attempt,
            "fetched_at": datetime.now(UTC),
            "http_status": status,
        }
        if status == http.client.OK and body is not None:
            return result | {"fetched": True, "body": body}
    return result
