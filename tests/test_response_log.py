"""Tests for resumable downloads. Pages come from files or stubs, so no test opens a network connection."""

import pytest
from cardshelf.plans import audits
from cardshelf.sources.jdbc import jdbc_scan
from cardshelf.sources.paged import PagedService
from cardshelf.sources.response_log import ResponseLog
from cardshelf.sources.storage import AlreadyRunningError, RunLock
from tests.samples import MONDAY, TUESDAY, page, collect_sorted_rows

SERVICE = PagedService("{page}", last_page=8, concurrency=2)
GOOD_BODY = page()


def make_transport(bad_pages=(), fatal_pages=()):
    def transport(_url, address, _service):
        if address["page"] in fatal_pages:
            raise MemoryError
        yield 200, "<html>" if address["page"] in bad_pages else GOOD_BODY

    return transport


def requests_per_page(log):
    return [
        count for _, count in collect_sorted_rows(log.read().groupBy("page").count())
    ]


@pytest.fixture
def log(spark, tmp_path):
    return ResponseLog(spark, f"{tmp_path}/api_pages.parquet", pages_per_block=3)


def test_rerun_refetches_only_invalid_pages(spark, tmp_path, log):
    log.fetch_missing(SERVICE, MONDAY, make_transport(bad_pages={2, 3, 7}))
    ranges = audits.page_refetch_ranges(spark, str(tmp_path))
    assert collect_sorted_rows(ranges.select("first_page", "last_page")) == [
        (2, 3),
        (7, 7),
    ]

    for _ in range(2):
        log.fetch_missing(SERVICE, MONDAY, make_transport())
    assert requests_per_page(log) == [1, 2, 2, 1, 1, 1, 2, 1]
    assert audits.page_refetch_ranges(spark, str(tmp_path)).isEmpty()

    log.fetch_missing(SERVICE, TUESDAY, make_transport())
    assert (
        log.read().dropna().select("request_id").distinct().count()
        == log.read().count()
        == 19
    )


def test_interrupted_download_preserves_completed_blocks(log):
    with pytest.raises(Exception, match="MemoryError"):
        log.fetch_missing(SERVICE, MONDAY, make_transport(fatal_pages={7}))
    assert requests_per_page(log) == [1] * 5
    log.fetch_missing(SERVICE, MONDAY, make_transport(fatal_pages=range(6)))
    assert requests_per_page(log) == [1] * 8


def test_lock_prevents_concurrent_writes_to_log(spark, tmp_path, log):
    with RunLock(spark, f"{tmp_path}/api_pages.parquet/_lock"), pytest.raises(
        AlreadyRunningError
    ):
        log.fetch_missing(SERVICE, MONDAY, make_transport())
