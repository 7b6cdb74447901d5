"""Tests for the paginated source. Pages come from files or stubs, so no test opens a network connection."""

import io
import urllib.error
import urllib.request
from itertools import islice

import pytest
from pyspark import TaskContext

from cardshelf.operators.records import classify_pages
from cardshelf.sources import paged
from cardshelf.sources.paged import PagedService, over_http, paged_scan, recorded_scan
from tests.samples import MONDAY, collect_sorted_rows


def test_pages_are_fetched_once_and_materialized(spark, tmp_path):
    for number in (1, 2, 4):
        (tmp_path / f"{number}-of-20.json").write_text(f"Seite {number} ✓")
    service = PagedService(
        f"{tmp_path.as_uri()}/{{page}}-of-{{page_size}}.json",
        2,
        4,
        page_size=20,
        backoff=0,
    )
    pages = paged_scan(spark, service)
    (tmp_path / "2-of-20.json").write_text("changed afterwards")
    assert collect_sorted_rows(pages.select("page", "tries", "fetched", "body")) == [
        (2, 1, True, "Seite 2 ✓"),
        (3, 3, False, None),
        (4, 1, True, "Seite 4 ✓"),
    ]


def test_retries_stop_at_first_success_or_max_attempts(spark):
    def succeed_when_attempt_equals_page(_url, address, _service):
        yield from [(503, "busy"), (200, None), (None, None)][: address["page"] - 1]
        yield 200, ""

    pages = paged_scan(
        spark, PagedService("{page}", last_page=4), succeed_when_attempt_equals_page
    )
    assert collect_sorted_rows(pages.select("page", "tries", "body")) == [
        (1, 1, ""),
        (2, 2, ""),
        (3, 3, ""),
        (4, 3, None),
    ]


def test_concurrency_sets_number_of_fetch_tasks(spark):
    def respond_with_partition_id(_url, _address, _service):
        yield 200, str(TaskContext.get().partitionId())

    pages = paged_scan(
        spark,
        PagedService("{page}", last_page=200, concurrency=3),
        respond_with_partition_id,
    )
    assert pages.count() == 200
    assert collect_sorted_rows(pages.select("body").distinct()) == [
        ("0",),
        ("1",),
        ("2",),
    ]


def test_requests_use_timeout_and_exponential_backoff(monkeypatch):
    class FakeResponse(io.BytesIO):
        status = 200

    outcomes = iter(
        [
            TimeoutError(),
            urllib.error.HTTPError("", 429, "slow down", {}, None),
            FakeResponse("é".encode()),
        ]
    )
    timeouts, delays = [], []

    def urlopen(_url, timeout):
        timeouts.append(timeout)
        outcome = next(outcomes)
        if isinstance(outcome, Exception):
            raise outcome
        return outcome

    monkeypatch.setattr(urllib.request, "urlopen", urlopen)
    monkeypatch.setattr(paged.time, "sleep", delays.append)
    responses = over_http(
        "https://cards.example/1", {}, PagedService("", timeout=7, backoff=2)
    )
    assert list(islice(responses, 3)) == [(None, None), (429, None), (200, "é")]
    assert (timeouts, delays) == ([7, 7, 7], [2, 4])


def test_rate_limited_requests_respect_retry_after_header(monkeypatch):
    retry_after_values = iter(["45", "1", "soon", "86400", "0"])
    delays = []

    def urlopen(url, timeout):
        raise urllib.error.HTTPError(
            url, 429, "slow down", {"Retry-After": next(retry_after_values)}, None
        )

    monkeypatch.setattr(urllib.request, "urlopen", urlopen)
    monkeypatch.setattr(paged.time, "sleep", delays.append)
    assert (
        list(islice(over_http("https://cards.example/1", {}, PagedService("")), 5))
        == [(429, None)] * 5
    )
    assert delays == [45, 2, 4, paged.LONGEST_ASKED_PAUSE]


def test_recorded_scan_respects_page_range(table):
    responses = table(
        "api_pages",
        [
            {
                "request_id": page,
                "run_date": MONDAY,
                "page": page,
                "http_status": 200,
                "body": "b",
            }
            for page in (1, 2, 3)
        ],
    )
    pages = recorded_scan(
        responses,
        PagedService("{run_date}/{page}?size={page_size}", first_page=2, last_page=2),
    )
    assert collect_sorted_rows(pages.select("url")) == [("2022-01-03/2?size=150",)]


def make_catalog_transport(nonempty_pages, beyond=(200, '{"cards": []}')):
    def transport(_url, address, _service):
        yield (200, '{"cards": [{}]}') if address["page"] in nonempty_pages else beyond

    return transport


@pytest.mark.parametrize(
    "filled", [(), range(1, 16), [*range(1, 16), 17, 19, 20]], ids=len
)
def test_unbounded_scan_stops_at_empty_page_after_last_card(spark, monkeypatch, filled):
    monkeypatch.setattr(paged, "MIN_BLOCK_PAGES", 16)
    pages = classify_pages(
        paged_scan(spark, PagedService("{page}"), make_catalog_transport(filled))
    )
    states = [
        state for _, state in collect_sorted_rows(pages.select("page", "page_state"))
    ]
    assert [
        number for number, state in enumerate(states, start=1) if state == "ok"
    ] == list(filled)
    assert states[max(filled, default=0) :] in (["empty"], ["empty"] * 2)


def test_outage_is_not_treated_as_end_of_catalog(spark, monkeypatch):
    monkeypatch.setattr(paged, "MIN_BLOCK_PAGES", 16)
    pages = paged_scan(
        spark,
        PagedService("{page}"),
        make_catalog_transport(range(10), beyond=(503, None)),
    )
    assert collect_sorted_rows(pages.groupBy("fetched").count()) == [
        (False, 23),
        (True, 9),
    ]
