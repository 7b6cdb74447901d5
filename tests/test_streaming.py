"""Tests for streaming jobs with controlled arrival orders and recovery from mid-batch failures."""

from contextlib import contextmanager
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from cardshelf.sources import merge_table
from cardshelf.sources.storage import ProgressCheckpoint
from cardshelf.streaming.arrivals import append_to_dedup_log
from cardshelf.streaming.catalog import ImageUpsert, LocalizedCatalog, PageIngest
from cardshelf.streaming.inbox import read_inbox
from cardshelf.streaming.searches import SearchMisses, SearchTraffic, SearchVisits
from tests.samples import (
    MONDAY,
    SERVED_ROWS,
    TUESDAY,
    WEDNESDAY,
    make_catalog_df,
    german,
    make_raw_row,
    page,
    collect_sorted_rows,
)

NOON = datetime(2022, 1, 3, 12, tzinfo=UTC)


def make_keystroke(keystroke_id, offset_minutes, term="a"):
    typed_at = NOON + timedelta(minutes=offset_minutes)
    return {
        "keystroke_id": keystroke_id,
        "session_id": 1,
        "typed_at": typed_at,
        "received_at": typed_at,
        "term": term,
    }


def make_response(request_id, page_number, *images):
    body = page({"id": "a", "foreignNames": [german(image) for image in images]})
    return {
        "request_id": request_id,
        "run_date": MONDAY,
        "page": page_number,
        "body": body,
    }


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def deliver(spark, table, tmp_path, configure):
    """Provide a helper that appends rows to the inboxes, runs a job on all available data and returns its result."""
    configure("spark.sql.shuffle.partitions", "2")

    def run_job(job, **rows_by_table):
        for name, rows in rows_by_table.items():
            table(name, rows).coalesce(1).write.parquet(str(tmp_path / name), "append")
        job.start(
            *(read_inbox(spark, str(tmp_path / name), name) for name in rows_by_table)
        ).awaitTermination()
        return job.result()

    return run_job


def test_dedup_log_detects_duplicates_after_compaction(spark, root, monkeypatch):
    monkeypatch.setattr(merge_table, "MAX_FOLDERS_PER_PARTITION", 2)
    for batch_id in (0, 1, 2, 2, 3):
        new_df, existing_df = append_to_dedup_log(
            spark.range(2 * batch_id + 2), batch_id, root, F.col("id") % 2
        )
        assert collect_sorted_rows(new_df) == [(2 * batch_id,), (2 * batch_id + 1,)]
        assert collect_sorted_rows(existing_df) == collect_sorted_rows(
            spark.range(2 * batch_id)
        )


def test_page_ingest_keeps_highest_request_id_regardless_of_arrival_order(
    spark, root, deliver
):
    job = PageIngest(spark, root)
    images = deliver(
        job, api_pages=[make_response(2, 1, "b", "b"), make_response(5, 2, "x")]
    ).select("page", "imageurl")
    assert collect_sorted_rows(images) == [(1, "b"), (1, "b"), (2, "x")]
    deliver(
        job,
        api_pages=[
            make_response(1, 1, "outdated"),
            make_response(7, 2) | {"body": "<html>"},
        ],
    )
    images = deliver(
        job, api_pages=[make_response(6, 2, "outdated"), make_response(3, 1, "c")]
    ).select("page", "imageurl")
    assert collect_sorted_rows(images) == [(1, "c")]
    assert collect_sorted_rows(job.quarantine().select("request_id", "body")) == [
        (7, "<html>")
    ]


def test_catalog_join_emits_each_row_once_regardless_of_arrival_order(
    spark, root, deliver
):
    job = LocalizedCatalog(spark, root)
    cards = [make_raw_row(MONDAY, id=card_id, name=card_id.upper()) for card_id in "ab"]
    images = [
        make_raw_row(
            MONDAY, cardid=card_id, language="German", imageurl=f"de/{card_id}"
        )
        for card_id in "ab"
    ]
    assert deliver(
        job, cards=[cards[0], make_raw_row(TUESDAY, id="b")], translations=images[1:]
    ).isEmpty()
    expected = [(MONDAY, "a", "A", None, "de/a"), (MONDAY, "b", "B", None, "de/b")]
    assert (
        collect_sorted_rows(deliver(job, cards=cards[1:], translations=images[:1]))
        == expected
    )
    assert (
        collect_sorted_rows(deliver(job, cards=cards, translations=images)) == expected
    )


def test_late_row_updates_first_seen_date_but_keeps_latest_image(spark, root, deliver):
    job = ImageUpsert(spark, root)
    key = {"cardid": "a", "language": "German"}
    deliver(
        job,
        translations=[
            make_raw_row(WEDNESDAY, imageurl="m", **key),
            make_raw_row(TUESDAY, imageurl="y", **key),
        ],
    )
    result = deliver(
        job,
        translations=[
            make_raw_row(MONDAY, imageurl="z", **key),
            make_raw_row(WEDNESDAY, imageurl="k", **key),
        ],
    )
    assert collect_sorted_rows(result) == [("a", "German", "m", MONDAY, WEDNESDAY)]


def test_image_upsert_writes_only_keys_in_batch(spark, tmp_path, root, deliver):
    def make_image_rows(count, day):
        return [
            make_raw_row(day, cardid=str(card_id), language="German", imageurl=str(day))
            for card_id in range(count)
        ]

    deliver(ImageUpsert(spark, root), translations=make_image_rows(20_000, MONDAY))
    old_files = set(tmp_path.glob("job/table/**/part-*"))
    result = deliver(
        ImageUpsert(spark, root), translations=make_image_rows(1000, TUESDAY)
    )
    assert collect_sorted_rows(result.groupBy("imageurl").count()) == [
        (str(MONDAY), 19_000),
        (str(TUESDAY), 1000),
    ]
    assert (
        spark.read.parquet(
            *map(str, set(tmp_path.glob("job/table/**/part-*")) - old_files)
        ).count()
        == 1000
    )


def test_image_layer_compaction_preserves_all_keys(spark, root, deliver, monkeypatch):
    monkeypatch.setattr(ImageUpsert, "LAYERS_PER_MERGE", 2)
    for batch_label in "abcdef":
        rows = [
            make_raw_row(
                MONDAY, cardid=card_id, language="German", imageurl=batch_label
            )
            for card_id in (batch_label, "z")
        ]
        result = deliver(ImageUpsert(spark, root), translations=rows)
    assert collect_sorted_rows(result.select("cardid", "imageurl")) == list(
        zip("abcdefz", "abcdeff", strict=True)
    )
    assert len({file.rpartition("/")[0] for file in result.inputFiles()}) <= 3


def test_late_keystroke_merges_two_visits_across_midnight(spark, root, deliver):
    job = SearchVisits(spark, root)
    assert (
        deliver(
            job, keystrokes=[make_keystroke(1, 690), make_keystroke(2, 750, term="")]
        ).count()
        == 2
    )
    visits = deliver(job, keystrokes=[make_keystroke(3, 720), make_keystroke(1, 690)])
    assert collect_sorted_rows(
        visits.selectExpr("ended_at - started_at", "keystroke_count", "clears")
    ) == [(timedelta(hours=1), 3, 1)]


def test_alert_requires_three_distinct_misses(spark, root, deliver):
    job = SearchMisses(spark, root, make_catalog_df(spark, SERVED_ROWS))
    hits = [make_keystroke(keystroke_id, 0, "amb") for keystroke_id in (7, 8, 9)]
    assert deliver(
        job, keystrokes=[make_keystroke(1, 5, "zz"), make_keystroke(2, 6, "ZZ"), *hits]
    ).isEmpty()
    assert deliver(job, keystrokes=[make_keystroke(2, 6, "ZZ")]).isEmpty()
    alerts = deliver(job, keystrokes=[make_keystroke(3, 0, "Zz")])
    assert collect_sorted_rows(alerts.drop("first_typed_at")) == [
        (MONDAY, "name", "zz", 3)
    ]


@pytest.fixture
def crash_after(monkeypatch):
    """Provide a context manager that allows N table commits, then fails the job on its next commit or at batch end."""

    @contextmanager
    def inject_failure(max_commits, job_class):
        original_save = ProgressCheckpoint.save
        original_apply = job_class._apply
        remaining_commits = iter(range(max_commits))

        def save_or_crash(checkpoint, state):
            if next(remaining_commits, None) is None:
                raise ConnectionError
            original_save(checkpoint, state)

        def apply_and_crash(job, batch, batch_id):
            original_apply(job, batch, batch_id)
            raise ConnectionError

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="ConnectionError"
        ):
            patch.setattr(ProgressCheckpoint, "save", save_or_crash)
            patch.setattr(job_class, "_apply", apply_and_crash)
            yield

    return inject_failure


@pytest.mark.parametrize("commits", [0, 1, 2])
@pytest.mark.parametrize(
    ("job_class", "counts"), [(SearchTraffic, [(3,)] * 4), (SearchVisits, [(3,)])]
)
def test_failed_batch_is_counted_exactly_once_after_restart(
    spark, root, deliver, crash_after, job_class, counts, commits
):
    deliver(job_class(spark, root), keystrokes=[make_keystroke(1, 0)])
    with crash_after(commits, job_class):
        deliver(job_class(spark, root), keystrokes=[make_keystroke(2, 1)])
    result = deliver(
        job_class(spark, root), keystrokes=[make_keystroke(2, 1), make_keystroke(3, 2)]
    )
    assert collect_sorted_rows(result.select("keystroke_count")) == counts


def test_misses_counted_before_crash_trigger_alert_after_restart(
    spark, root, deliver, crash_after
):
    job = SearchMisses(spark, root, make_catalog_df(spark, []))
    misses = [make_keystroke(keystroke_id, 0) for keystroke_id in range(3)]
    with crash_after(2, SearchMisses):
        deliver(job, keystrokes=misses)
    assert job.result().isEmpty()
    assert collect_sorted_rows(
        deliver(job, keystrokes=misses).select("prefix", "misses")
    ) == [("a", 3)]


@pytest.mark.parametrize("commits", [1, 2])
def test_joined_row_is_emitted_exactly_once_after_crash(
    spark, root, deliver, crash_after, commits
):
    job = LocalizedCatalog(spark, root)
    image = make_raw_row(MONDAY, cardid="a", language="German", imageurl="de/a")
    with crash_after(commits, LocalizedCatalog):
        deliver(job, cards=[make_raw_row(MONDAY, id="a")], translations=[image])
    assert collect_sorted_rows(deliver(job, cards=[], translations=[image])) == [
        (MONDAY, "a", None, None, "de/a")
    ]


def test_job_with_trigger_interval_stays_active_without_state_operators(
    spark, table, tmp_path, root
):
    inbox = tmp_path / "inbox"
    job = SearchVisits(spark, root, interval="100 milliseconds")
    inbox.mkdir()
    query = job.start(
        read_inbox(spark, str(inbox), "keystrokes", max_bytes_per_batch=2**20)
    )
    try:
        table("keystrokes", [make_keystroke(1, 0)]).write.parquet(str(inbox), "append")
        query.processAllAvailable()
        assert query.isActive
        assert job.result().count() == 1
        assert query.lastProgress.stateOperators == []
    finally:
        query.stop()
