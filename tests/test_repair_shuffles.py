"""Tests for the scans and shuffles performed by the snapshot repair job."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from cardshelf import workspace
from cardshelf.jobs.repair import repair_snapshots
from cardshelf.operators.snapshots import dated
from tests.samples import (
    MONDAY,
    TUESDAY,
    WEDNESDAY,
    with_scan_counter,
    make_raw_row,
    get_physical_plan,
    collect_sorted_rows,
)


@pytest.fixture
def snapshots(table):
    cards = [
        make_raw_row(day, id=card_id) for day in (MONDAY, WEDNESDAY) for card_id in "ab"
    ] + [make_raw_row(TUESDAY, id="c")]
    translations = [
        make_raw_row(MONDAY, cardid=card_id, flavor="first")
        for card_id in ("a", "b", "gone", None)
    ]
    translations += [make_raw_row(TUESDAY, cardid="b", flavor="second")]
    return dated(table("cards", cards)), dated(table("translations", translations * 2))


def test_full_translation_rows_are_shuffled_only_for_their_target_table(
    snapshots, tmp_path, monkeypatch
):
    def record_shuffles_and_write(writer, path):
        shuffles = re.findall(
            r"\) Exchange\nInput \[\d+\]: \[(.*)\]", get_physical_plan(writer._df)
        )
        full_row_shuffles.extend(path for columns in shuffles if "flavor#" in columns)
        original_write(writer, path)

    full_row_shuffles = []
    original_write = DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", record_shuffles_and_write)
    # Run jobs serially because plans are captured from stdout, which is shared across threads.
    monkeypatch.setattr(workspace, "MAX_CONCURRENT_JOBS", 1)
    repair_snapshots(*snapshots, str(tmp_path))
    assert sorted(full_row_shuffles) == [
        f"{tmp_path}/quarantine/translations",
        f"{tmp_path}/translations",
    ]


@pytest.mark.parametrize("broadcast_bytes", ["10m", "-1"])
def test_translations_are_imputed_and_quarantined_without_duplicates(
    snapshots, tmp_path, configure, broadcast_bytes
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    repaired = repair_snapshots(*snapshots, str(tmp_path))
    assert collect_sorted_rows(
        repaired.translations.select("cardid", "snapshot_date", "flavor")
    ) == [
        ("a", MONDAY, "first"),
        ("a", TUESDAY, "first"),
        ("b", MONDAY, "first"),
        ("b", TUESDAY, "second"),
    ]
    reasons = repaired.quarantined_translations.select("cardid", "reason")
    assert collect_sorted_rows(reasons) == [(None, "no_cardid"), ("gone", "no_card")]


def test_raw_translations_are_scanned_at_most_four_times(snapshots, tmp_path):
    translations, get_scan_count = with_scan_counter(snapshots[1])
    repair_snapshots(snapshots[0], translations, str(tmp_path))
    # One scan each for orphaned translations, keys, relocated rows and rows left in place.
    assert get_scan_count() <= 4


def test_orphans_with_null_empty_and_duplicate_image_urls_are_resolved_without_broadcast(
    table, tmp_path, as_if_large
):
    cards = [
        make_raw_row(day, id=card_id)
        for day in (MONDAY, WEDNESDAY)
        for card_id in ("a", "")
    ] + [make_raw_row(TUESDAY)]
    translations = [
        make_raw_row(MONDAY, cardid="a", imageurl=url)
        for url in ("own", "shared", "", None)
    ]
    translations += [
        make_raw_row(MONDAY, cardid="", imageurl="shared"),
        make_raw_row(MONDAY, cardid="gone", imageurl="lost"),
    ]
    translations += [
        make_raw_row(TUESDAY, imageurl=url)
        for url in ("own", "shared", "lost", "unknown", "", None)
    ]
    repaired = repair_snapshots(
        dated(table("cards", cards)),
        dated(table("translations", translations * 2)),
        str(tmp_path),
    )
    assert collect_sorted_rows(
        repaired.translations.select("snapshot_date", "cardid", "imageurl")
    ) == [
        (MONDAY, "", "shared"),
        *((MONDAY, "a", url) for url in (None, "", "own", "shared")),
        (TUESDAY, "", "shared"),
        # A card matched to an orphaned translation gets no translations imputed from other snapshots.
        (TUESDAY, "a", "own"),
    ]
    assert collect_sorted_rows(
        repaired.quarantined_translations.select(
            "snapshot_date", "cardid", "imageurl", "reason"
        )
    ) == [
        (MONDAY, "gone", "lost", "no_card"),
        *((TUESDAY, None, url, "no_cardid") for url in (None, "", "shared", "unknown")),
        (TUESDAY, "gone", "lost", "no_card"),
    ]
