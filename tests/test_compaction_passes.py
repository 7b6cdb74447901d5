"""Tests for the scans and hashing performed by SnapshotDiffStore."""

import re

import pytest
from pyspark.sql import functions as F

from cardshelf.jobs.compaction import SnapshotDiffStore, RestoreMismatchError
from cardshelf.sources.daily_table import DailyTable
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
def differences(spark, tmp_path):
    return SnapshotDiffStore(spark, str(tmp_path), "translations")


def test_skips_skew_detection_for_snapshot_without_duplicates(
    table, differences, as_if_large
):
    snapshot_df, get_scan_count = with_scan_counter(
        table(
            "translations", [make_raw_row(MONDAY, cardid=card_id) for card_id in "abc"]
        )
    )
    differences.add(snapshot_df)
    # One scan each to list the dates, compare digests, fetch the new rows and verify.
    assert get_scan_count() == 4
    assert get_physical_plan(differences.turnover()).count(") Scan parquet") == 1


def test_salts_hot_row_even_when_unchanged_from_previous_day(
    table, differences, as_if_large, monkeypatch
):
    plans, original_put = [], DailyTable.put
    monkeypatch.setattr(
        DailyTable,
        "put",
        lambda *args: plans.append(get_physical_plan(args[-1])) or original_put(*args),
    )
    differences.add(
        table(
            "translations",
            [make_raw_row(MONDAY), make_raw_row(TUESDAY)] * 5
            + [make_raw_row(TUESDAY, cardid="a")],
        )
    )
    assert ["_left_slice" in plan for plan in plans] == [True, True]


def test_verify_hashes_rows_before_explode_and_detects_corruption(
    table, differences, monkeypatch
):
    def put_corrupted_rows(daily_table, days, df):
        # Simulate corruption of a text column.
        original_put(daily_table, days, df.withColumn("flavor", F.lit("damaged")))

    snapshot_df = table(
        "translations", [make_raw_row(MONDAY, cardid="a", flavor="whole")]
    )
    plans = []
    original_put = DailyTable.put
    original_first = type(snapshot_df).first
    monkeypatch.setattr(DailyTable, "put", put_corrupted_rows)
    monkeypatch.setattr(
        type(snapshot_df),
        "first",
        lambda df: plans.append(get_physical_plan(df)) or original_first(df),
    )
    with pytest.raises(
        RestoreMismatchError, match=f"2 restored rows .* first on {MONDAY}"
    ):
        differences.add(snapshot_df)
    # The plan lists operators from the scan upwards, so the first match executes first.
    assert re.search(r"sha2|\) Generate", plans[-1])[0] == "sha2"


def test_turnover_counts_null_ids_duplicates_and_reinserted_rows(table, differences):
    card_ids_by_day = {
        MONDAY: ["back", "gone", None, None, None],
        TUESDAY: [None, ""],
        WEDNESDAY: ["back", "back", None, ""],
    }
    rows = [
        make_raw_row(day, cardid=card_id)
        for day, card_ids in card_ids_by_day.items()
        for card_id in card_ids
    ]
    differences.add(table("translations", [*rows, make_raw_row(WEDNESDAY, text="")]))
    assert collect_sorted_rows(differences.turnover()) == [
        (MONDAY, None, 3, 0, 3, 1),
        (MONDAY, "back", 1, 0, 1, 1),
        (MONDAY, "gone", 1, 0, 1, 1),
        (TUESDAY, None, 0, 2, 1, 1),
        (TUESDAY, "", 1, 0, 1, 1),
        (TUESDAY, "back", 0, 1, 0, 0),
        (TUESDAY, "gone", 0, 1, 0, 0),
        (WEDNESDAY, None, 1, 0, 2, 2),
        (WEDNESDAY, "", 0, 0, 1, 1),
        (WEDNESDAY, "back", 2, 0, 2, 1),
    ]
