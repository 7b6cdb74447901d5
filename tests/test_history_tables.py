"""Tests for tables derived from the full snapshot history: dimensions, diffs and repaired snapshots."""

import pytest
from pyspark.sql import functions as F

from cardshelf.functions.cards import serialize_for_comparison
from cardshelf.jobs import compaction
from cardshelf.jobs.compaction import SnapshotDiffStore, RestoreMismatchError
from cardshelf.jobs.dimensions import ReferentialIntegrityError, CardDimensions
from cardshelf.jobs.repair import repair_snapshots
from cardshelf.operators.snapshots import dated, snapshot_select
from cardshelf.schemas import CARD_COLUMNS
from tests.samples import MONDAY, TUESDAY, WEDNESDAY, make_raw_row, collect_sorted_rows


def test_incremental_load_preserves_surrogate_keys_without_earlier_snapshots(
    spark, table, tmp_path
):
    monday_rows = [
        make_raw_row(MONDAY, id="1", colors=["M", "Z", "M", None]),
        make_raw_row(MONDAY, colors=["ignored"]),
    ]
    tuesday_rows = [
        make_raw_row(TUESDAY, id="1", colors=["Z", "A"]),
        make_raw_row(TUESDAY, id="2", colors=["Z"], rarity=""),
    ]
    for rows in (monday_rows, tuesday_rows, tuesday_rows):
        dimensions = CardDimensions(spark, str(tmp_path))
        dimensions.load(table("cards", rows))
    assert collect_sorted_rows(dimensions.usage()) == [
        ("colors", "A", 3, TUESDAY, TUESDAY, 1, 1),
        ("colors", "M", 1, MONDAY, MONDAY, 1, 0),
        ("colors", "Z", 2, MONDAY, TUESDAY, 3, 2),
        ("rarity", "", 1, TUESDAY, TUESDAY, 1, 1),
    ]

    dimensions.members.put(
        [WEDNESDAY],
        dimensions.members.read().withColumn("snapshot_date", F.lit(WEDNESDAY)),
    )
    with pytest.raises(ReferentialIntegrityError, match="2 keys"):
        dimensions.check([MONDAY])


def test_restores_every_snapshot_from_diffs_alone(spark, table, tmp_path, monkeypatch):
    monkeypatch.setattr(compaction, "_COPIES_AT_ONCE", 2)
    unchanged_row = {
        "id": "a",
        "cmc": float("nan"),
        "legalities": [None, {"format": None, "legality": None}],
    }
    changing_rows = [
        {"colors": colors} for colors in (["A", "B"], ["B", "A"], [], None)
    ]
    rows_by_day = {
        MONDAY: [unchanged_row, *changing_rows],
        TUESDAY: [unchanged_row, *changing_rows[1:2] * 5],
        WEDNESDAY: [unchanged_row, *changing_rows[:2]],
    }
    snapshots_df = table(
        "cards",
        [make_raw_row(day, **row) for day, rows in rows_by_day.items() for row in rows],
    )
    for day in (MONDAY, TUESDAY, TUESDAY, WEDNESDAY):
        SnapshotDiffStore(spark, str(tmp_path), "cards").add(
            snapshot_select(snapshots_df, day)
        )

    diff_store = SnapshotDiffStore(spark, str(tmp_path), "cards")
    serialized_row = serialize_for_comparison(CARD_COLUMNS)
    for day in rows_by_day:
        restored_df = diff_store.restore(day)
        expected_df = snapshot_select(snapshots_df, day)
        assert collect_sorted_rows(
            restored_df.select(serialized_row)
        ) == collect_sorted_rows(expected_df.select(serialized_row))
    assert spark.read.parquet(str(tmp_path)).filter("card_id = 'a'").count() == 1
    with pytest.raises(RestoreMismatchError, match=f"first on {TUESDAY}"):
        diff_store.verify(snapshots_df.distinct(), list(rows_by_day))


def test_diff_store_rejects_out_of_order_and_missing_dates(spark, table, tmp_path):
    diff_store = SnapshotDiffStore(spark, str(tmp_path), "translations")
    diff_store.add(table("translations", [make_raw_row(TUESDAY)]))
    with pytest.raises(ValueError, match="cannot be added after"):
        diff_store.add(table("translations", [make_raw_row(MONDAY)]))
    with pytest.raises(LookupError):
        diff_store.restore(MONDAY)


def test_repair_fills_gaps_relinks_orphans_and_quarantines_invalid_rows(
    table, tmp_path
):
    cards = [
        make_raw_row(MONDAY, id="a", name="Z"),
        make_raw_row(MONDAY, id="a", name="A", artist="Ann"),
        make_raw_row(WEDNESDAY, id="a", name="B"),
    ]
    cards += [make_raw_row(TUESDAY, name="No id")]
    translations = [
        make_raw_row(MONDAY, cardid="a", imageurl="own"),
        make_raw_row(WEDNESDAY, imageurl="own"),
        make_raw_row(MONDAY, imageurl="shared"),
    ]
    translations += [
        make_raw_row(WEDNESDAY, cardid=card_id, imageurl="shared")
        for card_id in ("a", "gone")
    ]
    for _ in range(2):
        repaired = repair_snapshots(
            dated(table("cards", cards)),
            dated(table("translations", translations)),
            str(tmp_path),
        )
    assert collect_sorted_rows(
        repaired.cards.select("snapshot_date", "name", "artist", "copies")
    ) == [
        (MONDAY, "A", "Ann", 2),
        (TUESDAY, "A", "Ann", 0),
        (WEDNESDAY, "B", None, 1),
    ]
    assert collect_sorted_rows(
        repaired.translations.select("imageurl", "cardid", "snapshot_date")
    ) == [
        *(("own", "a", day) for day in (MONDAY, TUESDAY, WEDNESDAY)),
        ("shared", "a", WEDNESDAY),
    ]
    assert collect_sorted_rows(repaired.quarantined_cards.select("name", "reason")) == [
        ("No id", "no_id")
    ]
    orphans_df = repaired.quarantined_translations.select("cardid", "reason")
    assert collect_sorted_rows(orphans_df) == [(None, "no_cardid"), ("gone", "no_card")]
