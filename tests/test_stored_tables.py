"""Tests for data persisted between runs: progress checkpoints, merge tables, daily tables and exports."""

import json
from datetime import timedelta

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardshelf.jobs import exports
from cardshelf.jobs.incremental import (
    card_master_upsert,
    catalog_backfill,
    update_daily_sketches,
)
from cardshelf.jobs.serving_merge import ServingMerge
from cardshelf.operators.sketches import catalog_counts
from cardshelf.operators.snapshots import snapshot_select
from cardshelf.sources.daily_table import DailyTable, snapshot_date_in
from cardshelf.sources.merge_table import MAX_FOLDERS_PER_PARTITION, MergeTable
from cardshelf.sources.storage import ProgressCheckpoint
from cardshelf.workspace import create_small_df
from tests.samples import (
    MONDAY,
    TUESDAY,
    WEDNESDAY,
    make_catalog_df,
    make_raw_row,
    collect_sorted_rows,
)

COUNTS_SCHEMA = "key int, value int"


def crash(*_arguments):
    raise ConnectionError


def list_data_files(folder):
    return set(folder.rglob("part-*"))


def upsert(stored, changes):
    return stored.join(changes, "key", "left_anti").unionByName(changes)


@pytest.fixture
def counts(spark, tmp_path):
    table = MergeTable(
        spark, str(tmp_path), COUNTS_SCHEMA, F.col("key") % 2, retention=timedelta(0)
    )
    table.merge(
        create_small_df(spark, [(1, 10), (2, 20), (3, 30)], COUNTS_SCHEMA), 0, upsert
    )
    return table


@pytest.fixture
def two_days(table):
    cards = [
        make_raw_row(MONDAY, id="a", name="Old"),
        make_raw_row(TUESDAY, id="a", name="New"),
        make_raw_row(TUESDAY, id="b", name="w" * 61),
    ]
    images = [
        make_raw_row(day, cardid=card_id, language="German", imageurl=card_id)
        for day in (MONDAY, TUESDAY)
        for card_id in "ab"
    ]
    return table("cards", cards), table("translations", images)


def test_truncated_checkpoint_falls_back_to_previous_checkpoint(spark, tmp_path):
    checkpoint = ProgressCheckpoint(spark, str(tmp_path))
    assert checkpoint.load() == {}
    for step in (1, 2, 3):
        checkpoint.save({"step": step})
    latest_file = next(
        file for file in tmp_path.iterdir() if b'"step": 3' in file.read_bytes()
    )
    latest_file.write_bytes(latest_file.read_bytes()[:-3])
    assert checkpoint.load() == {"step": 2}
    checkpoint.save({"step": 4})
    assert ProgressCheckpoint(spark, str(tmp_path)).load() == {"step": 4}


def test_merge_rewrites_only_affected_partitions(spark, tmp_path, counts):
    old_files = list_data_files(tmp_path)
    counts.merge(create_small_df(spark, [(1, 11), (5, 50)], COUNTS_SCHEMA), 1, upsert)
    assert collect_sorted_rows(counts.read()) == [(1, 11), (2, 20), (3, 30), (5, 50)]
    assert old_files < list_data_files(tmp_path)
    written_df = spark.read.parquet(*map(str, list_data_files(tmp_path) - old_files))
    assert collect_sorted_rows(written_df.select("key")) == [(1,), (3,), (5,)]


def test_appended_rows_remain_in_partition_until_rewrite(spark, counts):
    for _ in range(2):
        counts.append(create_small_df(spark, [(4, 40)], COUNTS_SCHEMA), {0}, version=1)
    assert collect_sorted_rows(counts.read({0})) == [(2, 20), (4, 40)]
    counts.merge(create_small_df(spark, [(4, 41)], COUNTS_SCHEMA), 2, upsert)
    assert collect_sorted_rows(counts.read()) == [(1, 10), (2, 20), (3, 30), (4, 41)]


def test_expired_versions_are_vacuumed(spark, tmp_path, counts):
    for version in range(1, 5):
        counts.merge(
            create_small_df(spark, [(1, version)], COUNTS_SCHEMA), version, upsert
        )
    assert collect_sorted_rows(counts.read()) == [(1, 4), (2, 20), (3, 30)]
    assert len(list((tmp_path / "rows").iterdir())) == 3


def test_read_snapshot_is_isolated_from_later_commits(spark, tmp_path):
    table = MergeTable(spark, str(tmp_path), COUNTS_SCHEMA)
    snapshots = []
    for version in range(5):
        table.merge(
            create_small_df(spark, [(1, version)], COUNTS_SCHEMA), version, upsert
        )
        snapshots.append(table.read())
    assert [collect_sorted_rows(snapshot) for snapshot in snapshots] == [
        [(1, version)] for version in range(5)
    ]


def test_small_appends_are_compacted(spark, tmp_path, counts):
    appended_rows = [
        (2 * version, version)
        for version in range(2, 2 * MAX_FOLDERS_PER_PARTITION + 4)
    ]
    for key, version in appended_rows:
        counts.append(
            create_small_df(spark, [(key, version)], COUNTS_SCHEMA), {0}, version
        )
    assert collect_sorted_rows(counts.read()) == [
        (1, 10),
        (2, 20),
        (3, 30),
        *appended_rows,
    ]
    assert len(list((tmp_path / "rows").iterdir())) <= MAX_FOLDERS_PER_PARTITION + 2


def test_merge_skips_already_committed_version(spark, counts):
    counts.merge(create_small_df(spark, [(1, 99)], COUNTS_SCHEMA), 0, upsert)
    assert collect_sorted_rows(counts.read()) == [(1, 10), (2, 20), (3, 30)]


def test_emptied_partition_does_not_expose_stale_rows(spark, counts):
    even_key_df = create_small_df(spark, [(2, 21)], COUNTS_SCHEMA)
    counts.merge(even_key_df, 1, upsert)
    counts.merge(even_key_df, 2, DataFrame.subtract)
    assert collect_sorted_rows(counts.read()) == [(1, 10), (3, 30)]


def test_merge_that_fails_before_commit_is_not_visible(spark, counts, monkeypatch):
    changes = create_small_df(spark, [(1, 11), (2, 21)], COUNTS_SCHEMA)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(ProgressCheckpoint, "save", crash)
        counts.merge(changes, 1, upsert)
    assert collect_sorted_rows(counts.read()) == [(1, 10), (2, 20), (3, 30)]
    counts.merge(changes, 1, upsert)
    assert collect_sorted_rows(counts.read()) == [(1, 11), (2, 21), (3, 30)]


def test_daily_table_hides_and_rebuilds_uncommitted_partition(
    spark, tmp_path, monkeypatch
):
    table = DailyTable(spark, str(tmp_path), "snapshot_date date, value int")
    source_df = create_small_df(
        spark, [(MONDAY, 1), (TUESDAY, 2)], "snapshot_date date, value int"
    )

    def build_partitions(days):
        return source_df.filter(snapshot_date_in(days))

    table.fill([MONDAY], build_partitions)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(ProgressCheckpoint, "save", crash)
        table.fill([MONDAY, TUESDAY], build_partitions)
    assert collect_sorted_rows(table.read()) == [(MONDAY, 1)]

    assert table.fill(
        [MONDAY, TUESDAY, WEDNESDAY], build_partitions, days_per_job=1
    ) == [TUESDAY, WEDNESDAY]
    assert table.fill([MONDAY, TUESDAY, WEDNESDAY], build_partitions) == []
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(source_df)


def test_backfill_skips_completed_partitions(tmp_path, two_days):
    cards, translations = two_days
    catalog_backfill(snapshot_select(cards, MONDAY), translations, str(tmp_path))
    monday_files = list_data_files(tmp_path)
    table = catalog_backfill(cards, translations, str(tmp_path))
    assert collect_sorted_rows(table.groupBy("snapshot_date").count()) == [
        (MONDAY, 1),
        (TUESDAY, 2),
    ]
    assert monday_files < list_data_files(tmp_path)


def test_daily_sketches_update_without_earlier_snapshots(table, tmp_path):
    for day, images in ((MONDAY, "ab"), (TUESDAY, "bcd")):
        snapshot = table(
            "translations",
            [make_raw_row(day, language="German", imageurl=image) for image in images],
        )
        sketches = update_daily_sketches(snapshot, str(tmp_path))
    assert collect_sorted_rows(catalog_counts(sketches)) == [
        (MONDAY, "German", 2, 0, 2, 2),
        (TUESDAY, "German", 3, 0, 3, 4),
    ]


def test_master_upsert_resumes_after_last_merged_date(table, tmp_path):
    monday_rows = [
        make_raw_row(MONDAY, id="a", name="Old", rarity="Rare"),
        make_raw_row(MONDAY, id="b", name="Gone"),
    ]
    card_master_upsert(table("cards", monday_rows), str(tmp_path))
    for _ in range(2):
        master = card_master_upsert(
            table("cards", [*monday_rows, make_raw_row(TUESDAY, id="a", name="New")]),
            str(tmp_path),
        )
        assert collect_sorted_rows(master.drop("multiverseid", "imageurl")) == [
            ("a", "New", None, MONDAY, TUESDAY, 1, True),
            ("b", "Gone", None, MONDAY, MONDAY, 0, False),
        ]


def test_serving_merge_is_idempotent(spark, tmp_path, two_days):
    for _ in range(2):
        job = ServingMerge(
            make_catalog_df(spark, [("Old", None, "a"), ("Old", "", "a")]),
            str(tmp_path),
        )
        job.merge(*two_days)
        assert collect_sorted_rows(job.target.read()) == [("New", "", "a")]
        assert collect_sorted_rows(job.changes.read()) == [
            (TUESDAY, "New", "", "a", "insert"),
            (TUESDAY, "Old", "", "a", "delete"),
            (TUESDAY, "w" * 61, "", "b", "reject"),
        ]


def test_serving_merge_commits_one_target_version_per_date(
    spark, tmp_path, two_days, monkeypatch
):
    job = ServingMerge(make_catalog_df(spark, [("Stale", "", "s")]), str(tmp_path))
    original_merge = MergeTable.merge
    rows_by_version = {}

    def merge_and_capture_rows(target, *args):
        original_merge(target, *args)
        rows_by_version[target.version] = collect_sorted_rows(target.read())

    monkeypatch.setattr(MergeTable, "merge", merge_and_capture_rows)
    job.merge(*two_days)
    assert rows_by_version == {
        MONDAY.toordinal(): [("Old", "", "a")],
        TUESDAY.toordinal(): [("New", "", "a")],
    }


def test_interrupted_serving_merge_applies_logged_changes_on_retry(
    spark, tmp_path, two_days, monkeypatch
):
    job = ServingMerge(make_catalog_df(spark, [("Stale", "", "s")]), str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(MergeTable, "merge", crash)
        job.merge(*two_days)
    logged_changes = collect_sorted_rows(job.changes.read())
    assert collect_sorted_rows(job.target.read()) == [("Stale", "", "s")]
    job.merge(*two_days)
    assert collect_sorted_rows(job.target.read()) == [("New", "", "a")]
    assert collect_sorted_rows(job.changes.read()) == logged_changes


def test_incremental_and_batch_merges_produce_same_changes(spark, tmp_path, two_days):
    cards, translations = two_days
    batch_job, incremental_job = (
        ServingMerge(make_catalog_df(spark, [("Old", "", "a")]), f"{tmp_path}/{subdir}")
        for subdir in "ab"
    )
    narrow_widths = {"name": 2}
    batch_job.merge(cards, translations, widths=narrow_widths)
    for day in (MONDAY, TUESDAY):
        incremental_job.merge(
            snapshot_select(cards, day), translations, widths=narrow_widths
        )
    assert collect_sorted_rows(batch_job.changes.read()) == collect_sorted_rows(
        incremental_job.changes.read()
    )
    assert [row[-1] for row in collect_sorted_rows(batch_job.changes.read())] == [
        "reject",
        "delete",
        "reject",
    ]


def test_language_catalog_export_removes_stale_partitions(
    spark, table, tmp_path, configure
):
    configure("spark.sql.sources.partitionOverwriteMode", "dynamic")
    cards = table("cards", [{"id": "a"}])
    long_language_name = "語" * 300
    for languages in (["French", "German"], ["German", "German ", long_language_name]):
        translations = table(
            "translations",
            [{"cardid": "a", "language": name, "imageurl": "i"} for name in languages],
        )
        exports.export_language_catalogs(cards, translations, str(tmp_path))
    assert len(list(tmp_path.glob("language_folder=*"))) == 3
    for language in languages:
        partition = exports.read_language_catalogs(spark, str(tmp_path), language)
        assert collect_sorted_rows(partition.select("language")) == [(language,)]


def test_page_export_writes_one_document_per_page_and_overwrites_previous_export(
    spark, tmp_path
):
    exports.export_catalog_pages(
        make_catalog_df(spark, [(f"old {n}", "1", "i") for n in range(9)]),
        str(tmp_path),
        2,
    )
    exports.export_catalog_pages(
        make_catalog_df(spark, [(name, None, "i") for name in "cBaB"]), str(tmp_path), 2
    )
    documents = [
        json.loads(line)
        for file in list_data_files(tmp_path)
        for line in file.read_text().splitlines()
    ]
    assert {document["page"]: document["data"] for document in documents} == {
        page: [{"name": name, "multiverseid": "", "imageUrl": "i"} for name in names]
        for page, names in ((1, "aB"), (2, "c"))
    }
