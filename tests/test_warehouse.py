import json

import pytest

from cardshelf.jobs.landing import load_snapshots, quarantine_invalid_lines
from cardshelf.operators.records import json_encode
from cardshelf.sources.files import csv_write, translations_scan
from cardshelf.sources.warehouse import REDUCED, Warehouse
from tests.samples import (
    MONDAY,
    SERVED_ROWS,
    TUESDAY,
    WEDNESDAY,
    make_catalog_df,
    make_raw_row,
    collect_sorted_rows,
)

# Synthetic malformed input for the tests.
TRUNCATED_JSON = '{"name": "Dav'


def read_sorted_lines(folder):
    return sorted(
        line
        for file in folder.rglob("part-*")
        for line in file.read_text().splitlines()
    )


@pytest.fixture
def root(tmp_path):
    return tmp_path / "it's a root"


@pytest.fixture
def warehouse(spark, root):
    return Warehouse(spark, str(root))


@pytest.fixture
def lines(table):
    def make_lines_df(*rows):
        records = [
            {"run_date": day, "kind": kind, "line_text": text}
            for day, kind, text in rows
        ]
        return table(
            "landed_lines",
            [record | {"line_id": line_id} for line_id, record in enumerate(records)],
        )

    return make_lines_df


def test_archive_overwrites_only_partitions_in_input(table, warehouse, root):
    warehouse.archive(
        "cards",
        table(
            "cards",
            [make_raw_row(MONDAY, id="a", imageurl="i"), make_raw_row(TUESDAY, id="b")],
        ),
    )
    warehouse.archive(
        "cards",
        table(
            "cards", [make_raw_row(TUESDAY, id="c"), make_raw_row(WEDNESDAY, id="d")]
        ),
    )
    assert collect_sorted_rows(
        warehouse.table("cards").select("id", "partition_day")
    ) == [("a", 3), ("c", 4), ("d", 5)]
    assert read_sorted_lines(root / "cards/2022/01/03") == ['{"id":"a","imageUrl":"i"}']


def test_drop_is_idempotent_and_preserves_data_files(spark, table, warehouse):
    days = warehouse.archive("cards", table("cards", [make_raw_row(MONDAY, id="a")]))
    warehouse.drop("cards")
    warehouse.drop("cards")
    assert not spark.catalog.tableExists(warehouse.table_name("cards"))
    warehouse.register("cards")
    assert warehouse.table("cards").isEmpty()
    warehouse.register("cards", days)
    assert warehouse.table("cards").count() == 1


def test_new_files_in_registered_partition_are_immediately_visible(table, warehouse):
    warehouse.archive(
        "cards",
        table(
            "cards", [make_raw_row(MONDAY, id="old"), make_raw_row(TUESDAY, id="other")]
        ),
    )
    assert warehouse.table("cards").count() == 2
    for ids in (["new", "new"], []):
        warehouse.land(
            "cards",
            json_encode(table("cards", [{"id": card_id} for card_id in ids])),
            MONDAY,
        )
        assert [
            card_id
            for (card_id,) in collect_sorted_rows(warehouse.table("cards").select("id"))
        ] == [*ids, "other"]


def test_empty_catalog_truncates_reduced_table(spark, warehouse):
    warehouse.replace_reduced(make_catalog_df(spark, SERVED_ROWS))
    assert collect_sorted_rows(warehouse.reduced_export()) == SERVED_ROWS
    warehouse.replace_reduced(make_catalog_df(spark, []))
    assert warehouse.table(REDUCED).isEmpty()
    assert warehouse.reduced_export().isEmpty()


def test_csv_is_comma_separated_and_quoted_without_a_header(spark, tmp_path):
    csv_write(
        make_catalog_df(spark, [(' Ash, the "Grey"', None, "a\\b")]), str(tmp_path)
    )
    assert read_sorted_lines(tmp_path) == ['" Ash, the ""Grey""","","a\\b"']


def test_scan_fails_on_malformed_record(spark, tmp_path):
    (tmp_path / "day.json").write_text(f'{{"name": "whole"}},\n{TRUNCATED_JSON}\n')
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        translations_scan(spark, str(tmp_path)).collect()


def test_rejected_snapshot_is_reported_without_affecting_valid_data(
    lines, warehouse, root
):
    first_load = lines(
        (MONDAY, "cards", '{"id": "a"},'),
        (TUESDAY, "cards", '{"id": "b"},'),
        (TUESDAY, "cards", "  "),
        (TUESDAY, "translations", TRUNCATED_JSON),
        (WEDNESDAY, "cards", TRUNCATED_JSON),
    )
    assert load_snapshots(warehouse, first_load, "cards") == {WEDNESDAY: 1}
    assert load_snapshots(
        warehouse, lines((TUESDAY, "cards", TRUNCATED_JSON)), "cards"
    ) == {TUESDAY: 1}
    assert collect_sorted_rows(
        warehouse.table("cards").select("id", "partition_day")
    ) == [("b", 4)]
    assert read_sorted_lines(root / "cards/2022/01/03") == ['{"id": "a"},']
    assert read_sorted_lines(root / "refused/cards/2022/01/05") == [TRUNCATED_JSON]


def test_reloading_snapshot_overwrites_only_its_partition(lines, warehouse, root):
    load_snapshots(
        warehouse,
        lines((MONDAY, "cards", '{"id": "a"}'), (TUESDAY, "cards", '{"id": "b"}')),
        "cards",
    )
    assert warehouse.table("cards").count() == 1
    load_snapshots(warehouse, lines((TUESDAY, "cards", '{"id": "c"}')), "cards")
    assert collect_sorted_rows(warehouse.table("cards").select("id")) == [("c",)]
    assert read_sorted_lines(root / "cards") == ['{"id": "a"}', '{"id": "c"}']


def test_quarantines_invalid_lines_unchanged_and_writes_valid_lines_as_standard_json(
    lines, tmp_path
):
    expected_faults = {
        " ": "blank",
        TRUNCATED_JSON: "broken",
        '{"id": null},': "no_id",
        '{"id": "a", "imageurl": null}': "key_case",
    }
    valid_rows = [
        (MONDAY, "cards", '{"id": 7, "foil": true},'),
        (TUESDAY, "translations", '{"cardid": "a,"}'),
    ]
    quarantine = quarantine_invalid_lines(
        lines(*valid_rows, *((MONDAY, "cards", text) for text in expected_faults)),
        str(tmp_path),
    )
    assert dict(quarantine.select("line_text", "fault").collect()) == expected_faults
    assert [json.loads(line) for line in read_sorted_lines(tmp_path / "clean")] == [
        {"cardid": "a,"},
        {"id": 7, "foil": True},
    ]
    assert (
        len(read_sorted_lines(tmp_path / "clean/kind=cards/run_date=2022-01-03")) == 1
    )


def test_embedded_line_breaks_do_not_split_valid_records(spark, table, tmp_path):
    texts = enumerate(['{"id":\r"a"},', '{"id":\n"b"}\r\n'])
    rows = [
        {"line_id": line_id, "run_date": MONDAY, "kind": "cards", "line_text": text}
        for line_id, text in texts
    ]
    lines = table("landed_lines", rows)
    warehouse = Warehouse(spark, str(tmp_path))
    assert load_snapshots(warehouse, lines, "cards") == {}
    assert collect_sorted_rows(warehouse.table("cards").select("id")) == [
        ("a",),
        ("b",),
    ]


def test_archive_writes_one_file_per_date_partition(spark, table, tmp_path):
    cards = table(
        "cards",
        [make_raw_row(day, id=str(i)) for day in (MONDAY, TUESDAY) for i in range(50)],
    )
    Warehouse(spark, str(tmp_path)).archive("cards", cards.repartition(6))
    assert len(list(tmp_path.glob("cards/**/part-*"))) == 2
