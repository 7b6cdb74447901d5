"""Check physical plans for performance problems that small inputs would not reveal."""

import re

import pytest
from cardshelf.operators import localization
from cardshelf.operators.search import classify_terms, search
from cardshelf.operators.snapshots import snapshot_select
from cardshelf.operators.typeahead import autocomplete_index
from cardshelf.plans.registry import QUERIES
from cardshelf.sources.daily_table import DailyTable
from cardshelf.sources.jdbc import jdbc_scan, serving_table_replace
from cardshelf.sources.tables import read_table
from cardshelf.sources.warehouse import Warehouse
from tests.awkward_tables import write_tables
from tests.samples import (
    MONDAY,
    SERVED_ROWS,
    TUESDAY,
    make_catalog_df,
    make_raw_row,
    get_physical_plan,
    collect_sorted_rows,
)


@pytest.fixture
def plan(spark, data_root):
    return lambda name: get_physical_plan(
        QUERIES[name](spark, str(data_root / "sf0.001"))
    )


def shuffled_columns(plan):
    return re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)


def test_numeric_search_filter_is_pushed_down(spark, serving, plan):
    assert "StringStartsWith(multiverseid,12)" in plan("search_by_id")
    serving_table_replace(make_catalog_df(spark, SERVED_ROWS), serving)
    matches_df = search(jdbc_scan(spark, serving), "0x0D")
    assert "StringStartsWith(multiverseid,13)" in get_physical_plan(matches_df)
    assert matches_df.count() == 3


def test_selecting_a_day_prunes_partitions(spark, table, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.archive(
        "cards",
        table("cards", [make_raw_row(MONDAY, id="a"), make_raw_row(TUESDAY, id="b")]),
    )
    files = snapshot_select(warehouse.table("cards"), TUESDAY).inputFiles()
    assert files
    assert all("/2022/01/04/" in file for file in files)


def test_join_prunes_columns_and_pushes_down_date_filter(plan):
    plan_text = plan("project_reduced")
    assert "EqualTo(partition_day,3)" in plan_text
    assert re.findall(r"ReadSchema: struct<(.*?),partition_year", plan_text) == [
        "imageurl:string,cardid:string",
        "id:string,name:string,multiverseid:string",
    ]


@pytest.mark.parametrize(
    "name",
    [
        "page_audit",
        "page_refetch_ranges",
        "fetch_health",
        "page_overlaps",
        "field_census",
        "card_sightings",
    ],
)
def test_page_bodies_are_never_shuffled(as_if_large, plan, name):
    shuffles = shuffled_columns(plan(name))
    assert shuffles
    assert not any(re.search(r"(^|, )body#", columns) for columns in shuffles)


@pytest.mark.parametrize("name", ["search_batch", "keystroke_hits", "search_as_of"])
def test_lookups_use_equi_joins_without_python_udfs(as_if_large, plan, name):
    assert not re.search("NestedLoop|Cartesian|Python", plan(name))


def test_top_k_limit_is_applied_before_shuffle(spark, data_root):
    plan_text = get_physical_plan(
        autocomplete_index(
            read_table(spark, str(data_root / "sf0.001"), "serving_cards")
        )
    )
    assert re.search(
        r"WindowGroupLimit\nInput .*\nArguments: .*, 10, Partial", plan_text
    )


@pytest.mark.parametrize(
    "name",
    [
        "approx_catalog_counts",
        "catalog_backfill",
        "card_warehouse_load",
        "snapshot_compaction",
    ],
)
def test_incremental_run_pushes_date_filter_into_every_raw_table_scan(
    spark, tmp_path, monkeypatch, name
):
    def run_query(days):
        translations = [
            make_raw_row(day, cardid="a", language="German", imageurl=str(day))
            for day in days
        ]
        data_dir = write_tables(
            tmp_path,
            {
                "cards": [make_raw_row(day, id="a") for day in days],
                "translations": translations,
            },
        )
        QUERIES[name](spark, data_dir, root=f"{tmp_path}/root")

    run_query([MONDAY])
    plans, original_put = [], DailyTable.put
    monkeypatch.setattr(
        DailyTable,
        "put",
        lambda *args: plans.append(get_physical_plan(args[-1])) or original_put(*args),
    )
    run_query([MONDAY, TUESDAY])
    scans = re.findall(r"/(?:cards|translations)\.parquet\]\n(.*)", "".join(plans))
    assert scans
    assert all(
        re.findall(r"EqualTo\(partition_day,(\d+)\)", filters) == ["4"]
        for filters in scans
    )


def test_filter_is_pushed_through_classification_of_regular_terms(spark, data_root):
    terms = classify_terms(
        read_table(spark, str(data_root / "sf0.001"), "search_terms")
    )
    assert "EqualTo(term_id,7)" in get_physical_plan(terms.filter("term_id = 7"))


def test_chunking_language_list_does_not_change_coverage(
    spark, awkward_dir, monkeypatch
):
    unchunked_rows = collect_sorted_rows(
        QUERIES["translation_coverage"](spark, awkward_dir)
    )
    monkeypatch.setattr(localization, "MAX_LANGUAGE_LIST_BYTES", 50)
    assert (
        collect_sorted_rows(QUERIES["translation_coverage"](spark, awkward_dir))
        == unchunked_rows
        != []
    )
