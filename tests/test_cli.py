import json
from datetime import UTC, datetime

import pytest

from cardshelf.cli import main
from cardshelf.plans.registry import QUERIES
from tests.awkward_tables import write_tables
from tests.samples import (
    MONDAY,
    PAGES,
    SERVED_ROWS,
    TUESDAY,
    make_catalog_df,
    make_raw_row,
    collect_sorted_rows,
)


def test_refresh_then_search(spark, serving, tmp_path, capsys):
    for page_number, body in enumerate(PAGES, start=1):
        (tmp_path / f"{page_number}.json").write_text(body)
    db_args = ["--jdbc-url", serving.url, "--table", serving.name]
    url_template = f"{tmp_path.as_uri()}/{{page}}.json"
    refresh_args = [
        "refresh",
        "--url-template",
        url_template,
        "--root",
        f"{tmp_path}/root",
        *db_args,
    ]

    assert main([*refresh_args, "--last-page", "3", "--date", "2022-01-03"]) == 0
    assert json.loads(capsys.readouterr().out)["serving_rows"] == 8

    (tmp_path / "4.json").write_text("<html>")
    assert main([*refresh_args, "--last-page", "4"]) == 1
    assert json.loads(capsys.readouterr().out)["outcome"] == "bad_page"

    republish_args = ["republish", "--root", f"{tmp_path}/root", *db_args]
    assert main([*republish_args, "--date", "2022-01-02"]) == 1
    assert main([*republish_args, "--date", "2022-01-03"]) == 0
    assert json.loads(capsys.readouterr().out)["serving_rows"] == 8

    assert main(["search", "AMB", *db_args]) == 0
    assert capsys.readouterr().out.count("Amber Knight") == 1


def test_run_writes_full_query_result(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.001")
    output_dir = str(tmp_path / "result")
    assert (
        main(["run", "term_modes", "--data-dir", data_dir, "--output", output_dir]) == 0
    )
    assert (
        spark.read.parquet(output_dir).count()
        == QUERIES["term_modes"](spark, data_dir).count()
    )


def test_run_resumes_from_state_in_root_dir(spark, tmp_path):
    for day in (MONDAY, TUESDAY):
        data_dir = write_tables(tmp_path, {"cards": [make_raw_row(day, id="a")]})
        path_args = [
            "--data-dir",
            data_dir,
            "--root",
            str(tmp_path),
            "--output",
            f"{tmp_path}/{day}",
        ]
        assert main(["run", "card_master_upsert", *path_args]) == 0
    master_df = spark.read.parquet(f"{tmp_path}/{TUESDAY}")
    assert collect_sorted_rows(master_df.select("first_seen", "last_seen")) == [
        (MONDAY, TUESDAY)
    ]


def test_stream_processes_available_input(spark, table, tmp_path, capsys):
    noon = datetime(2022, 1, 3, 12, tzinfo=UTC)
    terms = enumerate(["amber", "zebra"] * 3)
    keystrokes = [
        {"keystroke_id": n, "typed_at": noon, "received_at": noon, "term": term}
        for n, term in terms
    ]
    table("keystrokes", keystrokes).write.parquet(f"{tmp_path}/inbox/keystrokes")
    make_catalog_df(spark, SERVED_ROWS).write.parquet(f"{tmp_path}/inbox/serving_cards")
    assert (
        main(
            [
                "stream",
                "search_misses",
                "--inbox",
                f"{tmp_path}/inbox",
                "--root",
                str(tmp_path),
            ]
        )
        == 0
    )
    output = capsys.readouterr().out
    assert "zebra" in output
    assert "amber" not in output


def test_list_prints_every_registered_query(capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )
