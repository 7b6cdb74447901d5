"""Shared test helpers and three synthetic API pages that cover every branch of the refresh job."""

import contextlib
import io
import json
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cardshelf.functions.dates import partition_values
from cardshelf.workspace import create_small_df

MONDAY = date(2022, 1, 3)
TUESDAY = date(2022, 1, 4)
WEDNESDAY = date(2022, 1, 5)


def german(image_url: str) -> dict:
    """Build a German translation record in the API response format."""
    return {"language": "German", "imageUrl": image_url}


def page(*cards: dict) -> str:
    """Build the JSON body of a valid API page."""
    return json.dumps({"cards": cards})


FIRST_PAGE = page(
    {
        "id": "a1",
        "name": "Amber Knight",
        "multiverseid": "1301",
        "cmc": 3.0,
        "colors": ["W"],
        "legalities": [{"format": "Open", "legality": "Legal"}],
        "rulings": [{"year": 2020, "notes": [None, "undeclared"]}],
        "foreignNames": [
            german("de/9001") | {"multiverseid": 9001},
            {"language": "French", "imageUrl": "fr/9002"},
        ],
    },
    {
        "id": "a2",
        "name": 'Ash, the "Grey"',
        "multiverseid": 1302,
        "foreignNames": [german("de/3"), german("de/4")],
    },
    {"id": "a3", "name": "Bare Moor", "multiverseid": "77"},
    {
        "id": "a4",
        "name": "Blank Mask",
        "foreignNames": [
            german(""),
            {"language": "German"},
            {"language": "german", "imageUrl": "de/9005"},
        ],
    },
)
SECOND_PAGE = page(
    {"id": "a5", "name": "Æther Owl", "foreignNames": [german("de/9006")]},
    {
        "id": "a6",
        "name": "13 Bells",
        "multiverseid": "26",
        "foreignNames": [german("de/9007")],
    },
    {"id": "a7", "name": "Cold Well", "multiverseid": "79", "foreignNames": []},
    {
        "id": "a1",
        "name": "Amber Knight",
        "multiverseid": "1301",
        "foreignNames": [german("de/9001")],
    },
)
PAGES = [FIRST_PAGE, SECOND_PAGE, page()]

SERVED_ROWS = [
    ("13 Bells", "26", "de/9007"),
    ("Amber Knight", "1301", "de/9001"),
    ('Ash, the "Grey"', "1302", "de/3"),
    ('Ash, the "Grey"', "1302", "de/4"),
    ("Æther Owl", "", "de/9006"),
]


def make_catalog_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from catalog rows."""
    return create_small_df(
        spark, rows, "name string, multiverseid string, imageurl string"
    )


def make_raw_row(day: date, **values: object) -> dict:
    """Build a raw table row with the partition values for the given day."""
    return values | partition_values(day)


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order, with nulls first."""
    return sorted(
        (tuple(row) for row in df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def with_scan_counter(df: DataFrame) -> tuple[DataFrame, Callable[[], float]]:
    """Return a DataFrame with the same rows and a function that reports its scan count so far."""
    row_count = df.count()
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return (
        df.coalesce(1).mapInArrow(count_rows, df.schema),
        lambda: rows_read.value / row_count,
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()
