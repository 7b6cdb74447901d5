import random

import pytest
from pyspark.sql import functions as F

from cardshelf.operators.ordering import find_runs, number_rows
from cardshelf.workspace import create_small_df
from tests.samples import collect_sorted_rows


@pytest.mark.parametrize("size", [0, 1, 5, 1000])
def test_rows_are_numbered_without_gaps_across_ranges(spark, as_if_large, size):
    numbered_df = number_rows(
        spark.range(size).repartition(5), [F.desc("id")], "number"
    )
    assert collect_sorted_rows(numbered_df) == [
        (number, size - number) for number in range(1, size + 1)
    ]


@pytest.mark.parametrize("density", [0.01, 0.3, 0.8, 1.0])
@pytest.mark.parametrize(
    "range_width", [2, 7, 1000], ids=["tiny ranges", "small ranges", "one hot range"]
)
def test_runs_match_sequential_scan_of_sorted_rows(
    spark, as_if_large, density, range_width
):
    rng = random.Random(1)
    values = [value for value in range(600) if rng.random() < density]
    expected_runs = []
    for value in values:
        if expected_runs and value - expected_runs[-1][-1] <= 3:
            expected_runs[-1].append(value)
        else:
            expected_runs.append([value])

    runs_df = find_runs(
        create_small_df(
            spark,
            [(value,) for value in rng.sample(values, k=len(values)) + values[::5]],
            "value int",
        ),
        ["value"],
        continues=lambda previous, row: row["value"] - previous["value"] <= 3,
        count_steps={
            "jumps": lambda previous, row: row["value"] - previous["value"] > 1
        },
        natural_range=F.floor(F.col("value") / range_width),
    )
    assert collect_sorted_rows(
        runs_df.select("first.value", "last.value", "length", "jumps")
    ) == [
        (run[0], run[-1], len(run), sum(value + 1 not in run for value in run[:-1]))
        for run in expected_runs
    ]
