from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cardshelf.jobs.incremental import update_daily_sketches
from cardshelf.operators.sketches import catalog_counts, top_terms
from cardshelf.operators.snapshots import dated
from cardshelf.sources.tables import read_table


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, data_root, awkward_dir):
    return awkward_dir if request.param == "awkward" else str(data_root / "sf0.1")


def assert_top_terms_within_bounds(keystrokes):
    terms = (
        keystrokes.select("keystroke_id", "term")
        .distinct()
        .toArrow()["term"]
        .to_pylist()
    )
    exact_counts = Counter(term.lower() for term in terms if term)
    total = exact_counts.total()
    estimates = dict(top_terms(keystrokes).collect())
    assert {
        term for term, count in exact_counts.items() if count >= 0.002 * total
    } <= estimates.keys()
    assert all(exact_counts[term] >= 0.001 * total for term in estimates)
    assert all(
        abs(estimate - exact_counts[term]) <= 0.001 * total
        for term, estimate in estimates.items()
    )


def test_distinct_counts_are_within_five_percent(spark, data_dir, tmp_path):
    translations = read_table(spark, data_dir, "translations")
    grouped_rows = defaultdict(list)
    cumulative_images = defaultdict(set)
    expected = {}
    for row in (
        dated(translations)
        .select("snapshot_date", "language", "cardid", "imageurl")
        .collect()
    ):
        if row.language is not None and row.imageurl:
            grouped_rows[row.snapshot_date, row.language].append(row)
    for (day, language), rows in sorted(grouped_rows.items()):
        images = {row.imageurl for row in rows}
        cumulative_images[language] |= images
        counts = [
            len({row.cardid for row in rows} - {None}),
            len(images),
            len(cumulative_images[language]),
        ]
        expected[day, language] = (len(rows), pytest.approx(counts, rel=0.05, abs=2))

    estimates = catalog_counts(
        update_daily_sketches(translations, str(tmp_path))
    ).collect()
    assert {row[:2]: (row.row_count, list(row[3:])) for row in estimates} == expected


def test_top_terms_stay_within_error_bounds(spark, data_dir):
    assert_top_terms_within_bounds(read_table(spark, data_dir, "keystrokes"))


def test_top_terms_stay_within_error_bounds_when_sketch_overflows(spark, as_if_large):
    # 20 terms exactly at the 0.2% threshold, 20 just below the 0.1% threshold, and about 470,000 that occur once.
    term_sql = "CASE WHEN id < 20000 THEN id % 20 WHEN id < 29980 THEN 20 + id % 20 ELSE id END"
    keystrokes = spark.range(500_000).select(
        F.col("id").alias("keystroke_id"), F.expr(f"'T' || {term_sql} AS term")
    )
    assert_top_terms_within_bounds(keystrokes)
