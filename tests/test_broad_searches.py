"""Tests for recommendations when every theme in the search log has a search matching the whole catalog."""

from dataclasses import replace
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cardshelf.models import recommendations
from cardshelf.workspace import shared_folder, store
from tests.samples import make_catalog_df

THEMES, NAMES = 10, 1000


@pytest.fixture
def log(spark, table):
    """Build a synthetic log where each session searches for all names, then three of its theme's twelve names."""
    start, rows = datetime(2022, 1, 1, tzinfo=UTC), []
    for session_id in range(24 * THEMES):
        session_index, theme = divmod(session_id, THEMES)
        terms = [
            "card",
            *(
                f"card {12 * theme + (session_index + offset) % 12:04}"
                for offset in range(3)
            ),
        ]
        for minute, term in enumerate(terms):
            typed_at = start + timedelta(minutes=minute)
            rows.append(
                {
                    "keystroke_id": len(rows),
                    "session_id": session_id,
                    "typed_at": typed_at,
                    "term": term,
                }
            )
    catalog_df = make_catalog_df(
        spark, [(f"Card {index:04}", "1", "i") for index in range(NAMES)]
    )
    return recommendations.build_search_log(table("keystrokes", rows), catalog_df)


def test_preserves_all_shares_without_storing_every_theme_name_pair(log, monkeypatch):
    def store_spy(df):
        stored_df = store(df)
        row_counts.append(stored_df.count())
        return stored_df

    row_counts = []
    monkeypatch.setattr(recommendations, "store", store_spy)
    shares_df = recommendations.learn(log).shares
    assert max(row_counts) <= NAMES < shares_df.count() / THEMES
    assert all(
        total == pytest.approx(1)
        for _, total in shares_df.groupBy("theme").sum("share").collect()
    )


def test_no_column_stores_every_theme_name_pair_even_in_arrays(spark, log):
    def get_max_column_value_count(table_path):
        footers = [pq.read_metadata(path) for path in table_path.glob("*.parquet")]
        row_groups = [
            footer.row_group(index)
            for footer in footers
            for index in range(footer.num_row_groups)
        ]
        return max(
            sum(group.column(column).num_values for group in row_groups)
            for column in range(footers[0].num_columns)
        )

    shared_dir = Path(shared_folder(spark))
    existing_tables = set(shared_dir.glob("table-*"))
    shares_df = recommendations.learn(log).shares
    assert (
        max(
            map(
                get_max_column_value_count,
                set(shared_dir.glob("table-*")) - existing_tables,
            )
        )
        < shares_df.count() / 5
    )


def test_theme_candidates_are_pruned_before_ranking(log, monkeypatch):
    def number_rows_spy(df, *args):
        row_counts.append(df.count())
        return original_number_rows(df, *args)

    recommender = replace(recommendations.learn(log), blend=0.5)
    sessions_df = log.searches.select("session_id").distinct()
    row_counts = []
    original_number_rows = recommendations.number_rows
    monkeypatch.setattr(recommendations, "number_rows", number_rows_spy)
    pruned_result = sorted(
        recommendations.recommend(log, recommender, sessions_df, 2).collect()
    )
    # A single score band disables pruning, so every list is ranked in full.
    monkeypatch.setattr(recommendations, "_BANDS_PER_DOUBLING", 0, raising=False)
    assert (
        sorted(recommendations.recommend(log, recommender, sessions_df, 2).collect())
        == pruned_result
    )
    assert row_counts[0] < row_counts[1] / 4


def test_recommendations_are_independent_of_block_count(log, monkeypatch):
    def train_and_recommend():
        recommender = recommendations.learn(log)
        sessions_df = log.searches.select("session_id").distinct()
        return recommender.blend, sorted(
            recommendations.recommend(
                log, replace(recommender, blend=0.5), sessions_df, 2
            ).collect()
        )

    single_block_result = train_and_recommend()
    monkeypatch.setattr("cardshelf.models.name_shares._PAIRS_PER_BLOCK", 50)
    assert train_and_recommend() == single_block_result
