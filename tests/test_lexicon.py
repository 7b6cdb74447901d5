"""Tests for building the lexicon in blocks."""

from cardshelf.models import lexicon
from cardshelf.plans.localization_sql import RULES_LEXICON
from cardshelf.sources.tables import read_snapshot
from cardshelf.workspace import store
from tests.awkward_tables import write_tables
from tests.comparison import assert_matches_sql
from tests.samples import MONDAY, make_raw_row


def test_blockwise_lexicon_matches_sql_without_storing_every_cooccurrence(
    spark, tmp_path, monkeypatch
):
    def make_text(prefix, pair_id):
        return " ".join(
            f"{prefix}{word_id}"
            for word_id in [
                *range(pair_id % 7, pair_id % 7 + 12),
                pair_id % 5,
                20 + pair_id,
            ]
        )

    def store_spy(df):
        stored_df = store(df)
        row_counts.append(stored_df.count())
        return stored_df

    pair_ids, row_counts = range(60), []
    cards = [
        make_raw_row(MONDAY, id=str(pair_id), text=make_text("word", pair_id))
        for pair_id in pair_ids
    ]
    translations = [
        make_raw_row(
            MONDAY,
            cardid=str(pair_id),
            language="German",
            text=make_text("wort", pair_id),
        )
        for pair_id in pair_ids
    ]
    data_dir = write_tables(tmp_path, {"cards": cards, "translations": translations})
    monkeypatch.setattr(lexicon, "store", store_spy)
    monkeypatch.setattr(lexicon, "MEETINGS_PER_BLOCK", 300, raising=False)
    assert_matches_sql(
        lexicon.build_rules_lexicon(*read_snapshot(spark, data_dir)),
        RULES_LEXICON,
        data_dir,
    )
    assert max(row_counts) < len(pair_ids) * 13 * 13 / 3
