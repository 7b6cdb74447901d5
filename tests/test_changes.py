"""Tests for validity periods and snapshot gaps over a much longer date range than the sample tables cover."""

import random
from datetime import timedelta

import pytest

from cardshelf.plans import history, history_sql
from tests.awkward_tables import write_tables
from tests.comparison import assert_matches_sql
from tests.samples import MONDAY, make_raw_row


@pytest.mark.parametrize("snapshots", [64, 150])
def test_periods_and_gaps_match_sql_over_many_snapshots(spark, tmp_path, snapshots):
    rng = random.Random(1)
    days = [
        MONDAY + timedelta(days=offset)
        for offset in sorted(rng.sample(range(200), snapshots))
    ]
    days_by_card = {
        "always": days,
        "ends": [days[0], days[-1]],
        "once": days[63:64],
        "late": days[63:],
        "early": days[:63],
    }
    days_by_card |= {
        f"now and then {tenths}": rng.sample(days, snapshots * tenths // 10)
        for tenths in range(1, 10)
    }
    occurrences = [
        (day, card_id)
        for card_id, card_days in days_by_card.items()
        for day in card_days
    ]
    tables = {
        "cards": [make_raw_row(day, id=card_id) for day, card_id in occurrences],
        "translations": [
            make_raw_row(day, cardid=card_id, language="German", imageurl="i")
            for day, card_id in occurrences
        ],
    }
    data_dir = write_tables(tmp_path, tables)
    assert_matches_sql(
        history.image_history(spark, data_dir), history_sql.IMAGE_HISTORY, data_dir
    )
    assert_matches_sql(
        history.snapshot_dropouts(spark, data_dir),
        history_sql.SNAPSHOT_DROPOUTS,
        data_dir,
    )
