"""Compare shares computed by block matrix multiplication with a brute-force sum over all searches and names."""

import random
from collections import Counter

import pytest

from cardshelf.models.name_shares import NO_THEME, build_name_blocks, name_shares
from cardshelf.workspace import create_small_df


@pytest.mark.parametrize("pairs_per_block", [10, 1000])
def test_name_and_result_shares_match_brute_force(
    spark, configure, monkeypatch, pairs_per_block
):
    monkeypatch.setattr(
        "cardshelf.models.name_shares._PAIRS_PER_BLOCK", pairs_per_block
    )
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    # No synthetic search maps to the last result, so some blocks have no searches to count.
    rng = random.Random(1)
    names = [f"card {number:02}" for number in range(60)]
    names_by_result = dict(
        enumerate(
            [
                *(rng.sample(names[:30], rng.randint(1, 12)) for _ in range(10)),
                names[30:],
            ]
        )
    )
    searches = [(rng.randrange(4), rng.randrange(10)) for _ in range(25)]
    searches += [(NO_THEME, result) for _, result in searches]
    totals = Counter(theme for theme, _ in searches)
    expected = Counter()
    for theme, result in searches:
        for name in names_by_result[result]:
            expected[theme, name] += 1 / len(names_by_result[result]) / totals[theme]

    pairs = [
        (result, name, 1 / len(matches))
        for result, matches in names_by_result.items()
        for name in matches
    ]
    blocks = build_name_blocks(
        create_small_df(spark, pairs, "result bigint, search_name string, share double")
    )
    shares = name_shares(
        create_small_df(spark, searches, "theme int, result bigint"), blocks
    )
    actual = {
        (theme, name): share
        for theme, name, share in shares.of_themes(totals).collect()
    }
    assert actual == pytest.approx(dict(expected))

    cases = [
        (theme, result)
        for theme in range(5)
        for result in range(0, len(names_by_result), 2)
    ]
    result_shares = sorted(
        shares.of_results(
            create_small_df(spark, cases, "theme int, result bigint")
        ).collect()
    )
    assert [row[:2] for row in result_shares] == cases
    for theme, result, theme_share, overall_share in result_shares:
        assert theme_share == pytest.approx(
            sum(expected[theme, name] for name in names_by_result[result])
        )
        assert overall_share == pytest.approx(
            sum(expected[NO_THEME, name] for name in names_by_result[result])
        )
