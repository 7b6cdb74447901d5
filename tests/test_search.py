import random
import unicodedata
from collections import defaultdict
from itertools import filterfalse

import pytest

from cardshelf.operators.catalog import group_by_collation, deduplicate_rows
from cardshelf.operators.search import classify_terms, search, search_batch
from cardshelf.operators.typeahead import spelling_suggestions
from cardshelf.workspace import create_small_df
from tests.samples import SERVED_ROWS, make_catalog_df, collect_sorted_rows

# (term, expected mode, expected prefix, expected number of matches in SERVED_ROWS)
CASES = [
    (None, "empty", None, 0),
    ("", "empty", None, 0),
    ("a", "name", "a", 3),
    ("AMBER", "name", "amber", 1),
    ("æ", "name", "æ", 1),
    ("knight", "name", "knight", 0),
    (" amber", "name", " amber", 0),
    ("a%", "name", "a%", 0),
    ("13 b", "name", "13 b", 1),
    ("1d", "name", "1d", 0),
    ("NaN", "name", "nan", 0),
    ("inf", "name", "inf", 0),
    ("-0x1A", "name", "-0x1a", 0),
    ("0x", "name", "0x", 0),
    ("１３", "name", "１３", 0),
    ("İΣ", "name", "i\u0307ς", 0),
    ("13", "id", "13", 3),
    ("001301", "id", "1301", 1),
    (" 13 ", "id", "13", 3),
    ("\u00a013\u3000\n", "id", "13", 3),
    ("\ufeff13", "id", "13", 3),
    ("\x8513", "name", "\x8513", 0),
    ("0x" + "f" * 20 + "g", "name", "0x" + "f" * 20 + "g", 0),
    ("+13", "id", "13", 3),
    ("-13", "id", "-13", 0),
    ("-0", "id", "0", 0),
    ("13.9", "id", "13", 3),
    ("2e3", "id", "2", 1),
    ("0x1A", "id", "26", 1),
    ("0X" + "0" * 30 + "1a", "id", "26", 1),
    ("0x" + "0" * 30, "id", "0", 0),
    ("0b11", "id", "0", 0),
    (".5", "id", "NaN", 0),
    (" ", "id", "NaN", 0),
    ("Infinity", "id", "NaN", 0),
]


def make_terms_df(spark, terms):
    return create_small_df(spark, enumerate(terms), "term_id bigint, term string")


def test_term_classification_follows_javascript_number_parsing(spark):
    classified = collect_sorted_rows(
        classify_terms(make_terms_df(spark, [case[0] for case in CASES]))
    )
    assert [row[1:] for row in classified] == [case[:3] for case in CASES]


def test_hex_terms_of_any_length_are_parsed_without_precision_loss(spark):
    rng = random.Random(1)
    numbers = [rng.getrandbits(bits) for bits in range(40, 600, 7)] + [
        2**64 - 1,
        2**64,
        10**36,
        10**36 - 1,
    ]
    classified = collect_sorted_rows(
        classify_terms(make_terms_df(spark, map(hex, numbers)))
    )
    assert [row[3] for row in classified] == [str(number) for number in numbers]


def test_very_long_terms_are_classified_without_truncation(spark):
    terms = [hex(10**50_000), "7" * 100_000, "7" * 100_000 + "X", " " * 100_000 + "X"]
    prefixes = [
        row[3]
        for row in collect_sorted_rows(classify_terms(make_terms_df(spark, terms)))
    ]
    assert prefixes == ["1" + "0" * 50_000, *(term.lower() for term in terms[1:])]


def test_batch_search_matches_individual_searches(spark):
    catalog_df = make_catalog_df(spark, [*SERVED_ROWS, (None, None, "de/0")])
    batch_results = collect_sorted_rows(
        search_batch(catalog_df, make_terms_df(spark, [case[0] for case in CASES]))
    )
    for term_id, (term, _, _, expected_count) in enumerate(CASES):
        matches = collect_sorted_rows(search(catalog_df, term))
        assert len(matches) == expected_count, term
        assert matches == [row[2:] for row in batch_results if row[0] == term_id]


@pytest.mark.parametrize("letters", ["ab", "abcé🕯"])
def test_suggestions_match_brute_force_at_edit_distance_one(
    spark, table, as_if_large, letters
):
    rng = random.Random(2)
    names = {
        "".join(rng.choices(letters, k=rng.randint(1, 9)))
        for _ in range(25 * len(letters))
    }
    terms = ["".join(rng.choices(letters, k=rng.randint(3, 11))) for _ in range(1500)]

    def count_matches(prefix):
        return sum(name.startswith(prefix) for name in names)

    expected = []
    for typo in sorted(
        term for term in set(terms) if len(term) >= 4 and not count_matches(term)
    ):
        positions = range(len(typo) + 1)
        edits = {
            typo[:pos] + char + typo[pos + delete_count :]
            for pos in positions
            for delete_count in (0, 1)
            for char in ["", *letters]
        }
        suggestion = min(
            edits, key=lambda edit: (-count_matches(edit), -len(edit), edit)
        )
        if count_matches(suggestion):
            expected.append(
                (typo, suggestion, count_matches(suggestion), terms.count(typo))
            )

    keystrokes = table(
        "keystrokes",
        [{"keystroke_id": number, "term": term} for number, term in enumerate(terms)],
    )
    catalog_df = make_catalog_df(spark, [(name.upper(), "1", "i") for name in names])
    assert len(expected) > 100
    assert collect_sorted_rows(spelling_suggestions(keystrokes, catalog_df)) == expected


def test_collation_groups_match_python_case_and_accent_folding(spark):
    def fold_case_and_accents(text):
        return text and "".join(
            filterfalse(
                unicodedata.combining, unicodedata.normalize("NFD", text.casefold())
            )
        )

    rng = random.Random(3)
    names = [
        None,
        "",
        "Séance",
        "SEANCE",
        "se\u0301ance",
        "Seance ",
        "Se-ance",
        "Straße",
        "STRASSE",
    ]
    rows = [
        (
            rng.choice(names),
            rng.choice([None, "", "1"]),
            rng.choice(["i/a", "I/Á", "i/b"]),
        )
        for _ in range(300)
    ]
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(map(fold_case_and_accents, row))].append(row)

    catalog_df = make_catalog_df(spark, rows)
    expected = {
        (*min(members), len(members), len(set(members))) for members in groups.values()
    }
    assert set(collect_sorted_rows(group_by_collation(catalog_df))) == expected
    assert set(
        collect_sorted_rows(deduplicate_rows(catalog_df, collation="UNICODE_CI_AI"))
    ) == {row[:3] for row in expected}
