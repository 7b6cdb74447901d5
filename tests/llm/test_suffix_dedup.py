import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardshelf.llm import suffix_dedup
from cardshelf.llm.arrays import Ragged
from cardshelf.llm.deep_shallow import rank_suffixes
from cardshelf.llm.suffix_dedup import remove_repeated_substrings
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    replace_words,
    generate_text,
)
from tests.samples import collect_sorted_rows


def reference_suffix_dedup(texts, window):
    """Yield (total bytes, removed bytes, removed span count, remainder) for each text."""
    texts = [(text or "").encode() for text in texts]
    counts = Counter(
        text[start : start + window]
        for text in texts
        for start in range(len(text) - window + 1)
    )
    for text in texts:
        duplicate_mask = np.zeros(len(text), bool)
        for start in range(len(text) - window + 1):
            if counts[text[start : start + window]] > 1:
                duplicate_mask[start : start + window] = True
        remainder = np.frombuffer(text, np.uint8)[~duplicate_mask].tobytes()
        yield len(text), len(text) - len(remainder), sum(
            removed for removed, _ in groupby(duplicate_mask.tolist())
        ), remainder


def run_suffix_dedup(spark, texts, window):
    rows = collect_by_id(
        remove_repeated_substrings(documents(spark, enumerate(texts)), window)
    )
    return [(row.n_bytes, row.n_removed, len(row.spans), row.remainder) for row in rows]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([b"\x00", b"a", b"\xff", b"ab" * 6, b"a" * 20]), max_size=30
    ),
    st.integers(1, 50),
)
def test_suffix_ranks_match_sorted_prefix_order(parts, depth):
    data = b"".join(parts)
    prefixes = [
        (start >= 9, data[start : start + depth])
        for start in range(len(data) - depth + 1)
    ]
    buckets = Ragged(
        np.arange(len(prefixes)), np.array([0, min(9, len(prefixes)), len(prefixes)])
    )
    ranks = rank_suffixes(np.frombuffer(data, np.uint8), buckets, depth)
    assert ranks.tolist() == list(map(sorted(prefixes).index, prefixes))


@pytest.mark.parametrize("bucket_suffixes", [2**16, 40])
def test_removes_exactly_the_repeated_windows(
    spark, monkeypatch, configure, bucket_suffixes
):
    monkeypatch.setattr(suffix_dedup, "MAX_BUCKET_SUFFIXES", bucket_suffixes)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    passage = generate_text(70, 0, "ru")
    line = generate_text(25, 1)
    text_to_split = generate_text(60, 2)
    texts = [
        f"{generate_text(40, seed)} {passage if seed % 2 else line} {generate_text(40, seed + 99)}"
        for seed in range(10, 50)
    ]
    texts += [
        f"{delimiter}{generate_text(99, size)[:size]}{delimiter}"
        for size in (199, 200, 201)
        for delimiter in "<>"
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        text_to_split,
        text_to_split[:150],
        text_to_split[150:300],
    ]
    texts += [
        "a" * 200,
        "b" * 201,
        "cd" * 900,
        generate_text(25, 3) * 3,
        generate_text(9, 6) * 5,
    ]
    texts += [
        generate_text(50_000, 4) + passage,
        generate_text(50_000, 4)[261_000:263_000],
        replace_words(generate_text(300, 5), 99),
        generate_text(300, 5),
    ]
    assert run_suffix_dedup(spark, texts, 200) == list(
        reference_suffix_dedup(texts, 200)
    )


@pytest.mark.parametrize("window", [1, 13, 24])
def test_small_windows_match_reference_on_two_letter_alphabet(
    spark, as_if_large, monkeypatch, window
):
    monkeypatch.setattr(suffix_dedup, "MAX_BUCKET_SUFFIXES", 200)
    rng = random.Random(window)
    texts = ["".join(rng.choices("aaab", k=rng.randrange(90))) for _ in range(60)]
    assert run_suffix_dedup(spark, texts, window) == list(
        reference_suffix_dedup(texts, window)
    )


def test_empties_all_duplicate_texts_and_keeps_rows_with_same_id_separate(spark):
    duplicate_text, unique_text, null_id_text = (
        generate_text(100, seed) for seed in range(3)
    )
    cleaned_df = remove_repeated_substrings(
        documents(
            spark,
            [
                (1, duplicate_text),
                (1, duplicate_text),
                (1, unique_text),
                (None, null_id_text),
                (None, duplicate_text),
            ],
        )
    )
    expected = [
        (None, b""),
        (None, null_id_text.encode()),
        (1, b""),
        (1, b""),
        (1, unique_text.encode()),
    ]
    assert collect_sorted_rows(cleaned_df.select("doc_id", "remainder")) == expected
