import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cardshelf.llm.arrays import (
    Ragged,
    count_prior_occurrences,
    sliding_hash,
    sliding_min,
    iter_text_blocks,
)
from cardshelf.llm.words import normalize_texts, split_words

property_settings = settings(deadline=None, database=None)
small_int_lists = st.lists(st.integers(0, 2), max_size=40)


@property_settings
@given(
    st.lists(st.none() | st.binary(max_size=20)), st.integers(1, 30), st.integers(1, 4)
)
def test_blocks_contain_each_text_once_and_respect_size_limits(
    texts, max_bytes, max_rows
):
    blocks = list(
        iter_text_blocks(
            pa.array([b"sliced off", *texts], pa.binary())[1:], max_bytes, max_rows
        )
    )
    assert [text.tobytes() for _, block in blocks for text in block] == [
        text or b"" for text in texts
    ]
    assert all(
        len(block) <= max_rows and (len(block.values) <= max_bytes or len(block) == 1)
        for _, block in blocks
    )


@property_settings
@given(small_int_lists, st.integers(1, 13))
def test_sliding_min_and_hash_match_window_contents(values, width):
    windows = [
        tuple(values[start : start + width]) for start in range(len(values) - width + 1)
    ]
    assert sliding_min(np.array(values), width).tolist() == [
        min(window) for window in windows
    ]
    hashes = sliding_hash(np.array(values), width).tolist()
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )


@property_settings
@given(small_int_lists)
def test_counts_prior_occurrences(values):
    expected = [values[:index].count(value) for index, value in enumerate(values)]
    assert count_prior_occurrences(np.array(values)).tolist() == expected


@property_settings
@given(st.lists(st.text("aZ9 _.\n\x00é😀", max_size=12), min_size=1))
def test_words_are_runs_of_digits_letters_and_non_ascii_characters(texts):
    expected_words = [
        re.findall(rb"[0-9a-z\x80-\xff]+", text.encode().lower()) for text in texts
    ]
    assert [split_words(text.encode()) for text in texts] == expected_words
    normalized = normalize_texts(Ragged.of_texts(pa.array(texts)))
    assert [text.tobytes() for text in normalized] == [
        b" ".join([b"", *words, b""]) for words in expected_words
    ]
