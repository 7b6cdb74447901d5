import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardshelf.llm.arrays import sliding_uint64_view
from cardshelf.llm.decontamination import find_contamination
from cardshelf.llm.wu_manber import PatternSet, ShiftTables
from cardshelf.workspace import create_small_df
from tests.llm.samples import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text
from tests.samples import get_physical_plan


def make_benchmark_df(spark, items):
    return create_small_df(spark, items, "item_id bigint, text string")


def tokenize(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_contamination_hits(text, items):
    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in ((item_id, tokenize(item)) for item_id, item in items):
        width = min(len(item), 10)
        ngrams = {
            tuple(item[start : start + width]) for start in range(len(item) - width + 1)
        } - {()}
        for start in range(len(words)):
            if tuple(words[start : start + width]) in ngrams:
                hit_positions.update(range(start, start + width))
                matched_ids.add(item_id)
    return (
        len(words),
        sorted(hit_positions),
        sorted(str(item_id) for item_id in matched_ids - {None}),
        bool(hit_positions),
    )


@settings(deadline=None, database=None)
@given(
    st.text("ab", max_size=30),
    st.integers(1, 30),
    st.lists(st.tuples(st.integers(0, 50), st.integers(1, 45))),
)
def test_finds_each_pattern_occurrence_exactly_once(base_text, repeats, spans):
    text = (base_text * repeats).encode()
    patterns = {
        text[start : start + length] or b"c" * length for start, length in spans
    }
    expected = [
        (offset, pattern)
        for offset in range(len(text))
        for pattern in patterns
        if text.startswith(pattern, offset)
    ]
    assert sorted(PatternSet(list(patterns)).find(text)) == sorted(expected)


def test_shift_table_skips_almost_all_positions():
    text = np.frombuffer(generate_text(5000, 1).encode(), np.uint8)
    tables = ShiftTables(
        [generate_text(20, seed).encode() for seed in range(2, 200)], reach=32, block=8
    )
    assert len(tables.stops(sliding_uint64_view(text))) < len(text) / 500


@pytest.mark.parametrize("shard_bytes", [2**27, 8000])
def test_hits_match_brute_force_reference(spark, shard_bytes):
    question = generate_text(30, 1).split()
    german_text = generate_text(25, 2, "de")
    items = [
        (9, " ".join(question)),
        (10, " ".join(question[5:])),
        (2, german_text),
        (2, german_text),
        (3, "Two words"),
    ]
    items += [(4, "x"), (5, None), (6, "..."), (None, "no id at all"), (7, "la " * 12)]
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(question[:9]),
        " ".join(question[9:18]),
        ",\n".join(question[3:16]).upper(),
    ]
    texts += [
        f"{generate_text(20, 3)} {german_text} two-words {german_text}",
        "two wordsmith",
        "No ID at all!",
        "la " * 30,
    ]
    texts += [
        f"{generate_text(200_000, 4)} {german_text}",
        "x" + " ".join(question[:10]),
    ]
    result_df = find_contamination(
        documents(spark, enumerate(texts)),
        make_benchmark_df(spark, items),
        shard_bytes=shard_bytes,
    )
    actual = [
        (row.n_words, row.hit_words, row.item_ids, row.contaminated)
        for row in collect_by_id(result_df.drop("text"))
    ]
    assert actual == [reference_contamination_hits(text, items) for text in texts]


def test_empty_benchmark_produces_no_hits_and_no_corpus_shuffle(spark):
    result_df = find_contamination(
        create_small_df(spark, [(0, "a b")], "doc_id bigint, text string"),
        make_benchmark_df(spark, []),
    )
    assert [(row.n_words, row.contaminated) for row in result_df.collect()] == [
        (2, False)
    ]
    assert "Exchange" not in get_physical_plan(result_df)
