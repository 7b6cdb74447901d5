import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from cardshelf.llm.arrays import hash_integers
from cardshelf.llm.cuckoo import CuckooFilter
from cardshelf.llm.line_dedup import LineIndex, remove_frequent_lines
from cardshelf.sources.storage import ProgressCheckpoint
from cardshelf.workspace import create_small_df
from tests.llm.samples import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text
from tests.samples import collect_sorted_rows


def corpus(size):
    rng = random.Random(1)
    lines = [generate_text(3, seed) for seed in range(60)] + [
        "",
        " ",
        "é",
        "É",
        "Ok",
        " OK\r",
        "\xa0ok",
    ]
    return [
        *EDGE_CASE_TEXTS,
        *(
            "\n".join([generate_text(5, 100 + seed), *rng.choices(lines, k=8)])
            for seed in range(size)
        ),
    ]


def reference_line_dedup(texts, indexed_texts, min_documents, min_key_chars=1):
    def normalize(line):
        return line.strip(" \t\n\v\f\r").encode().lower().decode()

    counts = Counter(
        key
        for text in indexed_texts
        for key in set(map(normalize, (text or "").split("\n")))
    )
    for text in texts:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if counts[normalize(line)] < min_documents
            or len(normalize(line)) < min_key_chars
        ]
        yield text and "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines)


def collect_results(cleaned_df):
    return [(row.text, row.n_lines, row.n_dropped) for row in collect_by_id(cleaned_df)]


def test_cuckoo_filter_supports_lookup_and_delete_with_few_false_positives():
    members, non_members = np.split(hash_integers(np.arange(110_000)), [10_000])
    cuckoo_filter = CuckooFilter.from_bytes(CuckooFilter.of(members).to_bytes())
    assert (
        cuckoo_filter.contains(members).all()
        and cuckoo_filter.contains(non_members).sum() < 20
    )
    cuckoo_filter.delete(members[:5000])
    assert (
        cuckoo_filter.contains(members[5000:]).all()
        and cuckoo_filter.contains(members[:5000]).sum() < 5
    )
    with pytest.raises(KeyError):
        cuckoo_filter.delete(non_members[:10])


def test_cuckoo_filter_reaches_high_load_factor_and_reports_overflow():
    cuckoo_filter = CuckooFilter(np.zeros(1024, np.uint16))
    hashes = hash_integers(np.arange(1100))
    assert (
        cuckoo_filter.insert(hashes[:950])
        and cuckoo_filter.contains(hashes[:950]).all()
    )
    assert not cuckoo_filter.insert(hashes[950:])


@pytest.mark.parametrize("min_key_chars", [0, 1, 2])
def test_remove_frequent_lines_matches_reference(spark, as_if_large, min_key_chars):
    texts = [*corpus(80), "ok\n" * 100_000]
    cleaned_df = remove_frequent_lines(
        documents(spark, enumerate(texts)), min_key_chars=min_key_chars
    )
    assert collect_results(cleaned_df) == list(
        reference_line_dedup(texts, texts, 10, min_key_chars)
    )


def test_incremental_inserts_and_deletes_match_full_rebuild(spark, tmp_path):
    texts = corpus(50)
    docs = documents(spark, enumerate(texts))

    def assert_matches_reference(indexed_ids, **options):
        reopened = LineIndex(spark, str(tmp_path), min_documents=4, shards=3)
        indexed_texts = [texts[doc_id] for doc_id in indexed_ids]
        assert collect_results(reopened.clean(docs, **options)) == list(
            reference_line_dedup(texts, indexed_texts, 4)
        )

    index = LineIndex(spark, str(tmp_path), min_documents=4, shards=3)
    assert_matches_reference([])
    index.insert(docs.filter("doc_id < 22"))
    assert_matches_reference(range(22))
    index.insert(docs.filter("doc_id >= 15"))
    assert_matches_reference(range(60))
    assert_matches_reference(range(60), filter_bytes=200)
    index.delete(spark.range(30, 100).toDF("doc_id"))
    assert_matches_reference(range(30))
    index.compact()
    index.insert(docs.filter("doc_id >= 50"))
    assert_matches_reference([*range(30), *range(50, 60)])
    index.delete(docs)
    assert index.reference_counts().isEmpty()


def test_duplicate_rows_count_once_and_null_id_can_be_deleted(spark, tmp_path):
    docs = documents(spark, [(1, "x\na"), (1, "x\na"), (1, "x\nb"), (None, "x\nc")])
    index = LineIndex(spark, str(tmp_path), min_documents=3)
    index.insert(docs)
    assert collect_sorted_rows(index.clean(docs).select("doc_id", "text")) == [
        (None, "c"),
        (1, "a"),
        (1, "a"),
        (1, "b"),
    ]
    index.delete(create_small_df(spark, [(None,), (None,)], "doc_id bigint"))
    assert collect_sorted_rows(
        index.clean(docs).select("doc_id", "text")
    ) == collect_sorted_rows(docs)


def test_interrupted_insert_leaves_index_unchanged(spark, tmp_path, monkeypatch):
    index = LineIndex(spark, str(tmp_path))
    docs = documents(spark, [(1, "x")])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(ProgressCheckpoint, "save", lambda *_: 1 / 0)
        index.insert(docs)
    assert index.reference_counts().isEmpty()
    index.insert(docs)
    assert collect_sorted_rows(index.reference_counts().select("refs")) == [(1,)]
    with pytest.raises(ValueError, match="built with"):
        LineIndex(spark, str(tmp_path), min_documents=2)


def test_exact_lookup_rejects_filter_false_positives(spark, tmp_path):
    lines = [f"line {i}" for i in range(300_000)]
    hashes = np.array(
        [xxhash.xxh3_128_intdigest(line) % 2**64 for line in lines], np.uint64
    )
    frequent_line, false_positive, *_ = (
        lines[i] for i in np.flatnonzero(CuckooFilter.of(hashes[:1]).contains(hashes))
    )
    docs = documents(
        spark, enumerate([frequent_line, f"{frequent_line}\n{false_positive}"])
    )
    index = LineIndex(spark, str(tmp_path), min_documents=2, shards=1)
    index.insert(docs)
    assert collect_results(index.clean(docs)) == [("", 1, 1), (false_positive, 2, 1)]
