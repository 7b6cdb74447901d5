from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pytest

from cardshelf.llm.arrays import Ragged
from cardshelf.llm.chunk_dedup import (
    GEAR,
    MAX_CHUNK_RADII,
    chunk_bounds,
    gear_hashes,
    remove_repeated_chunks,
)
from tests.llm.samples import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text
from tests.samples import collect_sorted_rows


def split_into_chunks(text):
    bounds = chunk_bounds(Ragged.of_texts(pa.array([text], pa.string())), radius=24)
    return [text.encode()[start:end] for start, end in pairwise(bounds)]


def reference_chunk_dedup(texts, min_run_bytes):
    seen = set()
    for text in texts:
        flagged_chunks = []
        for chunk in split_into_chunks(text or ""):
            flagged_chunks.append((chunk in seen, chunk))
            seen.add(chunk)
        runs = [
            (is_duplicate, b"".join(part for _, part in run))
            for is_duplicate, run in groupby(flagged_chunks, lambda pair: pair[0])
        ]
        yield text and b"".join(
            run
            for is_duplicate, run in runs
            if not is_duplicate or len(run) < min_run_bytes
        ).decode()


def test_gear_hashes_match_bytewise_rolling_hash():
    data = generate_text(50, 1).encode()
    expected = [0]
    for byte in data:
        expected.append(((expected[-1] << 1) + int(GEAR[byte])) % 2**16)
    assert gear_hashes(np.frombuffer(data, np.uint8)).tolist() == expected[1:]


def test_insertion_changes_only_nearby_chunks():
    text = generate_text(1000, 1)
    before = split_into_chunks(text)
    after = split_into_chunks(f"{text[:2000]}inserted{text[2000:]}")
    assert len(before) > 80 and len({len(chunk) for chunk in before}) > 20
    assert len(set(before) - set(after)) <= 3


@pytest.mark.parametrize(
    "text",
    ["a" * 5000, "x" + "😀" * 2000, generate_text(500, 1, "ru").replace(" ", "")],
    ids=len,
)
def test_chunks_respect_max_size_and_utf8_boundaries(text):
    assert "".join(chunk.decode() for chunk in split_into_chunks(text)) == text
    assert max(map(len, split_into_chunks(text))) <= MAX_CHUNK_RADII * 24


@pytest.mark.parametrize(("min_run_bytes", "batch_rows"), [(1, "2"), (96, "10000")])
def test_matches_sequential_reference(spark, configure, min_run_bytes, batch_rows):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    passage = generate_text(60, 0, "de")
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_text(seed, seed)} {passage} {generate_text(30, -seed - 99)}"
            for seed in range(1, 30)
        ),
    ]
    texts += [
        generate_text(200, 50),
        generate_text(200, 50),
        generate_text(80, 51) * 3,
        "ab" * 3000,
        generate_text(60_000, 52) + passage,
    ]
    cleaned = collect_by_id(
        remove_repeated_chunks(
            documents(spark, enumerate(texts)), min_run_bytes=min_run_bytes
        )
    )
    assert [row.text for row in cleaned] == list(
        reference_chunk_dedup(texts, min_run_bytes)
    )
    assert all(
        row.n_bytes - row.n_removed == len((row.text or "").encode()) for row in cleaned
    )


def test_removes_duplicate_fifty_word_passages_from_later_documents_and_keeps_unique_text(
    spark,
):
    texts = [
        f"{generate_text(40, doc_id)} {generate_text(51, 1000 + doc_id % 100)} {generate_text(40, 500 + doc_id)}"
        for doc_id in range(200)
    ]
    cleaned = collect_by_id(remove_repeated_chunks(documents(spark, enumerate(texts))))
    assert [row.text for row in cleaned[:100]] == texts[:100]
    assert all(
        row.n_removed > 0 and row.text.startswith(generate_text(40, row.doc_id))
        for row in cleaned[100:]
    )


def test_shortens_long_run_of_repeated_word(spark):
    text = f"{generate_text(40, 1)} {'and ' * 200}{generate_text(40, 2)}"
    (cleaned,) = remove_repeated_chunks(documents(spark, [(0, text)])).collect()
    assert cleaned.text.count("and ") < 60
    assert cleaned.text.startswith(generate_text(40, 1)) and cleaned.text.endswith(
        generate_text(40, 2)
    )


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    text = generate_text(100, 1)
    cleaned_df = remove_repeated_chunks(
        documents(spark, [(None, text), (7, text), (7, text), (8, text)])
    )
    assert collect_sorted_rows(cleaned_df.select("doc_id", "text")) == [
        (None, ""),
        (7, text),
        (7, text),
        (8, ""),
    ]


def test_removes_short_duplicate_only_when_it_is_the_entire_text(spark):
    short_texts = ["a", "naïve 😀", generate_text(40, 1)[:95]]
    long_text = f"{short_texts[-1]} {generate_text(40, 2)}"
    assert split_into_chunks(long_text)[0] == split_into_chunks(short_texts[-1])[0]
    cleaned = collect_by_id(
        remove_repeated_chunks(
            documents(
                spark, enumerate([*short_texts, *short_texts, long_text, "", "", None])
            )
        )
    )
    assert [row.text for row in cleaned] == [
        *short_texts,
        "",
        "",
        "",
        long_text,
        "",
        "",
        None,
    ]
    assert [row.n_removed for row in cleaned] == [0, 0, 0, 1, 11, 95, 0, 0, 0, 0]
