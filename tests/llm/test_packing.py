import math
from collections import Counter
from itertools import accumulate, combinations, groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cardshelf.llm.packing import assemble_sequences, best_two_fit, pack_pieces
from cardshelf.llm.tokenization import TextEncoder, default_tokenizer_path, tokenize
from cardshelf.workspace import create_small_df
from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_text
from tests.samples import collect_sorted_rows

FRAGMENTS = [*"  \n\t\xa0\u2003\u3000\x85\x1fa7é—😀.", "  ", "the", "'s"]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def both_encoders(request):
    tokenizer_json = (
        default_tokenizer_path().with_name(request.param).read_text(encoding="utf-8")
    )
    return TextEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def reference_packing(lengths, capacity):
    unpacked = sorted(lengths, reverse=True)
    while unpacked:
        sequence = []
        for length in list(unpacked):
            if sum(sequence) + length <= capacity:
                sequence.append(length)
                unpacked.remove(length)
        swap_capacity = capacity - sum(sequence[:-1])
        pairs = [
            pair
            for pair in combinations(unpacked, 2)
            if sequence[-1] < sum(pair) <= swap_capacity
        ]
        if len(sequence) > 1 and pairs:
            unpacked = sorted([*unpacked, sequence.pop()], reverse=True)
            for length in max(pairs, key=lambda pair: (sum(pair), min(pair))):
                sequence.append(length)
                unpacked.remove(length)
        yield sorted(sequence)


def expand_packing_plan(lengths, capacity):
    plan = best_two_fit(
        np.bincount(np.array(lengths, np.int64), minlength=capacity + 1)
    )
    return [
        sorted(Counter(pattern).elements())
        for pattern, repeats in plan
        for _ in range(repeats)
    ]


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.none()
        | st.lists(st.sampled_from([*FRAGMENTS, "<|endoftext|>"])).map("".join),
        min_size=1,
    )
)
def test_token_ids_match_reference_tokenizer(both_encoders, texts):
    encoder, tokenizer = both_encoders
    actual = [
        ids.tolist()
        for block in encoder.encode(pa.array(texts, pa.string()))
        for ids in block
    ]
    assert actual == [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.integers(1, 20), max_size=60))
def test_packing_plan_matches_sequential_reference(lengths):
    assert expand_packing_plan(lengths, 20) == list(reference_packing(lengths, 20))


def test_pair_swap_uses_fewer_sequences_than_greedy_packing():
    assert expand_packing_plan([5, 4, 4, 3, 2, 2], 10) == [[2, 3, 5], [2, 4, 4]]


def test_packing_plan_stays_small_for_billions_of_pieces():
    counts = np.random.default_rng(1).integers(1, 10**8, 2049) * (np.arange(2049) > 0)
    plan = list(best_two_fit(counts))
    assert len(plan) < 2 * 2048
    assert (
        sum(sum(pattern.values()) * repeats for pattern, repeats in plan)
        == counts.sum()
    )


def test_sequences_are_densely_packed_and_documents_round_trip(spark):
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                " a" * 63,
                " a" * 64,
                " a" * 127,
                generate_text(20_000, 1),
            ]
        ),
        (None, "no id"),
    ]
    rows += [(100 + seed, generate_text(seed % 30, seed)) for seed in range(200)]
    packed_df = pack_pieces(
        tokenize(documents(spark, rows), default_tokenizer_path(), 64), 64
    )
    sequences = {
        sequence_id: np.frombuffer(ids, "<u4").tolist()
        for sequence_id, ids, _ in assemble_sequences(packed_df).collect()
    }
    pieces = packed_df.orderBy("sequence_id", "offset").collect()
    tokenizer = Tokenizer.from_file(str(default_tokenizer_path()))

    for doc_id, text in rows:
        doc_pieces = sorted(
            (piece for piece in pieces if piece.doc_id == doc_id),
            key=lambda piece: piece.piece,
        )
        ids = [
            token
            for piece in doc_pieces
            for token in sequences[piece.sequence_id][piece.offset :][: piece.length]
        ]
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert all(piece.length == 64 for piece in doc_pieces[1:])
        assert [piece.start for piece in doc_pieces] == [
            0,
            *accumulate(piece.length for piece in doc_pieces[:-1]),
        ]
    for _, (*sequence_pieces,) in groupby(pieces, lambda piece: piece.sequence_id):
        assert [piece.offset for piece in sequence_pieces] == [
            0,
            *accumulate(piece.length for piece in sequence_pieces[:-1]),
        ]
    assert max(map(len, sequences.values())) == 64
    assert len(sequences) <= math.ceil(sum(piece.length for piece in pieces) / 64) + 2


def test_duplicate_pieces_get_distinct_positions_despite_column_name_collisions(spark):
    schema = "doc_id bigint, piece int, length int, rank string, offset string"
    pieces_df = create_small_df(spark, [(1, 0, 4, "r", "o")] * 5, schema)
    packed_df = pack_pieces(pieces_df, capacity=8).select(
        "rank", "sequence_id", "offset"
    )
    assert collect_sorted_rows(packed_df) == [
        ("r", 0, 0),
        ("r", 0, 4),
        ("r", 1, 0),
        ("r", 1, 4),
        ("r", 2, 0),
    ]


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="no length from 1 to 8"):
        pack_pieces(
            create_small_df(
                spark, [(1, 0, length)], "doc_id bigint, piece int, length int"
            ),
            capacity=8,
        )
