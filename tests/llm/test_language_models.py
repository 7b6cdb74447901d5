import math
import random
import re
from collections import Counter
from itertools import chain

import numpy as np
import pyarrow as pa
import pytest

from cardshelf.llm import context_mixing
from cardshelf.llm.arrays import Ragged
from cardshelf.llm.context_mixing import (
    code_lengths,
    train_context_model,
    score_contexts,
)
from cardshelf.llm.unigram import count_tokens, score_unigrams
from tests.llm.samples import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text

TRAINING_TEXTS = [*EDGE_CASE_TEXTS, *(generate_text(500, seed) for seed in range(40))]


def tokens_of(text):
    return [*(text or "").encode().lower().split(), None]


def compute_code_lengths(texts, model):
    return code_lengths(Ragged.of_texts(pa.array(texts, pa.binary())), model)


@pytest.fixture(scope="module")
def model(spark):
    return train_context_model(documents(spark, enumerate(TRAINING_TEXTS)))


@pytest.mark.parametrize("common_tokens", [0, 100, 2**18])
def test_unigram_scores_match_reference(spark, common_tokens):
    texts = [
        *TRAINING_TEXTS[:15],
        generate_text(300, 77).upper(),
        "unseen unseen words",
        generate_text(100_000, 78),
    ]
    counts = Counter(token for text in TRAINING_TEXTS for token in tokens_of(text))
    counts_df = count_tokens(documents(spark, enumerate(TRAINING_TEXTS)))
    scored_df = score_unigrams(
        documents(spark, enumerate(texts)), counts_df, common_tokens
    )
    for row, tokens in zip(
        collect_by_id(scored_df), map(tokens_of, texts), strict=True
    ):
        n_known = sum(token in counts for token in tokens)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (
            len(tokens),
            n_known,
            counts.total(),
        )
        expected = sum(
            math.log10((counts[token] + 1) / (counts.total() + len(counts) + 1))
            for token in tokens
        )
        assert row.base_score == pytest.approx(expected, rel=1e-9)


def test_empty_training_set_gives_uniform_probabilities_and_no_known_tokens(spark):
    empty_df = documents(spark, [])
    docs = documents(spark, enumerate([None, "abc d"]))
    rows = collect_by_id(
        score_unigrams(
            score_contexts(docs, train_context_model(empty_df)), count_tokens(empty_df)
        )
    )
    assert [row.n_tokens for row in rows] == [1, 3]
    assert {(row.n_known, row.train_tokens, row.base_score) for row in rows} == {
        (0, 0, 0)
    }
    assert [row.bits_per_byte for row in rows] == pytest.approx([8, 8])
    assert [row.score for row in rows] == pytest.approx(
        [math.log10(256**-1), math.log10(256**-6)]
    )


@pytest.mark.parametrize("prefix_bytes", [0, 3, 700])
def test_next_byte_probabilities_sum_to_one(model, monkeypatch, prefix_bytes):
    def compute_prefix_bits(data):
        if not data:
            return 0
        monkeypatch.setattr(context_mixing, "END_BYTE", data[-1])
        return compute_code_lengths([data[:-1]], model)[0]

    prefix = generate_text(200, 99).encode()[:prefix_bytes]
    prefix_bits = compute_prefix_bits(prefix)
    probabilities = [
        2 ** (prefix_bits - compute_prefix_bits(prefix + bytes([byte])))
        for byte in range(256)
    ]
    assert sum(probabilities) == pytest.approx(1, abs=1e-3)


def test_in_domain_text_compresses_better_than_shuffled_or_foreign_text(model):
    text = generate_text(400, 99)
    texts = [
        text.encode(),
        "".join(random.Random(1).sample(text, len(text))).encode(),
        generate_text(400, 99, "de").encode(),
    ]
    in_domain, shuffled, foreign = compute_code_lengths(texts, model) / [
        len(text) for text in texts
    ]
    assert in_domain < 2.6 and min(shuffled, foreign) > 2 * in_domain


@pytest.mark.parametrize("rate", ["_MIXER_RATE", "_MAP_RATE"])
def test_mixer_and_probability_map_each_adapt_to_out_of_domain_text(
    model, monkeypatch, rate
):
    texts = [generate_text(1000, 99, "de").encode()]
    default_rate = getattr(context_mixing, rate)
    monkeypatch.setattr(context_mixing, "_MIXER_RATE", 0)
    monkeypatch.setattr(context_mixing, "_MAP_RATE", 0)
    non_adaptive_bits = compute_code_lengths(texts, model)
    monkeypatch.setattr(context_mixing, rate, default_rate)
    assert compute_code_lengths(texts, model) < 0.95 * non_adaptive_bits


def test_scores_do_not_depend_on_other_texts_or_partitioning(spark, model):
    retrained_model = train_context_model(
        documents(spark, enumerate(TRAINING_TEXTS), partitions=1)
    )
    assert np.array_equal(model.cells, retrained_model.cells)
    texts = [
        *EDGE_CASE_TEXTS,
        "z" * 100_000,
        *(generate_text(n_words, n_words) for n_words in range(0, 600, 5)),
    ]
    unbatched_scores = [
        -compute_code_lengths([(text or "").encode()], model)[0] * math.log10(2)
        for text in texts
    ]
    scores = [
        row.score
        for row in collect_by_id(
            score_contexts(documents(spark, enumerate(texts), partitions=1), model)
        )
    ]
    assert scores == pytest.approx(unbatched_scores, rel=1e-5) and all(
        -math.inf < score < 0 for score in scores
    )


def random_characters(length, seed):
    """Generate a synthetic random string in which nearly every context is unique."""
    return "".join(
        random.Random(seed).choices("abcdefghijklmnopqrstuvwxyz0123456789é ", k=length)
    )


def extract_byte_contexts(text):
    """For each byte, yield a list with one (context, bit string) pair per default predictor."""
    data = bytes(6) + text.encode().lower() + b"\xff"
    for end in range(6, len(data)):
        word = re.split(rb"[\0- ]", data[end - 6 : end])[-1]
        yield [
            (context, f"{data[end]:08b}")
            for context in enumerate([data[end - 2 : end], data[end - 4 : end], word])
        ]


def test_counts_and_confidence_are_isolated_per_context(spark):
    training_texts = [random_characters(20_000, 1), generate_text(3000, 1)]
    counts = Counter()
    for text, copies in zip(training_texts, (30, 1), strict=True):
        for context, bits in chain.from_iterable(extract_byte_contexts(text)):
            for depth in range(9):
                counts[context, bits[:depth]] += copies

    def reference_bit_costs(text):
        for contexts in extract_byte_contexts(text):
            confidence_mask = sum(
                (counts[context, ""] >= 24) << predictor
                for predictor, (context, _) in enumerate(contexts)
            )
            for depth in range(8):
                totals, matches = (
                    np.array([counts[c, bits[:end]] for c, bits in contexts])
                    for end in (depth, depth + 1)
                )
                quantized_logits = np.rint(
                    12 * np.log((matches + 0.2) / (totals - matches + 0.2))
                ).clip(-127, 127)
                quantized_logits = (
                    quantized_logits if depth else 2 * np.trunc(quantized_logits / 2)
                )
                yield math.log2(
                    1
                    + math.exp(
                        -context_mixing._Mixer._prior(confidence_mask, 3)
                        @ quantized_logits
                        / 12
                    )
                )

    # These texts end before the first update of the mixer and the probability map.
    texts = [
        training_texts[0][:100],
        *(random_characters(100, seed) for seed in range(2, 8)),
        generate_text(40, 2)[:100],
    ]
    trained_model = train_context_model(
        documents(spark, enumerate([training_texts[0]] * 30 + [training_texts[1]]))
    )
    expected = [sum(reference_bit_costs(text)) for text in texts]
    assert compute_code_lengths(
        [text.encode() for text in texts], trained_model
    ) == pytest.approx(expected, rel=1e-5)


@pytest.mark.parametrize("common_cells", [0, 3000])
def test_joined_and_broadcast_contexts_give_same_scores(
    spark, as_if_large, model, common_cells
):
    split_model = train_context_model(
        documents(spark, enumerate(TRAINING_TEXTS)), common_cells=common_cells
    )
    assert len(split_model.cells) <= common_cells < len(model.cells)
    texts = [
        *TRAINING_TEXTS[:14],
        *TRAINING_TEXTS[:14],
        generate_text(50_000, 77),
        generate_text(100, 78, "de"),
        random_characters(500, 1),
    ]
    docs = documents(spark, enumerate(texts))
    joined_df = score_contexts(docs, split_model)
    broadcast_df = score_contexts(docs, model)
    assert joined_df.columns == broadcast_df.columns
    assert [row.score for row in collect_by_id(joined_df)] == pytest.approx(
        [row.score for row in collect_by_id(broadcast_df)], rel=1e-6
    )
    with pytest.raises(ValueError, match="rare contexts"):
        compute_code_lengths([b"a"], split_model)


def test_flushing_partial_counts_preserves_totals(monkeypatch):
    def collect_counts():
        counts = Counter()
        batches = (
            pa.record_batch({"text": [generate_text(300, seed).encode()]})
            for seed in range(9)
        )
        for batch in context_mixing._count_keys(batches, context_mixing.CONTEXTS):
            for row in batch.to_pylist():
                counts[row["predictor"], row["key"]] += row["count"]
        return counts

    single_flush_counts = collect_counts()
    monkeypatch.setattr(context_mixing, "_HELD_COUNTS", 2000)
    assert collect_counts() == single_flush_counts
