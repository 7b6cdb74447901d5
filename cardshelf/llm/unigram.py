"""A baseline unigram language model with add-one (Laplace) smoothing over exact word counts."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardshelf.llm.arrays import (
    Ragged,
    lengths_to_bounds,
    struct_array,
    iter_text_blocks,
)
from cardshelf.llm.corpus import materialize_with_row_ids, text_bytes
from cardshelf.workspace import store

# Appended to every text. It cannot collide with a word, because words are never empty.
END_TOKEN = b""

# Longer tokens are never broadcast, which bounds the size of the broadcast table.
_MAX_COMMON_TOKEN_BYTES = 64
_BLOCK_BYTES = 2**22
_BLOCK_ROWS = 2**16
_LOOKUP_SCHEMA = "n_tokens bigint, n_known bigint, log_counts double, rare array<struct<token:binary, times:bigint>>"


def count_tokens(docs: DataFrame) -> DataFrame:
    """Count token occurrences and return a stored table of ``token`` and ``count``.

    A text's tokens are its words, split on ASCII whitespace with A-Z lowercased, followed by ``END_TOKEN``.
    """
    partial_counts = docs.select(text_bytes()).mapInArrow(
        _count_batches, "token binary, count bigint"
    )
    return store(partial_counts.groupBy("token").agg(F.sum("count").alias("count")))


def score_unigrams(
    docs: DataFrame, counts: DataFrame, max_broadcast_tokens: int = 2**18
) -> DataFrame:
    """Score each text with add-one smoothing over ``counts``, which has N total tokens and vocabulary size V.

    Replaces ``text`` with ``n_tokens``, ``n_known`` (in-vocabulary tokens), ``train_tokens`` (N) and
    ``base_score``, the sum of ``log10((count + 1) / (N + V + 1))``. Null or empty text is scored as
    just the end token.

    Args:
        max_broadcast_tokens: the maximum number of frequent tokens whose counts are broadcast. All
            other tokens are looked up with a join, so the hot keys cannot skew it.
    """
    total_tokens, vocab_size = counts.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
    ).first()
    short_tokens = counts.filter(F.length("token") <= _MAX_COMMON_TOKEN_BYTES)
    common_bc = docs.sparkSession.sparkContext.broadcast(
        _select_most_frequent(short_tokens, max_broadcast_tokens).toArrow()
    )

    @F.arrow_udf(_LOOKUP_SCHEMA)
    def lookup_udf(texts: pa.Array) -> pa.Array:
        blocks = iter_text_blocks(texts, _BLOCK_BYTES, _BLOCK_ROWS)
        return pa.concat_arrays(
            [_lookup_common_tokens(block, common_bc.value) for _, block in blocks]
        )

    # Nest the passthrough columns in a struct to avoid name collisions with the lookup columns.
    passthrough = F.struct("*").dropFields("text").alias("others")
    texts = materialize_with_row_ids(
        docs.select(passthrough, lookup_udf(text_bytes()).alias("found")).select(
            "others", "found.*"
        )
    )
    rare_stats = (
        texts.select("row", F.inline("rare"))
        .join(counts, "token")
        .groupBy("row")
        .agg(
            F.sum("times").alias("rare_known"),
            F.sum(F.col("times") * F.log10(F.col("count") + 1)).alias("rare_logs"),
        )
    )
    log_counts = F.col("log_counts") + F.zeroifnull("rare_logs")
    score_cols = {
        "n_tokens": F.col("n_tokens"),
        "n_known": F.col("n_known") + F.zeroifnull("rare_known"),
        "train_tokens": F.lit(total_tokens).cast("bigint"),
        "base_score": log_counts
        - F.col("n_tokens") * math.log10(total_tokens + vocab_size + 1),
    }
    doc_cols = {
        name: F.col("others")[name] for name in docs.drop("text", *score_cols).columns
    }
    return texts.join(rare_stats, "row", "left").select(
        *(column.alias(name) for name, column in (doc_cols | score_cols).items())
    )


def _select_most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """Return at most ``limit`` rows with the highest counts, using a log2 histogram to avoid a sort."""
    log2_count = F.floor(F.log2("count"))
    running_total = 0
    for bucket, n_tokens in sorted(
        counts.groupBy(log2_count).agg(F.count("*")).collect(), reverse=True
    ):
        running_total += n_tokens
        if running_total > limit:
            return counts.filter(log2_count > bucket)
    return counts


def _tokenize_texts(texts: Ragged) -> tuple[pa.Array, np.ndarray]:
    """Return the words of all texts followed by their end tokens, and the row index of each token."""
    is_word = np.zeros(len(texts.values) + 2, bool)
    is_word[1:-1] = (texts.values != ord(" ")) & (
        (texts.values < ord("\t")) | (texts.values > ord("\r"))
    )
    is_mid_word = is_word[:-1] & is_word[1:]
    is_mid_word[texts.bounds] = False
    starts = np.flatnonzero(is_word[1:] & ~is_mid_word)
    ends = np.flatnonzero(is_word[:-1] & ~is_mid_word)
    word_bytes = np.frombuffer(
        texts.values.tobytes().lower().translate(None, b" \t\n\v\f\r"), np.uint8
    )
    lengths = np.concatenate([ends - starts, np.full(len(texts), len(END_TOKEN))])
    rows = np.arange(len(texts))
    word_rows = np.repeat(rows, np.diff(np.searchsorted(starts, texts.bounds)))
    return Ragged(word_bytes, lengths_to_bounds(lengths)).to_binary(), np.concatenate(
        [word_rows, rows]
    )


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = pa.chunked_array(
            [_tokenize_texts(block)[0] for _, block in iter_text_blocks(batch["text"])]
        ).value_counts()
        yield pa.record_batch(
            {"token": counts.field("values"), "count": counts.field("counts")}
        )


def _lookup_common_tokens(texts: Ragged, common_counts: pa.Table) -> pa.Array:
    """Return each text's partial score from common tokens, and the frequencies of its remaining tokens."""
    tokens, rows = _tokenize_texts(texts)
    encoded = tokens.dictionary_encode()
    codes = encoded.indices.to_numpy()
    vocabulary = encoded.dictionary
    counts = (
        common_counts["count"]
        .take(pc.index_in(vocabulary, common_counts["token"]))
        .fill_null(0)
        .to_numpy()
    )
    is_rare = (counts == 0).take(codes)
    rare_keys, rare_counts = np.unique(
        rows[is_rare] * len(vocabulary) + codes[is_rare], return_counts=True
    )
    rare_bounds = np.searchsorted(
        rare_keys, np.arange(len(texts) + 1) * len(vocabulary)
    )
    n_tokens = np.bincount(rows)
    return struct_array(
        n_tokens=n_tokens,
        n_known=n_tokens - np.bincount(rows[is_rare], minlength=len(texts)),
        log_counts=np.bincount(rows, np.log10(counts + 1.0).take(codes)),
        rare=pa.ListArray.from_arrays(
            rare_bounds,
            struct_array(
                token=vocabulary.take(rare_keys % len(vocabulary)), times=rare_counts
            ),
        ),
    )
