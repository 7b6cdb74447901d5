"""Learn a bilingual lexicon from translated rules text with IBM Model 1 (Brown et al., 1993).

Every English word in a text can align with every word in its translation. There are too many candidate
alignments to shuffle, so an *alignment row* holds one English word ID and the text pair's list of local word IDs.
Rows are partitioned into blocks by English word and expanded into alignments only inside each block's task.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardshelf.functions.text import words
from cardshelf.operators.catalog import count_pairs, filter_language
from cardshelf.operators.joins import skew_join
from cardshelf.operators.ordering import number_rows
from cardshelf.schemas import SERVED_LANGUAGE
from cardshelf.workspace import create_small_df, store

# Target number of candidate alignments per block. English words with more are salted across several blocks.
MEETINGS_PER_BLOCK = 500_000

_MEANING = "block int, english int, local int"


def build_rules_lexicon(
    cards: DataFrame,
    translations: DataFrame,
    language: str = SERVED_LANGUAGE,
    num_iterations: int = 10,
) -> DataFrame:
    """Return each ``local_word`` with its most likely ``english_word``, that ``probability``, and its ``pair_count``.

    Runs expectation-maximization (EM) on distinct pairs of a rules text and its translation. The E-step
    splits each English word's count among the pair's local words in proportion to their translation
    probabilities. The M-step normalizes each local word's expected counts over all pairs into new probabilities.
    """
    texts = count_pairs(
        cards.select("id", "text"),
        filter_language(translations, language).select("cardid", "text"),
    )
    nonempty = texts.select("text", "local_text").filter(
        (F.size(words("text")) > 0) & (F.size(words("local_text")) > 0)
    )
    pairs = store(
        nonempty.distinct().withColumn("pair", F.monotonically_increasing_id())
    )
    english_vocab, english_counts = _index_and_count_words(pairs, "text", "english")
    local_vocab, local_counts = _index_and_count_words(pairs, "local_text", "local")
    alignment_rows = _build_alignment_rows(english_counts, local_counts)
    probabilities = _estimate_translation_probabilities(
        alignment_rows,
        create_small_df(cards.sparkSession, [], f"{_MEANING}, probability double"),
    )
    for _ in range(num_iterations - 1):
        probabilities = _estimate_translation_probabilities(
            alignment_rows, probabilities
        )

    best_translation = F.min(
        F.struct(-F.round("probability", 6), "english", "probability")
    )
    return (
        probabilities.groupBy("local")
        .agg(best_translation.alias("best"))
        .select("local", "best.english", "best.probability")
        .join(local_vocab, "local")
        .join(english_vocab.drop("pair_count"), "english")
        .select("local_word", "english_word", "probability", "pair_count")
    )


def _index_and_count_words(
    pairs: DataFrame, text: str, side: str
) -> tuple[DataFrame, DataFrame]:
    """Return one side's vocabulary, with IDs in sorted word order, and the count of each word ID per ``pair``."""
    word_col = f"{side}_word"
    occurrences = pairs.select("pair", F.explode(words(text)).alias(word_col))
    word_counts = store(
        occurrences.groupBy("pair", word_col).agg(
            F.count("*").cast("int").alias(f"{side}_times")
        )
    )
    indexed_words = number_rows(
        word_counts.groupBy(word_col).agg(F.count("*").alias("pair_count")),
        [word_col],
        side,
    )
    vocabulary = store(indexed_words.withColumn(side, F.col(side).cast("int")))
    return vocabulary, skew_join(
        word_counts, vocabulary.select(word_col, side), [word_col]
    ).drop(word_col)


def _build_alignment_rows(english: DataFrame, local: DataFrame) -> DataFrame:
    """Return one row per pair and English word, with the pair's ``locals`` and ``local_times`` and a ``block``."""
    arrays = local.groupBy("pair").agg(
        F.sort_array(F.collect_list(F.struct("local", "local_times"))).alias("words")
    )
    rows = store(
        english.join(
            arrays.select(
                "pair", F.col("words.local").alias("locals"), "words.local_times"
            ),
            "pair",
        )
    )
    alignment_counts = store(
        rows.groupBy("english").agg(F.sum(F.size("locals")).alias("meetings"))
    )
    total_alignments = alignment_counts.agg(F.sum("meetings")).first()[0] or 0
    num_blocks = max(
        total_alignments // MEETINGS_PER_BLOCK,
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    # Safe to broadcast: there are no more skewed words than blocks.
    skewed_words = alignment_counts.filter(F.col("meetings") > MEETINGS_PER_BLOCK)
    num_salts = F.coalesce(F.ceil(F.col("meetings") / MEETINGS_PER_BLOCK), F.lit(1))
    block = F.pmod(
        F.hash("english") + F.pmod(F.xxhash64("pair"), num_salts), F.lit(num_blocks)
    ).cast("int")
    return (
        rows.join(F.broadcast(skewed_words), "english", "left")
        .withColumn("block", block)
        .drop("pair", "meetings")
    )


def _estimate_translation_probabilities(
    alignment_rows: DataFrame, probabilities: DataFrame
) -> DataFrame:
    """Run one EM iteration, returning a row per word pair and block. Empty ``probabilities`` means a uniform start."""

    def compute_expected_counts(block: pa.Table, previous: pa.Table) -> pa.Table:
        local_ids = block["locals"].combine_chunks()
        row_idx = np.repeat(
            np.arange(len(local_ids)), local_ids.value_lengths().to_numpy()
        )
        alignment_keys = (
            block["english"].to_numpy().astype(np.int64)[row_idx] << 32
            | local_ids.flatten().to_numpy()
        )
        keys, key_idx = np.unique(alignment_keys, return_inverse=True)
        weights = (
            block["local_times"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .astype(np.float64)
        )
        if previous.num_rows:
            previous_keys = (
                previous["english"].to_numpy().astype(np.int64) << 32
                | previous["local"].to_numpy()
            )
            weights *= previous["probability"].to_numpy()[np.argsort(previous_keys)][
                key_idx
            ]
        counts = (
            block["english_times"].to_numpy()[row_idx]
            * weights
            / np.bincount(row_idx, weights)[row_idx]
        )
        return pa.table(
            {
                "block": pa.repeat(block["block"][0], len(keys)),
                "english": (keys >> 32).astype(np.int32),
                "local": keys.astype(np.int32),
                "received": np.bincount(key_idx, counts),
            }
        )

    by_block = alignment_rows.groupBy("block").cogroup(probabilities.groupBy("block"))
    expected_counts = by_block.applyInArrow(
        compute_expected_counts, f"{_MEANING}, received double"
    )
    # Window partitions are bounded: a local word has one row per English word and block, however frequent it is.
    window = Window.partitionBy("local").orderBy("english")
    pair_total = F.sum("received").over(
        window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    local_total = F.sum("received").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return store(
        expected_counts.select(
            "block", "english", "local", (pair_total / local_total).alias("probability")
        )
    )
