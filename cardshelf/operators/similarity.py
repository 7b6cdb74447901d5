"""Find cards with near-duplicate rules text, using the Jaccard similarity of their words.

The number of similar pairs grows quadratically with the catalog, but each name needs only a few.
The search therefore runs in stages, and stops for a text once it has enough matches:

1. Names with the same words are deduplicated into one word set, and are each other's substitutes.
2. MinHash LSH groups similar sets into buckets, where each is compared with one member, the anchor.
3. Sets that need more matches are compared with the rest of their buckets. In large buckets a
   prefix filter (Xiao et al., 2008) first prunes the candidates that cannot reach the threshold.

Before the exact comparison, a 64-bit bitmap filter (Sandes et al., 2020) prunes most dissimilar
pairs, with no false negatives.

Every reported similarity is exact. A pair exactly at the default threshold shares no bucket, and is
missed, with a probability of 1.6%; at a similarity of 0.8 that falls to 0.001%.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardshelf.functions.text import words
from cardshelf.operators.joins import skew_join
from cardshelf.operators.ordering import top_per_group
from cardshelf.operators.text_search import rules_texts
from cardshelf.workspace import materialize

_OUTLINE_BITS = 64
# The summary columns that represent a word set during candidate generation.
_OUTLINE = ("set_id", "size", "bits")
_AS_OTHER = {name: f"other_{name}" for name in (*_OUTLINE, "words")}
# Tolerance that keeps floating-point error from making a filter too strict.
_ALLOWANCE = 1e-6


@dataclass(frozen=True)
class SimilaritySettings:
    """Match criteria and MinHash LSH parameters for the similarity search.

    Attributes:
        bands: the number of LSH buckets per word set. More bands improve recall.
        hashes_per_band: higher values reduce false positives, but need more bands for the same recall.
        crowded: the bucket size above which the prefix filter is used.
    """

    threshold: float = 0.7
    substitutes: int = 5
    bands: int = 48
    hashes_per_band: int = 7
    crowded: int = 32
    seed: int = 7


def similar_cards(
    cards: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return up to ``settings.substitutes`` other names per card ``name``, each with its ``similarity``."""
    # Filtering before materializing would make Spark tokenize every text twice.
    card_words = materialize(build_word_sets(cards)).filter(F.size("words") > 0)
    # Keep one extra name, since self-matches are removed later.
    top_k = settings.substitutes + 1
    sets = materialize(
        top_per_group(card_words, ["digest"], ["name"], top_k)
        .groupBy("digest")
        .agg(F.first("words").alias("words"), F.collect_list("name").alias("names"))
        .withColumns(
            {
                "set_id": F.xxhash64("digest"),
                "size": F.size("words"),
                "bits": _word_bitmask("words"),
            }
        )
    )
    exact_matches = sets.select("digest", "names", F.lit(1.0).alias("similarity"))
    matches = exact_matches.unionByName(_find_similar_sets(sets, settings)).withColumn(
        "other_name", F.explode("names")
    )
    top_matches = (
        top_per_group(
            matches.drop("names"),
            ["digest"],
            [F.desc("similarity"), "other_name"],
            top_k,
        )
        .groupBy("digest")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("place", "other_name", "similarity"))
            ).alias("shortlist")
        )
    )
    non_self_matches = F.filter(
        "shortlist", lambda match: match["other_name"] != F.col("name")
    )
    return (
        skew_join(card_words.drop("words"), materialize(top_matches), ["digest"])
        .select("name", F.inline(F.slice(non_self_matches, 1, settings.substitutes)))
        .drop("place")
    )


def build_word_sets(cards: DataFrame) -> DataFrame:
    """Return each name's distinct rules ``words``, excluding words in the name itself, and their ``digest``."""
    return (
        rules_texts(cards)
        .select(
            "name",
            F.sort_array(F.array_except(words("text"), words("name"))).alias("words"),
        )
        .withColumn("digest", F.unhex(F.sha2(F.array_join("words", " "), 256)))
    )


def _find_similar_sets(sets: DataFrame, settings: SimilaritySettings) -> DataFrame:
    """Return the ``names`` and ``similarity`` of similar sets per ``digest``, stopping early given enough matches."""
    members = materialize(_find_shared_buckets(sets, settings))
    anchor_pairs = members.select(
        *_OUTLINE,
        *(F.col(f"anchor_{name}").alias(_AS_OTHER[name]) for name in _OUTLINE),
    )
    anchor_matches = materialize(
        _verified(_prune_candidate_pairs(anchor_pairs, settings), sets, settings)
    )
    completed_ids = materialize(
        sets.select("set_id", "names")
        .unionByName(anchor_matches.select("set_id", "names"))
        .groupBy("set_id")
        .agg(F.sum(F.size("names")).alias("found"))
        .filter(F.col("found") > settings.substitutes)
        .select("set_id")
    )
    members = members.select("bucket", "is_crowded", *_OUTLINE)
    probes = materialize(members.join(completed_ids, "set_id", "left_anti"))
    is_crowded = F.col("is_crowded")
    candidates = (
        members.filter(~is_crowded)
        .select("bucket", *_OUTLINE)
        .withColumnsRenamed(_AS_OTHER)
    )
    pairs = _prune_candidate_pairs(
        skew_join(probes.filter(~is_crowded), candidates, ["bucket"]), settings
    )
    if not probes.filter(is_crowded).isEmpty():
        filtered = _match_on_rare_words(
            probes.filter(is_crowded),
            members.filter(is_crowded),
            sets,
            settings.threshold,
        )
        pairs = pairs.unionByName(_prune_candidate_pairs(filtered, settings))
    matches = anchor_matches.join(completed_ids, "set_id", "left_semi").unionByName(
        _verified(pairs, sets, settings)
    )
    return matches.drop("set_id")


def _find_shared_buckets(sets: DataFrame, settings: SimilaritySettings) -> DataFrame:
    """Return the members of LSH buckets with multiple sets, each joined to its bucket's randomly chosen anchor."""

    def add_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.select(_OUTLINE).append_column(
                "buckets", _minhash_buckets(batch["hashes"], settings)
            )

    hashed = sets.select(
        *_OUTLINE, F.transform("words", lambda word: F.xxhash64(word)).alias("hashes")
    )
    banded = materialize(
        hashed.mapInArrow(
            add_buckets, "set_id bigint, size int, bits bigint, buckets array<bigint>"
        )
    )
    members = banded.select(*_OUTLINE, F.explode("buckets").alias("bucket"))
    anchor_aggs = (
        F.min_by(name, F.xxhash64("bucket", "set_id")).alias(f"anchor_{name}")
        for name in _OUTLINE
    )
    shared_buckets = (
        members.groupBy("bucket")
        .agg(
            F.count("*").alias("members"),
            (F.count("*") > settings.crowded).alias("is_crowded"),
            *anchor_aggs,
        )
        .filter(F.col("members") > 1)
        .drop("members")
    )
    return skew_join(members, materialize(shared_buckets), ["bucket"])


def _minhash_buckets(
    word_hashes: pa.ListArray, settings: SimilaritySettings
) -> pa.ListArray:
    """Compute one LSH bucket per band for each non-empty list of word hashes. The arithmetic wraps at 64 bits."""
    hashes = word_hashes.flatten().to_numpy().view(np.uint64)
    lengths = pc.list_value_length(word_hashes).to_numpy()
    starts = np.cumsum(lengths) - lengths
    shape = (settings.bands, settings.hashes_per_band)
    multipliers = np.random.default_rng(settings.seed).integers(
        2**64, size=shape, dtype=np.uint64
    ) | np.uint64(1)
    buckets = np.zeros((settings.bands, len(starts)), np.uint64)
    for (band, _), multiplier in np.ndenumerate(multipliers):
        buckets[band] += np.minimum.reduceat(hashes * multiplier, starts)
    offsets = np.arange(len(starts) + 1, dtype=np.int32) * settings.bands
    return pa.ListArray.from_arrays(offsets, buckets.T.ravel().view(np.int64))


def _word_bitmask(words_column: str) -> Column:
    """Build a 64-bit bitmap in which each word's hash sets one bit."""

    def set_bit(bits: Column, word: Column) -> Column:
        bit_index = F.pmod(F.hash(word), F.lit(_OUTLINE_BITS))
        return bits.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
        )

    return F.aggregate(words_column, F.lit(0).cast("bigint"), set_bit)


def _prune_candidate_pairs(pairs: DataFrame, settings: SimilaritySettings) -> DataFrame:
    """Drop self-pairs and apply the bitmap filter. Each differing bit implies a word that is in only one set."""
    hamming_distance = F.bit_count(F.col("bits").bitwiseXOR(F.col("other_bits")))
    max_distance = (
        (F.col("size") + F.col("other_size"))
        * (1 - settings.threshold)
        / (1 + settings.threshold)
    )
    is_candidate = (F.col("set_id") != F.col("other_set_id")) & (
        hamming_distance <= max_distance + _ALLOWANCE
    )
    return pairs.filter(is_candidate).select("set_id", "other_set_id")


def _verified(
    pairs: DataFrame, sets: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Return the distinct pairs whose exact Jaccard similarity meets the threshold, with the other set's ``names``."""
    pairs = materialize(pairs.distinct())
    other_sets = sets.select("set_id", "words", "names").withColumnsRenamed(_AS_OTHER)
    with_words = skew_join(pairs, sets.select("set_id", "digest", "words"), ["set_id"])
    intersection_size = F.size(F.array_intersect("words", "other_words"))
    similarity = intersection_size / (
        F.size("words") + F.size("other_words") - intersection_size
    )
    return (
        skew_join(with_words, other_sets, ["other_set_id"], left_keys=pairs)
        .select("set_id", "digest", "names", similarity.alias("similarity"))
        .filter(F.col("similarity") >= settings.threshold)
    )


def _match_on_rare_words(
    probes: DataFrame, members: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """Use prefix filtering to generate candidate pairs between each probe set and the members of its bucket.

    With words sorted by ascending frequency, two similar sets share a word between the short prefix
    of the smaller one and the long prefix of the larger one. Common boilerplate words sort last and
    generate no candidates.
    """
    member_sets = sets.join(members.select("set_id").distinct(), "set_id", "left_semi")
    rare_words = materialize(_select_rare_words(member_sets, threshold))

    def build_signatures(df: DataFrame, is_probe: bool) -> DataFrame:
        as_larger = F.lit(not is_probe)
        as_smaller = F.lit(is_probe)
        roles = F.when(
            F.col("in_short_prefix"), F.array(as_larger, as_smaller)
        ).otherwise(F.array(as_larger))
        with_words = df.join(rare_words.hint("merge"), "set_id")
        return materialize(
            with_words.select(
                *_OUTLINE, "bucket", "word", F.explode(roles).alias("seeker_is_smaller")
            )
        )

    candidates = build_signatures(members, is_probe=False).withColumnsRenamed(_AS_OTHER)
    return skew_join(
        candidates,
        build_signatures(probes, is_probe=True),
        ["bucket", "word", "seeker_is_smaller"],
    )


def _select_rare_words(sets: DataFrame, threshold: float) -> DataFrame:
    """Return the words in each set's long prefix, flagging those that are also ``in_short_prefix``."""

    def get_prefix_size(min_overlap_ratio: float) -> Column:
        return F.floor(F.col("size") * (1 - min_overlap_ratio) + _ALLOWANCE) + 1

    occurrences = materialize(sets.select("set_id", F.explode("words").alias("word")))
    return (
        skew_join(
            occurrences, materialize(occurrences.groupBy("word").count()), ["word"]
        )
        .groupBy("set_id")
        .agg(
            F.count("*").alias("size"),
            F.sort_array(F.collect_list(F.struct("count", "word"))).alias("ranked"),
        )
        .select("set_id", "size", F.posexplode("ranked.word").alias("position", "word"))
        .filter(F.col("position") < get_prefix_size(threshold))
        .withColumn(
            "in_short_prefix",
            F.col("position") < get_prefix_size(2 * threshold / (1 + threshold)),
        )
        .drop("size", "position")
    )
