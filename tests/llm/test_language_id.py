import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cardshelf.llm.arrays import Ragged
from cardshelf.llm.language_id import (
    Encoder,
    identify_language,
    train_language_profiles,
)
from cardshelf.workspace import create_small_df
from tests.llm.samples import SYLLABLES, collect_by_id, documents, generate_text


def make_labelled_df(spark, rows):
    return create_small_df(spark, rows, "lang string, text string")


@pytest.fixture(scope="module")
def training(spark):
    rows = [
        (language, generate_text(200, seed, language))
        for language in SYLLABLES
        for seed in range(10)
    ]
    return make_labelled_df(
        spark, [*rows, (None, "unlabelled"), ("fr", None), ("xx", "12 34")]
    )


def test_text_vector_is_weighted_sum_of_trigram_hypervectors():
    encoder = Encoder(dimensions=256)
    normalized = " abra abra cadabra über "
    expected = np.zeros(256)
    for trigram, count in Counter(
        normalized[start : start + 3] for start in range(len(normalized) - 2)
    ).items():
        letter_vectors = encoder.bind(np.array([[ord(letter)] for letter in trigram]))
        trigram_vector = math.prod(
            np.roll(vector, 64 * position)
            for position, vector in enumerate(letter_vectors)
        )
        expected += count.bit_length() * trigram_vector
    vectors = encoder.bundle(
        Ragged.of_texts(pa.array(["before", "Abra, abra-cadabra 7 ÜBER", "?"])),
        np.arange(3),
    )
    assert vectors[1].tolist() == expected.tolist() and not vectors[2].any()


def test_identifies_language_of_unseen_texts(spark, training):
    languages = [language for language in SYLLABLES for _ in range(30)]
    texts = [
        generate_text(8, 100 + seed, language)
        for seed, language in enumerate(languages)
    ]
    actual = collect_by_id(
        identify_language(
            documents(spark, enumerate(texts)), train_language_profiles(training)
        )
    )
    assert [row.lang_pred for row in actual] == languages
    assert all(row.recognized and 0 < row.score <= 1 for row in actual)


def test_handles_edge_case_texts(spark, training):
    long_and_mostly_german = f"{generate_text(20, 1)} {generate_text(300_000, 2, 'de')}"
    texts = [None, "", "12 + 34 😀", "日本語のテキスト", long_and_mostly_german]
    actual = collect_by_id(
        identify_language(
            documents(spark, enumerate(texts)), train_language_profiles(training)
        ).drop("text")
    )
    assert [(row.lang_pred, row.score, row.recognized) for row in actual[:3]] == [
        ("und", 0.0, False)
    ] * 3
    assert actual[3].lang_pred in SYLLABLES and not actual[3].recognized
    assert actual[4].lang_pred == "de"


def test_profiles_do_not_depend_on_partitioning(training):
    single_partition, multi_partition = (
        train_language_profiles(training.repartition(partitions))
        for partitions in (1, 5)
    )
    assert single_partition.languages == multi_partition.languages == ("de", "en", "ru")
    assert np.array_equal(single_partition.prototypes, multi_partition.prototypes)


@pytest.mark.parametrize(
    ("rows", "expected"), [([], "und"), ([("zz", "same"), ("aa", "same")], "aa")]
)
def test_empty_profiles_predict_undetermined_and_ties_break_alphabetically(
    spark, rows, expected
):
    (actual,) = identify_language(
        documents(spark, [(0, "same")]),
        train_language_profiles(make_labelled_df(spark, rows)),
    ).collect()
    assert actual.lang_pred == expected and actual.recognized
