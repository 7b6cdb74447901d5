"""Synthetic test texts and helpers for building DataFrames from them."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from cardshelf.workspace import create_small_df

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ing ly wh".split(),
    "de": "sch ung keit ein ver ge ß ü lich tz au ie".split(),
    "ru": "ст но ен то на ов ни ра во ко".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    "\n\n",
    "?!",
    "a",
    "\x00\x01 \x7f",
    "naïve ÄÖ 日本語 😀😀",
    "\t x\r\ny \x0b\x0c",
]


def generate_text(num_words: int, seed: int, language: str = "en") -> str:
    """Generate ``num_words`` random pseudo-words with no long repeated passages."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def replace_words(text: str, *positions: int, mark: str = "edit") -> str:
    """Replace the word at each of ``positions`` with ``mark`` followed by its index."""
    return " ".join(
        f"{mark}{index}" if index in positions else word
        for index, word in enumerate(text.split())
    )


def documents(
    spark: SparkSession,
    rows: Iterable[tuple[int | None, str | None]],
    partitions: int = 3,
) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` rows."""
    return create_small_df(spark, rows, "doc_id bigint, text string").repartition(
        partitions
    )


def collect_by_id(df: DataFrame, key: str = "doc_id") -> list:
    """Collect rows sorted by ``key``, asserting that the IDs are consecutive from 0."""
    rows = sorted(df.collect(), key=lambda row: row[key])
    assert [row[key] for row in rows] == list(range(len(rows)))
    return rows


def connected_component_labels(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    """Label each node in ``range(num_nodes)`` with the lowest node ID in its connected component."""
    labels = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        labels = (
            [low if label == high else label for label in labels]
            if low != high
            else labels
        )
    return labels
