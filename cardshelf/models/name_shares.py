"""Compute each name's share of each theme's searches without materializing the theme-by-name matrix.

A short prefix matches many names and is searched in most themes, so that matrix would be dense.
Only its two sparse factors are stored and shuffled: the results containing each name, and the search
counts per theme and result. Each task multiplies them for one block of names, one theme at a time.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardshelf.workspace import materialize, store

# Sentinel theme ID representing the entire search log.
NO_THEME = -1
# Target number of (name, result) pairs per block.
_PAIRS_PER_BLOCK = 200_000


@dataclass(frozen=True)
class NameBlocks:
    """Names returned by searches, range-partitioned alphabetically so that few results span multiple blocks.

    Attributes:
        names: one row per ``search_name``, with its ``block`` and the ``results`` containing it.
        results: one row per ``block`` and ``result`` with names in that block, with the per-name ``share``.
    """

    names: DataFrame
    results: DataFrame

    def deal(self, per_result: DataFrame) -> DataFrame:
        """Replicate the single row of each ``result`` to every ``block`` containing one of its names."""
        return self.results.join(per_result.hint("merge"), "result")


class Block:
    """A task's in-memory view of one block of names and the rows of the results containing them."""

    def __init__(
        self, names: pa.Table, rows: pa.Table, totals: Mapping[int, int]
    ) -> None:
        self.names = names["search_name"]
        self.rows = rows
        self.totals = totals
        self._name_of_pair = pc.list_parent_indices(names["results"]).to_numpy()
        result_ids = pc.list_flatten(names["results"]).to_numpy()
        self._results, self._result_of_pair = np.unique(result_ids, return_inverse=True)
        counts = pc.list_flatten(rows["counts"])
        row_idx = pc.list_parent_indices(rows["counts"]).to_numpy()
        self._theme_of_count = pc.struct_field(counts, "theme").to_numpy()
        self._result_of_count = np.searchsorted(
            self._results, rows["result"].to_numpy()
        )[row_idx]
        self._count_per_name = (
            pc.struct_field(counts, "count").to_numpy()
            * rows["share"].to_numpy()[row_idx]
        )

    def shares(self, theme: int) -> np.ndarray:
        """Return each name's share of the theme's searches, rounded so that summation order does not affect ties."""
        theme_mask = self._theme_of_count == theme
        per_result = np.zeros(len(self._results))
        per_result[self._result_of_count[theme_mask]] = self._count_per_name[
            theme_mask
        ] / self.totals.get(theme, 1)
        return np.bincount(self._name_of_pair, per_result[self._result_of_pair]).round(
            15
        )

    def result_shares(self, theme: int, result_ids: np.ndarray) -> np.ndarray:
        """For each of ``result_ids``, sum the shares of its names in this block."""
        sums = np.bincount(self._result_of_pair, self.shares(theme)[self._name_of_pair])
        return sums[np.searchsorted(self._results, result_ids)]


@dataclass(frozen=True)
class NameShares:
    """The two sparse factors of the theme-by-name share matrix.

    Attributes:
        counts: one row per block and result, with search ``counts`` by theme.
        totals: the number of searches per theme.
    """

    blocks: NameBlocks
    counts: DataFrame
    totals: Mapping[int, int]

    def per_block(
        self, func: Callable[[Block], Iterable[list]], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each block. It must yield batches as lists of columns matching ``schema``."""
        totals = self.totals
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

        def process_block(names: pa.Table, rows: pa.Table) -> pa.Table:
            tables = (
                pa.table(batch, schema=arrow_schema)
                for batch in func(Block(names, rows, totals))
            )
            return pa.concat_tables([arrow_schema.empty_table(), *tables])

        names_by_block = self.blocks.names.groupBy("block")
        return names_by_block.cogroup(self.counts.groupBy("block")).applyInArrow(
            process_block, schema
        )

    def of_themes(self, themes: Iterable[int]) -> DataFrame:
        """Return ``theme``, ``search_name`` and ``share`` for every nonzero share in the given themes."""
        themes = list(themes)

        def iter_nonzero_shares(block: Block) -> Iterator[list]:
            for theme in themes:
                shares = block.shares(theme)
                name_idx = np.flatnonzero(shares)
                yield [
                    np.full(len(name_idx), theme),
                    block.names.take(name_idx),
                    shares[name_idx],
                ]

        return self.per_block(
            iter_nonzero_shares, "theme int, search_name string, share double"
        )

    def of_results(self, theme_results: DataFrame) -> DataFrame:
        """For each distinct ``theme`` and ``result``, sum the result's name shares, ``in_theme`` and ``overall``."""

        def sum_result_shares(block: Block) -> Iterator[list]:
            themes = pc.list_flatten(block.rows["themes"]).to_numpy()
            result_ids = (
                block.rows["result"]
                .take(pc.list_parent_indices(block.rows["themes"]))
                .to_numpy()
            )
            in_theme = np.zeros(len(result_ids))
            for theme in np.unique(themes):
                theme_mask = themes == theme
                in_theme[theme_mask] = block.result_shares(
                    theme, result_ids[theme_mask]
                )
            yield [
                themes,
                result_ids,
                in_theme,
                block.result_shares(NO_THEME, result_ids),
            ]

        requested = self.blocks.deal(
            theme_results.groupBy("result").agg(F.collect_set("theme").alias("themes"))
        )
        return (
            replace(
                self,
                counts=self.counts.unionByName(requested, allowMissingColumns=True),
            )
            .per_block(
                sum_result_shares,
                "theme int, result bigint, in_theme double, overall double",
            )
            .groupBy("theme", "result")
            .agg(F.sum("in_theme").alias("in_theme"), F.sum("overall").alias("overall"))
        )


def build_name_blocks(results: DataFrame) -> NameBlocks:
    """Range-partition a stored table of (``result``, ``search_name``, ``share``) rows into blocks by name."""
    names = store(
        results.repartitionByRange(
            results.count() // _PAIRS_PER_BLOCK + 1, "search_name"
        )
        .groupBy("search_name")
        .agg(F.sort_array(F.collect_list(F.struct("result", "share"))).alias("results"))
        .withColumn("block", F.spark_partition_id())
    )
    block_results = store(names.select("block", F.inline("results")).distinct())
    return NameBlocks(
        names.withColumn("results", F.col("results.result")), block_results
    )


def name_shares(searches: DataFrame, blocks: NameBlocks) -> NameShares:
    """Split each search, given as one (``theme``, ``result``) row, among the names it returned."""
    counts = materialize(searches.groupBy("theme", "result").count())
    # Both collections are bounded: the driver and each result's list get at most one entry per theme.
    totals = dict(counts.groupBy("theme").sum("count").collect())
    per_result = counts.groupBy("result").agg(
        F.sort_array(F.collect_list(F.struct("theme", "count"))).alias("counts")
    )
    return NameShares(blocks, store(blocks.deal(per_result)), totals)
