"""Order-dependent operations that avoid a window over the whole table or over one unbounded group.

Rows are split into range partitions of bounded size, so a group may span several ranges. Each range
is processed independently, and only the results at its boundaries are reconciled afterwards.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from cardshelf.operators.joins import profile_join_side, shuffle_partitions
from cardshelf.workspace import materialize

# Takes the previous row and the current row, each as a struct.
AdjacencyPredicate = Callable[[Column, Column], Column]

RANGE_ID_COLUMN = "_range"
IS_BOUNDARY_COLUMN = "_on_edge"

# monotonically_increasing_id() stores the row index within a partition in its lowest 33 bits.
_IDS_PER_TASK = 2**33


def partition_by_range(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Partition rows into ordered ranges of similar size. The bounds are sampled, so use the result only once."""
    with_range_id = df.repartitionByRange(*order).withColumn(
        RANGE_ID_COLUMN, F.spark_partition_id()
    )
    # Hash partitioning so few ids would put several ranges in some partitions and leave others empty.
    return with_range_id.repartitionById(
        shuffle_partitions(df.sparkSession), RANGE_ID_COLUMN
    )


def is_boundary_row(window: WindowSpec) -> Column:
    """Return true for the first and the last row of an ordered window."""
    return (
        F.lag(RANGE_ID_COLUMN).over(window).isNull()
        | F.lead(RANGE_ID_COLUMN).over(window).isNull()
    )


def group_boundary_rows(df: DataFrame) -> DataFrame:
    """Move the first and last row of every range into one shared range with a null id."""
    return df.withColumn(
        RANGE_ID_COLUMN, F.when(~F.col(IS_BOUNDARY_COLUMN), F.col(RANGE_ID_COLUMN))
    )


def number_rows(df: DataFrame, order: Sequence[Column | str], name: str) -> DataFrame:
    """Assign consecutive global row numbers, starting at 1, in the given order."""
    indexed = materialize(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {
                RANGE_ID_COLUMN: F.spark_partition_id(),
                "_position": F.monotonically_increasing_id() % _IDS_PER_TASK,
            }
        )
    )
    # This collects only one row per shuffle partition, regardless of the input size.
    range_sizes = dict(indexed.groupBy(RANGE_ID_COLUMN).count().collect())
    offsets = accumulate(
        (
            range_sizes.get(range_id, 0)
            for range_id in range(max(range_sizes, default=0))
        ),
        initial=1,
    )
    offset = F.expr(f"array({', '.join(map(str, offsets))})")[F.col(RANGE_ID_COLUMN)]
    return indexed.select((offset + F.col("_position")).alias(name), *df.columns)


def find_runs(
    df: DataFrame,
    order: Sequence[str],
    continues: AdjacencyPredicate,
    count_steps: Mapping[str, AdjacencyPredicate] | None = None,
    groups: Sequence[str] = (),
    natural_range: Column | None = None,
) -> DataFrame:
    """Collapse each group's distinct rows into maximal runs of consecutive rows (gaps and islands).

    Args:
        order: the columns that identify and sort the rows within a group.
        continues: a predicate that is true when a row belongs to the same run as the previous row.
        count_steps: predicates by output column name. Each counts the matching adjacent row pairs in a run.
        natural_range: a range id that is non-decreasing along ``order``, such as the minute of a timestamp.
            Unless profiling finds a hot range, it avoids the two shuffles of sampled range partitioning.

    Returns:
        One row per run: its ``groups``, its ``first`` and ``last`` row as structs, its ``length`` and the step counts.
    """

    def continues_in_next_range(previous: Column, current: Column) -> Column:
        return (previous[RANGE_ID_COLUMN] != current[RANGE_ID_COLUMN]) & continues(
            previous, current
        )

    count_steps = count_steps or {}
    row = F.struct(*order, RANGE_ID_COLUMN, *df.drop(*groups, *order).columns)
    single_row_runs = _deduplicate_and_partition(
        df, groups, order, natural_range
    ).withColumns(
        {
            "first": row,
            "last": row,
            "length": F.lit(1),
            **dict.fromkeys(count_steps, F.lit(0)),
        }
    )
    partial_runs = _merge_adjacent_runs(
        single_row_runs, [*groups, RANGE_ID_COLUMN], order, continues, count_steps
    )
    runs = _merge_adjacent_runs(
        group_boundary_rows(partial_runs),
        [*groups, RANGE_ID_COLUMN],
        ["first"],
        continues_in_next_range,
        count_steps,
    )
    return runs.select(*groups, "first", "last", "length", *count_steps)


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with their 1-based rank in ``place``.

    Spark applies the limit on both sides of the shuffle, so each task shuffles at most
    ``limit`` rows per group, regardless of the group's size.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", rank).filter(F.col("place") <= limit)


def _deduplicate_and_partition(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[str],
    natural_range: Column | None,
) -> DataFrame:
    if natural_range is not None:
        with_range_id = df.withColumn(RANGE_ID_COLUMN, natural_range)
        keys = [*groups, RANGE_ID_COLUMN]
        if not profile_join_side(with_range_id.select(keys), keys).slices:
            return with_range_id.repartition(*keys).distinct()
    return partition_by_range(df.distinct(), [*groups, *order])


def _merge_adjacent_runs(
    partial_runs: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    continues: AdjacencyPredicate,
    count_steps: Mapping[str, AdjacencyPredicate],
) -> DataFrame:
    """Merge adjacent partial runs that have the same ``keys`` and satisfy ``continues``."""
    window = Window.partitionBy(*keys).orderBy(*order)
    previous = F.col("_previous")
    first = F.col("first")
    same_run = continues(previous, first).eqNullSafe(True)
    counts = {
        name: F.sum(name) + F.count_if(same_run & pred(previous, first))
        for name, pred in count_steps.items()
    }
    return (
        partial_runs.withColumns(
            {
                "_previous": F.lag("last").over(window),
                IS_BOUNDARY_COLUMN: is_boundary_row(window),
            }
        )
        .withColumn(
            "_run",
            F.count_if(~same_run).over(
                window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
        )
        .groupBy(*keys, "_run")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.bool_or(IS_BOUNDARY_COLUMN).alias(IS_BOUNDARY_COLUMN),
            F.sum("length").alias("length"),
            *(total.alias(name) for name, total in counts.items()),
        )
    )
