"""Graph algorithms over an edge list with ``node`` and ``neighbour`` columns.

Each iteration is checkpointed to shared storage, so losing an executor recomputes at most one iteration.
The skew-aware join handles high-degree nodes and giant components.
"""

import math
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardshelf.operators.joins import skew_join, can_broadcast_ids
from cardshelf.operators.ordering import top_per_group
from cardshelf.workspace import materialize, store

# Target number of edges for one task to merge in memory.
LINKS_PER_TASK = 250_000

# Most nodes are close to a source, so shortcuts are built only for nodes unreached after this many BFS iterations.
_PLAIN_PASSES = 4
# Walks around a cycle never terminate, so doubling is capped. This limit is enough for any chain.
_MAX_DOUBLINGS = 40
# Beyond this many stored frontiers, the earlier ones are compacted into one table.
_MAX_FRONTIERS = 16


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each connected ``node`` with a ``component`` ID, which is an arbitrary member of its component.

    An edge may be listed in either or both directions. Uses randomised contraction (Boegeholz,
    Brand and Todor, 2020). Each node merges into the lowest-hash node reachable within a single
    partition of the edges, which is at worst its lowest-hash neighbour. This removes a constant
    fraction of the nodes regardless of topology, so a chain of N nodes takes at most about
    log N iterations, each smaller than the last.
    """
    edges = edges.select("node", "neighbour").filter(
        F.col("node") != F.col("neighbour")
    )
    leader_mappings = []
    while num_partitions := math.ceil(edges.count() / LINKS_PER_TASK):
        leader_mappings.append(
            materialize(
                _pick_leaders(
                    edges.repartition(num_partitions), seed=len(leader_mappings)
                )
            )
        )
        if num_partitions == 1:
            break
        edges = store(_contract_graph(edges, leader_mappings[-1]))
    components = (leader_mappings.pop() if leader_mappings else edges).toDF(
        "node", "component"
    )
    for leaders in reversed(leader_mappings):
        resolved = skew_join(
            leaders, components.withColumnRenamed("node", "leader"), ["leader"], "left"
        )
        components = materialize(
            resolved.select(
                "node", F.coalesce("component", "leader").alias("component")
            )
        )
    return components


def min_connected_nodes(ends: np.ndarray, num_nodes: int) -> np.ndarray:
    """Map nodes 0 to ``num_nodes - 1`` to the lowest node reachable via edges between ``ends[0]`` and ``ends[1]``."""
    leaders = np.arange(num_nodes)
    while np.any(leaders[ends[0]] != leaders[ends[1]]):
        np.minimum.at(leaders, leaders[ends].max(axis=0), leaders[ends].min(axis=0))
        while np.any(leaders != leaders[leaders]):
            leaders = leaders[leaders]
    return leaders


def nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each reachable ``node`` with its nearest ``source`` and distance in ``hops``.

    Ties resolve to the smallest source. ``edges`` must list every edge once in each direction. Each
    iteration propagates sources from the frontier to its neighbours and stores only the nodes whose
    path improved. Far from the sources, the search also uses shortcut edges that double in length and
    skip side branches, so a path of N nodes takes about log N iterations, with or without such branches.
    """
    weighted_edges = edges.withColumn("length", F.lit(1).cast("bigint"))
    near = [
        sources.select(
            "node", F.lit(0).cast("bigint").alias("hops"), F.col("node").alias("source")
        )
    ]
    far = []
    if not _expand_frontiers(near, repeat(weighted_edges, _PLAIN_PASSES)):
        # In plain BFS the first path to a node is optimal, so edges into visited nodes can be pruned.
        visited = _union(near).select(F.col("node").alias("neighbour"))
        far.append(near.pop())
        _expand_frontiers(
            far,
            _iter_shortcut_routes(
                store(skew_join(weighted_edges, visited, ["neighbour"], "left_anti"))
            ),
        )
    return _min_per_node(_union([*near, *far]))


def _pick_leaders(edges: DataFrame, seed: int) -> DataFrame:
    hash_columns = {
        f"{endpoint}_ticket": F.xxhash64(F.lit(seed), endpoint)
        for endpoint in ("node", "neighbour")
    }
    return (
        edges.withColumns(hash_columns)
        .mapInArrow(_find_local_leaders, edges.toDF("node", "leader").schema)
        .groupBy("node")
        .agg(F.min_by("leader", F.xxhash64(F.lit(seed), "leader")).alias("leader"))
    )


def _find_local_leaders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node in a partition to the lowest-hash node reachable through that partition's edges."""
    if not (batches := list(batches)):
        return
    edges = pa.concat_batches(batches)
    encoded = pa.concat_arrays([edges["node"], edges["neighbour"]]).dictionary_encode()
    hashes = np.empty(len(encoded.dictionary), np.int64)
    hashes[encoded.indices] = np.concatenate(
        [edges["node_ticket"], edges["neighbour_ticket"]]
    )
    # From here on, nodes are identified by their rank in hash order.
    hash_order = np.argsort(hashes)
    leaders = min_connected_nodes(
        np.argsort(hash_order)[encoded.indices].reshape(2, -1), len(hashes)
    )
    nodes = encoded.dictionary.take(hash_order)
    yield pa.record_batch({"node": nodes, "leader": nodes.take(leaders)})


def _contract_graph(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace each endpoint with its leader, dropping self-loops and duplicate edges."""
    relabelled = edges
    for endpoint in ("node", "neighbour"):
        relabelled = skew_join(
            relabelled,
            leaders.toDF(endpoint, f"new_{endpoint}"),
            [endpoint],
            left_keys=edges,
        )
    endpoints = ("new_node", "new_neighbour")
    remaining = relabelled.filter(F.col("new_node") != F.col("new_neighbour"))
    return remaining.select(
        F.least(*endpoints).alias("node"), F.greatest(*endpoints).alias("neighbour")
    ).distinct()


def _expand_frontiers(
    frontiers: list[DataFrame], edges_per_iteration: Iterable[DataFrame]
) -> bool:
    """Append one frontier per edge table. Return True on convergence, when an iteration improves no path."""
    previous_edges = None
    for edges in edges_per_iteration:
        # New edges must also be relaxed from the earlier frontiers.
        active_nodes = frontiers[-1] if edges is previous_edges else _union(frontiers)
        previous_edges = edges
        candidates = skew_join(edges, active_nodes, ["node"]).select(
            F.col("neighbour").alias("node"),
            (F.col("hops") + F.col("length")).alias("hops"),
            "source",
        )
        improved = store(
            _filter_improved_paths(
                _union(frontiers), materialize(_min_per_node(candidates))
            )
        )
        if improved.isEmpty():
            return True
        if len(frontiers) == _MAX_FRONTIERS:
            frontiers[:] = [store(_min_per_node(_union(frontiers)))]
        frontiers.append(improved)
    return False


def _filter_improved_paths(known_paths: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the candidate paths that are strictly better than every known path to the same node."""
    existing, _ = can_broadcast_ids(known_paths, candidates, ["node"])
    combined = existing.withColumn("is_new", F.lit(False)).unionByName(
        candidates.withColumn("is_new", F.lit(True))
    )
    return _min_per_node(combined).filter("is_new").drop("is_new")


def _min_per_node(paths: DataFrame) -> DataFrame:
    best_path = F.min(F.struct(*paths.drop("node").columns))
    return paths.groupBy("node").agg(best_path.alias("least")).select("node", "least.*")


def _union(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def _iter_shortcut_routes(edges: DataFrame) -> Iterator[DataFrame]:
    """Yield each iteration's edges: the original edges plus shortcuts that double in length every iteration.

    A shortcut is a walk that leaves ``node`` via ``first`` and reaches ``neighbour`` after ``length``
    edges. ``onward`` is the next node on the main path, or null if the walk cannot continue.
    """
    walks = store(_init_walks(edges))
    augmented_edges = edges
    for _ in range(_MAX_DOUBLINGS):
        if walks.dropna(subset="onward").isEmpty():
            break
        walks = store(_double_walks(walks))
        augmented_edges = edges.unionByName(
            walks.filter(F.col("length") > 1).select(edges.columns)
        )
        yield augmented_edges
    yield from repeat(augmented_edges)


def _init_walks(edges: DataFrame) -> DataFrame:
    """Add each edge's next hop on the main path, which connects a node's two highest-degree neighbours."""
    degrees = materialize(
        edges.groupBy(F.col("node").alias("neighbour")).agg(
            F.count("*").alias("degree")
        )
    )
    edges_with_degree = skew_join(edges, degrees, ["neighbour"], "left")
    top_neighbours = (
        top_per_group(
            edges_with_degree, ["node"], [F.desc("degree"), "neighbour"], limit=2
        )
        .groupBy(F.col("node").alias("first"))
        .agg(F.collect_list("neighbour").alias("main_ways"))
    )
    next_hops = F.array_except("main_ways", F.array("node"))
    walks = edges.withColumn("first", F.col("neighbour"))
    return skew_join(walks, materialize(top_neighbours), ["first"], "left").select(
        *walks.columns, F.when(F.size(next_hops) == 1, next_hops[0]).alias("onward")
    )


def _double_walks(walks: DataFrame) -> DataFrame:
    """Extend each unfinished walk with the walk that starts at its last node and follows its next hop."""
    continuations = walks.select(
        F.col("node").alias("neighbour"),
        F.col("first").alias("onward"),
        F.struct("neighbour", "length", "onward").alias("sequel"),
    )
    # No two walks end at the same edge, so this join has no hot key.
    extended = walks.join(continuations, ["neighbour", "onward"]).select(
        "node",
        "first",
        "sequel.neighbour",
        "sequel.onward",
        (F.col("length") + F.col("sequel.length")).alias("length"),
    )
    return walks.filter(F.col("onward").isNull()).unionByName(extended)
