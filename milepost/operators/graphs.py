"""Graph algorithms that contract each partition locally, then merge the partial results with joins.

The number of iterations is at worst logarithmic in the size of the graph.
"""

from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, min_by, xxhash64, zeroifnull

from milepost.operators.frames import alias_columns
from milepost.sources.lookups import broadcast_if_small
from milepost.sources.scratch import materialize

# Maximum number of Arrow batches a task holds in memory: two million edges at Spark's default batch size.
_BATCHES_PER_BLOCK = 200


def connected_components(edges: DataFrame) -> DataFrame:
    """Return one row (``node``, ``component``) for each node of the undirected edges (``a``, ``b``).

    Nodes are bigints, and each component is labelled with one of its nodes. Uses randomised contraction
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020): each iteration merges a node
    into the neighbour with the smallest hash, which shrinks the graph by a constant factor regardless of topology.
    All nodes that one task finds connected count as neighbours, so co-located edges converge in few iterations.
    """
    leader_history = []
    candidates = materialize(_local_leaders(edges, seed=0))
    while True:
        leaders = materialize(
            candidates.groupBy("node").agg(min_by("leader", "draw").alias("leader"))
        )
        leader_history.append(leaders)
        edges = candidates.select("node", "leader").toDF("a", "b")
        for endpoint in ("a", "b"):
            edges = (
                edges.join(leaders.withColumnRenamed("node", endpoint), endpoint)
                .drop(endpoint)
                .withColumnRenamed("leader", endpoint)
            )
        candidates = materialize(
            _local_leaders(
                edges.filter(col("a") != col("b")).distinct(), seed=len(leader_history)
            )
        )
        if candidates.isEmpty():
            break

    labels = leader_history.pop()
    for leaders in reversed(leader_history):
        joined = leaders.join(labels.toDF("leader", "final"), "leader", "left")
        labels = joined.select("node", coalesce("final", "leader").alias("leader"))
    return labels.toDF("node", "component")


def find_roots(parents: DataFrame) -> DataFrame:
    """Traverse the edges (``node``, ``parent``) of a forest and add each node's ``root`` and ``depth``.

    Roots have no parent edge and get no row. Each task first resolves paths within its own partition. Only the
    nodes where those paths end take part in pointer jumping, which doubles the path length on each iteration.
    """
    paths = materialize(_local_roots(parents)).withColumn("climbing", lit(True))
    boundary_paths = materialize(
        paths.join(
            paths.select(col("root").alias("node")).distinct(), "node", "left_semi"
        )
    )
    while not boundary_paths.filter("climbing").isEmpty():
        boundary_paths = materialize(
            boundary_paths.filter(~col("climbing")).unionByName(
                _extend_paths(boundary_paths.filter("climbing"), boundary_paths)
            )
        )
    return _extend_paths(paths, boundary_paths).drop("climbing")


def _extend_paths(paths: DataFrame, next_paths: DataFrame) -> DataFrame:
    """Extend each path with the path in `next_paths` that starts at its current root, if any."""
    lookup = next_paths.select("node", "root", "depth", "climbing").toDF(
        "root", "next_root", "next_depth", "next_climbing"
    )
    updated_columns = alias_columns(
        root=coalesce("next_root", "root"),
        depth=col("depth") + zeroifnull("next_depth"),
        climbing=coalesce("next_climbing", lit(False)),
    )
    return paths.join(broadcast_if_small(lookup), "root", "left").select(
        "node", "parent", *updated_columns
    )


def _local_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to its ``leader``: the connected node with the smallest hash (``draw``) in the same block."""

    def find_block_leaders(block: pa.Table) -> pa.Table:
        a, b, hash_a, hash_b = (column.to_numpy() for column in block.columns)
        # Hashing a bigint is collision-free, so the rank of each hash is a unique node index.
        hashes, first_indices, endpoints = np.unique(
            np.concatenate([hash_a, hash_b]), return_index=True, return_inverse=True
        )
        nodes = np.concatenate([a, b])[first_indices]
        endpoints = endpoints.reshape(2, -1)
        leader = np.arange(len(hashes))
        while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
            np.minimum.at(leader, endpoints.max(axis=0), endpoints.min(axis=0))
            while (leader != leader[leader]).any():
                leader = leader[leader]
            endpoints = leader[endpoints]
        return pa.table(
            {"node": nodes, "leader": nodes[leader], "draw": hashes[leader]}
        )

    hash_columns = (
        xxhash64(lit(seed), endpoint).alias(f"draw_{endpoint}")
        for endpoint in ("a", "b")
    )
    return _map_blocks(
        edges.select("a", "b", *hash_columns),
        find_block_leaders,
        "node bigint, leader bigint, draw bigint",
    )


def _local_roots(parents: DataFrame) -> DataFrame:
    """Add each node's highest ancestor reachable within its block as ``root``, and the distance to it as ``depth``."""

    def find_block_roots(block: pa.Table) -> pa.Table:
        parent_indices = (
            pc.index_in(block["parent"], block["node"].combine_chunks())
            .fill_null(-1)
            .to_numpy()
        )
        ancestors = np.where(
            parent_indices < 0, np.arange(len(parent_indices)), parent_indices
        )
        hops = (parent_indices >= 0).astype(np.int32)
        while (ancestors != ancestors[ancestors]).any():
            ancestors, hops = ancestors[ancestors], hops + hops[ancestors]
        return block.append_column(
            "root", block["parent"].take(ancestors)
        ).append_column("depth", pa.array(hops + 1))

    node_type = dict(parents.dtypes)["node"]
    return _map_blocks(
        parents.select("node", "parent"),
        find_block_roots,
        f"node {node_type}, parent {node_type}, root {node_type}, depth int",
    )


def _map_blocks(
    df: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply `func` to each partition in blocks of bounded size.

    Pass a nested function: it is pickled by value, so executors do not need this package installed.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while block := list(islice(batches, _BATCHES_PER_BLOCK)):
            yield from func(pa.Table.from_batches(block)).to_batches()

    return df.mapInArrow(process_partition, schema)
