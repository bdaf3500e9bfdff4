"""Connected components of the transfer graph.

Every task first joins the edges it holds by union-find, up to a million at a
time, and passes on one edge for each node. Groups that several tasks have
found parts of are then merged by alternating large-star and small-star
contraction (Kiveris et al., "Connected Components in MapReduce and Beyond",
SoCC 2014): every round is a few joins and grouped minimums, and the number of
rounds grows with the log of the component size rather than its diameter. Each
round's edge list is checkpointed to the shared folder so the plan stays short
and a lost executor only recomputes one round. The number of tasks follows the
number of edges.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.session import cut_lineage

#: Edges that one task joins at a time.
TASK_EDGES = 1_000_000


def smallest_reachable(u: np.ndarray, v: np.ndarray, n: int) -> np.ndarray:
    """For nodes 0..n-1 the smallest node that edges (u, v) lead to.

    Union-find on whole arrays: roots that an edge joins are hung under the
    smaller one, then every path is halved until all nodes point to a root.
    """
    root = np.arange(n)
    while len(u):
        a, b = root[u], root[v]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]
        apart = root[u] != root[v]
        u, v = u[apart], v[apart]
    return root


def join_locally(edges: DataFrame) -> DataFrame:
    """Distinct (node, smallest node of its group) edges that connect what the edges of each task connect."""
    kind = edges.schema["u"].dataType.simpleString()

    def join(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held)
        nodes = pa.chunked_array([*table.column("u").chunks, *table.column("v").chunks]).combine_chunks().dictionary_encode()
        order = pc.sort_indices(nodes.dictionary).to_numpy()
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        code = rank[nodes.indices.to_numpy()]
        root = smallest_reachable(code[:len(table)], code[len(table):], len(order))
        inner = np.flatnonzero(root != np.arange(len(root)))
        names = nodes.dictionary.take(pa.array(order))
        return pa.RecordBatch.from_arrays([names.take(pa.array(inner)), names.take(pa.array(root[inner]))], ["u", "v"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.num_rows
            if size >= TASK_EDGES:
                yield join(held)
                held, size = [], 0
        if size:
            yield join(held)

    return edges.select("u", "v").mapInArrow(run, f"u {kind}, v {kind}")


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _smallest(edges: DataFrame) -> DataFrame:
    """(u, m): the smallest neighbour of each node.

    Stored, so that the join with it shuffles both sides and adaptive
    execution can split the rows of a node with very many neighbours.
    """
    return cut_lineage(edges.groupBy("u").agg(F.min("v").alias("m")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of u to the smallest node around u."""
    d = _both_ways(edges)
    return (d.filter(F.col("v") > F.col("u")).join(_smallest(d), "u")
            .select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link u and its smaller neighbours to the smallest of them.

    ``edges`` are canonical (larger, smaller) pairs, so they already list
    every node's smaller neighbours.
    """
    m = _smallest(edges)
    linked = edges.join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    own = m.select("u", F.col("m").alias("v"))
    return linked.unionByName(own).filter(F.col("u") != F.col("v")).distinct()


def _canonical(edges: DataFrame) -> DataFrame:
    return edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")) \
        .filter(F.col("u") != F.col("v")).distinct()


def _digest(edges: DataFrame) -> tuple:
    """Number of distinct edges and a sum of their hashes, equal only for equal sets."""
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")),
                           F.sum(F.xxhash64("v", "u").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """(node, component) for every node on an edge ``(u, v)``; the component
    is the smallest node of its connected component (binary string order).
    """
    edges = cut_lineage(edges.select("u", "v").filter("u IS NOT NULL AND v IS NOT NULL"))
    tasks = -(-edges.count() // TASK_EDGES)
    # Also nodes whose only edges lead to themselves.
    nodes = edges.select(F.explode(F.array("u", "v")).alias("node")).distinct()
    current = cut_lineage(join_locally(edges.coalesce(max(1, tasks))))
    if tasks > 1 and edges.schema["u"].dataType.simpleString() == "string":
        current = _merge_named_groups(current, tasks, max_rounds)
    elif tasks > 1:
        current = _merge_groups(current, tasks, max_rounds)
    # Every component is now a star around its smallest node.
    star = current.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return nodes.join(star, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component"))


def _merge_named_groups(edges: DataFrame, tasks: int, max_rounds: int) -> DataFrame:
    """``_merge_groups`` on numbers in the order of the names, which take less room in every round."""
    names = cut_lineage(edges.select(F.explode(F.array("u", "v")).alias("name")).distinct().orderBy("name")
                        .withColumn("id", F.monotonically_increasing_id()))

    def swapped(rows: DataFrame, old: str, new: str) -> DataFrame:
        for end in ("u", "v"):
            rows = rows.join(names.select(F.col(old).alias(end), F.col(new).alias("_new")), end).drop(end).withColumnRenamed("_new", end)
        return rows.select("u", "v")

    return swapped(_merge_groups(swapped(edges, "name", "id"), tasks, max_rounds), "id", "name")


def _merge_groups(edges: DataFrame, tasks: int, max_rounds: int) -> DataFrame:
    """Contract ``edges`` until every component is a star around its smallest node."""
    current = cut_lineage(_canonical(edges).coalesce(tasks))
    before = _digest(current)
    for _ in range(max_rounds):
        # Both stars emit distinct (larger, smaller) pairs, so no re-canonicalising.
        current = cut_lineage(_small_star(cut_lineage(_large_star(current).coalesce(tasks))).coalesce(tasks))
        after = _digest(current)
        if after == before:
            return current
        before = after
    raise RuntimeError(f"components did not converge in {max_rounds} rounds")


def transfer_ring_components(wallet: DataFrame,
                             edge_types: tuple[str, ...] = ("TRANSFER", "CASH_OUT")) -> DataFrame:
    """Accounts connected by transfer or cash-out rows, grouped into components,
    with each component's size and its fraud edge rows (repeats included)."""
    rows = wallet.filter(F.col("type").isin(*edge_types) & F.col("nameOrig").isNotNull()
                         & F.col("nameDest").isNotNull())
    comp = cut_lineage(connected_components(
        rows.select(F.col("nameOrig").alias("u"), F.col("nameDest").alias("v"))))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    fraud = (rows.filter(F.col("isFraud") == 1)
             .join(comp.select(F.col("node").alias("nameOrig"), "component"), "nameOrig")
             .groupBy("component").agg(F.count(F.lit(1)).alias("fraud_edges")))
    return (comp.join(sizes, "component").join(fraud, "component", "left")
            .select(F.col("node").alias("account"), "component", "component_size",
                    F.coalesce("fraud_edges", F.lit(0)).cast("long").alias("fraud_edges")))
