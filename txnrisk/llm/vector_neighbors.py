"""Near-duplicate vectors through an index of pivot permutations.

A vector is described by its nearest reference points (pivots), in order of
nearness. Alike vectors see the same pivots first. An inverted list for each
two pivots holds the vectors that have both among their nearest, and the
vectors of a list are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.linking import link_components, meet_in_blocks, spanning_links
from txnrisk.session import cut_lineage

COSINE = 0.9
#: Nearest pivots that describe a vector.
NEAREST = 8
#: The number of pivots is the root of the number of vectors, within these bounds; so lists keep their length.
FEWEST_PIVOTS, MOST_PIVOTS = 64, 4096
#: No two pivots are as alike as this. Otherwise a large group of alike vectors fills its own lists of nearest pivots
#: with members, in an order that differs from vector to vector.
PIVOT_COSINE = 0.8
BLOCK_VECTORS = 3000


def usable_vectors(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(which vectors are usable, these in double precision)."""
    lists = column.to_pylist()
    fits = np.array([x is not None and len(x) == size and None not in x for x in lists], bool)
    found = np.array([x for x, ok in zip(lists, fits) if ok], float).reshape(-1, size)
    length = np.linalg.norm(found, axis=1)
    good = np.isfinite(length) & (length > 0)
    fits[np.flatnonzero(fits)[~good]] = False
    return fits, found[good]


def to_unit(found: np.ndarray) -> np.ndarray:
    """Vectors scaled to length 1."""
    return found / np.linalg.norm(found, axis=1)[:, None]


def spread_pivots(unit: np.ndarray, number: int) -> np.ndarray:
    """``number`` pivots, no two alike: rows of ``unit`` as far as they go, then random directions."""
    fill = to_unit(np.random.default_rng(7).normal(size=(number, unit.shape[1])))
    found, rest = [], unit
    while len(rest) and len(found) < number:
        found.append(rest[0])
        rest = rest[rest @ rest[0] < PIVOT_COSINE]
    return np.concatenate([np.array(found).reshape(-1, unit.shape[1]), fill[len(found):]])


def component_type(vectors: DataFrame) -> type[np.floating]:
    """The type that holds the components as they are stored; lists carry them so, since it is the smallest exact form."""
    return np.float32 if vectors.schema["embedding"].dataType.elementType.typeName() == "float" else np.float64


def nearest_pivots(vectors: DataFrame, pivots: np.ndarray, nearest: int) -> DataFrame:
    """(vec_id, copies, vector, pivots) of the usable vectors, with the numbers of their nearest pivots in order."""
    stored = component_type(vectors)

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            fits, found = usable_vectors(rows.column("embedding"), pivots.shape[1])
            order = np.argsort(-(to_unit(found) @ pivots.T), axis=1, kind="stable")[:, :nearest].astype(np.int32)
            kept = rows.filter(pa.array(fits))
            yield pa.RecordBatch.from_arrays(
                [kept.column("vec_id"), kept.column("copies"),
                 pa.array([x.tobytes() for x in found.astype(stored)], pa.binary()), pa.array(list(order), pa.list_(pa.int32()))],
                ["vec_id", "copies", "vector", "pivots"])

    return vectors.select("vec_id", "copies", "embedding").mapInArrow(
        describe, "vec_id long, copies long, vector binary, pivots array<int>")


def lower_pivots(own: np.ndarray, low: int, high: int) -> list[np.ndarray]:
    """Bits for the pivots below ``high`` other than ``low`` that several rows of ``own`` have; the most common come first."""
    row, column = np.nonzero((own < high) & (own != low))
    _, code, times = np.unique(own[row, column], return_inverse=True, return_counts=True)
    place = np.argsort(np.argsort(-times, kind="stable"))[code]
    words = []
    for first in range(0, int((times > 1).sum()), 64):
        here = (place >= first) & (place < first + 64)
        bits = np.zeros(len(own), np.uint64)
        np.bitwise_or.at(bits, row[here], np.uint64(1) << (place[here] - first).astype(np.uint64))
        words.append(bits)
    return words


def compare_lists(described: DataFrame, cosine: float, stored: type[np.floating]) -> DataFrame:
    """(vec_id, n_links, linked_id) from all inverted lists, whose vectors have components of type ``stored``.

    Each pair of alike vectors is counted in the list of the two lowest
    pivots that they share. Rows with ``linked_id`` connect the vectors of a list.
    """

    def compare(table: pa.Table) -> pa.Table:
        ids, copies = table.column("vec_id").to_numpy(), table.column("copies").to_numpy()
        part, home = table.column("part").to_numpy(), table.column("home").to_numpy()
        key = table.column("key")[0].as_py()
        unit = to_unit(np.frombuffer(b"".join(table.column("vector").to_pylist()), stored).reshape(len(ids), -1).astype(float))
        own = np.array(table.column("pivots").to_pylist(), np.int64)
        words = [(bits, np.flatnonzero(bits)) for bits in lower_pivots(own, key >> 32, key & 2**32 - 1)]
        alike, count = np.zeros((len(ids), len(ids)), bool), np.zeros(len(ids), np.int64)
        for a in range(0, len(ids), 256):
            b = min(a + 256, len(ids))
            alike[a:b] = unit[a:b] @ unit.T >= cosine
            once = alike[a:b] & ((part[a:b, None] != part) | home[a:b, None])
            once[np.arange(b - a), np.arange(a, b)] = False
            for bits, rows in words:
                if 4 * len(rows) > len(ids):
                    once &= (bits[a:b, None] & bits) == 0
                else:
                    mine = rows[np.searchsorted(rows, a):np.searchsorted(rows, b)]
                    once[np.ix_(mine - a, rows)] &= (bits[mine, None] & bits[rows]) == 0
            count[a:b] = once @ copies
        u, v = spanning_links(len(ids), lambda i, rest: alike[i, rest])
        has = np.flatnonzero(count)
        return pa.table({"vec_id": np.append(ids[has], ids[u]), "n_links": np.append(count[has], np.zeros_like(u)),
                         "linked_id": pa.array(np.append(ids[has], ids[v]),
                                               mask=np.arange(len(has) + len(v)) < len(has))})

    low_high = F.array_sort(F.transform("pivots", lambda p: p.cast("long")))
    keys = F.flatten(F.transform(low_high, lambda a: F.transform(
        F.filter(low_high, lambda b: b > a), lambda b: F.shiftleft(a, 32).bitwiseOR(b))))
    lists = described.withColumn("key", F.explode(keys)).withColumn("_one", F.lit(1))
    return (meet_in_blocks(lists, "key", "vec_id", "_one", BLOCK_VECTORS).drop("_one")
            .groupBy("key", "block").applyInArrow(compare, "vec_id long, n_links long, linked_id long"))


def near_vectors(vectors: DataFrame, cosine: float = COSINE, nearest: int = NEAREST) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every row of ``vectors`` (vec_id, embedding).

    ``n_links`` counts the other vectors with a cosine of at least ``cosine``,
    ``component_id`` is the smallest vec_id that links lead to, and ``kept``
    marks the vector with that id.

    Equal vectors are compared once. A vector that is null or zero, holds a
    null or a value that is not finite, or differs in size from the pivots
    links with nothing; so does a row without id, which is kept.
    """
    rows = vectors.select("vec_id", "embedding").filter("vec_id IS NOT NULL AND embedding IS NOT NULL")
    distinct = cut_lineage(rows.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies")))
    pivots = min(MOST_PIVOTS, max(FEWEST_PIVOTS, round(distinct.count() ** 0.5)))
    usual = distinct.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    size = usual["n"] if usual else 1
    sample = distinct.filter(F.size("embedding") == size).orderBy(F.xxhash64("vec_id")).limit(2 * pivots)
    _, points = usable_vectors(pa.array([r["embedding"] for r in sample.collect()], pa.list_(pa.float64())), size)
    described = nearest_pivots(distinct, spread_pivots(to_unit(points), pivots), nearest)
    found = cut_lineage(compare_lists(described, cosine, component_type(vectors)))
    counts = found.filter("linked_id IS NULL").groupBy("vec_id").agg(F.sum("n_links").alias("_others"))
    copies = (rows.join(distinct.filter("copies > 1").select("embedding", F.col("vec_id").alias("first_id"), "copies"), "embedding")
              .join(described.select(F.col("vec_id").alias("first_id")), "first_id", "left_semi"))
    links = found.filter("linked_id IS NOT NULL").select(F.col("vec_id").alias("u"), F.col("linked_id").alias("v"))
    groups = link_components(links.unionByName(copies.filter("vec_id != first_id").select(
        F.col("first_id").alias("u"), F.col("vec_id").alias("v"))))
    own = copies.select("vec_id", "first_id", (F.col("copies") - 1).alias("_same")).dropDuplicates(["vec_id"])
    return (vectors.select("vec_id").join(own, "vec_id", "left")
            .withColumn("first_id", F.coalesce("first_id", "vec_id"))
            .join(counts.withColumnRenamed("vec_id", "first_id"), "first_id", "left")
            .join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
            .select("vec_id", (F.coalesce("_others", F.lit(0)) + F.coalesce("_same", F.lit(0))).alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links and group of each embedding."""
    return near_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
