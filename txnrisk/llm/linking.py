"""Groups of rows linked by a similarity, without listing all pairs of a group.

Within a task, rows are visited breadth-first, so a group of n alike rows
gives n - 1 links. Groups too large for one task are dealt out in blocks of
which every two meet.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.operators.graph import connected_components
from txnrisk.session import cut_lineage


def spanning_links(n: int, near: Callable[[int, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all rows 0..n-1 which chains of near rows connect.

    ``near(i, rest)`` says which of the rows ``rest`` are near row i.
    """
    rest, left, right = np.arange(n), [], []
    while len(rest):
        queue, rest = [int(rest[0])], rest[1:]
        while queue and len(rest):
            i = queue.pop()
            hit = near(i, rest)
            if hit.any():
                found, rest = rest[hit], rest[~hit]
                left.append(np.full(len(found), i))
                right.append(found)
                queue += found.tolist()
    if not left:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(left), np.concatenate(right)


def meet_in_blocks(rows: DataFrame, group: str, node: str, weight: str, limit: int) -> DataFrame:
    """``rows`` with a ``block`` column, so that any two rows of a group share a block.

    A block weighs about 2 * ``limit`` at most. Groups within ``limit`` are a
    single block; the others, at most total weight / ``limit`` many, are cut
    into parts by a hash of ``node``, and a block holds two parts. Two rows
    of one ``part`` share several blocks, but only one where ``home`` is true.
    """
    heavy = (rows.groupBy(group).agg(F.sum(weight).alias("_weight")).filter(F.col("_weight") > limit)
             .select(group, F.ceil(F.col("_weight") / limit).cast("int").alias("_parts")))
    parts = F.coalesce("_parts", F.lit(1))
    others = F.filter(F.sequence(F.lit(0), parts - 1), lambda j: (j != F.col("part")) | (parts == 1))
    meeting = F.transform(others, lambda j, i: F.struct(
        (F.least("part", j) * parts + F.greatest("part", j)).alias("block"), (i == 0).alias("home")))
    return (rows.join(heavy, group, "left")
            .withColumn("part", F.pmod(F.xxhash64(node), parts).cast("int"))
            .withColumn("_meeting", F.explode(meeting))
            .withColumns({"block": F.col("_meeting.block"), "home": F.col("_meeting.home")})
            .drop("_parts", "_meeting"))


def link_components(links: DataFrame) -> DataFrame:
    """(node, component) of every node on a link (u, v), stored; component is the smallest node reached."""
    return cut_lineage(connected_components(links))
