"""Hard negatives: rows of another label that score almost as high as an anchor's positives.

Every vector is stored with its angles to a few reference directions. By the
triangle inequality the angle between two vectors lies between the difference
and the sum of their angles to a direction. With the lengths of the vectors,
that bounds their inner product, and only where such a window meets the scores
that are looked for are products computed. Rows are cut into runs around one
direction, so the bounds of a run hold for all of its rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.session import cut_lineage

#: Components are scored as floor(SCALE * x).
SCALE = 256
POSITIVES, NEGATIVES = 5, 3
#: A negative's score is between these percentages of the positive's.
LEAST_PERCENT, MOST_PERCENT = 50, 95
DIRECTIONS = 12
#: Rows that one task searches, anchors that it searches for, and rows whose bounds are taken together.
PART_ROWS, BLOCK_ANCHORS, RUN_ROWS = 16_384, 4096, 64
#: Room for rounding: angles near 0 are only exact to the root of the machine precision.
ANGLE_SLACK = 1e-6

NONE = np.iinfo(np.int64).min


def scaled_vectors(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(which vectors can be scored, these as whole numbers)."""
    lists = column.to_pylist()
    fits = np.array([x is not None and len(x) == size and None not in x for x in lists], bool)
    found = np.array([x for x, ok in zip(lists, fits) if ok], float).reshape(-1, size)
    with np.errstate(invalid="ignore", over="ignore"):
        found = np.floor(SCALE * found)
        # Inner products of larger numbers would not fit in 64 bits.
        good = (np.abs(found) < (2**62 / size) ** 0.5).all(axis=1)
    fits[np.flatnonzero(fits)[~good]] = False
    return fits, found[good]


def angles_to(vectors: np.ndarray, length: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Angles of each vector to unit ``directions``; a right angle for a vector of length 0."""
    return np.arccos(np.clip(vectors @ directions.T / np.maximum(length, 1e-300)[:, None], -1, 1))


def described(vectors: DataFrame, size: int, directions: np.ndarray) -> DataFrame:
    """(vec_id, label, vector, length, angles) of the rows that take part."""

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            fits, found = scaled_vectors(rows.column("embedding"), size)
            kept, length = rows.filter(pa.array(fits)), np.linalg.norm(found, axis=1)
            angles = angles_to(found, length, directions)
            yield pa.RecordBatch.from_arrays(
                [kept.column("vec_id"), kept.column("label"), pa.array([x.tobytes() for x in found.astype(np.int64)], pa.binary()),
                 pa.array(length), pa.array([x.tobytes() for x in angles], pa.binary())],
                ["vec_id", "label", "vector", "length", "angles"])

    return (vectors.filter("vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL")
            .select("vec_id", F.col("label").cast("long").alias("label"), "embedding")
            .mapInArrow(describe, "vec_id long, label long, vector binary, length double, angles binary"))


class Rows:
    """Vectors of one task in memory. A repeated vec_id counts once, with its smallest label and vector."""

    def __init__(self, frame: pd.DataFrame) -> None:
        frame = frame.sort_values(["vec_id", "label", "vector"]).drop_duplicates("vec_id")
        self.frame, self.ids, self.labels = frame, frame.vec_id.to_numpy(), frame.label.to_numpy()
        self.vectors = np.frombuffer(b"".join(frame.vector), np.int64).reshape(len(frame), -1)
        self.lengths = frame.length.to_numpy()
        self.angles = np.frombuffer(b"".join(frame.angles), float).reshape(len(frame), -1)
        self.most = int(np.abs(self.vectors).max(initial=0))
        self.real = self.vectors.astype(float)

    def scores(self, mine: np.ndarray, others: Rows, theirs: np.ndarray) -> np.ndarray:
        """Exact inner products; in floating point where all sums stay below 2**53."""
        if self.vectors.shape[1] * self.most * others.most < 2**53:
            return (self.real[mine] @ others.real[theirs].T).astype(np.int64)
        return self.vectors[mine] @ others.vectors[theirs].T

    def runs(self, by_label: bool) -> list[np.ndarray]:
        """Rows in runs of similar angle to their nearest direction; each of one label if ``by_label``."""
        near = self.angles.argmin(axis=1)
        group = near + (self.angles.shape[1] * np.unique(self.labels, return_inverse=True)[1] if by_label else 0)
        order = np.lexsort((self.angles[np.arange(len(near)), near], group))
        ends = np.flatnonzero(np.diff(group[order])) + 1
        return [x[a:a + RUN_ROWS] for x in np.split(order, ends) for a in range(0, len(x), RUN_ROWS)]

    def window(self, others: Rows, run: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bounds of every own row's scores with the rows of a run of ``others``."""
        low, high = others.angles[run].min(axis=0), others.angles[run].max(axis=0)
        nearest = np.maximum(np.maximum(low - self.angles, self.angles - high), 0).max(axis=1) - ANGLE_SLACK
        # Beyond a half turn a sum of angles comes back from the other side.
        least, most = self.angles + low, self.angles + high
        farthest = np.where(most <= np.pi, most, np.where(least >= np.pi, 2 * np.pi - least, np.pi)).min(axis=1) + ANGLE_SLACK
        up, down = np.cos(np.clip(nearest, 0, np.pi)), np.cos(np.clip(farthest, 0, np.pi))
        short, long = others.lengths[run].min(), others.lengths[run].max()
        slack = 1 + 1e-9 * self.lengths * long
        return (self.lengths * down * np.where(down > 0, short, long) - slack,
                self.lengths * up * np.where(up > 0, long, short) + slack)


def keep_best(best: np.ndarray, ids: np.ndarray, row: np.ndarray, scores: np.ndarray, own: np.ndarray) -> None:
    """Let ``scores`` with the vectors ``own`` compete for the places of the given rows; NONE never wins one."""
    size = best.shape[1]
    all_scores = np.hstack([best[row], scores])
    all_ids = np.hstack([ids[row], np.broadcast_to(own, scores.shape)])
    order = np.lexsort((all_ids, -np.maximum(all_scores, NONE + 1)), axis=1)[:, :size]
    best[row], ids[row] = np.take_along_axis(all_scores, order, 1), np.take_along_axis(all_ids, order, 1)


def nearest_of_label(anchors: Rows, rows: Rows, number: int) -> pa.Table:
    """(anchor_id, vec_id, score) of each anchor's best other rows of its label."""
    best, ids = (np.full((len(anchors.ids), number), NONE) for _ in range(2))
    for run in rows.runs(by_label=True):
        _, high = anchors.window(rows, run)
        want = np.flatnonzero((anchors.labels == rows.labels[run[0]]) & (high >= best[:, -1]))
        if len(want):
            found = anchors.scores(want, rows, run)
            found[anchors.ids[want][:, None] == rows.ids[run]] = NONE
            better = (found >= best[want, -1:]).any(axis=1)
            keep_best(best, ids, want[better], found[better], rows.ids[run])
    row, place = np.nonzero(best > NONE)
    return pa.table({"anchor_id": anchors.ids[row], "vec_id": ids[row, place], "score": best[row, place]})


def best_in_windows(anchors: Rows, rows: Rows, number: int, least: int, most: int) -> pa.Table:
    """(anchor_id, positive_id, positive_score, vec_id, score) of the best rows of other labels in each positive's window."""
    positives = anchors.frame.positives.tolist()
    width = max(map(len, positives))
    wanted = np.full((len(positives), width), NONE)
    for n, found in enumerate(positives):
        wanted[n, :len(found)] = [p["score"] for p in found]
    # A row fits if least * p <= 100 * score <= most * p; for a score p below 0 none does.
    hundreds, rest = np.divmod(np.where(wanted > NONE, wanted, -100), 100)
    low, high = least * hundreds - (-least * rest // 100), most * hundreds + most * rest // 100
    best, ids = (np.full((len(positives) * width, number), NONE) for _ in range(2))
    for run in rows.runs(by_label=False):
        down, up = anchors.window(rows, run)
        open_ = (low <= high) & (up[:, None] >= np.maximum(low, best[:, -1].reshape(low.shape))) & (down[:, None] <= high)
        want = np.flatnonzero(open_.any(axis=1))
        if not len(want):
            continue
        found = anchors.scores(want, rows, run)
        found[anchors.labels[want][:, None] == rows.labels[run]] = NONE
        for k in range(width):
            place = want * width + k
            inside = (found >= np.maximum(low[want, k], best[place, -1])[:, None]) & (found <= high[want, k][:, None]) & (found > NONE)
            better = inside.any(axis=1)
            if better.any():
                keep_best(best, ids, place[better], np.where(inside, found, NONE)[better], rows.ids[run])
    row, place = np.nonzero(best > NONE)
    chosen = [positives[n][k] for n, k in zip((row // width).tolist(), (row % width).tolist())]
    return pa.table({"anchor_id": anchors.ids[row // width], "positive_id": pa.array([p["vec_id"] for p in chosen], pa.int64()),
                     "positive_score": pa.array([p["score"] for p in chosen], pa.int64()),
                     "vec_id": ids[row, place], "score": best[row, place]})


def top_rows(found: DataFrame, keys: list[str], number: int) -> DataFrame:
    """The ``number`` best rows of each key with their ``rank``, ties by smaller vec_id."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= number)


def mine_hard_negatives(vectors: DataFrame, anchors_every: int = 50) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``vectors`` has vec_id, label and embedding; rows whose vec_id is
    divisible by ``anchors_every`` are the anchors. A row's score is its inner
    product with the anchor, after every component became floor(256 * x). The
    first five other rows of the anchor's label are its positives; for each,
    the result has the first three rows of other labels that score 50 to 95
    percent of the positive. Ties go to the smaller vec_id.

    Rows without id, label or vector, with a component that is null, not
    finite or above a million or so, or with another number of components
    than most, take no part. Rows that repeat a vec_id count once.
    """
    usual = vectors.groupBy(F.size("embedding").alias("n")).count().filter("n > 0").orderBy(F.desc("count"), "n").first()
    size = usual["n"] if usual else 1
    some = (vectors.filter((F.size("embedding") == size) & F.col("vec_id").isNotNull())
            .orderBy(F.xxhash64("vec_id"), "vec_id").limit(4 * DIRECTIONS).select("embedding").collect())
    _, points = scaled_vectors(pa.array([r["embedding"] for r in some], pa.list_(pa.float64())), size)
    points = np.vstack([points[(points != 0).any(axis=1)], np.eye(size)])[:DIRECTIONS]
    rows = cut_lineage(described(vectors, size, points / np.linalg.norm(points, axis=1)[:, None]))
    # Columns of their own, since the anchors meet the table that they come from.
    chosen = rows.filter(F.col("vec_id") % anchors_every == 0).select(*(F.col(c).alias(c) for c in rows.columns))
    parts, blocks = max(1, -(-rows.count() // PART_ROWS)), max(1, -(-chosen.count() // BLOCK_ANCHORS))

    def deal(x: DataFrame, own: str, count: int, other: str, others: int) -> DataFrame:
        """Rows dealt to ``count`` groups, each copied to meet every group of the other side."""
        return (x.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))).groupBy("part", "block"))

    def meet(anchors: DataFrame, search, schema: str) -> DataFrame:
        def run(left: pa.Table, right: pa.Table) -> pa.Table:
            if not left.num_rows or not right.num_rows:
                return empty
            return search(Rows(left.to_pandas()), Rows(right.to_pandas()))

        fields = [x.split() for x in schema.split(", ")]
        empty = pa.table({name: pa.array([], pa.int64()) for name, _ in fields})
        return (deal(anchors, "block", blocks, "part", parts).cogroup(deal(rows, "part", parts, "block", blocks))
                .applyInArrow(run, schema))

    near = meet(chosen, lambda a, b: nearest_of_label(a, b, POSITIVES), "anchor_id long, vec_id long, score long")
    positives = top_rows(near, ["anchor_id"], POSITIVES).groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.sort_array(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("positives"))
    found = meet(chosen.join(positives, "vec_id"), lambda a, b: best_in_windows(a, b, NEGATIVES, LEAST_PERCENT, MOST_PERCENT),
                 "anchor_id long, positive_id long, positive_score long, vec_id long, score long")
    return top_rows(found, ["anchor_id", "positive_id"], NEGATIVES).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
