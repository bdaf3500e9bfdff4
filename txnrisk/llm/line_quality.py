"""Document quality from a linear-chain conditional random field over lines.

Every line is labelled good or bad. Its features are shares of character
kinds and of new words, in the line itself and in the lines beside it, and
neighbouring labels depend on each other. A document's score is the mean
probability that its lines are good, weighted by their length.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm import ragged

#: Labelled documents that the model is fitted on at most, and lines taken from them.
SAMPLE_DOCUMENTS = 4000
SAMPLE_LINES = 200_000
STEPS = 250
THRESHOLD = 0.3

#: Kinds of bytes whose shares are features; bytes above 127 belong to letters.
KINDS = [(b"abcdefghijklmnopqrstuvwxyz", 1), (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", 2), (b"0123456789", 3),
         (b" \t\r\n", 4), (b".,;:'\"?()-", 5), (b"|", 6), (b"!#$%&*+/<=>@[\\]^_`{}~", 7)]

#: Rare kinds weigh more, so that all features vary alike.
SCALE = np.array([1, 1, 1, 10, 1, 5, 10, 10])


def _kind_table() -> np.ndarray:
    table = np.zeros(256, np.int64)
    for members, kind in KINDS:
        table[list(members)] = kind
    return table


def line_features(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(features of each line with those of its neighbours, line sizes, bounds of each text in the lines).

    Every text has at least one line; an empty text has one of size 0.
    """
    breaks = np.flatnonzero(data == 0x0A) + 1
    text_of = np.searchsorted(bounds, breaks - 1, side="right") - 1
    owner = np.append(np.arange(len(bounds) - 1), text_of)
    start = np.append(bounds[:-1], breaks)
    order = np.lexsort((start, owner))
    start, owner = start[order], owner[order]
    lines = np.searchsorted(owner, np.arange(len(bounds)))
    end = np.append(start[1:], len(data))
    size = end - start
    line = np.repeat(np.arange(len(start)), size)
    shares = np.bincount(line * 8 + _kind_table()[data], minlength=8 * len(start)).reshape(-1, 8)
    first, last = ragged.white_space_words(data, bounds)
    home = line[first]
    # A word is new where it stands first in its line, a line where it stands first in its document.
    lower = ragged.lower_ascii(data)
    place = ragged.distinct(ragged.mix(ragged.span_hashes(lower, first, last) + home.astype(np.uint64)))[1]
    words = np.bincount(home, minlength=len(start))
    new = np.bincount(home[place], minlength=len(start))
    filled = np.flatnonzero(size > 0)
    repeated = np.zeros(len(start))
    repeated[filled] = 1
    repeated[filled[ragged.distinct(ragged.mix(ragged.span_hashes(lower, start[filled], np.maximum(
        end[filled] - (data[end[filled] - 1] == 0x0A), start[filled] + 1)) + owner[filled].astype(np.uint64)))[1]]] = 0
    own = np.column_stack([shares / np.maximum(size, 1)[:, None] * SCALE, new / np.maximum(words, 1), repeated,
                           np.minimum((size - words) / np.maximum(words, 1), 30) / 10,
                           np.log1p(size) / 5, np.ones(len(start))]).astype(np.float32)
    before, after = np.roll(own, 1, axis=0), np.roll(own, -1, axis=0)
    before[lines[:-1]] = 0
    after[lines[1:] - 1] = 0
    return np.hstack([own, before, after]), size, lines


@dataclasses.dataclass
class LineField:
    """Weights of the line features and of neighbouring labels (0 bad, 1 good)."""

    weights: np.ndarray
    links: np.ndarray

    def marginals(self, features: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(probability of label 1 for each line, probabilities of each line's label pair with the next line)."""
        count = np.diff(bounds)
        order = np.argsort(-count, kind="stable")
        start, count = bounds[:-1][order], count[order]
        active = np.searchsorted(-count, -np.arange(count[0] if len(count) else 0), side="left")
        odds = np.clip(features @ self.weights, -30, 30)
        local = np.stack([np.exp(-np.maximum(odds, 0)), np.exp(np.minimum(odds, 0))], 1)
        step = np.exp(self.links)
        forward, backward = np.empty_like(local), np.ones_like(local)
        for t, n in enumerate(active):
            at = start[:n] + t
            now = local[at] if t == 0 else forward[at - 1] @ step * local[at]
            forward[at] = now / now.sum(axis=1, keepdims=True)
        for t in range(len(active) - 1, 0, -1):
            at = start[:active[t]] + t
            now = (local[at] * backward[at]) @ step.T
            backward[at - 1] = now / now.sum(axis=1, keepdims=True)
        both = forward * backward
        pairs = np.zeros((len(local), 2, 2))
        inner = np.ones(len(local), bool)
        inner[bounds[1:] - 1] = False
        at = np.flatnonzero(inner)
        pairs[at] = forward[at][:, :, None] * step * (local[at + 1] * backward[at + 1])[:, None, :]
        pairs[at] /= pairs[at].sum(axis=(1, 2), keepdims=True)
        return both[:, 1] / both.sum(axis=1), pairs

    @classmethod
    def fit(cls, features: np.ndarray, bounds: np.ndarray, good: np.ndarray, steps: int = STEPS) -> LineField:
        """Fit to texts whose lines all carry the text's label, by gradient ascent with Adam."""
        own, count = cls(np.zeros(features.shape[1]), np.zeros((2, 2))), np.diff(bounds)
        if not len(count):
            return own
        label = np.repeat(good.astype(float), count)
        weight = np.repeat(1 / count, count)
        same = np.array([((count - 1) / count)[good == k].sum() for k in (0, 1)])
        mean, spread = np.zeros((2, features.shape[1] + 4))
        for step in range(1, steps + 1):
            chance, pairs = own.marginals(features, bounds)
            slope = np.append(features.T @ (weight * (label - chance)),
                              np.diag(same) - np.tensordot(weight, pairs, 1)) / len(count)
            slope -= 1e-4 * np.append(own.weights, own.links)
            mean = 0.9 * mean + 0.1 * slope
            spread = 0.99 * spread + 0.01 * slope**2
            move = 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
            own = cls(own.weights + move[:-4], own.links + move[-4:].reshape(2, 2))
        return own

    def score(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Length-weighted mean probability of good lines in each text."""
        features, size, lines = line_features(data, bounds)
        chance, _ = self.marginals(features, lines)
        weight = size + 1
        return np.clip(ragged.run_sums(chance * weight, lines) / ragged.run_sums(weight, lines), 0, 1)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a fifth of the ids, by checksum. False for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, documents: int = SAMPLE_DOCUMENTS,
          lines: int = SAMPLE_LINES) -> LineField:
    """Fit on a fixed sample of at most ``documents`` labelled texts that are not held out.

    Texts are taken in hashed order until they hold ``lines`` lines. Rows with
    a null id or label are left out. Without labelled texts every line is as
    likely good as bad.
    """
    known = labels.filter(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    chosen = known.select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "quality").limit(documents)
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .withColumn("lines", F.length(F.regexp_replace(F.coalesce("text", F.lit("")), "[^\n]", "")) + 1)
            .orderBy(F.xxhash64("doc_id"), "text").select("text", "quality", "lines"))

    def features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in ragged.chunks(batches):
            found, _, bounds = line_features(*ragged.byte_view(part.column("text")))
            yield pa.RecordBatch.from_arrays(
                [part.column("quality"), part.column("lines"),
                 pa.array([found[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())],
                ["quality", "lines", "features"])

    sample, total = [], 0
    for row in rows.filter(F.col("lines") <= lines).mapInArrow(
            features, "quality int, lines int, features binary").toLocalIterator():
        total += row["lines"]
        if total > lines:
            break
        sample.append(row)
    flat = np.frombuffer(b"".join(r["features"] for r in sample), np.float32)
    width = line_features(np.zeros(0, np.uint8), np.zeros(2, np.int64))[0].shape[1]
    bounds = np.concatenate([[0], np.cumsum([r["lines"] for r in sample])]).astype(np.int64)
    return LineField.fit(flat.reshape(-1, width), bounds, np.array([r["quality"] for r in sample], np.int64))


def score_quality(docs: DataFrame, field: LineField) -> DataFrame:
    """(doc_id, score) of every row, from 0 (bad) to 1 (good).

    A null text scores as an empty one, which is one line without characters.
    Repeated rows and null ids are kept; other columns are not read.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in ragged.chunks(batches):
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(field.score(*ragged.byte_view(rows.column("text"))))],
                ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")


def keep_good(docs: DataFrame, field: LineField, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``threshold``, with all their columns."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in ragged.chunks(batches):
            yield rows.filter(pa.array(field.score(*ragged.byte_view(rows.column("text"))) >= threshold))

    return docs.mapInArrow(run, docs.schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document by a model fitted on the labelled ones that are not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    field = train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return score_quality(docs, field).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
