"""Packing documents into training sequences of a fixed number of tokens."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.llm import bpe, ragged
from txnrisk.session import cut_lineage

SEQUENCE_TOKENS = 4096
END_TOKEN = 1
#: Pieces that one task numbers at most, about.
PIECES_PER_GROUP = 1_000_000


def cut_pieces(docs: DataFrame, vocabulary: str, size: int = SEQUENCE_TOKENS,
               end: int = END_TOKEN) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32): each document's tokens and ``end``, cut every ``size`` tokens.

    A null or empty text is one piece that holds only ``end``. Repeated rows
    each give their own pieces; other columns are not read.
    """

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = bpe.WordVocabulary.load(vocabulary)
        for rows in ragged.chunks(batches):
            found = words.encode(pc.fill_null(rows.column("text"), "").to_pylist())
            bounds = found.bounds + np.arange(len(found.bounds))
            ids = np.full(bounds[-1], end, "<u4")
            ids[np.arange(len(found.ids)) + np.repeat(np.arange(len(rows)), np.diff(found.bounds))] = found.ids
            total = np.diff(bounds)
            pieces = -(-total // size)
            row = np.repeat(np.arange(len(rows)), pieces)
            piece = ragged.ragged_index(np.zeros(len(rows), np.int64), pieces)
            start = piece * size
            length = np.minimum(size, total[row] - start)
            raw, at = ids.tobytes(), bounds[:-1][row] + start
            crc = [zlib.crc32(raw[a * 4:b * 4]) for a, b in zip(at.tolist(), (at + length).tolist())]
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id").take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(start),
                 pa.array(length), pa.array(crc, pa.int64())],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


class Lengths:
    """How many pieces of each length are still free, with sums looked up by what they fill."""

    def __init__(self, free: np.ndarray) -> None:
        self.free = free

    def pair(self, gap: int) -> list[int]:
        """Two free pieces of ``gap`` tokens together, as unequal as possible."""
        small = np.arange(1, gap // 2 + 1)
        fits = (self.free[small] > 0) & (self.free[gap - small] > (small * 2 == gap))
        return [gap - int(small[i]), int(small[i])] if fits.any() and (i := int(fits.argmax())) >= 0 else []

    def pair_sums(self) -> np.ndarray:
        """Whether two free pieces add up to each length."""
        there = (self.free > 0).astype(float)
        n = 2 * len(there)
        ways = np.fft.irfft(np.fft.rfft(there, n) ** 2, n)
        single = np.flatnonzero(self.free == 1)
        ways[2 * single] -= 1
        return ways[:len(there)] > 0.5

    def triple(self, gap: int) -> list[int]:
        """Three free pieces of ``gap`` tokens together, the first as long as possible."""
        sums, first = self.pair_sums(), np.arange(1, gap)
        for a in first[(self.free[first] > 0) & sums[gap - first]][::-1].tolist():
            self.free[a] -= 1
            rest = self.pair(gap - a)
            self.free[a] += 1
            if rest:
                return [a, *rest]
        return []

    def exact(self, gap: int) -> list[int]:
        """One, two or three free pieces that fill the gap exactly."""
        if gap < len(self.free) and self.free[gap]:
            return [gap]
        return self.pair(gap) or self.triple(gap)


def plan_sequences(counts: np.ndarray) -> list[tuple[list[int], int]]:
    """(lengths of the pieces in a sequence, number of such sequences) for all pieces.

    ``counts[n]`` is the number of pieces of n tokens; the largest index is
    the sequence size. Starting from the longest piece left, the gap takes an
    exact complement of up to three pieces; if there is none, the longest
    piece that fits goes in and the rest of the gap is tried again. Each plan
    is used as often as the counts allow, so the number of plans depends on
    the sequence size alone and not on the number of documents.
    """
    left, plans = Lengths(counts.astype(np.int64)), []
    size = len(counts) - 1
    for longest in range(size, 0, -1):
        while left.free[longest]:
            parts, gap = [longest], size - longest
            left.free[longest] -= 1
            while gap:
                more = left.exact(gap)
                if not more:
                    fits = np.flatnonzero(left.free[1:gap + 1])
                    if not len(fits):
                        break
                    more = [int(fits[-1]) + 1]
                for n in more:
                    left.free[n] -= 1
                parts += more
                gap -= sum(more)
            lengths, used = np.unique(parts, return_counts=True)
            left.free[lengths] += used
            times = int((left.free[lengths] // used).min())
            left.free[lengths] -= used * times
            plans.append((parts, times))
    return plans


def pack_pieces(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, in few sequences of at most ``size`` tokens.

    Only the number of pieces of each length (at most ``size`` rows) reaches
    the driver. The pieces of a length are numbered in hashed groups, so one
    frequent length is spread over tasks. ``pieces`` is read several times
    and should be stored.
    """
    by_length = pieces.groupBy("length").count().collect()
    counts = np.zeros(size + 1, np.int64)
    for row in by_length:
        counts[row["length"]] = row["count"]
    slots, sequences = [], 0
    for parts, times in plan_sequences(counts):
        offset = 0
        for length in parts:
            slots.append((length, times, sequences, offset))
            offset += length
        sequences += times
    length, times, sequence, offset = (np.array(x, np.int64) for x in zip(*slots)) if slots else [np.zeros(0, np.int64)] * 4
    order = np.argsort(length, kind="stable")
    length, times, sequence, offset = length[order], times[order], sequence[order], offset[order]
    # Slots of one length follow each other, so a piece's number in its length leads to its slot.
    before = np.cumsum(times) - times
    base = np.concatenate([[0], np.cumsum(counts)])

    @F.pandas_udf("sequence_id long, offset long")
    def place(piece_length: pd.Series, number: pd.Series) -> pd.DataFrame:
        at = base[piece_length.to_numpy()] + number.to_numpy()
        slot = np.searchsorted(before, at, side="right") - 1
        return pd.DataFrame({"sequence_id": sequence[slot] + at - before[slot], "offset": offset[slot]})

    groups = max(1, -(-int(counts.max()) // PIECES_PER_GROUP))
    hashed = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    sizes = hashed.groupBy("length", "_group").agg(F.count(F.lit(1)).alias("_n"))
    earlier = sizes.select("length", "_group", (F.sum("_n").over(
        Window.partitionBy("length").orderBy("_group")) - F.col("_n")).alias("_before"))
    rank = F.row_number().over(Window.partitionBy("length", "_group").orderBy("doc_id", "piece", "ids_crc32"))
    numbered = (hashed.withColumn("_rank", rank).join(earlier, ["length", "_group"])
                .withColumn("_place", place("length", F.col("_before") + F.col("_rank") - 1)))
    return numbered.select(*pieces.columns, "_place.sequence_id", "_place.offset")


def pack_documents(docs: DataFrame, vocabulary: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Cut the documents into pieces and pack these; an empty table gives no rows."""
    return pack_pieces(cut_lineage(cut_pieces(docs, vocabulary, size)), size)


def packed_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of every document lies in the packed training sequences."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), path)
