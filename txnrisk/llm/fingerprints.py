"""Winnowing fingerprints of documents, and how alike neighbouring documents are."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm import ragged
from txnrisk.streaming.tables import input_bytes

#: Bytes in a hashed gram (a power of two) and grams in a window (a power of two).
GRAM = 8
WINDOW = 32
#: Stored bytes of documents for each range of ids.
RANGE_BYTES = 64 * 1024 * 1024


def winnow(data: np.ndarray, bounds: np.ndarray, gram: int = GRAM,
           window: int = WINDOW) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hashes, byte positions, bounds of each text in them) of the selected grams.

    Every window of ``window`` grams keeps its smallest hash, the rightmost
    one if several are equal. So two texts that share ``window + gram - 1``
    bytes in a row share a selected gram. A text with fewer grams is one
    window; one shorter than a gram is hashed whole; an empty one has none.
    """
    size = np.diff(bounds)
    grams = size - gram + 1
    # The hash in the upper half, then the position counted down: the minimum is the rightmost smallest.
    place = np.arange(max(0, len(data) - gram + 1), dtype=np.uint64)
    key = ragged.gram_hashes(data, gram) & ~np.uint64(2**32 - 1) | np.uint64(2**32 - 1) - place
    least, width = key, 1
    while width < window and len(least) > width:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    long = np.flatnonzero(grams >= window)
    at = ragged.ragged_index(bounds[:-1][long], grams[long] - window + 1)
    picked, owner = least[at], np.repeat(long, grams[long] - window + 1)
    middle = np.flatnonzero((grams > 0) & (grams < window))
    if len(middle):
        spans = np.stack([bounds[:-1][middle], bounds[:-1][middle] + grams[middle]], 1).ravel()
        lowest = np.minimum.reduceat(np.append(key, ~np.uint64(0)), spans)[::2]
        picked, owner = np.append(picked, lowest), np.append(owner, middle)
    short = np.flatnonzero((size > 0) & (grams <= 0))
    if len(short):
        whole = ragged.span_hashes(data, bounds[:-1][short], bounds[1:][short])
        whole = whole & ~np.uint64(2**32 - 1) | np.uint64(2**32 - 1) - bounds[:-1][short].astype(np.uint64)
        picked, owner = np.append(picked, whole), np.append(owner, short)
    new = np.ones(len(picked), bool)
    new[1:] = picked[1:] != picked[:-1]
    picked, owner = picked[new], owner[new]
    order = np.argsort(owner, kind="stable")
    picked, owner = picked[order], owner[order]
    position = (2**32 - 1 - (picked & np.uint64(2**32 - 1)).astype(np.int64)) - bounds[owner]
    return ((picked >> np.uint64(32)).astype(np.uint32), position,
            np.searchsorted(owner, np.arange(len(size) + 1)))


def as_text(hashes: np.ndarray, bounds: np.ndarray) -> list[str]:
    """Eight hexadecimal digits for each selected hash, in text order."""
    digits, ends = hashes.astype(">u4").tobytes().hex(), (bounds * 8).tolist()
    return [digits[a:b] for a, b in zip(ends, ends[1:])]


def likeness(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Jaccard similarity of the distinct hashes in each pair of fingerprints; 1 for two empty ones."""
    n = len(a[1]) - 1
    sets = [np.unique(np.repeat(np.arange(n, dtype=np.uint64), np.diff(bounds)) << np.uint64(32)
                      | hashes) for hashes, bounds in (a, b)]
    count = [np.bincount((x >> np.uint64(32)).astype(np.int64), minlength=n) for x in sets]
    both = np.sort(np.concatenate(sets))
    shared = np.bincount((both[1:][both[1:] == both[:-1]] >> np.uint64(32)).astype(np.int64), minlength=n)
    union = count[0] + count[1] - shared
    return np.where(union == 0, 1.0, shared / np.maximum(union, 1))


def fingerprint_documents(docs: DataFrame, gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """(doc_id, fingerprint, positions): selected hashes in hexadecimal and the bytes where they start.

    A null or empty text has an empty fingerprint. Repeated rows are kept,
    and other columns are not read.
    """

    def select(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in ragged.chunks(batches):
            hashes, position, bounds = winnow(*ragged.byte_view(rows.column("text")), gram, window)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(as_text(hashes, bounds), pa.string()),
                 pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(position, pa.int64()))],
                ["doc_id", "fingerprint", "positions"])

    return docs.select("doc_id", "text").mapInArrow(
        select, "doc_id long, fingerprint string, positions array<long>")


def with_followers(docs: DataFrame, ranges: int) -> DataFrame:
    """(doc_id, text, range, follows) in partitions sorted so that each document stands before the next one.

    Documents go to ``ranges`` ranges of ids. The first documents of a range
    also go, marked ``follows``, to the end of the range before it (from the
    first range to the last), so each task sees every successor it needs.
    Only the bounds of the ranges reach the driver. Null ids come first;
    repeated ids are ordered by text.
    """
    ids = docs.select(F.coalesce("doc_id", F.lit(-2**63)).alias("id"))
    edges = np.array(sorted({int(x) for x in ids.approxQuantile(
        "id", [i / ranges for i in range(1, ranges)], 0.1 / ranges)}) if ranges > 1 else [], np.int64)

    @F.pandas_udf("int")
    def range_of(x: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(edges, x.to_numpy(), side="right").astype(np.int32))

    first = dict(ids.groupBy(range_of("id").alias("range")).agg(F.min("id")).collect())
    filled = sorted(first)
    before = {first[r]: filled[i - 1] for i, r in enumerate(filled)}

    @F.pandas_udf("array<int>")
    def ranges_of(x: pd.Series) -> pd.Series:
        own = np.searchsorted(edges, x.to_numpy(), side="right")
        return pd.Series([[r, -1 - before[i]] if i in before else [r] for i, r in zip(x.tolist(), own.tolist())])

    target = F.explode(ranges_of(F.coalesce("doc_id", F.lit(-2**63)))).alias("target")
    dealt = docs.select("doc_id", "text", target).select(
        "doc_id", "text", F.when(F.col("target") < 0, -1 - F.col("target")).otherwise(F.col("target")).alias("range"),
        (F.col("target") < 0).alias("follows"))
    return dealt.repartitionById(ranges, "range").sortWithinPartitions("range", "follows", "doc_id", "text")


def compare_with_next(docs: DataFrame, ranges: int, gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """Fingerprint each document, an edited copy and its successor, and compare them.

    The edited copy keeps the first half of the text and goes on with as many
    characters from the start of the next document by id (the first document
    follows the last). Null texts are empty; a single document follows
    itself; an empty table gives no rows.
    """
    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None
        for rows in ragged.chunks(batches):
            if kept is not None:
                rows = pa.Table.from_batches([kept, rows]).combine_chunks().to_batches()[0]
            kept = rows.slice(len(rows) - 1)
            zone = rows.column("range").to_numpy()
            own = np.flatnonzero((zone[1:] == zone[:-1]) & ~rows.column("follows").to_numpy(zero_copy_only=False)[:-1])
            if not len(own):
                continue
            texts = pc.fill_null(rows.column("text"), "").to_pylist()
            edited = [texts[i][:len(texts[i]) - len(texts[i]) // 2] + texts[i + 1][:len(texts[i]) // 2]
                      for i in own.tolist()]
            hashes, _, bounds = winnow(*ragged.byte_view(rows.column("text")), gram, window)
            changed, _, ends = winnow(*ragged.byte_view(pa.array(edited, pa.large_string())), gram, window)

            def taken(at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
                size = np.diff(bounds)[at]
                return hashes[ragged.ragged_index(bounds[at], size)], np.concatenate([[0], np.cumsum(size)])

            mine = taken(own)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id").take(pa.array(own)), pa.array([len(texts[i]) for i in own.tolist()], pa.int64()),
                 pa.array([hashlib.sha256(x.encode()).hexdigest() for x in edited]),
                 pa.array(as_text(*mine), pa.string()), pa.array(as_text(changed, ends), pa.string()),
                 pa.array(likeness(mine, (changed, ends))), pa.array(likeness(mine, taken(own + 1)))],
                ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    return with_followers(docs, ranges).mapInArrow(
        compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                 "edited_fingerprint string, near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, and their likeness to an edited copy and to the next document.

    The number of ranges follows the size of the stored documents, and is at
    least the session's number of shuffle partitions.
    """
    path = f"{folder}/documents.parquet"
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-input_bytes(spark, [path]) // RANGE_BYTES))
    return compare_with_next(spark.read.parquet(path), ranges)
