"""Removing passages that already stand in an earlier document.

A byte goes if a string of SPAN bytes that covers it also starts in a
document with a smaller id. Every such string is assigned to an anchor, the
smallest hashed gram in it, so equal strings meet at equal anchors:

1. Blocks of text report their anchors; ranges of anchors find the shared ones.
2. Blocks send the stretches of text around shared anchors, each distinct one once.
3. A range inserts its stretches symbol by symbol from the right, all at once.
   It keeps them in order of what follows and the lengths of the common
   prefixes of neighbours, so equal strings are runs of neighbours.
4. Blocks get back the smallest id for each string and mark their bytes.
"""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm import ragged
from txnrisk.session import cut_lineage

SPAN = 50
#: Bytes of an anchor; strings of SPAN bytes hold WINDOWS of them.
GRAM = 16
WINDOWS = SPAN - GRAM + 1
#: Columns of a stretch: an anchor with all strings that hold it.
WIDTH = SPAN + WINDOWS - 1
#: Text bytes per range of anchors, about.
RANGE_BYTES = 4_000_000
NO_ID = 2**63 - 1


def pack(x: np.ndarray) -> bytes:
    return zstandard.compress(np.ascontiguousarray(x).tobytes(), 1)


def unpack(raw: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(raw), kind)


def stretches(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """(text, anchor position, first and last start of the strings, anchor hash) for each run of strings with one anchor."""
    count = np.maximum(np.diff(bounds) - SPAN + 1, 0)
    if not count.any():
        return tuple(np.zeros(0, np.uint64 if k == 4 else np.int64) for k in range(5))
    grams = ragged.gram_hashes(data, GRAM)
    least, width = grams & ~np.uint64(2**32 - 1) | np.arange(len(grams), dtype=np.uint64), 1
    while width < WINDOWS:
        more = min(width, WINDOWS - width)
        least = np.minimum(least[:-more], least[more:])
        width += more
    start = ragged.ragged_index(bounds[:-1], count)
    anchor = (least[start] & np.uint64(2**32 - 1)).astype(np.int64)
    text = np.repeat(np.arange(len(count)), count)
    new = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])]))
    last = np.append(new[1:], len(start)) - 1
    # Hashed anew, as the smallest hashes crowd at the low end.
    return text[new], anchor[new], start[new], start[last], ragged.mix(grams[anchor[new]])


def range_of(anchors: np.ndarray, ranges: int) -> np.ndarray:
    return ((anchors >> np.uint64(32)).astype(np.int64) * ranges >> 32).astype(np.int32)


def as_blocks(docs: DataFrame, columns: list[str], make: Callable[[pa.RecordBatch], dict], schema: str) -> DataFrame:
    """One row per few megabytes of text, stored: another pass over ``docs`` could cut the blocks elsewhere."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        for n, rows in enumerate(ragged.chunks(batches)):
            yield pa.RecordBatch.from_pylist([{"block": task << 32 | n, **make(rows)}])

    return cut_lineage(docs.select(*columns).mapInArrow(run, schema))


def shared_anchors(blocks: DataFrame, ranges: int) -> DataFrame:
    """(block, shared): for each range, which of the block's distinct anchors also stand in another document."""

    def report(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (x for batch in batches for x in batch.to_pylist()):
            bounds = unpack(row["bounds"], np.int64)
            text, _, _, _, anchor = stretches(unpack(row["data"], np.uint8), bounds)
            found, code = np.unique(anchor, return_inverse=True)
            low, high = np.full(len(found), len(bounds)), np.zeros(len(found), np.int64)
            np.minimum.at(low, code, text)
            np.maximum.at(high, code, text)
            cut = np.searchsorted(range_of(found, ranges), np.arange(ranges + 1)).tolist()
            parts = [{"block": row["block"], "range": r, "anchors": found[a:b].astype(np.uint32).tobytes(),
                      "twice": pack(low[a:b] < high[a:b])} for r, (a, b) in enumerate(zip(cut, cut[1:])) if b > a]
            if parts:
                yield pa.RecordBatch.from_pylist(parts)

    def share(table: pa.Table) -> pa.Table:
        anchors = [np.frombuffer(x, np.uint32) for x in table.column("anchors").to_pylist()]
        twice = np.concatenate([unpack(x, bool) for x in table.column("twice").to_pylist()])
        code, first = ragged.distinct(np.concatenate(anchors))
        both = (np.bincount(code, minlength=len(first)) + np.bincount(code, twice, len(first)) > 1)[code]
        ends = np.cumsum([len(x) for x in anchors])
        return pa.table({"block": table.column("block"), "range": table.column("range"),
                         "shared": pa.array([pack(both[b - len(x):b]) for x, b in zip(anchors, ends.tolist())], pa.binary())})

    return (blocks.select("block", "data", "bounds")
            .mapInArrow(report, "block long, range long, anchors binary, twice binary").groupBy("range")
            .applyInArrow(share, "block long, range long, shared binary")
            .groupBy("block").agg(F.array_sort(F.collect_list(F.struct("range", "shared"))).alias("shared")))


def smallest_ids(columns: np.ndarray, first: np.ndarray, last: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each stretch and start column, the smallest id among equal strings of SPAN symbols.

    ``columns`` holds a stretch per row; its strings start in the columns
    from ``first`` to ``last``. The symbols lie in a temporary file by
    column, and every round reads the next one to the left and puts it before
    all stretches. ``order`` sorts the stretches by their symbols from there
    on, and ``common`` has the length that each shares with the one before.
    """
    n = len(ids)
    order, common = np.arange(n), np.full(n, WIDTH)
    common[0] = 0
    found = np.full((WINDOWS, n), NO_ID)
    with tempfile.TemporaryFile() as file:
        columns.T[::-1].tofile(file)
        file.seek(0)
        for start in range(WIDTH - 1, -1, -1):
            symbol = np.frombuffer(file.read(n), np.uint8)[order]
            move = np.argsort(symbol, kind="stable")
            # Neighbours now with one symbol share one more than the least common length between their old places.
            same = np.flatnonzero(symbol[move[1:]] == symbol[move[:-1]]) + 1
            common_now = np.zeros(n, np.int64)
            apart = move[same] - move[same - 1] > 1
            common_now[same] = common[move[same]] + 1
            far = same[apart]
            if len(far):
                between = np.stack([move[far - 1] + 1, move[far] + 1], 1).ravel()
                common_now[far] = np.minimum.reduceat(np.append(common, 0), between)[::2] + 1
            order, common = order[move], common_now
            if start < WINDOWS:
                inside = (first[order] <= start) & (start <= last[order])
                run = np.flatnonzero(common < SPAN)
                least = np.minimum.reduceat(np.where(inside, ids[order], NO_ID), run)
                found[start, order] = np.repeat(least, np.diff(np.append(run, n)))
    return found.T


def shared_stretches(data: np.ndarray, bounds: np.ndarray, shared: list[dict], ids: np.ndarray) -> tuple[np.ndarray, ...]:
    """Stretches around shared anchors: (text, first and last start, number of the distinct stretch),
    then for the distinct ones, by range: (symbols, first and last column, smallest id, anchor)."""
    text, at, start, last, anchor = stretches(data, bounds)
    flags = np.concatenate([np.zeros(0, bool), *(unpack(x["shared"], bool) for x in shared)])
    if len(anchor):
        keep = flags[np.unique(anchor, return_inverse=True)[1]]
        text, at, start, last, anchor = (x[keep] for x in (text, at, start, last, anchor))
    column = start - at + WINDOWS - 1
    size = last - start + SPAN
    place = ragged.ragged_index(np.arange(len(at)) * (WIDTH + 4) + column, size)
    symbols = np.zeros(len(at) * (WIDTH + 4), np.uint8)
    symbols[place] = data[ragged.ragged_index(start, size)]
    symbols = symbols.reshape(-1, WIDTH + 4)
    code = anchor + (column << 8 | last - start).astype(np.uint64)
    for word in symbols.view(np.uint64).T:
        code = ragged.mix(code ^ word) * ragged.MULTIPLIER
    number, one = ragged.distinct(code)
    low = np.full(len(one), NO_ID)
    np.minimum.at(low, number, ids[text])
    order = np.argsort(anchor[one], kind="stable")
    rank = np.empty(len(one), np.int64)
    rank[order] = np.arange(len(one))
    one = one[order]
    return (text, start, last, rank[number], symbols[one, :WIDTH], column[one], column[one] + last[one] - start[one],
            low[order], anchor[one])


def ids_of(rows: list) -> np.ndarray:
    return np.array([NO_ID if x is None else x for x in rows], np.int64)


def repeated_bytes(docs: DataFrame, ranges: int, use: Callable[[np.ndarray, np.ndarray, np.ndarray, dict], pa.RecordBatch],
                   keep: list[str], schema: str) -> DataFrame:
    """Apply ``use(data, bounds, repeated, columns)`` to every block; ``repeated`` marks the bytes to remove."""

    def hold(rows: pa.RecordBatch) -> dict:
        data, bounds = ragged.byte_view(rows.column("text"))
        table = pa.Table.from_batches([rows.select(keep)])
        out = pa.BufferOutputStream()
        with pa.ipc.new_stream(out, table.schema) as writer:
            writer.write_table(table)
        return {"data": pack(data), "bounds": pack(bounds), "rows": zstandard.compress(out.getvalue().to_pybytes(), 1)}

    def opened(row: dict) -> tuple[np.ndarray, np.ndarray, pa.Table]:
        return (unpack(row["data"], np.uint8), unpack(row["bounds"], np.int64),
                pa.ipc.open_stream(zstandard.decompress(row["rows"])).read_all())

    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (x for batch in batches for x in batch.to_pylist()):
            data, bounds, table = opened(row)
            *_, symbols, first, last, low, anchor = shared_stretches(
                data, bounds, row["shared"] or [], ids_of(table.column("doc_id").to_pylist()))
            cut = np.searchsorted(range_of(anchor, ranges), np.arange(ranges + 1))
            parts = [{"block": row["block"], "range": r, "symbols": pack(symbols[a:b]), "first": pack(first[a:b].astype(np.uint8)),
                      "last": pack(last[a:b].astype(np.uint8)), "low": pack(low[a:b])}
                     for r, (a, b) in enumerate(zip(cut.tolist(), cut[1:].tolist())) if b > a]
            if parts:
                yield pa.RecordBatch.from_pylist(parts)

    def answer(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        first, last = (np.concatenate([unpack(x[k], np.uint8) for x in rows]).astype(np.int64) for k in ("first", "last"))
        sizes = [len(unpack(x["first"], np.uint8)) for x in rows]
        found = smallest_ids(np.concatenate([unpack(x["symbols"], np.uint8).reshape(-1, WIDTH) for x in rows]),
                             first, last, np.concatenate([unpack(x["low"], np.int64) for x in rows]))
        column = np.arange(WINDOWS)
        ends = np.cumsum(sizes).tolist()
        kept = [pack(found[b - n:b][(column >= first[b - n:b, None]) & (column <= last[b - n:b, None])])
                for n, b in zip(sizes, ends)]
        return pa.table({"block": table.column("block"), "range": table.column("range"), "ids": pa.array(kept, pa.binary())})

    def mark(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (x for batch in batches for x in batch.to_pylist()):
            data, bounds, table = opened(row)
            ids = ids_of(table.column("doc_id").to_pylist())
            text, start, last, number, _, first, final, _, _ = shared_stretches(data, bounds, row["shared"] or [], ids)
            low = np.concatenate([np.zeros(0, np.int64), *(unpack(x["ids"], np.int64) for x in row["ids"] or [])])
            size = final - first + 1
            mine = ragged.ragged_index((np.cumsum(size) - size)[number], size[number])
            begins = ragged.ragged_index(start, last - start + 1)[low[mine] < np.repeat(ids[text], last - start + 1)]
            edge = np.zeros(len(data) + 1, np.int32)
            edge[begins] += 1
            edge[begins + SPAN] -= 1
            yield use(data, bounds, np.cumsum(edge[:-1]) > 0, table)

    blocks = as_blocks(docs, list(dict.fromkeys(["doc_id", "text", *keep])), hold,
                       "block long, data binary, bounds binary, rows binary")
    known = blocks.join(shared_anchors(blocks, ranges), "block", "left")
    part = "block long, range long, symbols binary, first binary, last binary, low binary"
    answers = (known.mapInArrow(send, part).groupBy("range").applyInArrow(answer, "block long, range long, ids binary")
               .groupBy("block").agg(F.array_sort(F.collect_list(F.struct("range", "ids"))).alias("ids")))
    return known.join(answers, "block", "left").mapInArrow(mark, schema)


def count_ranges(docs: DataFrame) -> int:
    return max(1, -(-(docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // RANGE_BYTES))


def repeat_report(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256) of every row.

    A null text is empty. A row without id counts as later than all others;
    rows with the same id do not remove each other's text.
    """

    def report(data: np.ndarray, bounds: np.ndarray, repeated: np.ndarray, rows: pa.Table) -> pa.RecordBatch:
        opens = repeated & ~np.concatenate([[False], repeated[:-1]])
        opens[bounds[:-1][np.diff(bounds) > 0]] |= repeated[bounds[:-1][np.diff(bounds) > 0]]
        kept = data[~repeated].tobytes()
        removed = ragged.run_sums(repeated, bounds)
        ends = (bounds - np.concatenate([[0], np.cumsum(removed)])).tolist()
        return pa.RecordBatch.from_arrays(
            [rows.column("doc_id").combine_chunks(), pa.array(np.diff(bounds)), pa.array(removed.astype(np.int64)),
             pa.array(ragged.run_sums(opens, bounds).astype(np.int64)),
             pa.array([hashlib.sha256(kept[a:b]).hexdigest() for a, b in zip(ends, ends[1:])], pa.string())],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return repeated_bytes(docs, count_ranges(docs), report, ["doc_id"],
                          "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` without repeated passages in ``text``, and with ``n_chars``, if there, counted anew.

    A character goes if all its bytes are repeated. Null texts become empty;
    other columns and all rows stay.
    """
    names = docs.columns
    others = [c for c in names if c != "text"]

    def cut(data: np.ndarray, bounds: np.ndarray, repeated: np.ndarray, rows: pa.Table) -> pa.RecordBatch:
        head = np.flatnonzero((data & 0xC0) != 0x80)
        whole = np.logical_and.reduceat(repeated, head) if len(head) else np.zeros(0, bool)
        gone = np.repeat(whole, np.diff(np.append(head, len(data))))
        kept = data[~gone].tobytes()
        ends = (bounds - np.concatenate([[0], np.cumsum(ragged.run_sums(gone, bounds))])).tolist()
        texts = [kept[a:b].decode() for a, b in zip(ends, ends[1:])]
        new = {"text": pa.array(texts, pa.string())}
        if "n_chars" in others:
            new["n_chars"] = pa.array([len(x) for x in texts]).cast(rows.schema.field("n_chars").type)
        return pa.RecordBatch.from_arrays([new[c] if c in new else rows.column(c).combine_chunks() for c in names],
                                          names)

    return repeated_bytes(docs, count_ranges(docs), cut, others, docs.schema)


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats earlier ones, and a digest of the rest."""
    return repeat_report(spark.read.parquet(f"{folder}/documents.parquet"))
