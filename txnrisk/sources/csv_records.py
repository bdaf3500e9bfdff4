"""The records of large CSV files, found by many tasks at once.

Quoted text may hold line breaks, so the start of a line need not be the start
of a record. It is one if an even number of quotes comes before it in its file.
One pass counts the quotes of each block of a file; after that each task knows
whether its block starts inside quotes, and joins the lines of its own records.
Only a record that lies across blocks is put together from pieces.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PIECES = "record binary, file string, block long, begins boolean"


def blocks_inside_quotes(lines: DataFrame) -> set[tuple[str, int]]:
    """(file, block) of each block that starts inside quotes. One row for each block reaches the driver."""
    quotes = F.octet_length("value") - F.octet_length(F.replace("value", F.lit('"'), F.lit("")))
    found, last, inside = set(), None, 0
    for file, block, n in lines.groupBy("file", "block").agg(F.sum(quotes)).orderBy("file", "block").collect():
        inside = inside if file == last else 0
        if inside:
            found.add((file, block))
        last, inside = file, (inside + n) % 2
    return found


def check_header(record: bytes, columns: Sequence[str]) -> None:
    names = next(csv.reader(io.StringIO(record.decode(), newline="")))
    if [n.lower() for n in names] != [c.lower() for c in columns]:
        raise ValueError(f"the CSV header {names} differs from the declared columns {list(columns)}")


def join_lines(lines: pa.Array, inside: bool) -> tuple[pa.Array, bool]:
    """(records, whether the last goes on after these lines). If ``inside``, the first one began before them."""
    quotes = np.cumsum(pc.count_substring(lines, '"').to_numpy(zero_copy_only=False)) + inside
    starts = np.flatnonzero(np.concatenate([[inside], quotes[:-1]]) % 2 == 0)
    if inside:
        starts = np.concatenate([[0], starts])
    if len(starts) < len(lines):
        ends = np.append(starts, len(lines)).astype(np.int32)
        lines = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends), lines), b"\n")
    return lines, bool(quotes[-1] % 2)


def csv_records(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """(record): the text of every record in the files of ``path``, without their header lines.

    Each file must start with a header that names ``columns``.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"))
    inside_quotes, columns = blocks_inside_quotes(lines), list(columns)

    def emit(records: pa.Array, place: tuple[str, int], begins: bool | None) -> pa.RecordBatch:
        n = len(records)
        return pa.RecordBatch.from_arrays(
            [records, pa.array([place[0]] * n, pa.string()), pa.array([place[1]] * n, pa.int64()), pa.array([begins] * n, pa.bool_())],
            ["record", "file", "block", "begins"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, held, inside, header = None, None, False, False
        for batch in batches:
            files, blocks = batch.column("file").dictionary_encode().indices.to_numpy(), batch.column("block").to_numpy()
            edges = np.flatnonzero((np.diff(files) != 0) | (np.diff(blocks) != 0)) + 1
            for first, end in zip([0, *edges], [*edges, len(batch)]):
                if first == end:
                    continue
                here = (batch.column("file")[int(first)].as_py(), int(blocks[first]))
                if here != place:
                    if held is not None:
                        yield emit(held, place, not inside)
                    place, held, inside, header = here, None, here in inside_quotes, here[1] == 0
                part = batch.column("value").slice(first, end - first)
                records, unfinished = join_lines(part if held is None else pa.concat_arrays([held, part]), inside)
                held = records.slice(len(records) - 1) if unfinished else None
                records = records.slice(0, len(records) - unfinished)
                if inside and len(records):
                    yield emit(records.slice(0, 1), place, False)
                    records, inside = records.slice(1), False
                records = records.filter(pc.greater(pc.binary_length(records), 0))
                if header and len(records):
                    check_header(records[0].as_py(), columns)
                    records, header = records.slice(1), False
                if len(records):
                    yield emit(records, place, None)
        if held is not None:
            yield emit(held, place, not inside)

    found = lines.withColumn("value", F.col("value").cast("binary")).mapInArrow(run, PIECES)
    whole = found.filter("begins IS NULL").select(F.col("record").cast("string").alias("record"))
    if not inside_quotes:
        return whole
    # At most two pieces for each block.
    order = Window.partitionBy("file").orderBy("block", "begins")
    pieces = found.filter("begins IS NOT NULL").withColumn("_n", F.sum(F.col("begins").cast("int")).over(order))
    parts = F.sort_array(F.collect_list(F.struct("block", F.col("record").cast("string").alias("text"))))
    return whole.unionByName(pieces.groupBy("file", "_n").agg(F.array_join(F.transform(parts, lambda p: p["text"]), "\n").alias("record"))
                             .select("record"))
