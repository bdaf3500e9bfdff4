"""Copy-on-write maintenance of partitioned Parquet tables from micro-batches.

Without a transactional table format, an upsert rewrites whole partitions.
A micro-batch therefore rewrites only the partitions its rows fall into:
the old rows of those partitions are merged with the batch, written to a
staging folder, and swapped in with dynamic partition overwrite. Merges are
idempotent, so a micro-batch replayed after a failure gives the same table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this module created."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def read_if_any(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if it does not exist or has no files."""
    if not path_exists(spark, path):
        return None
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return None


def swap_in(staged: DataFrame, path: str, cols: Sequence[str]) -> None:
    """Replace the partitions of the table that ``staged`` has rows for."""
    (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*cols).parquet(path))


def rewrite_partitions(spark: SparkSession, path: str, batch: DataFrame,
                       partition_cols: Sequence[str],
                       merge: Callable[[DataFrame | None, DataFrame], DataFrame],
                       stage: str, touched: DataFrame | None = None) -> None:
    """Replace the partitions ``batch`` touches by ``merge(old_rows, batch)``.

    ``touched`` may give the partition values to rewrite (a frame of the
    partition columns); by default those of the batch rows. Old rows are
    selected with a null-safe semi join on the partition columns, which
    Spark turns into partition pruning of the table scan.

    The merged rows are first written to ``stage``, a folder named for the
    table and the micro-batch. If a job stops while partitions are swapped in,
    its replay finds them there complete and repeats only the swap, as the
    table may have lost its old rows.
    """
    cols = list(partition_cols)
    if path_exists(spark, f"{stage}/_SUCCESS"):
        staged = read_if_any(spark, stage)
        if staged is not None:
            swap_in(staged, path, cols)
        return
    keys = (touched if touched is not None else batch.select(*cols)).distinct()
    table, old = read_if_any(spark, path), None
    if table is not None:
        k = keys.select(*[F.col(c).alias(f"_t{c}") for c in cols])
        cond = reduce(lambda a, b: a & b, [table[c].eqNullSafe(k[f"_t{c}"]) for c in cols])
        old = table.join(F.broadcast(k), cond, "left_semi")
    # Rebalancing on the partition columns writes about one file per
    # partition; adaptive execution still splits a partition that is hot.
    merged = merge(old, batch).hint("rebalance", *cols)
    if old is None:
        # Nothing is read from the table, so it can be written in place.
        swap_in(merged, path, cols)
        return
    merged.write.mode("overwrite").partitionBy(*cols).parquet(stage)
    swap_in(spark.read.schema(merged.schema).parquet(stage), path, cols)
    remove_own_folder(spark, stage)


def read_table(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    return spark.read.parquet(path).select(*columns)


# Length in days of each partition period.
PERIOD_DAYS = {"day": 1, "week": 7, "month": 30}


def input_bytes(spark: SparkSession, paths) -> int:
    """Total bytes under the given paths, which may be globs (missing paths count 0)."""
    total = 0
    for path in paths:
        fs, p = _fs(spark, path)
        for found in fs.globStatus(p) or []:
            total += int(fs.getContentSummary(found.getPath()).getLength())
    return total


def partition_grain(total_bytes: int, target_bytes: int = 512 * 1024 * 1024,
                    span_days: int = 540) -> tuple[str, int]:
    """(period, buckets) so that one rewritten partition holds about
    ``target_bytes`` of an input of ``total_bytes`` spread over ``span_days``.

    Small inputs get month periods and one bucket (few, larger files); at
    100 TB over a year and a half this gives day periods and a few hundred
    buckets, so a micro-batch rewrites well under a gigabyte per partition.
    """
    for period in ("month", "week", "day"):
        slots = max(1, span_days // PERIOD_DAYS[period])
        if total_bytes / slots <= target_bytes or period == "day":
            buckets = max(1, min(1024, -(-total_bytes // (slots * target_bytes))))
            return period, int(buckets)
    return "day", 1


def table_grain(spark: SparkSession, table: str, inputs: Sequence[str]) -> tuple[str, int]:
    """The (period, buckets) that ``table`` is partitioned by.

    Chosen from the size of ``inputs`` before the table's first write and kept
    beside it, since a row must fall into the same partition in every run,
    however much the input has grown.
    """
    path = f"{table}_grain"
    if not path_exists(spark, path):
        row = partition_grain(input_bytes(spark, inputs))
        spark.createDataFrame([row], "period string, buckets int").coalesce(1).write.parquet(path)
    saved = spark.read.schema("period string, buckets int").parquet(path).first()
    return saved["period"], saved["buckets"]
