"""Calibrated fraud probabilities by isotonic regression.

The best non-decreasing fit to the labels pools neighbouring scores whose
fraud shares fall instead of rise. The order of pooling does not matter, so
ranges of scores are pooled side by side first, and one task then pools what
is left. That is little: pools rise in their share of whole frauds among whole
rows, so n rows leave a small multiple of n^(2/3) at most.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions.aggs import count_where, labelled

POOL = "low double, high double, total long, frauds long"
#: Slices of scores in which calibrated values are looked up side by side.
SLICES = 1024


def pool(low: Iterable[float], high: Iterable[float], total: Iterable[int], frauds: Iterable[int]) -> list[tuple]:
    """Join neighbours, in order of their scores, until the share of frauds rises from each to the next."""
    kept: list[tuple] = []
    for a, b, n, k in zip(low, high, total, frauds):
        while kept and kept[-1][3] * n >= k * kept[-1][2]:
            a, _, more, found = kept.pop()
            n, k = n + more, k + found
        kept.append((a, b, n, k))
    return kept


def pooled(pools: DataFrame) -> DataFrame:
    """Pool within each partition; partitions hold neighbouring scores in order."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for batch in batches:
            rows += zip(*(c.to_pylist() for c in batch.columns))
        if rows:
            columns = zip(*pool(*zip(*rows)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.float64(), pa.float64(), pa.int64(), pa.int64()))],
                ["low", "high", "total", "frauds"])

    return pools.mapInArrow(run, POOL)


def fit_calibration(scores: DataFrame, label: str = "fraud_label") -> DataFrame:
    """(low, high, total, frauds, calibrated): pools of scores with rising shares of fraud.

    Rows without a score, or with a label other than 0 and 1, are left out.
    """
    p = F.col("fraud_probability")
    groups = (scores.filter(labelled(F.col(label)) & p.isNotNull() & ~F.isnan(p)).groupBy((p + F.lit(0.0)).alias("low"))
              .agg(F.count(F.lit(1)).alias("total"), count_where(F.col(label) == 1).alias("frauds"))
              .select("low", F.col("low").alias("high"), "total", "frauds"))
    ranges = pooled(groups.repartitionByRange("low").sortWithinPartitions("low"))
    pools = pooled(ranges.repartition(1).sortWithinPartitions("low"))
    return pools.withColumn("calibrated", F.col("frauds") / F.col("total"))


def calibrate(scores: DataFrame, calibration: DataFrame) -> DataFrame:
    """``scores`` with a ``calibrated_probability``: the value of the last pool that begins at or below the score.

    Scores below all pools take the first pool's value; a score that is NULL
    or NaN stays without one. Values are looked up once per distinct score, in
    slices of the range from 0 to 1.
    """
    place = F.least(F.greatest(F.floor(F.col("_p") * SLICES), F.lit(0)), F.lit(SLICES))
    p = F.col("fraud_probability")
    asked = scores.filter(p.isNotNull() & ~F.isnan(p)).select((p + F.lit(0.0)).alias("_p")).distinct()
    steps = calibration.select(F.col("low").alias("_p"), F.col("calibrated").alias("_v"))
    both = steps.withColumn("_asked", F.lit(False)).unionByName(
        asked.select("_p", F.lit(None).cast("double").alias("_v"), F.lit(True).alias("_asked"))).withColumn("_slice", place)
    # At most one row a slice: the value that its last pool hands on to later slices.
    last = (steps.withColumn("_slice", place).groupBy("_slice").agg(F.max_by("_v", "_p").alias("_v")))
    before = last.join(F.broadcast(both.sparkSession.range(SLICES + 1).select(F.col("id").alias("_slice"))), "_slice", "right").select(
        "_slice", F.last("_v", ignorenulls=True).over(
            Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)).alias("_before"))
    within = F.last("_v", ignorenulls=True).over(Window.partitionBy("_slice").orderBy("_p", "_asked"))
    lowest = calibration.select(F.min("calibrated")).scalar()
    values = (both.withColumn("_v", within).filter("_asked").join(F.broadcast(before), "_slice")
              .select("_p", F.coalesce("_v", "_before", lowest).alias("calibrated_probability")))
    return (scores.withColumn("_p", p + F.lit(0.0)).join(values, "_p", "left")
            .select(*scores.columns, "calibrated_probability"))
