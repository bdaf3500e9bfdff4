"""Bursts: swipes of one card that follow each other closely.

Swipes are chained within periods first. What is left of a card is a few
stretches a day, however busy it is, and these are then chained across
periods.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions.aggs import count_where, money
from txnrisk.operators.windows import join_on_keys

#: Longest pause within a burst, in seconds.
PAUSE = 3600
DAY = 86400


def chained(rows: DataFrame, keys: Sequence[str], pause: int) -> DataFrame:
    """``rows`` with ``_from``, the ``start`` of the first one in their chain.

    Stretches from ``start`` to ``end`` are chained if at most ``pause``
    seconds lie between them; different stretches of a key do not overlap.
    """
    w = Window.partitionBy(*keys).orderBy("start")
    starts = F.coalesce(F.col("start") - F.lag("end").over(w) > pause, F.lit(True))
    stretches = (rows.select(*keys, "start", "end").distinct().withColumn("_new", F.when(starts, F.col("start")))
                 .select(*keys, "start", F.max("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_from")))
    return join_on_keys(rows, stretches, [*keys, "start"])


def stretches_in_periods(swipes: DataFrame, period: Sequence[str], pause: int = PAUSE) -> DataFrame:
    """Per card, ``period`` columns, chain of swipes within it and merchant: start and end of the chain, and totals."""
    keys = ["cc_num", *period]
    seconds = swipes.groupBy(*keys, "merchant", F.col("unix_time").alias("start"), F.col("unix_time").alias("end")).agg(
        F.count(F.lit(1)).alias("swipes"), count_where(F.col("is_fraud") == 1).alias("fraud_swipes"), F.sum(money(F.col("amt"))).alias("amt"))
    parts = chained(seconds, keys, pause).groupBy(*keys, "_from", "merchant").agg(
        F.max("end").alias("end"), *[F.sum(c).cast(seconds.schema[c].dataType).alias(c) for c in ("swipes", "fraud_swipes", "amt")])
    ends = parts.groupBy(*keys, "_from").agg(F.max("end").alias("end"))
    return join_on_keys(parts.drop("end"), ends, [*keys, "_from"]).withColumnRenamed("_from", "start")


def bursts_of(stretches: DataFrame, pause: int = PAUSE) -> DataFrame:
    """Bursts of two or more swipes from the stretches of all periods."""
    return (chained(stretches, ["cc_num"], pause).groupBy("cc_num", "_from", "merchant")
            .agg(F.max("end").alias("end"), *[F.sum(c).alias(c) for c in ("swipes", "fraud_swipes", "amt")])
            .groupBy("cc_num", F.timestamp_seconds("_from").alias("burst_start"))
            .agg(F.timestamp_seconds(F.max("end")).alias("burst_end"), F.sum("swipes").alias("swipes"), F.count("merchant").alias("merchants"),
                 F.sum("fraud_swipes").alias("fraud_swipes"), F.sum("amt").cast("double").alias("total_amt"))
            .filter("swipes > 1"))


def card_bursts(swipes: DataFrame, pause: int = PAUSE) -> DataFrame:
    """Per burst of two or more deduplicated swipes of a card: when it began and ended, and its totals."""
    days = swipes.withColumn("_day", F.floor(F.col("unix_time") / DAY))
    return bursts_of(stretches_in_periods(days, ["_day"], pause).drop("_day"), pause)
