"""How far each period's feature rows lie from all rows before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.schemas import NUMERIC_FEATURES
from txnrisk.session import cut_lineage

#: Ranges of values, alike in rows, whose running totals are taken side by side.
RANGES = 256


def feature_drift(rows: DataFrame, unit: str = "quarter") -> DataFrame:
    """(quarter_start, feature, history_rows, quarter_rows, distance) of each period that has rows before it.

    For numbers, ``distance`` is the largest difference between the two sides'
    shares of rows up to a value; for transaction types, half the summed
    difference of their shares. Both are exact. Rows are first counted by
    value, so the ordering sees each value of a feature once.
    """
    dated = rows.filter("timestamp IS NOT NULL").withColumn("_start", F.to_date(F.date_trunc(unit, "timestamp")))
    one = lambda name, value, kind: F.struct(
        F.lit(name).alias("feature"), value.cast("double").alias("value"), kind.cast("string").alias("kind"))
    values = F.array(*(one(f, F.col(f), F.lit(None)) for f in NUMERIC_FEATURES),
                     one("transaction_type", F.lit(None), F.col("transaction_type")))
    counts = cut_lineage(dated.select("_start", F.inline(values)).groupBy("_start", "feature", "value", "kind")
                         .agg(F.count(F.lit(1)).alias("n")))
    # One row a period, so few however many transactions there are.
    periods = counts.filter("feature = 'transaction_type'").groupBy("_start").agg(F.sum("n").alias("n")).orderBy("_start").collect()
    schema = "quarter_start date, feature string, history_rows long, quarter_rows long, distance double"
    if len(periods) < 2:
        return rows.sparkSession.createDataFrame([], schema)
    per_period = [F.sum(F.when(F.col("_start") == F.lit(p["_start"]), F.col("n")).otherwise(0)).alias(f"n{i}") for i, p in enumerate(periods)]
    wide = cut_lineage(counts.groupBy("feature", "value", "kind").agg(*per_period))
    totals = [p["n"] for p in periods]

    def gap(k: int):
        """Difference of the shares that the columns n0, n1, ... give period k and all before it."""
        return F.abs(sum((F.col(f"n{i}") for i in range(1, k)), F.col("n0")) / sum(totals[:k]) - F.col(f"n{k}") / totals[k])

    numbers = wide.filter("feature != 'transaction_type' AND value IS NOT NULL")
    edges = numbers.filter(~F.isnan("value")).groupBy("feature").agg(
        F.percentile_approx("value", [i / RANGES for i in range(1, RANGES)], 10_000).alias("_edges"))
    placed = numbers.join(F.broadcast(edges), "feature", "left").withColumn(
        "_range", F.coalesce(F.size(F.filter("_edges", lambda e: e < F.col("value"))), F.lit(0)))
    columns = [f"n{i}" for i in range(len(periods))]
    before = Window.partitionBy("feature").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("feature", "_range").agg(*(F.sum(c).alias(c) for c in columns)).select(
        "feature", "_range", *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"_{c}") for c in columns))
    upto = Window.partitionBy("feature", "_range").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    running = (placed.select("feature", "_range", *(F.sum(c).over(upto).alias(c) for c in columns))
               .join(F.broadcast(offsets), ["feature", "_range"]).select("feature", *((F.col(c) + F.col(f"_{c}")).alias(c) for c in columns)))
    later = range(1, len(periods))
    found = running.groupBy("feature").agg(*(F.max(gap(k)).alias(f"d{k}") for k in later)).unionByName(
        wide.filter("feature = 'transaction_type'").groupBy("feature").agg(*((F.sum(gap(k)) / 2).alias(f"d{k}") for k in later)))
    rows_of = F.array(*(F.struct(F.lit(periods[k]["_start"]).alias("quarter_start"), F.lit(sum(totals[:k])).cast("long").alias("history_rows"),
                                 F.lit(totals[k]).cast("long").alias("quarter_rows"), F.col(f"d{k}").alias("distance")) for k in later))
    return found.select("feature", F.inline(rows_of)).select("quarter_start", "feature", "history_rows", "quarter_rows", "distance")
