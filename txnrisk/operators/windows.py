"""Exact time-range windows that stay bounded under skew.

``count(*) over (partition by key order by t range between S preceding and
current row)`` puts every row of a key into one task and re-aggregates the
sliding frame at each row. Here rows are first reduced to one row per
(key, time) with a partial aggregation, then each key is cut into time
buckets; a bucket also receives the last ``span`` of its predecessor, so the
frame of every row is complete inside its bucket. Within a bucket the frame
total is a running total minus the running total ``span + 1`` earlier; both
frames start unbounded, so Spark evaluates them incrementally. A window
partition therefore holds at most ``bucket + span`` distinct times per key,
however many rows a key has. All totals are exact: counts are integers and
sums are taken as decimals.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def trailing_totals(df: DataFrame, keys: Sequence[str], time_col: str, span: int,
                    bucket: int = 86400, sums: Mapping[str, Column] | None = None,
                    count_name: str = "window_rows", at_time_name: str | None = None) -> DataFrame:
    """One row per distinct (keys, time): rows (and sums) over [t - span, t].

    ``time_col`` is an integral column (epoch seconds, hour steps, ...). Rows
    with a NULL time form their own group and count only each other. NULL
    keys form one key. ``sums`` maps output names to decimal expressions.
    """
    if bucket < span:
        raise ValueError("bucket must be at least span")
    keys, sums = list(keys), dict(sums or {})
    at_time = [F.col("_n").alias(at_time_name)] if at_time_name else []
    t = F.col(time_col)
    per_time = df.groupBy(*keys, time_col).agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(e).alias(f"_s_{n}") for n, e in sums.items()])

    # One pass over the rows: those that the next bucket needs are repeated after they are counted.
    start = F.floor(t / bucket)
    ahead = F.when(t - start * bucket >= bucket - span, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    spread = per_time.select("*", F.explode(ahead).alias("_ahead")).withColumn("_b", start + F.col("_ahead"))
    w = Window.partitionBy(*keys, "_b").orderBy(t)
    upto = w.rangeBetween(Window.unboundedPreceding, 0)
    before = w.rangeBetween(Window.unboundedPreceding, -(span + 1))

    def frame(c: str) -> Column:
        ranged = F.sum(c).over(upto) - F.coalesce(F.sum(c).over(before), F.lit(0))
        return F.when(t.isNull(), F.col(c)).otherwise(ranged)

    return spread.select(
        *keys, time_col, "_ahead", frame("_n").alias(count_name), *at_time,
        *[frame(f"_s_{n}").alias(n) for n in sums],
    ).filter(F.col("_ahead") == 0).drop("_ahead")


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str],
                 how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` with NULL matching NULL, keeping left's key columns."""
    r = right.select(*[F.col(c).alias(f"_k_{c}") if c in keys else F.col(c)
                       for c in right.columns])
    cond = [left[c].eqNullSafe(r[f"_k_{c}"]) for c in keys]
    return left.join(r, cond, how).drop(*[f"_k_{c}" for c in keys])


def join_totals_salted(rows: DataFrame, totals: DataFrame, keys: Sequence[str], at_time: str,
                       hot_rows: int) -> DataFrame:
    """Join per-key totals back to rows, splitting hot keys explicitly.

    A key carrying more than ``hot_rows`` rows is hot; there are at most
    (rows / hot_rows) such keys, so their list is broadcast with a proven
    size bound. Rows of a hot key are spread over ceil(count / hot_rows)
    salts by a hash of the row, and only the hot keys' totals are replicated
    once per salt, so no join task receives more than about ``hot_rows``
    rows of one key. Other keys join on salt 0 as usual.
    """
    keys = list(keys)
    parts = F.ceil(F.col(at_time) / F.lit(hot_rows)).cast("long")
    hot = totals.filter(F.col(at_time) > hot_rows).select(
        *[F.col(k).alias(f"_h_{k}") for k in keys], parts.alias("_parts"))
    cond = [rows[k].eqNullSafe(F.col(f"_h_{k}")) for k in keys]
    marked = rows.join(F.broadcast(hot), cond, "left").drop(*[f"_h_{k}" for k in keys])
    salt = F.when(F.col("_parts").isNull(), F.lit(0).cast("long")).otherwise(
        F.pmod(F.xxhash64(*[F.col(c) for c in rows.columns]), F.col("_parts")))
    salted_rows = marked.withColumn("_salt", salt).drop("_parts")
    salts = F.when(F.col(at_time) > hot_rows, F.sequence(F.lit(0).cast("long"), parts - 1)) \
        .otherwise(F.array(F.lit(0).cast("long")))
    salted_totals = totals.withColumn("_salt", F.explode(salts)).drop(at_time)
    return join_on_keys(salted_rows, salted_totals, [*keys, "_salt"]).drop("_salt")


def join_spread(rows: DataFrame, per_key: DataFrame, key: str, salts: int = 32) -> DataFrame:
    """Join ``per_key`` (one row for each key) to ``rows``, each key's rows spread over ``salts`` tasks."""
    salt = F.pmod(F.xxhash64(*rows.columns), F.lit(salts)).cast("int")
    copies = per_key.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return rows.withColumn("_salt", salt).join(copies, [key, "_salt"]).drop("_salt")
