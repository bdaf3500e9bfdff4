"""Per-key running totals and previous rows, bounded under skew.

A window ``partition by key order by time`` sends all rows of a key to one
task. These operators split the ordered sequence of a key in three levels:
days (prefix over at most one row per day of the key), seconds within a day
(at most 86,400 rows per partition) and rows within a second. Each level is
a small window or grouped aggregate; the levels are joined back on their
keys. Totals are exact: counts are integers, sums are decimals.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.operators.windows import join_on_keys

DAY = 86400


def prior_totals(df: DataFrame, keys: Sequence[str], time_col: str, tie_col: str,
                 sums: Mapping[str, Column] | None = None, day: int = DAY,
                 count_name: str = "prior_rows") -> DataFrame:
    """Add, per row, the number of rows of the same key strictly earlier in
    (time, tie) order, and the sums of ``sums`` over them (0 when none).

    Rows with a NULL time are left with NULL totals.
    """
    keys, sums = list(keys), dict(sums or {})
    names = [count_name, *sums]
    base = df.select("*", F.lit(1).alias(f"_x_{count_name}"),
                     *[e.alias(f"_x_{n}") for n, e in sums.items()]) \
        .withColumn("_d", F.floor(F.col(time_col) / day))
    xs = [f"_x_{n}" for n in names]

    per_time = base.filter(F.col(time_col).isNotNull()).groupBy(*keys, "_d", time_col).agg(
        *[F.sum(x).alias(x) for x in xs])
    per_day = per_time.groupBy(*keys, "_d").agg(*[F.sum(x).alias(x) for x in xs])
    day_w = Window.partitionBy(*keys).orderBy("_d").rowsBetween(Window.unboundedPreceding, -1)
    sec_w = Window.partitionBy(*keys, "_d").orderBy(time_col).rowsBetween(
        Window.unboundedPreceding, -1)
    days = per_day.select(*keys, "_d", *[F.coalesce(F.sum(x).over(day_w), F.lit(0)).alias(f"_D{x}")
                                         for x in xs])
    secs = per_time.select(*keys, "_d", time_col,
                           *[F.coalesce(F.sum(x).over(sec_w), F.lit(0)).alias(f"_S{x}") for x in xs])
    at_time = join_on_keys(secs, days, [*keys, "_d"]).select(
        *keys, time_col, *[(F.col(f"_S{x}") + F.col(f"_D{x}")).alias(f"_T{x}") for x in xs])

    row_w = Window.partitionBy(*keys, time_col).orderBy(tie_col).rowsBetween(
        Window.unboundedPreceding, -1)
    within = base.select("*", *[F.coalesce(F.sum(x).over(row_w), F.lit(0)).alias(f"_W{x}")
                                for x in xs])
    out = join_on_keys(within, at_time, [*keys, time_col], how="left")
    return out.select(*df.columns, *[
        F.when(F.col(time_col).isNotNull(), F.col(f"_T{x}") + F.col(f"_W{x}")).alias(n)
        for n, x in zip(names, xs)])


def previous_row(df: DataFrame, keys: Sequence[str], time_col: str, tie_col: str,
                 carry: Sequence[str], prefix: str = "prev_", day: int = DAY) -> DataFrame:
    """Add ``prev_<c>`` for ``c`` in ``[time_col, tie_col, *carry]``: the
    values of the row just before, per key, in (time, tie) order. NULL for a
    key's first row and for rows with a NULL time.
    """
    keys, carry = list(keys), list(carry)
    cols = [time_col, tie_col, *[c for c in carry if c not in (time_col, tie_col)]]
    base = df.withColumn("_d", F.floor(F.col(time_col) / day))
    last = F.max(F.struct(*[F.col(c) for c in cols])).alias("_last")

    per_time = base.filter(F.col(time_col).isNotNull()).groupBy(*keys, "_d", time_col).agg(last)
    per_day = per_time.groupBy(*keys, "_d").agg(F.max("_last").alias("_last"))
    day_prev = per_day.select(*keys, "_d", F.lag("_last").over(
        Window.partitionBy(*keys).orderBy("_d")).alias("_pd"))
    sec_prev = per_time.select(*keys, "_d", time_col, F.lag("_last").over(
        Window.partitionBy(*keys, "_d").orderBy(time_col)).alias("_ps"))
    at_time = join_on_keys(sec_prev, day_prev, [*keys, "_d"]).select(
        *keys, time_col, F.coalesce("_ps", "_pd").alias("_pt"))

    row_lag = F.lag(F.struct(*[F.col(c) for c in cols])).over(
        Window.partitionBy(*keys, time_col).orderBy(tie_col))
    within = base.select("*", row_lag.alias("_pr"))
    out = join_on_keys(within, at_time, [*keys, time_col], how="left")
    prev = F.when(F.col(time_col).isNotNull(), F.coalesce("_pr", "_pt"))
    return out.select(*df.columns, *[prev[c].alias(f"{prefix}{c}") for c in cols])
