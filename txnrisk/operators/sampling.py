"""Class rebalancing, sampling and splitting with reproducible draws.

Every draw hashes the row's own values (see ``functions.draws``), so reruns
and repartitioning give the same rows, unlike Spark's seeded samplers whose
output depends on partition layout. No operator shuffles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.draws import poisson_count, uniform_draw

LABEL = "fraud_label"


def _content(df: DataFrame, cols: Sequence[str] | None) -> list[Column]:
    return [F.col(c) for c in (cols or df.columns)]


def split_by_label(df: DataFrame, label: str = LABEL) -> tuple[DataFrame, DataFrame]:
    """(legitimate, fraud): label 0 and label 1. NULL and other labels fall out."""
    return df.filter(F.col(label) == 0), df.filter(F.col(label) == 1)


def copy_count(df: DataFrame, rate: float, seed: int, cols: Sequence[str] | None = None) -> Column:
    """Poisson(rate) copy count drawn from the row's content."""
    return poisson_count(uniform_draw("oversample", seed, *_content(df, cols)), rate)


def _repeat(df: DataFrame, times: Column) -> DataFrame:
    cols = df.columns
    return df.select(*cols, F.explode(F.array_repeat(F.lit(0), times)).alias("_copy")).select(*cols)


def oversample_minority(df: DataFrame, rate: float = 5.0, seed: int = 42,
                        cols: Sequence[str] | None = None) -> DataFrame:
    """Emit each row a Poisson(rate) number of times (possibly zero)."""
    return _repeat(df, copy_count(df, rate, seed, cols))


def rebalance_classes(df: DataFrame, rate: float = 5.0, seed: int = 42,
                      label: str = LABEL, cols: Sequence[str] | None = None) -> DataFrame:
    """Legitimate rows once, fraud rows Poisson(rate) times, other labels dropped.

    One pass over the input: the copy count is an expression, not a union of
    two filtered branches.
    """
    times = (F.when(F.col(label) == 0, F.lit(1))
              .when(F.col(label) == 1, copy_count(df, rate, seed, cols))
              .otherwise(F.lit(0)))
    return _repeat(df, times)


def downsample(df: DataFrame, fraction: float = 0.15, seed: int = 42,
               cols: Sequence[str] | None = None) -> DataFrame:
    """Bernoulli sample: each row kept with probability ``fraction``."""
    return df.filter(uniform_draw("downsample", seed, *_content(df, cols)) < fraction)


def assign_split(df: DataFrame, weights: Sequence[float] = (0.8, 0.2), seed: int = 42,
                 cols: Sequence[str] | None = None, names: Sequence[str] = ("train", "test"),
                 out: str = "split") -> DataFrame:
    """Add a ``split`` column naming the side each row falls on."""
    total = float(sum(weights))
    u = uniform_draw("split", seed, *_content(df, cols))
    expr, edge = None, 0.0
    for name, wgt in list(zip(names, weights))[:-1]:
        edge += wgt / total
        expr = (F.when(u < edge, F.lit(name)) if expr is None
                else expr.when(u < edge, F.lit(name)))
    last = F.lit(list(names)[len(weights) - 1])
    return df.withColumn(out, last if expr is None else expr.otherwise(last))


def train_test_split(df: DataFrame, weights: Sequence[float] = (0.8, 0.2), seed: int = 42,
                     cols: Sequence[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Two disjoint sides, each row on exactly one."""
    tagged = assign_split(df, weights, seed, cols)
    return (tagged.filter(F.col("split") == "train").drop("split"),
            tagged.filter(F.col("split") == "test").drop("split"))
