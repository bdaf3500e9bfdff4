"""Rows that are unusual for their table, found without labels."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation, Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.operators.conform import event_time, surrogate_id

#: The anonymised feed's components.
COMPONENTS = [f"V{i}" for i in range(1, 29)]
#: Below this share of the largest one, a principal variance counts as zero.
FLAT = 1e-13


def all_finite(cols: Sequence[str]) -> Column:
    """Whether no column is NULL, NaN or infinite."""
    return reduce(lambda a, b: a & b, [F.coalesce(F.abs(c) < float("inf"), F.lit(False)) for c in cols])


def standardising_weights(df: DataFrame, cols: Sequence[str]) -> tuple[np.ndarray, np.ndarray] | None:
    """(means, W): W (x - means) has uncorrelated components of variance 1; None if the covariance has no inverse.

    Spark sums up means and products in tasks; the driver sees one number for
    each pair of columns.
    """
    vectors = df.filter(all_finite(cols)).select(array_to_vector(F.array(*cols)).alias("x"))
    if vectors.limit(len(cols) + 1).count() <= len(cols):
        return None
    seen = vectors.select(Summarizer.metrics("mean", "std").summary(F.col("x")).alias("s")).first()["s"]
    if not seen["std"].toArray().all():
        return None
    correlation = Correlation.corr(vectors, "x").first()[0].toArray()
    size, axes = np.linalg.eigh(correlation)
    if not size[0] > FLAT * size[-1]:
        return None
    return seen["mean"].toArray(), (axes / np.sqrt(size)).T / seen["std"].toArray()


def add_distance(df: DataFrame, cols: Sequence[str], weights: tuple[np.ndarray, np.ndarray] | None,
                 out: str = "distance") -> DataFrame:
    """Add each row's Mahalanobis distance; NULL without weights and for rows that are not finite."""
    if weights is None:
        return df.withColumn(out, F.lit(None).cast("double"))
    means, rows = weights
    centred = df.select("*", *[(F.col(c) - float(m)).alias(f"_c{i}") for i, (c, m) in enumerate(zip(cols, means))])
    turned = centred.select(*df.columns, *[
        reduce(add, [F.col(f"_c{j}") * float(w) for j, w in enumerate(row)]).alias(f"_t{i}") for i, row in enumerate(rows)])
    length = F.sqrt(reduce(add, [F.col(f"_t{i}") * F.col(f"_t{i}") for i in range(len(rows))]))
    return turned.select(*df.columns, F.when(all_finite(cols), length).alias(out))


def unusual_anon_rows(anon: DataFrame) -> DataFrame:
    """Every anonymised card row with the distance of its components from those of all rows.

    Distances are in standard deviations and take correlation into account
    (Mahalanobis). They are NULL for rows with a component that is not finite,
    and everywhere if the components' covariance has no inverse.
    """
    found = add_distance(surrogate_id(anon), COMPONENTS, standardising_weights(anon, COMPONENTS))
    return found.select("transaction_id", event_time("anon_card_txns").alias("timestamp"),
                        F.col("Amount").alias("amount"), F.col("Class").alias("fraud_label"), "distance")
