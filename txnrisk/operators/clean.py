"""Imputation, deduplication and outlier flags of the silver layer."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.schemas import DEFAULT_AMOUNT, DEFAULT_TYPE, OUTLIER_THRESHOLD

DEFAULT_FILL = {"amount": DEFAULT_AMOUNT, "transaction_type": DEFAULT_TYPE}


def impute_defaults(df: DataFrame, values: Mapping[str, object] = DEFAULT_FILL) -> DataFrame:
    """Fill NULL (and NaN, for doubles) with defaults. Empty strings are kept."""
    return df.fillna(dict(values))


def flag_outlier(df: DataFrame, threshold: float = OUTLIER_THRESHOLD,
                 col: str = "amount") -> DataFrame:
    """``is_outlier`` is 1 when the amount is strictly above the threshold."""
    return df.withColumn("is_outlier",
                         F.when(F.col(col) > threshold, F.lit(1)).otherwise(F.lit(0)))


def survivor_order(df: DataFrame, keys: Sequence[str]) -> list[tuple[str, bool]]:
    """Survivor order as (column, descending): highest fraud_label, highest
    amount, smallest transaction_type, then the remaining columns ascending."""
    first = [("fraud_label", True), ("amount", True), ("transaction_type", False)]
    order = [(c, d) for c, d in first if c in df.columns and c not in keys]
    taken = set(keys) | {c for c, _ in order}
    return order + [(c, False) for c in df.columns if c not in taken]


def _sort_key(order: Sequence[tuple[str, bool]]) -> Column:
    """A struct whose ascending order is the wanted row order, NULLs last."""
    fields: list[Column] = []
    for i, (name, descending) in enumerate(order):
        c = F.col(name)
        fields.append(c.isNull().alias(f"_n{i}"))
        if descending:
            c = -c.cast("double") if name != "transaction_type" else c
        fields.append(c.alias(f"_v{i}"))
    return F.struct(*fields)


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[tuple[str, bool]],
               payload: Sequence[str] | None = None, name: str = "_best") -> Column:
    """Aggregate picking, per group, the payload of the first row in ``order``.

    Descending columns must be numeric. A grouped ``min`` over a struct is
    combined partially before the shuffle, so no group is ever gathered whole.
    """
    payload = list(payload if payload is not None else [c for c in df.columns if c not in keys])
    return F.min(F.struct(_sort_key(order).alias("_k"),
                          *[F.col(c) for c in payload])).alias(name)


def dedupe_transactions(df: DataFrame,
                        keys: Sequence[str] = ("transaction_id", "timestamp")) -> DataFrame:
    """Keep one row per key, NULL keys equal, with a fixed survivor.

    The survivor is the row with the highest fraud_label (NULL lowest), then
    the highest amount, then the smallest transaction_type, then the
    remaining columns ascending. Implemented as a grouped ``min`` over a
    struct, so Spark aggregates partially before the shuffle and a key with
    millions of rows never reaches one task whole.
    """
    keys, order = list(keys), survivor_order(df, keys)
    best = df.groupBy(*keys).agg(F.min(_sort_key(order)).alias("_best"))
    # The order covers every other column, so its smallest struct is the survivor itself.
    kinds = {f.name: f.dataType for f in df.schema.fields}
    values = {name: F.col(f"_best._v{i}") for i, (name, _) in enumerate(order)}
    values |= {name: (-values[name]).cast(kinds[name]) for name, descending in order if descending}
    return best.select(*keys, *[v.alias(c) for c, v in values.items()]).select(*df.columns)
