"""Data-quality audits of the raw feeds and of deduplication."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

from txnrisk.functions.aggs import count_where
from txnrisk.operators.clean import keep_first, survivor_order


def duplicate_rows(df: DataFrame, table_name: str) -> DataFrame:
    """Exact repeats in one table, every column compared (NULL = NULL, NaN = NaN).

    Copies are counted per distinct row with a partial aggregation, so a row
    repeated millions of times is combined map-side.
    """
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_c"))
    return per_row.agg(
        F.coalesce(F.sum("_c"), F.lit(0)).cast("long").alias("total_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        count_where(F.col("_c") > 1).alias("repeated_groups"),
        F.coalesce(F.max("_c"), F.lit(1)).cast("long").alias("max_copies"),
    ).select(F.lit(table_name).alias("table_name"), "total_rows", "distinct_rows",
             (F.col("total_rows") - F.col("distinct_rows")).alias("extra_copies"),
             "repeated_groups", "max_copies")


def duplicate_rows_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [duplicate_rows(df, n) for n, df in tables.items()])


def _is_float(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, (DoubleType, FloatType))


def _is_string(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, StringType)


def column_profile(df: DataFrame, table_name: str, column: str) -> DataFrame:
    """One row: the column's NULLs, NaNs (floating columns), empty strings
    (string columns) and exact distinct non-NULL values (NaN counted once).

    Rows are first counted per value, so only this column is read and a
    frequent value is combined before the shuffle.
    """
    value, rows = F.col("value"), F.col("n")

    def rows_where(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, rows)), F.lit(0)).cast("long")

    unknown = F.lit(None).cast("long")
    return df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n")).agg(
        rows_where(F.lit(True)).alias("total_rows"), rows_where(value.isNull()).alias("null_count"),
        (rows_where(F.isnan(value)) if _is_float(df, column) else unknown).alias("nan_count"),
        (rows_where(value == "") if _is_string(df, column) else unknown).alias("empty_count"),
        F.count(value).alias("distinct_count"),
    ).select(F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"),
             "total_rows", "null_count", "nan_count", "empty_count", "distinct_count")


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """The profile of each column of one table."""
    return reduce(DataFrame.unionByName, [column_profile(df, table_name, c) for c in df.columns])


def feed_null_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [null_profile(df, n) for n, df in tables.items()])


def _blank(col: Column) -> Column:
    return col.isNull() | col.rlike(r"^\s*$")


def _bad_label(col: Column) -> Column:
    return col.isNull() | ~col.isin(0, 1)


def _missing_amount(col: Column) -> Column:
    return col.isNull() | F.isnan(col)


def _reasons(checks: Sequence[tuple[str, Column]]) -> Column:
    arr = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])
    return F.filter(arr, lambda x: x.isNotNull())


def quarantine_card(card: DataFrame, tag: str = "kaggle_primary") -> DataFrame:
    """One row per (card row, failed check)."""
    checks = [
        ("missing_id", F.col("trans_num").isNull()),
        ("missing_time", F.col("trans_date_trans_time").isNull()),
        ("missing_amount", _missing_amount(F.col("amt"))),
        ("missing_type", _blank(F.col("category"))),
        ("bad_label", _bad_label(F.col("is_fraud"))),
    ]
    return card.select(F.lit(tag).alias("source_tag"), F.col("trans_num").alias("record_id"),
                       F.explode(_reasons(checks)).alias("reason"))


def quarantine_wallet(wallet: DataFrame, tag: str = "paysim") -> DataFrame:
    checks = [
        ("missing_id", F.col("nameOrig").isNull()),
        ("missing_time", F.col("step").isNull()),
        ("missing_amount", _missing_amount(F.col("amount"))),
        ("missing_type", _blank(F.col("type"))),
        ("bad_label", _bad_label(F.col("isFraud"))),
    ]
    rid = F.concat(F.col("step").cast("string"), F.col("nameOrig"))
    return wallet.select(F.lit(tag).alias("source_tag"), rid.alias("record_id"),
                         F.explode(_reasons(checks)).alias("reason"))


def valid_card_rows(card: DataFrame) -> DataFrame:
    """Card rows passing every check: the clean side of the quarantine split."""
    return card.filter(F.size(_reasons([
        ("t", F.col("trans_date_trans_time").isNull()),
        ("a", _missing_amount(F.col("amt"))),
        ("c", _blank(F.col("category"))),
        ("l", _bad_label(F.col("is_fraud")))])) == 0)


def rows_of_repeated_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows whose key occurs more than once, and few others.

    Keys are counted by a hash, so a task holds two numbers for each key. Keys
    that share a hash count together, and some single rows may stay.
    """
    hashed = df.withColumn("_key", F.xxhash64(*keys))
    repeated = hashed.groupBy("_key").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
    return hashed.join(repeated, "_key", "left_semi").drop("_key")


def dedupe_conflicts(conformed: DataFrame,
                     keys: Sequence[str] = ("transaction_id", "timestamp")) -> DataFrame:
    """Keys on two or more rows, how their rows disagree and what dedupe keeps.

    Rows of keys that occur once are left out first. The others are reduced
    to distinct rows with their copy counts (partial aggregation), then to one
    row per key; the kept row follows the same survivor order as deduplication.
    """
    keys = list(keys)
    per_row = rows_of_repeated_keys(conformed, keys).groupBy(*conformed.columns).agg(F.count(F.lit(1)).alias("_c"))
    order = survivor_order(conformed, keys)
    kept = keep_first(per_row, keys, order, payload=["amount", "fraud_label"], name="_kept")

    def distinct_with_null(c: str) -> Column:
        return F.count_distinct(F.col(c)) + F.max(F.col(c).isNull().cast("int"))

    return per_row.groupBy(*keys).agg(
        F.first("source_tag").alias("source_tag"),
        F.sum("_c").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        distinct_with_null("amount").cast("long").alias("distinct_amounts"),
        distinct_with_null("fraud_label").cast("long").alias("distinct_labels"),
        kept,
    ).filter(F.col("rows") >= 2).select(
        *keys, "source_tag", "rows", "distinct_rows", "distinct_amounts", "distinct_labels",
        F.col("_kept.amount").alias("kept_amount"), F.col("_kept.fraud_label").alias("kept_label"))


def balance_mismatch_check(wallet: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Rows per type whose balances do not move by the amount."""
    cash_in = F.col("type") == "CASH_IN"
    amount = F.col("amount")
    orig_err = F.when(cash_in, F.col("oldbalanceOrg") + amount - F.col("newbalanceOrig")) \
        .otherwise(F.col("oldbalanceOrg") - amount - F.col("newbalanceOrig"))
    dest_err = F.when(cash_in, F.col("oldbalanceDest") - amount - F.col("newbalanceDest")) \
        .otherwise(F.col("oldbalanceDest") + amount - F.col("newbalanceDest"))
    has = amount.isNotNull()
    return wallet.groupBy("type").agg(
        F.count(F.lit(1)).alias("rows"),
        count_where(has & (F.abs(orig_err) > tolerance)).alias("orig_mismatch"),
        count_where(has & F.col("nameDest").startswith("C")
                    & (F.abs(dest_err) > tolerance)).alias("dest_mismatch"),
    )
