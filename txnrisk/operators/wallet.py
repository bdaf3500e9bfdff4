"""Mobile-money account reports: skew, fan-in, take-over chains, velocity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions.aggs import count_where, money, money_sum
from txnrisk.operators.windows import join_on_keys, trailing_totals
from txnrisk.session import cut_lineage


def hot_destination_share(wallet: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` destinations receiving the most rows, with shares.

    The total row count is a scalar subquery, evaluated once and inlined, so
    no join is needed to divide by it. Distinct originators per destination
    are counted on (destination, originator) pairs first, which spreads a hot
    destination over many tasks.
    """
    total = wallet.select(F.count(F.lit(1))).scalar()
    per = wallet.groupBy("nameDest").agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(money_sum(F.col("amount")), F.lit(0.0)).alias("total_amount"),
        F.count_distinct("nameOrig").alias("originators"))
    top = per.orderBy(F.desc("rows"), "nameDest").limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("rows"), "nameDest")).cast("int").alias("rank"),
        "nameDest", "rows", (F.col("rows") / total.cast("double")).alias("share"),
        "total_amount", "originators")


def heavy_hitter_destinations(wallet: DataFrame, min_share: float = 0.01,
                              error: float = 0.0005, tracked: int = 10_000) -> DataFrame:
    """Destinations holding at least ``min_share`` of all rows, in one pass.

    A mergeable sketch follows ``tracked`` destinations per task, however many
    accounts exist; its counts are off by less than ``error`` of all rows. So
    every destination at ``min_share`` is reported and none below
    ``min_share - 2 * error`` is.
    """
    most = round(2 / min_share)
    found = wallet.agg(F.expr(f"approx_top_k(nameDest, {most}, {tracked})").alias("_top"),
                       F.count(F.lit(1)).alias("_total"))
    return (found.select(F.inline("_top").alias("nameDest", "rows_estimate"), "_total")
            .filter(F.col("rows_estimate") >= (min_share - error) * F.col("_total"))
            .select("nameDest", "rows_estimate", (F.col("rows_estimate") / F.col("_total")).alias("share_estimate")))


def distinct_wallet_rows(wallet: DataFrame) -> DataFrame:
    """Exact repeats of a delivery counted once."""
    return wallet.dropDuplicates()


def dest_fan_in(wallet: DataFrame, min_originators: int = 2) -> DataFrame:
    """Customer accounts paid by many originators in one day (mule signal).

    Two-level aggregation: (destination, day, originator) first, then
    (destination, day), so a destination with a huge fan-in is reduced
    before it reaches one task.
    """
    rows = (distinct_wallet_rows(wallet)
            .filter(F.col("nameDest").startswith("C") & F.col("nameOrig").isNotNull())
            .withColumn("day", F.floor((F.col("step") - 1) / 24).cast("int")))
    pairs = rows.groupBy("nameDest", "day", "nameOrig").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum(money(F.col("amount"))).alias("_amt"),
        count_where(F.col("isFraud") == 1).alias("_fraud"))
    return pairs.groupBy("nameDest", "day").agg(
        F.count(F.lit(1)).alias("originators"), F.sum("_rows").alias("rows"),
        F.sum("_amt").cast("double").alias("total_amount"), F.sum("_fraud").alias("fraud_rows"),
    ).filter(F.col("originators") >= min_originators)


def transfer_cashout_chains(wallet: DataFrame, max_lag_steps: int = 1) -> DataFrame:
    """A TRANSFER into an account, then a CASH_OUT of the same amount from it
    in the same step or up to ``max_lag_steps`` later.

    Each transfer is expanded to the steps its cash-out may fall in, which
    turns the step range into an exact equi-join on (account, amount, step).
    """
    rows = distinct_wallet_rows(wallet).filter(F.col("amount").isNotNull())
    t = (rows.filter(F.col("type") == "TRANSFER")
         .select(F.col("nameOrig").alias("victim"), F.col("nameDest").alias("mule"),
                 F.col("step").alias("transfer_step"), F.col("amount").alias("amount"),
                 (F.col("isFraud") == 1).alias("_tf"),
                 F.explode(F.sequence(F.col("step"), F.col("step") + max_lag_steps)).alias("_s")))
    c = (rows.filter(F.col("type") == "CASH_OUT")
         .select(F.col("nameOrig").alias("mule"), F.col("step").alias("_s"),
                 F.col("amount").alias("amount"), (F.col("isFraud") == 1).alias("_cf")))
    return t.join(c, ["mule", "amount", "_s"]).select(
        "victim", "mule", "transfer_step", F.col("_s").cast("int").alias("cashout_step"),
        "amount", (F.col("_tf") & F.col("_cf")).alias("both_fraud"))


def originator_step_velocity(wallet: DataFrame, steps: int = 24, bucket: int = 168) -> DataFrame:
    """Per originator and step: rows in the step and in the last ``steps`` steps."""
    rows = (distinct_wallet_rows(wallet).filter(F.col("nameOrig").isNotNull())
            .select("nameOrig", "step", money(F.col("amount")).alias("_amt"),
                    F.when(F.col("type") == "TRANSFER", 1).otherwise(0).alias("_tr")))
    at = rows.groupBy("nameOrig", "step").agg(F.count(F.lit(1)).alias("tx_in_step"))
    win = trailing_totals(rows, ["nameOrig"], "step", steps - 1, bucket=bucket,
                          sums={"amount_24h": F.col("_amt"), "transfers_24h": F.col("_tr")},
                          count_name="tx_24h")
    return join_on_keys(at, win, ["nameOrig", "step"]).select(
        "nameOrig", "step", "tx_in_step", "tx_24h",
        F.coalesce(F.col("amount_24h").cast("double"), F.lit(0.0)).alias("amount_24h"),
        F.col("transfers_24h").cast("long").alias("transfers_24h"))
