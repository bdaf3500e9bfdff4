"""Stolen money followed through later transfers.

An account is reached at a step if money from confirmed fraud can have arrived
there by then. Only the earliest such step matters: whatever leaves the
account in that step or later may be that money. Each round looks only at the
accounts that were reached earlier than known before, and ends when there are
none, so cycles and moves within one step need no special care.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.aggs import money_sum
from txnrisk.session import cut_lineage

#: Tables of earliest steps kept side by side before they are merged into one.
OPEN_TABLES = 8


def money_moves(wallet: DataFrame, types: tuple[str, ...] = ("TRANSFER", "CASH_OUT")) -> DataFrame:
    """Distinct transfers and cash-outs between known accounts."""
    return wallet.filter(F.col("type").isin(*types) & F.col("nameOrig").isNotNull()).dropDuplicates()


def earliest_taint(moves: DataFrame, max_rounds: int = 100_000) -> DataFrame:
    """(account, first_step): the earliest step at which stolen money may have arrived."""
    paths = cut_lineage(moves.select("nameOrig", "nameDest", "step").distinct())
    first = F.min("step").alias("first_step")
    reached = moves.filter("isFraud = 1").groupBy(F.col("nameDest").alias("account")).agg(first)
    newly = cut_lineage(reached)
    tables = [newly]
    for _ in range(max_rounds):
        if newly.isEmpty():
            return merged(tables)
        arrivals = (paths.join(newly.select(F.col("account").alias("nameOrig"), "first_step"), "nameOrig")
                    .filter("step >= first_step").groupBy(F.col("nameDest").alias("account")).agg(first))
        known = merged(tables).select("account", F.col("first_step").alias("_known"))
        newly = cut_lineage(arrivals.join(known, "account", "left").filter("_known IS NULL OR first_step < _known")
                            .select("account", "first_step"))
        tables.append(newly)
        if len(tables) > OPEN_TABLES:
            tables = [cut_lineage(merged(tables))]
    raise RuntimeError(f"money was still spreading after {max_rounds} rounds")


def merged(tables: list[DataFrame]) -> DataFrame:
    """The earliest step of each account over all tables."""
    rows = tables[0]
    for table in tables[1:]:
        rows = rows.unionByName(table)
    return rows.groupBy("account").agg(F.min("first_step").alias("first_step"))


def trace_stolen_funds(wallet: DataFrame) -> DataFrame:
    """(account, first_step, tainted_moves, tainted_amount) of every account that stolen money may have reached.

    A move is tainted if it is fraud itself, or leaves an account in the step
    in which stolen money arrived there, or later.
    """
    moves = cut_lineage(money_moves(wallet).select("nameOrig", "nameDest", "step", "amount", "isFraud"))
    reached = earliest_taint(moves).select(F.col("account").alias("nameOrig"), "first_step")
    tainted = moves.join(reached, "nameOrig", "left").filter("isFraud = 1 OR step >= first_step")
    return tainted.groupBy(F.col("nameDest").alias("account")).agg(
        F.min("step").cast("int").alias("first_step"), F.count(F.lit(1)).alias("tainted_moves"),
        F.coalesce(money_sum(F.col("amount")), F.lit(0.0)).alias("tainted_amount"))
