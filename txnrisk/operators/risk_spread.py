"""Fraud risk carried along the dealings between wallet accounts.

Risk starts at the accounts that received known fraud and wanders along the
moves between accounts, in either direction: with probability 0.85 it goes on
to a partner, chosen by the number of moves they share, else it starts anew.
An account's risk is the share of time the walk spends there (personalised
PageRank). Risk that was not yet passed on is handed to the partners step by
step, until what is left no longer matters to any account. Steps pass on more
or less than what is left, by the roots of a Chebyshev polynomial: that takes
less than half as many steps as adding up walks of growing length.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.aggs import count_where
from txnrisk.operators.taint import money_moves
from txnrisk.session import cut_lineage

#: Steps between two stored tables.
STEPS_STORED = 4


def step_sizes(onward: float, steps: int = STEPS_STORED) -> list[float]:
    """How much of the risk left each of ``steps`` steps passes on, so that least is left after all of them."""
    return [1 / (1 - onward * math.cos(math.pi * (2 * k + 1) / (2 * steps))) for k in range(steps)]


def dealings(moves: DataFrame) -> DataFrame:
    """(account, partner, moves, frauds received): one row for each account and each one it deals with."""
    ways = F.array(
        F.struct(F.col("nameOrig").alias("account"), F.col("nameDest").alias("partner"), F.lit(False).alias("received")),
        F.struct(F.col("nameDest").alias("account"), F.col("nameOrig").alias("partner"), F.lit(True).alias("received")))
    return (moves.select("isFraud", F.inline(ways)).groupBy("account", "partner")
            .agg(F.count(F.lit(1)).alias("n"), count_where(F.col("received") & (F.col("isFraud") == 1)).alias("frauds")))


def spread(seeds: DataFrame, links: DataFrame, onward: float = 0.85, tolerance: float = 6e-4,
           max_steps: int = 10_000) -> DataFrame:
    """(account, risk) of every account that a path joins to one of ``seeds``.

    ``links`` holds (account, partner, share): the part of an account's risk
    that goes to each partner; shares add up to 1. ``left`` is the risk an
    account has still to take up and pass on; a step that takes up too much
    leaves a negative rest. Once the rest is below ``tolerance`` of every
    account's risk, all further steps together add at most about
    ``onward / (1 - onward)`` times that.
    """
    # A link of each account to itself carries over what was found so far, so a step reads its input once.
    own = links.select("account").distinct().select("account", F.col("account").alias("partner"), F.lit(None).cast("double").alias("share"))
    links = cut_lineage(links.select("account", "partner", "share").unionByName(own))
    stays = F.col("share").isNull()
    total = seeds.select(F.count(F.lit(1))).scalar()
    found = cut_lineage(seeds.select("account", F.lit(0.0).alias("risk"), ((1 - onward) / total).alias("left")))
    for _ in range(0, max_steps, STEPS_STORED):
        if found.filter(F.abs("left") > tolerance * F.col("risk")).isEmpty():
            return found.select("account", (F.col("risk") + F.col("left")).alias("risk"))
        for size in step_sizes(onward):
            found = (found.join(links, "account").groupBy(F.col("partner").alias("account"))
                     .agg(F.coalesce(F.sum(F.when(stays, F.col("risk") + size * F.col("left"))), F.lit(0.0)).alias("risk"),
                          F.sum(F.col("left") * F.when(stays, 1 - size).otherwise(size * onward * F.col("share"))).alias("left")))
        found = cut_lineage(found)
    raise RuntimeError(f"risk was still spreading after {max_steps} steps")


def spread_wallet_risk(wallet: DataFrame) -> DataFrame:
    """(account, moves, is_seed, risk) of every account with a transfer or cash-out to or from another one.

    Seeds are accounts that received a fraudulent move. Risk adds up to 1; it
    is 0.0 for accounts that no path joins to a seed, and everywhere if there
    are no seeds.
    """
    pairs = cut_lineage(dealings(money_moves(wallet).filter("nameOrig != nameDest")))
    accounts = cut_lineage(pairs.groupBy("account").agg(F.sum("n").alias("moves"), (F.sum("frauds") > 0).alias("is_seed"))
                           .withColumn("id", F.monotonically_increasing_id()))
    # Every step moves all links between tasks; numbers take less room than names.
    partners = accounts.select(F.col("account").alias("partner"), F.col("id").alias("partner_id"))
    links = pairs.join(accounts, "account").join(partners, "partner").select(
        F.col("id").alias("account"), F.col("partner_id").alias("partner"), (F.col("n") / F.col("moves")).alias("share"))
    risk = spread(accounts.filter("is_seed").select(F.col("id").alias("account")), links)
    return accounts.join(risk.withColumnRenamed("account", "id"), "id", "left").select(
        "account", "moves", "is_seed", F.coalesce("risk", F.lit(0.0)).alias("risk"))
