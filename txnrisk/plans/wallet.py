"""Mobile-money account jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnrisk.operators import graph, risk_spread, taint, wallet as W
from txnrisk.plans.layers import feeds


def _wallet(spark: SparkSession, folder: str) -> DataFrame:
    return feeds(spark, folder, "wallet_txns")["wallet_txns"]


def hot_destination_share(spark: SparkSession, folder: str) -> DataFrame:
    """The ten busiest destination accounts and their share of rows and amount."""
    return W.hot_destination_share(_wallet(spark, folder))


def heavy_hitter_destinations(spark: SparkSession, folder: str) -> DataFrame:
    """Destinations with at least 1% of wallet rows, found in one pass."""
    return W.heavy_hitter_destinations(_wallet(spark, folder))


def dest_fan_in(spark: SparkSession, folder: str) -> DataFrame:
    """Customer accounts paid by two or more originators in one day."""
    return W.dest_fan_in(_wallet(spark, folder))


def transfer_cashout_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Transfers followed within one step by a cash-out of the same amount."""
    return W.transfer_cashout_chains(_wallet(spark, folder))


def originator_step_velocity(spark: SparkSession, folder: str) -> DataFrame:
    """Per originator and step: rows in the step and the last 24 steps."""
    return W.originator_step_velocity(_wallet(spark, folder))


def transfer_ring_components(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts grouped into components connected by transfers and cash-outs."""
    return graph.transfer_ring_components(_wallet(spark, folder))


def trace_stolen_funds(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts that money from confirmed fraud may have reached, and when."""
    return taint.trace_stolen_funds(_wallet(spark, folder))


def spread_wallet_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts by how closely their dealings tie them to known fraud."""
    return risk_spread.spread_wallet_risk(_wallet(spark, folder))
