"""Data-quality jobs over the raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnrisk.operators import quality as Q
from txnrisk.operators.clean import impute_defaults
from txnrisk.operators.conform import conform_card_geo, conform_mobile_money, union_feeds
from txnrisk.plans.layers import feeds
from txnrisk.schemas import FEED_TAGS
from txnrisk.session import work_root
from txnrisk.sources.layers import read_layer

RAW = tuple(FEED_TAGS)


def duplicate_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    """Exact repeated rows per raw feed: re-delivery before cleaning."""
    return Q.duplicate_rows_report(feeds(spark, folder, *RAW))


def feed_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """NULL, NaN, empty and distinct counts of every raw column."""
    return Q.feed_null_profile(feeds(spark, folder, *RAW))


def quarantine_invalid_rows(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Card and wallet rows failing a check, one row per failed check.

    The quarantine table is written apart from the clean feed and returned.
    """
    f = feeds(spark, folder, "card_swipes", "wallet_txns")
    bad = Q.quarantine_card(f["card_swipes"]).unionByName(Q.quarantine_wallet(f["wallet_txns"]))
    path = out or f"{work_root(spark, folder)}/quarantine"
    bad.write.mode("overwrite").partitionBy("source_tag").parquet(path)
    return read_layer(spark, path, schema=bad.schema).select("source_tag", "record_id", "reason")


def dedupe_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction keys on several rows, how they disagree and what is kept."""
    f = feeds(spark, folder, "card_swipes", "wallet_txns")
    conformed = impute_defaults(union_feeds(conform_card_geo(f["card_swipes"]),
                                            conform_mobile_money(f["wallet_txns"])))
    return Q.dedupe_conflicts(conformed)


def balance_mismatch_check(spark: SparkSession, folder: str) -> DataFrame:
    """Wallet rows per type whose balances do not move by the amount."""
    return Q.balance_mismatch_check(feeds(spark, folder, "wallet_txns")["wallet_txns"])
