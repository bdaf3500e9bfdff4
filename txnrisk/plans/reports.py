"""Report jobs over silver and the feature table, read from raw feeds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.operators import reports as R
from txnrisk.operators.features import calendar_features, card_merchant_distance
from txnrisk.plans.layers import feeds, silver_frame
from txnrisk.schemas import FEED_TAGS


def volume_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Total amount per transaction type over silver, largest first."""
    return R.volume_by_type(silver_frame(spark, folder))


def fraud_rate_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Fraud counts and rates per source and type in silver."""
    return R.fraud_rate_by_type(silver_frame(spark, folder))


def fraud_rate_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Fraud rate and mean amount per (hour of day, day of week)."""
    return R.fraud_rate_by_hour(calendar_features(silver_frame(spark, folder)))


def daily_volume_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Daily rows, amount and fraud per source, for trend monitoring."""
    return R.daily_volume_by_source(silver_frame(spark, folder))


def distance_band_fraud_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Fraud rate per 25 km band of cardholder-to-merchant distance."""
    return R.distance_band_fraud_rate(card_merchant_distance(silver_frame(spark, folder)))


def amount_band_fraud_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Fraud rate per source and order of magnitude of the amount."""
    return R.amount_band_fraud_rate(silver_frame(spark, folder))


def class_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Label counts per source and the fraud share expected in gold."""
    return R.class_balance(silver_frame(spark, folder))


def raw_counts(spark: SparkSession, folder: str) -> DataFrame:
    f = feeds(spark, folder, *FEED_TAGS)
    return reduce(DataFrame.unionByName, [
        df.agg(F.count(F.lit(1)).alias("raw_rows")).select(
            F.lit(FEED_TAGS[name]).alias("source_tag"), "raw_rows")
        for name, df in f.items()])


def feed_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per source from raw feed to silver, and silver's label counts."""
    return R.feed_reconciliation(raw_counts(spark, folder), silver_frame(spark, folder))


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, p90 and p99 amount per source and type."""
    return R.approx_amount_quantiles(silver_frame(spark, folder))


def sampled_fraud_rate(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Per-source fraud rate from a reproducible 1% sample, with a 95% interval."""
    return R.sampled_fraud_rate(silver_frame(spark, folder), 0.01, seed)


def index_transaction_types(spark: SparkSession, folder: str) -> DataFrame:
    """Category index of transaction types, as the model numbers them."""
    return R.index_transaction_types(silver_frame(spark, folder))
