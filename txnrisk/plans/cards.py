"""Per-card and per-merchant jobs over the geo-tagged card feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnrisk.operators import cards as C
from txnrisk.plans.layers import feeds
from txnrisk.session import cut_lineage


def raw_swipes(spark: SparkSession, folder: str) -> DataFrame:
    return feeds(spark, folder, "card_swipes")["card_swipes"]


def card_swipes_deduped(spark: SparkSession, folder: str) -> DataFrame:
    """One row per trans_num, NULL and NaN amounts read as 0.0 (lazy)."""
    return C.dedupe_swipes(raw_swipes(spark, folder))


def swipes(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated swipes, checkpointed: the sequence reports read them at
    several levels."""
    return cut_lineage(C.dedupe_swipes(raw_swipes(spark, folder)))


def card_spend_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Each card's swipes, amounts, active period, fraud and merchant spread."""
    return C.card_spend_profile(C.dedupe_swipes(raw_swipes(spark, folder)))


def card_velocity_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Per swipe, the same card's swipes and amount in the preceding hour."""
    return C.card_velocity_hourly(swipes(spark, folder))


def rolling_day_card_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Per swipe, the same card's swipes and spend in the preceding 24 hours."""
    return C.rolling_day_card_spend(swipes(spark, folder))


def card_amount_zscore(spark: SparkSession, folder: str) -> DataFrame:
    """Per swipe, the amount standardised against the card's earlier swipes."""
    return C.card_amount_zscore(swipes(spark, folder))


def first_merchant_visit(spark: SparkSession, folder: str) -> DataFrame:
    """Per swipe, whether it is the card's first at that merchant."""
    return C.first_merchant_visit(swipes(spark, folder))


def time_since_last_swipe(spark: SparkSession, folder: str) -> DataFrame:
    """Per swipe, the card's previous swipe, the gap and the merchant hop."""
    return C.time_since_last_swipe(swipes(spark, folder))


def compromised_card_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Per card with fraud, its fraud window and the legitimate swipes inside."""
    return C.compromised_card_windows(C.dedupe_swipes(raw_swipes(spark, folder)))


def merchant_fraud_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 merchants with the most fraudulent swipes."""
    return C.merchant_fraud_ranking(C.dedupe_swipes(raw_swipes(spark, folder)))


def approx_distinct_cards_per_merchant(spark: SparkSession, folder: str) -> DataFrame:
    """Swipes and an estimate of distinct cards per merchant."""
    return C.approx_distinct_cards_per_merchant(raw_swipes(spark, folder))


def impossible_travel_swipes(spark: SparkSession, folder: str) -> DataFrame:
    """Swipes implying travel faster than 800 km/h since the card's last swipe."""
    return C.impossible_travel_swipes(swipes(spark, folder))


def merchant_category_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly category mix of each merchant's swipes, to spot drifting merchants."""
    return C.merchant_category_mix(C.dedupe_swipes(raw_swipes(spark, folder)))


def common_purchase_points(spark: SparkSession, folder: str) -> DataFrame:
    """Merchants that many cards had used before their first fraud: where card data was probably stolen."""
    return C.common_purchase_points(raw_swipes(spark, folder))


def merchant_risk_at_swipe(spark: SparkSession, folder: str) -> DataFrame:
    """Per swipe, the merchant's fraud record up to the second before."""
    return C.merchant_risk_at_swipe(swipes(spark, folder))
