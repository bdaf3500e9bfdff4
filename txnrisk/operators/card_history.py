"""Swipes judged against their card's own past.

Every feature of a swipe looks back only. Each swipe is scored by a forest
that saw no swipe of its card, so a card's habits cannot give it away.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.geo import haversine_km
from txnrisk.operators import cards as C
from txnrisk.operators import model as ML
from txnrisk.operators.features import calendar_features
from txnrisk.operators.sampling import rebalance_classes
from txnrisk.operators.validation import fold, has_both_labels
from txnrisk.session import cut_lineage

HISTORY = ("amount", "home_merchant_km", "hour_of_day", "day_of_week", "card_tx_1h", "card_amt_1h", "amt_zscore",
           "seconds_since_prev", "merchant_hop_km", "prior_fraud_rate")
#: Stands for a missing feature; below all values, so that trees can tell it apart.
MISSING = -1e9


def history_features(swipes: DataFrame) -> DataFrame:
    """Per labelled swipe: the features of ``HISTORY``, its category, label and card.

    All swipes count towards the past, also those without a label. Features
    are NULL where there is no past or no place.
    """
    own = calendar_features(swipes.filter(F.col("is_fraud").isin(0, 1)).select(
        F.col("trans_num").alias("transaction_id"), F.timestamp_seconds("unix_time").alias("timestamp"), "cc_num",
        F.col("is_fraud").alias("fraud_label"), F.col("category").alias("transaction_type"), F.col("amt").alias("amount"),
        haversine_km(F.col("lat"), F.col("long"), F.col("merch_lat"), F.col("merch_long"), default=None).alias("home_merchant_km")))
    # The last digits of a score depend on the order of its sums; without them a rerun grows the same trees.
    score = F.round("amt_zscore", 6).alias("amt_zscore")
    for past in (C.card_velocity_hourly(swipes).select("trans_num", "card_tx_1h", "card_amt_1h"),
                 C.card_amount_zscore(swipes).select("trans_num", score),
                 C.time_since_last_swipe(swipes).select("trans_num", "seconds_since_prev", "merchant_hop_km"),
                 C.merchant_risk_at_swipe(swipes).select("trans_num", "prior_fraud_rate")):
        own = own.join(past.withColumnRenamed("trans_num", "transaction_id"), "transaction_id")
    return own.select("transaction_id", "timestamp", "cc_num", "fraud_label", "transaction_type",
                      *[F.col(c).cast("double").alias(c) for c in HISTORY])


def fit(rows: DataFrame, rate: float = 5.0, seed: int = 42) -> PipelineModel | None:
    """A forest on rebalanced rows; None if these have one label only."""
    balanced = cut_lineage(rebalance_classes(rows, rate, seed))
    return ML.fit_pipeline(balanced, seed=seed, numeric=HISTORY) if has_both_labels(balanced) else None


def score_unseen_cards(features: DataFrame, folds: int = 3, seed: int = 42) -> tuple[DataFrame, PipelineModel | None]:
    """(every row with its fold and fraud probability, a forest fitted on all rows).

    Cards are drawn into folds; the forest that scores a fold learned from the
    others. Probabilities are NULL where these have one label only.
    """
    rows = cut_lineage(features.fillna(MISSING, list(HISTORY)).withColumn("fold", fold(folds, seed, "cc_num")))
    scored = None
    for k in range(1, folds + 1):
        model = fit(rows.filter(F.col("fold") != k).drop("fold"), seed=seed)
        mine = rows.filter(F.col("fold") == k)
        mine = mine.withColumn("fraud_probability", F.lit(None).cast("double")) if model is None else ML.score_transactions(model, mine)
        mine = mine.select(F.col("transaction_id").alias("trans_num"), "cc_num", F.col("fraud_label").alias("is_fraud"),
                           "fold", "fraud_probability")
        scored = mine if scored is None else scored.unionByName(mine)
    return scored, fit(rows.drop("fold"), seed=seed)
