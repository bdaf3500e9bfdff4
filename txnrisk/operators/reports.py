"""Summary reports over the silver and feature tables.

Every report is one aggregation with Spark's partial (map-side) combine, so
hot groups are reduced before the shuffle and only one row per group moves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions.aggs import count_where, labelled, money_sum, ratio
from txnrisk.functions.draws import uniform_draw


def _label():
    return F.col("fraud_label")


def volume_by_type(features: DataFrame) -> DataFrame:
    """Total amount per transaction type (exact strings), largest first."""
    return (features.filter(F.col("transaction_type").isNotNull())
            .groupBy("transaction_type")
            .agg(money_sum(F.col("amount")).alias("total_amount"))
            .orderBy(F.desc("total_amount"), "transaction_type"))


def fraud_rate_by_type(silver: DataFrame) -> DataFrame:
    """Fraud counts, rate and fraud amount per source and transaction type."""
    return silver.groupBy("source_tag", "transaction_type").agg(
        F.count(F.lit(1)).alias("rows"),
        count_where(labelled(_label())).alias("labelled_rows"),
        count_where(_label() == 1).alias("fraud_rows"),
        F.coalesce(money_sum(F.when(_label() == 1, F.col("amount"))), F.lit(0.0)).alias("fraud_amount"),
    ).select("source_tag", "transaction_type", "rows", "labelled_rows", "fraud_rows",
             ratio(F.col("fraud_rows"), F.col("labelled_rows")).alias("fraud_rate"),
             "fraud_amount")


def fraud_rate_by_hour(features: DataFrame) -> DataFrame:
    """Fraud rate and mean amount by hour of day and day of week."""
    return (features.filter(F.col("timestamp").isNotNull())
            .groupBy("hour_of_day", "day_of_week").agg(
                F.count(F.lit(1)).alias("rows"),
                count_where(_label() == 1).alias("fraud_rows"),
                count_where(labelled(_label())).alias("_labelled"),
                money_sum(F.col("amount")).alias("_total"))
            .select("hour_of_day", "day_of_week", "rows", "fraud_rows",
                    ratio(F.col("fraud_rows"), F.col("_labelled")).alias("fraud_rate"),
                    (F.col("_total") / F.col("rows")).alias("mean_amount")))


def daily_volume_by_source(silver: DataFrame) -> DataFrame:
    """Per UTC day and source: rows, amount, fraud rows and fraud amount."""
    return silver.groupBy(F.to_date("timestamp").alias("day"), "source_tag").agg(
        F.count(F.lit(1)).alias("rows"),
        money_sum(F.col("amount")).alias("total_amount"),
        count_where(_label() == 1).alias("fraud_rows"),
        F.coalesce(money_sum(F.when(_label() == 1, F.col("amount"))), F.lit(0.0)).alias("fraud_amount"),
    )


def _band_rates(df: DataFrame, keys: Sequence) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        count_where(_label() == 1).alias("fraud_rows"),
        count_where(labelled(_label())).alias("_labelled"),
    )


def distance_band_fraud_rate(features: DataFrame, band_km: float = 25.0,
                             source_tag: str = "kaggle_primary") -> DataFrame:
    """Fraud rate per cardholder-to-merchant distance band of ``band_km``."""
    coords = [F.col(c).isNotNull() for c in ("lat", "long", "merch_lat", "merch_long")]
    cond = F.col("source_tag") == source_tag
    for c in coords:
        cond = cond & c
    band = (F.floor(F.col("card_merchant_dist") / band_km) * band_km).cast("double")
    return _band_rates(features.filter(cond), [band.alias("band_start_km")]).select(
        "band_start_km", "rows", "fraud_rows",
        ratio(F.col("fraud_rows"), F.col("_labelled")).alias("fraud_rate"))


def amount_band_fraud_rate(silver: DataFrame) -> DataFrame:
    """Fraud rate per source and order of magnitude of the amount."""
    magnitude = F.when(F.col("amount") > 0, F.floor(F.log10("amount"))).cast("int")
    return silver.groupBy("source_tag", magnitude.alias("magnitude")).agg(
        F.count(F.lit(1)).alias("rows"),
        count_where(_label() == 1).alias("fraud_rows"),
        count_where(labelled(_label())).alias("_labelled"),
        count_where(F.col("is_outlier") == 1).alias("outlier_rows"),
    ).select("source_tag", "magnitude", "rows", "fraud_rows",
             ratio(F.col("fraud_rows"), F.col("_labelled")).alias("fraud_rate"), "outlier_rows")


def class_balance(silver: DataFrame, rate: float = 5.0) -> DataFrame:
    """Label counts per source and the fraud share gold would have with
    exactly ``rate`` copies per fraud row."""
    out = silver.groupBy("source_tag").agg(
        count_where(_label() == 0).alias("legit_rows"),
        count_where(_label() == 1).alias("fraud_rows"),
        count_where(~labelled(_label()) | _label().isNull()).alias("other_rows"),
    )
    fraud, legit = F.col("fraud_rows"), F.col("legit_rows")
    return out.select(
        "source_tag", "legit_rows", "fraud_rows", "other_rows",
        ratio(fraud, fraud + legit).alias("fraud_share"),
        ratio(fraud * F.lit(rate), fraud * F.lit(rate) + legit).alias("expected_gold_share"))


def feed_reconciliation(raw_counts: DataFrame, silver: DataFrame) -> DataFrame:
    """Rows per source from raw feed to silver, with label and outlier counts.

    ``raw_counts`` has one row per source_tag with ``raw_rows``; both inputs
    are reduced to one row per source before they are joined.
    """
    s = silver.groupBy("source_tag").agg(
        F.count(F.lit(1)).alias("silver_rows"),
        count_where(_label() == 1).alias("fraud_rows"),
        count_where(_label() == 0).alias("legit_rows"),
        count_where(~labelled(_label()) | _label().isNull()).alias("unlabelled_rows"),
        count_where(F.col("is_outlier") == 1).alias("outlier_rows"),
    )
    zero = F.lit(0).cast("long")
    return raw_counts.join(s, "source_tag", "left").select(
        "source_tag", "raw_rows",
        F.coalesce("silver_rows", zero).alias("silver_rows"),
        (F.col("raw_rows") - F.coalesce("silver_rows", zero)).alias("removed_rows"),
        *[F.coalesce(c, zero).alias(c)
          for c in ("fraud_rows", "legit_rows", "unlabelled_rows", "outlier_rows")])


def approx_amount_quantiles(silver: DataFrame, probs: Sequence[float] = (0.5, 0.9, 0.99),
                            accuracy: int = 10000) -> DataFrame:
    """Approximate amount percentiles per source and type.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so the
    rank error is at most 1/accuracy of the group's rows whatever its size.
    """
    q = F.percentile_approx("amount", list(probs), accuracy)
    names = ["p" + str(int(round(p * 100))) for p in probs]
    return silver.groupBy("source_tag", "transaction_type").agg(
        F.count(F.lit(1)).alias("rows"), q.alias("_q")
    ).select("source_tag", "transaction_type", "rows",
             *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def wilson_interval(k, n, z: float = 1.959963984540054):
    """95% Wilson score interval of k successes in n trials (Columns)."""
    p = k / n
    z2 = z * z
    denom = 1.0 + z2 / n
    center = (p + z2 / (2.0 * n)) / denom
    half = z * F.sqrt(p * (1.0 - p) / n + z2 / (4.0 * n * n)) / denom
    return center - half, center + half


def sampled_fraud_rate(silver: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Fraud share per source from a reproducible Bernoulli sample, with a
    95% Wilson interval. Sources with no sampled row get NULL estimates."""
    kept = uniform_draw("fraud_rate_sample", seed,
                        *[F.col(c) for c in silver.columns]) < fraction
    agg = (silver.filter(labelled(_label())).groupBy("source_tag").agg(
        count_where(kept).alias("sampled_rows"),
        count_where(kept & (_label() == 1)).alias("_fraud")))
    n = F.col("sampled_rows").cast("double")
    k = F.col("_fraud").cast("double")
    lo, hi = wilson_interval(k, n)
    has = F.col("sampled_rows") > 0
    return agg.select("source_tag", "sampled_rows",
                      F.when(has, k / n).alias("fraud_rate_estimate"),
                      F.when(has, lo).alias("ci_low"), F.when(has, hi).alias("ci_high"))


def index_transaction_types(features: DataFrame, col: str = "transaction_type") -> DataFrame:
    """Number types by falling frequency, ties by ascending string, from 0;
    one more row (type NULL, rows 0) holds the index of unseen values.

    The vocabulary is one row per distinct type, the same table a category
    index keeps in the model, so ranking it in one window is bounded by the
    vocabulary, not by the data.
    """
    counts = (features.filter(F.col(col).isNotNull()).groupBy(col)
              .agg(F.count(F.lit(1)).alias("rows")))
    ranked = counts.select(
        F.col(col).alias("transaction_type"), "rows",
        (F.row_number().over(Window.orderBy(F.desc("rows"), F.col(col))) - 1)
        .cast("double").alias("type_index"))
    unseen = counts.agg(F.count(F.lit(1)).cast("double").alias("type_index")).select(
        F.lit(None).cast("string").alias("transaction_type"),
        F.lit(0).cast("long").alias("rows"), "type_index")
    return ranked.unionByName(unseen)
