"""Alert queue and dashboard figures derived from scored transactions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions.aggs import count_where, money_sum, ratio
from txnrisk.functions.scores import bucket_label, probability_bucket
from txnrisk.operators.windows import join_spread
from txnrisk.schemas import SCORES_SCHEMA, column_names

ALERT_THRESHOLD = 0.75
# Latitude and longitude candidates of the map report, in the order they are tried.
LAT_CANDIDATES = ("lat", "latitude", "merch_lat")
LON_CANDIDATES = ("lon", "lng", "longitude", "merch_long")


def project_scores(scored: DataFrame) -> DataFrame:
    """Keep the seven columns of the scores table."""
    return scored.select(*column_names(SCORES_SCHEMA))


def is_alert(min_probability: float = ALERT_THRESHOLD):
    return (F.col("prediction") == 1.0) & (F.col("fraud_probability") >= min_probability)


def select_alerts(scores: DataFrame, min_probability: float = ALERT_THRESHOLD) -> DataFrame:
    """Rows predicted as fraud with probability at or above the threshold."""
    return scores.filter(is_alert(min_probability))


def distinct_alert_ids(alerts: DataFrame) -> DataFrame:
    """Each alerted id once (a NULL id forms one row)."""
    return alerts.select("transaction_id").distinct()


def alerted_transactions(features: DataFrame, alerts: DataFrame) -> DataFrame:
    """Feature rows whose id is among the alert ids, NULL matching NULL.

    A left semi join: each feature row appears once however many alerts share
    its id, and repeated feature rows stay repeated. Adaptive execution
    broadcasts the distinct ids when they turn out small.
    """
    ids = distinct_alert_ids(alerts).withColumnRenamed("transaction_id", "_id")
    return features.join(ids, features["transaction_id"].eqNullSafe(ids["_id"]), "left_semi")


def hotspot_points(df: DataFrame, lat_candidates: Sequence[str] = LAT_CANDIDATES,
                   lon_candidates: Sequence[str] = LON_CANDIDATES) -> DataFrame:
    """Map points: the first present latitude and longitude columns, rows
    with either value missing dropped."""
    lat = next(c for c in lat_candidates if c in df.columns)
    lon = next(c for c in lon_candidates if c in df.columns)
    return (df.select(F.col(lat).cast("double").alias("latitude"),
                      F.col(lon).cast("double").alias("longitude"))
            .na.drop(subset=["latitude", "longitude"]))


def scoring_counts(scores: DataFrame, min_probability: float = ALERT_THRESHOLD) -> DataFrame:
    """One row: scored rows and alerts among them."""
    return scores.agg(F.count(F.lit(1)).alias("scored"),
                      count_where(is_alert(min_probability)).alias("alerts"))


def kpi_summary(features: DataFrame, scores: DataFrame, alerts: DataFrame) -> DataFrame:
    """Scored rows, alerts, alert rate in percent and total monitored amount.

    All four are zero when nothing was scored. The alert count and the amount
    are scalar subqueries, evaluated once each, so no join is needed.
    """
    n_alerts = alerts.select(F.count(F.lit(1))).scalar()
    volume = features.select(money_sum(F.col("amount"))).scalar()
    scored = F.col("total_scored")
    has = scored > 0
    return scores.agg(F.count(F.lit(1)).alias("total_scored")).select(
        "total_scored",
        F.when(has, n_alerts).otherwise(F.lit(0)).cast("long").alias("total_alerts"),
        F.when(has, n_alerts / scored.cast("double") * 100.0).otherwise(F.lit(0.0))
        .alias("alert_rate_pct"),
        F.when(has, F.coalesce(volume, F.lit(0.0))).otherwise(F.lit(0.0)).alias("total_volume"))


def probability_histogram(scores: DataFrame) -> DataFrame:
    """Rows per probability bucket of width 0.1 (halves to even), ascending."""
    b = probability_bucket(F.col("fraud_probability"))
    return (scores.filter(F.col("fraud_probability").isNotNull())
            .groupBy(b.alias("bucket")).agg(F.count(F.lit(1)).alias("rows"))
            .select("bucket", bucket_label(F.col("bucket")).alias("label"), "rows")
            .orderBy("bucket"))


def top_alerts(alerts: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` alerts of highest probability; ties broken by id and time."""
    return (alerts.orderBy(F.desc("fraud_probability"), "transaction_id", "timestamp").limit(k)
            .select("transaction_id", "timestamp", "amount", "transaction_type",
                    "fraud_probability"))


def alert_threshold_sweep(scores: DataFrame, thresholds: Sequence[float] | None = None,
                          label: str = "fraud_label") -> DataFrame:
    """Alerts, true alerts, precision and recall per probability threshold.

    All thresholds are counted in one pass over the scores (one conditional
    count per threshold), so the cost does not grow with their number times
    the rows.
    """
    ts = list(thresholds) if thresholds is not None else [round(0.5 + 0.05 * i, 2) for i in range(10)]
    fraud = F.col(label) == 1
    aggs = [count_where(fraud).alias("_pos")]
    for i, t in enumerate(ts):
        aggs.append(count_where(is_alert(t)).alias(f"_a{i}"))
        aggs.append(count_where(is_alert(t) & fraud).alias(f"_t{i}"))
    wide = scores.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(float(t)).alias("threshold"), F.col(f"_a{i}").alias("alerts"),
                              F.col(f"_t{i}").alias("true_alerts")) for i, t in enumerate(ts)])
    return wide.select("_pos", F.explode(rows).alias("r")).select(
        "r.threshold", "r.alerts", "r.true_alerts",
        ratio(F.col("r.true_alerts"), F.col("r.alerts")).alias("precision"),
        ratio(F.col("r.true_alerts"), F.col("_pos")).alias("recall"))


def alert_case_details(alerts: DataFrame, swipes: DataFrame) -> DataFrame:
    """Alerts enriched with card, merchant and cardholder place from the
    deduplicated card feed, and the number of alerts on the same card."""
    joined = alerts.select("transaction_id", "fraud_probability").join(
        swipes.select(F.col("trans_num").alias("transaction_id"), "cc_num", "merchant",
                      "category", "city", "state", "amt"), "transaction_id")
    per_card = joined.groupBy("cc_num").agg(F.count(F.lit(1)).alias("card_alerts"))
    return join_spread(joined, per_card, "cc_num").select(
        "transaction_id", "fraud_probability", "cc_num", "merchant", "category", "city",
        "state", "amt", "card_alerts")


def rank_rows(df: DataFrame, order: Sequence, name: str = "rank") -> DataFrame:
    """Number an already small, limited frame in the given order."""
    return df.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias(name), "*")


def alert_quality_by_source(scored: DataFrame, min_probability: float = ALERT_THRESHOLD,
                            label: str = "fraud_label") -> DataFrame:
    """Per source: labelled rows, fraud rows, alerts, true alerts, and the
    alerts' precision and recall (NULL when undefined), in one aggregation."""
    alert = is_alert(min_probability)
    fraud = F.col(label) == 1
    agg = scored.filter(F.col(label).isin(0, 1)).groupBy("source_tag").agg(
        F.count(F.lit(1)).alias("labelled_rows"), count_where(fraud).alias("fraud_rows"),
        count_where(alert).alias("alerts"), count_where(alert & fraud).alias("true_alerts"))
    return agg.select("source_tag", "labelled_rows", "fraud_rows", "alerts", "true_alerts",
                      ratio(F.col("true_alerts"), F.col("alerts")).alias("precision"),
                      ratio(F.col("true_alerts"), F.col("fraud_rows")).alias("recall"))
