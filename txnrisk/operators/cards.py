"""Per-card and per-merchant reports over the geo-tagged card feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions.aggs import count_where, labelled, money, money_sum, ratio
from txnrisk.functions.geo import haversine_km
from txnrisk.operators.clean import keep_first
from txnrisk.operators.sequence import previous_row, prior_totals
from txnrisk.operators.windows import join_on_keys, join_spread, trailing_totals

HOUR, DAY = 3600, 86400


def clean_amount(col):
    """Amount with NULL and NaN read as 0.0."""
    return F.coalesce(F.nanvl(col, F.lit(None).cast("double")), F.lit(0.0))


def dedupe_swipes(card: DataFrame, *also: Column) -> DataFrame:
    """One row per trans_num: highest is_fraud (NULL lowest), then highest
    amount; ``amt`` is returned with NULL and NaN read as 0.0. ``also`` adds
    aggregates over all rows of the trans_num."""
    rows = card.withColumn("amt", clean_amount(F.col("amt")))
    order = [("is_fraud", True), ("amt", True)] + [
        (c, False) for c in rows.columns if c not in ("trans_num", "is_fraud", "amt")]
    payload = [c for c in rows.columns if c != "trans_num"]
    best = rows.groupBy("trans_num").agg(keep_first(rows, ["trans_num"], order, payload), *also)
    added = [c for c in best.columns if c not in ("trans_num", "_best")]
    return best.select(*["trans_num" if c == "trans_num" else F.col(f"_best.{c}").alias(c) for c in card.columns], *added)


def card_spend_profile(swipes: DataFrame) -> DataFrame:
    """Per card: swipes, amount statistics, active period, fraud and merchants."""
    amt = F.col("amt")
    return swipes.groupBy("cc_num").agg(
        F.count(F.lit(1)).alias("swipes"),
        money_sum(amt).alias("total_amt"),
        F.max(amt).alias("max_amt"),
        F.stddev_samp(amt).alias("stddev_amt"),
        F.timestamp_seconds(F.min("unix_time")).alias("first_swipe"),
        F.timestamp_seconds(F.max("unix_time")).alias("last_swipe"),
        count_where(F.col("is_fraud") == 1).alias("fraud_swipes"),
        F.count_distinct("merchant").alias("distinct_merchants"),
    ).select("cc_num", "swipes", "total_amt", (F.col("total_amt") / F.col("swipes")).alias("mean_amt"),
             "max_amt", "stddev_amt", "first_swipe", "last_swipe", "fraud_swipes",
             "distinct_merchants")


def _trailing_card(swipes: DataFrame, span: int, bucket: int, n_name: str, s_name: str) -> DataFrame:
    totals = trailing_totals(swipes, ["cc_num"], "unix_time", span, bucket=bucket,
                             sums={s_name: money(F.col("amt"))}, count_name=n_name)
    return join_on_keys(swipes, totals, ["cc_num", "unix_time"])


def card_velocity_hourly(swipes: DataFrame) -> DataFrame:
    """Per swipe: the card's swipes and amount in [t - 1h, t]."""
    out = _trailing_card(swipes, HOUR, DAY, "card_tx_1h", "card_amt_1h")
    return out.select("trans_num", "cc_num", "unix_time", "card_tx_1h",
                      F.col("card_amt_1h").cast("double").alias("card_amt_1h"))


def rolling_day_card_spend(swipes: DataFrame) -> DataFrame:
    """Per swipe: the card's swipes and amount in [t - 24h, t], and the share
    of that amount this swipe makes up."""
    out = _trailing_card(swipes, DAY, 7 * DAY, "card_tx_24h", "card_amt_24h")
    total = F.col("card_amt_24h").cast("double")
    return out.select("trans_num", "cc_num", "card_tx_24h", total.alias("card_amt_24h"),
                      F.when(total != 0, F.col("amt") / total).alias("amt_share"))


def card_amount_zscore(swipes: DataFrame) -> DataFrame:
    """Amount against the card's earlier swipes (order: unix_time, trans_num).

    For the variance, amounts are summed as differences from the card's first
    one. Identical amounts so have a variance of exactly zero (and a NULL
    score), and large amounts lose no digits.
    """
    first = swipes.groupBy("cc_num").agg(F.min(F.struct("unix_time", "trans_num", "amt"))["amt"].alias("_first"))
    rows = join_on_keys(swipes.select("trans_num", "cc_num", "unix_time", "amt"), first, ["cc_num"])
    d = F.col("amt") - F.col("_first")
    out = prior_totals(rows, ["cc_num"], "unix_time", "trans_num",
                       sums={"_total": money(F.col("amt")), "_s": d, "_q": d * d}, count_name="prior_swipes")
    n, s = F.col("prior_swipes"), F.col("_s")
    spread = F.col("_q") - s * s / n
    return out.select(
        "trans_num", "cc_num", "amt", "prior_swipes",
        F.when(n > 0, F.col("_total").cast("double") / n).alias("prior_mean"),
        F.when((n >= 2) & (spread > 0), (d - s / n) / F.sqrt(spread / (n - 1))).alias("amt_zscore"))


def first_merchant_visit(swipes: DataFrame) -> DataFrame:
    """Per swipe: earlier swipes of the same card at the same merchant."""
    out = prior_totals(swipes, ["cc_num", "merchant"], "unix_time", "trans_num",
                       count_name="prior_visits")
    return out.select("trans_num", "cc_num", "merchant", "prior_visits",
                      F.when(F.col("prior_visits") == 0, 1).otherwise(0).alias("is_first_visit"))


def merchant_risk_at_swipe(swipes: DataFrame) -> DataFrame:
    """Per swipe: labelled swipes and frauds at the same merchant in earlier
    seconds. Swipes of one second are totalled first, so none sees another's
    label, and a busy merchant has at most one row a second to order."""
    seconds = prior_totals(
        swipes.groupBy("merchant", "unix_time").agg(
            count_where(labelled(F.col("is_fraud"))).alias("_labelled"), count_where(F.col("is_fraud") == 1).alias("_frauds")),
        ["merchant"], "unix_time", "unix_time", sums={"prior_swipes": F.col("_labelled"), "prior_frauds": F.col("_frauds")})
    out = join_on_keys(swipes.select("trans_num", "merchant", "unix_time"),
                       seconds.select("merchant", "unix_time", "prior_swipes", "prior_frauds"), ["merchant", "unix_time"])
    return out.select("trans_num", "merchant", "unix_time", "prior_swipes", "prior_frauds",
                      ratio(F.col("prior_frauds"), F.col("prior_swipes")).alias("prior_fraud_rate"))


def time_since_last_swipe(swipes: DataFrame) -> DataFrame:
    """Per swipe: the card's previous swipe, seconds since it and the hop in
    km between the two merchants."""
    out = previous_row(swipes, ["cc_num"], "unix_time", "trans_num",
                       ["merch_lat", "merch_long"])
    hop = haversine_km(F.col("prev_merch_lat"), F.col("prev_merch_long"),
                       F.col("merch_lat"), F.col("merch_long"), default=None)
    return out.select("trans_num", "cc_num", F.col("prev_trans_num"),
                      (F.col("unix_time") - F.col("prev_unix_time")).alias("seconds_since_prev"),
                      F.when(F.col("prev_trans_num").isNotNull(), hop).alias("merchant_hop_km"))


def compromised_card_windows(swipes: DataFrame) -> DataFrame:
    """Per card with fraud: first to last fraudulent swipe and the legitimate
    swipes inside that window (ends included)."""
    fraud = swipes.filter(F.col("is_fraud") == 1).groupBy("cc_num").agg(
        F.min("unix_time").alias("_first"), F.max("unix_time").alias("_last"),
        F.count(F.lit(1)).alias("fraud_swipes"), money_sum(F.col("amt")).alias("fraud_amt"))
    legit = swipes.filter(F.col("is_fraud") == 0).select("cc_num", "unix_time")
    inside = (join_spread(legit, fraud.select("cc_num", "_first", "_last"), "cc_num")
              .filter(F.col("unix_time").between(F.col("_first"), F.col("_last")))
              .groupBy("cc_num").agg(F.count(F.lit(1)).alias("legit_inside")))
    return fraud.join(inside, "cc_num", "left").select(
        "cc_num", F.timestamp_seconds("_first").alias("first_fraud"),
        F.timestamp_seconds("_last").alias("last_fraud"), "fraud_swipes", "fraud_amt",
        F.coalesce("legit_inside", F.lit(0)).cast("long").alias("legit_inside"))


def merchant_fraud_ranking(swipes: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` merchants with the most fraudulent swipes."""
    per = swipes.groupBy("merchant").agg(
        F.count(F.lit(1)).alias("swipes"),
        count_where(F.col("is_fraud") == 1).alias("fraud_swipes"),
        F.coalesce(money_sum(F.when(F.col("is_fraud") == 1, F.col("amt"))), F.lit(0.0)).alias("fraud_amt"),
        count_where(labelled(F.col("is_fraud"))).alias("_labelled"))
    order = [F.desc("fraud_swipes"), F.desc("fraud_amt"), F.asc("merchant")]
    top = per.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "merchant", "swipes", "fraud_swipes", "fraud_amt",
                      ratio(F.col("fraud_swipes"), F.col("_labelled")).alias("fraud_rate"))


def approx_distinct_cards_per_merchant(card: DataFrame, lg_k: int = 14) -> DataFrame:
    """Swipes and an HLL estimate of distinct cards per merchant.

    The mergeable HLL sketch is built partially per task, so a merchant with
    millions of swipes costs one sketch (at most 2^lg_k small registers),
    not a set of its cards. Small cardinalities are counted exactly by the
    sketch's list mode; lg_k = 14 gives about 0.8% relative standard error.
    """
    return card.groupBy("merchant").agg(
        F.count(F.lit(1)).alias("swipes"),
        F.hll_sketch_estimate(F.hll_sketch_agg("cc_num", lg_k)).alias("cards_estimate"))


def impossible_travel_swipes(swipes: DataFrame, max_kmh: float = 800.0) -> DataFrame:
    """Swipes whose merchant lies further from the card's previous swipe than
    ``max_kmh`` allows in the time between them (a card used in two places).

    Swipes in the same second as the previous one are flagged when their
    merchants differ at all; ``speed_kmh`` is then NULL.
    """
    out = time_since_last_swipe(swipes)
    secs, hop = F.col("seconds_since_prev"), F.col("merchant_hop_km")
    speed = F.when(secs > 0, hop / (secs / 3600.0))
    flagged = (F.col("prev_trans_num").isNotNull()
               & (((secs > 0) & (speed > max_kmh)) | ((secs == 0) & (hop > 0))))
    return out.filter(flagged).select("trans_num", "cc_num", "prev_trans_num", "seconds_since_prev",
                                      "merchant_hop_km", speed.alias("speed_kmh"))


def merchant_category_mix(swipes: DataFrame) -> DataFrame:
    """Per merchant and UTC month: swipes per category (exact strings, NULL its
    own group) and their share of the merchant's swipes that month."""
    month = F.trunc(F.to_date(F.timestamp_seconds("unix_time")), "month").alias("month")
    per = swipes.groupBy("merchant", month, "category").agg(F.count(F.lit(1)).alias("swipes"))
    total = per.groupBy("merchant", "month").agg(F.sum("swipes").alias("_total"))
    return per.join(total, ["merchant", "month"]).select(
        "merchant", "month", "category", "swipes",
        (F.col("swipes") / F.col("_total")).alias("share"))


def common_purchase_points(swipes: DataFrame) -> DataFrame:
    """Per merchant: how many cards used it before their first fraud, how many
    cards without fraud used it at all, and the share of the former.

    Swipes are reduced to one row per card and merchant first, so a card's
    window holds at most one row per merchant however often it was used.
    """
    visits = swipes.groupBy("cc_num", "merchant").agg(
        F.min("unix_time").alias("_visit"),
        F.min(F.when(F.col("is_fraud") == 1, F.col("unix_time"))).alias("_fraud"))
    first = F.min("_fraud").over(Window.partitionBy("cc_num"))
    return (visits.withColumn("_first", first).groupBy("merchant")
            .agg(count_where(F.col("_visit") < F.col("_first")).alias("compromised_cards"),
                 count_where(F.col("_first").isNull()).alias("clean_cards"))
            .filter(F.col("compromised_cards") + F.col("clean_cards") > 0)
            .withColumn("compromised_share", F.col("compromised_cards")
                        / (F.col("compromised_cards") + F.col("clean_cards"))))
