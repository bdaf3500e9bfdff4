"""Silver, feature and gold layers built from the raw feeds.

``*_frame`` functions return lazy plans for reports to build on (Catalyst
prunes what a report does not read). ``build_*`` jobs write their layer to
the work folder under ``spark.checkpoint.dir`` and return it read back, so
later steps start from the written table instead of the whole lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnrisk.operators.clean import dedupe_transactions, flag_outlier, impute_defaults
from txnrisk.operators.conform import conform_card_anon as _conform_card_anon
from txnrisk.operators.conform import conform_card_geo as _conform_card_geo
from txnrisk.operators.conform import conform_mobile_money as _conform_mobile_money
from txnrisk.operators.conform import union_feeds
from txnrisk.operators.features import build_features as add_features
from txnrisk.operators.sampling import rebalance_classes
from txnrisk.schemas import FEATURE_SCHEMA, GOLD_SCHEMA, SILVER_SCHEMA, column_names
from txnrisk.session import cut_lineage, ensure_utc, work_root
from txnrisk.sources.feeds import feed_path, read_feed
from txnrisk.sources.layers import overwrite_layer, read_layer, replace_layer

SILVER = column_names(SILVER_SCHEMA)


def silver_from_feeds(card: DataFrame | None = None, anon: DataFrame | None = None,
                      wallet: DataFrame | None = None) -> DataFrame:
    """Conform, union, impute, dedupe and flag, in that order.

    Only feeds whose ids can repeat (card and wallet) go through the dedupe
    aggregation; anonymised rows carry ids unique by construction, so they
    skip that shuffle and are unioned after it.
    """
    keyed = [_conform_card_geo(card)] if card is not None else []
    if wallet is not None:
        keyed.append(_conform_mobile_money(wallet))
    parts = []
    if keyed:
        parts.append(dedupe_transactions(impute_defaults(union_feeds(*keyed))))
    if anon is not None:
        parts.append(impute_defaults(_conform_card_anon(anon)))
    return flag_outlier(union_feeds(*parts)).select(*SILVER)


def feeds(spark: SparkSession, folder: str, *names: str) -> dict[str, DataFrame]:
    ensure_utc(spark)
    return {n: read_feed(spark, feed_path(folder, n), n) for n in names}


def silver_frame(spark: SparkSession, folder: str) -> DataFrame:
    f = feeds(spark, folder, "card_swipes", "anon_card_txns", "wallet_txns")
    return silver_from_feeds(f["card_swipes"], f["anon_card_txns"], f["wallet_txns"])


def card_silver_frame(spark: SparkSession, folder: str) -> DataFrame:
    """Silver rules applied to the geo-tagged card feed alone."""
    return silver_from_feeds(card=feeds(spark, folder, "card_swipes")["card_swipes"])


def features_frame(spark: SparkSession, folder: str) -> DataFrame:
    """Silver is checkpointed to the shared folder first: the velocity step
    reads it twice (per-second totals and the join back)."""
    return add_features(cut_lineage(silver_frame(spark, folder)))


def card_features_frame(spark: SparkSession, folder: str) -> DataFrame:
    """Feature rules over card rows only: velocity counts card rows alone."""
    return add_features(cut_lineage(card_silver_frame(spark, folder)))


def gold_frame(spark: SparkSession, folder: str, rate: float = 5.0, seed: int = 42) -> DataFrame:
    return rebalance_classes(features_frame(spark, folder), rate, seed)


def _write_and_read(spark: SparkSession, df: DataFrame, path: str, declared,
                    fmt: str = "parquet") -> DataFrame:
    overwrite_layer(df, path, declared, fmt=fmt)
    return read_layer(spark, path, fmt=fmt, schema=declared)


def build_silver(spark: SparkSession, folder: str, out: str | None = None,
                 fmt: str = "parquet") -> DataFrame:
    """Write silver (declared schema, replaced wholly) and return it."""
    path = out or f"{work_root(spark, folder)}/silver"
    return _write_and_read(spark, silver_frame(spark, folder), path, SILVER_SCHEMA, fmt)


def build_features(spark: SparkSession, folder: str, out: str | None = None,
                   fmt: str = "parquet") -> DataFrame:
    """Write the feature table (silver plus features, before rebalancing)."""
    path = out or f"{work_root(spark, folder)}/features"
    return _write_and_read(spark, features_frame(spark, folder), path, FEATURE_SCHEMA, fmt)


def build_gold(spark: SparkSession, folder: str, out: str | None = None,
               rate: float = 5.0, seed: int = 42, fmt: str = "parquet") -> DataFrame:
    """Write gold: legitimate rows once, fraud rows Poisson(rate) times.

    Gold may change schema on rewrite, so it is replaced (rows and schema).
    """
    path = out or f"{work_root(spark, folder)}/gold"
    replace_layer(gold_frame(spark, folder, rate, seed), path, fmt=fmt)
    return read_layer(spark, path, fmt=fmt, schema=GOLD_SCHEMA)


def conform_card_geo(spark: SparkSession, folder: str) -> DataFrame:
    """Geo-tagged card swipes on the common schema, before imputation."""
    return _conform_card_geo(feeds(spark, folder, "card_swipes")["card_swipes"])


def conform_card_anon(spark: SparkSession, folder: str) -> DataFrame:
    """Anonymised card rows on the common schema, with stable surrogate ids."""
    return _conform_card_anon(feeds(spark, folder, "anon_card_txns")["anon_card_txns"])


def conform_mobile_money(spark: SparkSession, folder: str) -> DataFrame:
    """Mobile-money rows on the common schema, ids from step and originator."""
    return _conform_mobile_money(feeds(spark, folder, "wallet_txns")["wallet_txns"])
