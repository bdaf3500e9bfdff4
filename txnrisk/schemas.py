"""Declared schemas and constants of every layer.

Raw feeds are read with these schemas instead of inference, and every layer
written after bronze is checked against them, so a schema drift fails loudly
instead of silently changing column types downstream.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Lineage tags of the three feeds, as stored in `source_tag`.
TAG_CARD_GEO = "kaggle_primary"
TAG_CARD_ANON = "ulb_benchmark"
TAG_MOBILE_MONEY = "paysim"

# Feed table name -> lineage tag.
FEED_TAGS = {
    "card_swipes": TAG_CARD_GEO,
    "anon_card_txns": TAG_CARD_ANON,
    "wallet_txns": TAG_MOBILE_MONEY,
}

# Feeds that only carry offsets count them from this instant (UTC).
ANCHOR_TEXT = "2019-01-01 00:00:00"
ANCHOR_EPOCH_SECONDS = 1546300800

# Imputation defaults and the outlier threshold of the cleaning step.
DEFAULT_AMOUNT = 0.0
DEFAULT_TYPE = "UNKNOWN"
OUTLIER_THRESHOLD = 50000.0

# Timestamp text format of the geo-tagged card feed.
CARD_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


CARD_SWIPES_SCHEMA = _struct(
    ("trans_num", StringType()),
    ("trans_date_trans_time", StringType()),
    ("cc_num", LongType()),
    ("merchant", StringType()),
    ("category", StringType()),
    ("amt", DoubleType()),
    ("gender", StringType()),
    ("city", StringType()),
    ("state", StringType()),
    ("zip", IntegerType()),
    ("lat", DoubleType()),
    ("long", DoubleType()),
    ("city_pop", LongType()),
    ("unix_time", LongType()),
    ("merch_lat", DoubleType()),
    ("merch_long", DoubleType()),
    ("is_fraud", IntegerType()),
)

ANON_CARD_SCHEMA = _struct(
    ("Time", DoubleType()),
    *[(f"V{i}", DoubleType()) for i in range(1, 29)],
    ("Amount", DoubleType()),
    ("Class", IntegerType()),
)

WALLET_SCHEMA = _struct(
    ("step", IntegerType()),
    ("type", StringType()),
    ("amount", DoubleType()),
    ("nameOrig", StringType()),
    ("oldbalanceOrg", DoubleType()),
    ("newbalanceOrig", DoubleType()),
    ("nameDest", StringType()),
    ("oldbalanceDest", DoubleType()),
    ("newbalanceDest", DoubleType()),
    ("isFraud", IntegerType()),
    ("isFlaggedFraud", IntegerType()),
)

FEED_SCHEMAS = {
    "card_swipes": CARD_SWIPES_SCHEMA,
    "anon_card_txns": ANON_CARD_SCHEMA,
    "wallet_txns": WALLET_SCHEMA,
}

CONFORMED_SCHEMA = _struct(
    ("transaction_id", StringType()),
    ("timestamp", TimestampType()),
    ("amount", DoubleType()),
    ("transaction_type", StringType()),
    ("fraud_label", IntegerType()),
    ("source_tag", StringType()),
    ("lat", DoubleType()),
    ("long", DoubleType()),
    ("merch_lat", DoubleType()),
    ("merch_long", DoubleType()),
)

SILVER_SCHEMA = StructType(
    CONFORMED_SCHEMA.fields + [StructField("is_outlier", IntegerType(), True)]
)

FEATURE_SCHEMA = StructType(
    SILVER_SCHEMA.fields
    + [
        StructField("hour_of_day", IntegerType(), True),
        StructField("day_of_week", IntegerType(), True),
        StructField("is_weekend", IntegerType(), True),
        StructField("tx_velocity", LongType(), True),
        StructField("card_merchant_dist", DoubleType(), True),
    ]
)

# Gold has the feature columns; it only repeats fraud rows.
GOLD_SCHEMA = FEATURE_SCHEMA

SCORES_SCHEMA = _struct(
    ("transaction_id", StringType()),
    ("timestamp", TimestampType()),
    ("amount", DoubleType()),
    ("transaction_type", StringType()),
    ("source_tag", StringType()),
    ("fraud_probability", DoubleType()),
    ("prediction", DoubleType()),
)

ALERTS_SCHEMA = SCORES_SCHEMA

# The seven numeric model inputs, in vector order; the one-hot type block follows.
NUMERIC_FEATURES = (
    "amount",
    "hour_of_day",
    "day_of_week",
    "is_weekend",
    "tx_velocity",
    "is_outlier",
    "card_merchant_dist",
)


def bronze_schema(feed: str) -> StructType:
    """A bronze table holds the raw feed columns plus the lineage tag."""
    return StructType(
        FEED_SCHEMAS[feed].fields + [StructField("source_tag", StringType(), True)]
    )


def column_names(schema: StructType) -> list[str]:
    return [f.name for f in schema.fields]
