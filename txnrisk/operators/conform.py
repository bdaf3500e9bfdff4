"""Map each raw feed onto the common transaction schema.

Each feed is one projection. The anonymised card feed has no id, so each row
gets a surrogate id from its content plus an occurrence number among identical
rows: repeats stay distinct, and ids are the same on every run and under any
partitioning.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.aggs import cast_amount
from txnrisk.functions.ids import composite_id, content_digest
from txnrisk.functions.timecols import offset_timestamp, parse_timestamp
from txnrisk.schemas import (
    ANCHOR_EPOCH_SECONDS,
    CONFORMED_SCHEMA,
    TAG_CARD_ANON,
    TAG_CARD_GEO,
    TAG_MOBILE_MONEY,
    column_names,
)

# Copies of one row beyond this many are numbered in parallel chunks.
COPY_CHUNK = 1_000_000


def _conformed(transaction_id: Column, timestamp: Column, amount: Column,
               transaction_type: Column, fraud_label: Column, tag: str,
               coords: tuple[Column, Column, Column, Column] | None = None) -> list[Column]:
    lat, lon, mlat, mlon = coords or tuple(F.lit(None).cast("double") for _ in range(4))
    return [
        transaction_id.cast("string").alias("transaction_id"),
        timestamp.alias("timestamp"),
        cast_amount(amount).alias("amount"),
        transaction_type.cast("string").alias("transaction_type"),
        fraud_label.cast("int").alias("fraud_label"),
        F.lit(tag).alias("source_tag"),
        lat.cast("double").alias("lat"),
        lon.cast("double").alias("long"),
        mlat.cast("double").alias("merch_lat"),
        mlon.cast("double").alias("merch_long"),
    ]


def conform_card_geo(df: DataFrame, tag: str = TAG_CARD_GEO, strict: bool = True) -> DataFrame:
    """Geo-tagged card swipes: id, clock text, amount, category and coordinates."""
    return df.select(*_conformed(
        F.col("trans_num"),
        parse_timestamp(F.col("trans_date_trans_time"), strict=strict),
        F.col("amt"),
        F.col("category"),
        F.col("is_fraud"),
        tag,
        (F.col("lat"), F.col("long"), F.col("merch_lat"), F.col("merch_long")),
    ))


def event_time(feed: str) -> Column:
    """The time of a raw row of ``feed``, as its conformed row has it."""
    if feed == "card_swipes":
        return parse_timestamp(F.col("trans_date_trans_time"))
    if feed == "anon_card_txns":
        return offset_timestamp(F.col("Time"), "second")
    return offset_timestamp(F.col("step"), "hour")


def number_copies(df: DataFrame, chunk: int = COPY_CHUNK) -> DataFrame:
    """Collapse identical rows and re-emit each copy with ``_occurrence`` 1..n.

    Copies are counted with a partial aggregation, so a group of millions of
    identical rows is combined map-side. Each group is then cut into chunks
    of at most ``chunk`` copies; the chunk rows are rebalanced across tasks
    before the copies are generated, so a huge group is re-expanded by many
    tasks, while adaptive execution coalesces the ordinary one-chunk groups.
    """
    cols = df.columns
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    chunks = counted.select(
        *cols, "_copies",
        F.explode(F.sequence(F.lit(0), F.floor((F.col("_copies") - 1) / chunk))).alias("_chunk"))
    return chunks.hint("rebalance").select(*cols, F.explode(F.sequence(
        F.col("_chunk") * chunk + 1,
        F.least((F.col("_chunk") + 1) * chunk, F.col("_copies")))).alias("_occurrence"))


def surrogate_id(df: DataFrame, prefix: str = "ulb") -> DataFrame:
    """Add ``transaction_id``: '<prefix>-<content digest>-<occurrence>'.

    The prefix keeps these ids apart from every other feed's ids.
    """
    numbered = number_copies(df)
    raw = [F.col(c) for c in df.columns]
    return numbered.withColumn(
        "transaction_id",
        F.concat_ws("-", F.lit(prefix), content_digest(*raw), F.col("_occurrence").cast("string")),
    ).drop("_occurrence")


def conform_card_anon(df: DataFrame, tag: str = TAG_CARD_ANON,
                      anchor_epoch: int = ANCHOR_EPOCH_SECONDS) -> DataFrame:
    """Anonymised card rows: surrogate id, anchor plus whole seconds, fixed type."""
    return surrogate_id(df).select(*_conformed(
        F.col("transaction_id"),
        offset_timestamp(F.col("Time"), "second", anchor_epoch),
        F.col("Amount"),
        F.lit("CREDIT_CARD"),
        F.col("Class"),
        tag,
    ))


def conform_mobile_money(df: DataFrame, tag: str = TAG_MOBILE_MONEY,
                         anchor_epoch: int = ANCHOR_EPOCH_SECONDS,
                         id_separator: str | None = None) -> DataFrame:
    """Mobile-money rows: id from step and originator, anchor plus hour steps."""
    return df.select(*_conformed(
        composite_id(F.col("step"), F.col("nameOrig"), sep=id_separator),
        offset_timestamp(F.col("step"), "hour", anchor_epoch),
        F.col("amount"),
        F.col("type"),
        F.col("isFraud"),
        tag,
    ))


def union_feeds(*dfs: DataFrame) -> DataFrame:
    """Bag union by column name; columns missing from a feed become NULL."""
    out = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
    return out.select(*[c for c in column_names(CONFORMED_SCHEMA) if c in out.columns],
                      *[c for c in out.columns if c not in column_names(CONFORMED_SCHEMA)])
