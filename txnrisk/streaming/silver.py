"""Incremental silver: each micro-batch upserts its transaction keys.

Silver is stored partitioned by event day and a key-hash bucket, with two
hidden columns: ``_batch`` (the micro-batch that added an anonymised row)
and the partition columns. Keyed rows (card, wallet) merge by taking the
survivor of the old kept row and the new rows of the key, so amended or late
rows replace the kept row when they rank higher, in any arrival order.
Anonymised rows never share a key; identical ones are numbered after those
already stored, so the final ids are those of the batch job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.ids import content_digest
from txnrisk.functions.timecols import offset_timestamp
from txnrisk.operators.clean import dedupe_transactions, flag_outlier, impute_defaults
from txnrisk.operators.conform import conform_card_geo, conform_mobile_money, number_copies
from txnrisk.schemas import (
    ANON_CARD_SCHEMA,
    CONFORMED_SCHEMA,
    FEED_SCHEMAS,
    SILVER_SCHEMA,
    TAG_CARD_ANON,
    column_names,
)
from txnrisk.session import ensure_utc, work_root
from txnrisk.sources.feeds import feed_path
from txnrisk.streaming.sources import feed_stream
from txnrisk.streaming.tables import (
    path_exists,
    read_table,
    rewrite_partitions,
    table_grain,
)

CONFORMED = column_names(CONFORMED_SCHEMA)
SILVER = column_names(SILVER_SCHEMA)
PARTS = ["_day", "_bucket"]


def anon_rows(raw: DataFrame) -> DataFrame:
    """Anonymised rows on the common schema with their content digest; the
    id is assigned when the batch is merged."""
    nulls = [F.lit(None).cast("double").alias(c) for c in ("lat", "long", "merch_lat", "merch_long")]
    return raw.select(
        F.lit(None).cast("string").alias("transaction_id"),
        offset_timestamp(F.col("Time"), "second").alias("timestamp"),
        F.col("Amount").cast("double").alias("amount"),
        F.lit("CREDIT_CARD").alias("transaction_type"),
        F.col("Class").cast("int").alias("fraud_label"),
        F.lit(TAG_CARD_ANON).alias("source_tag"), *nulls,
        content_digest(*[F.col(c) for c in column_names(ANON_CARD_SCHEMA)]).alias("_digest"))


def with_partitions(df: DataFrame, buckets: int, period: str = "day") -> DataFrame:
    """Event period (day, week or month) and a bucket of the key (of the
    digest for anonymised rows, so identical anonymised rows share a
    partition)."""
    key = F.coalesce(F.col("_digest"), F.col("transaction_id"))
    return (df.withColumn("_day", F.to_date(F.date_trunc(period, "timestamp")))
              .withColumn("_bucket", F.pmod(F.xxhash64(key, F.col("timestamp")), F.lit(buckets))
                          .cast("int")))


def conformed_stream(spark: SparkSession, landing: str, buckets: int, period: str = "day",
                     max_files_per_trigger: int | None = None) -> DataFrame:
    card = conform_card_geo(feed_stream(spark, landing, "card_swipes", max_files_per_trigger))
    wallet = conform_mobile_money(feed_stream(spark, landing, "wallet_txns", max_files_per_trigger))
    anon = anon_rows(feed_stream(spark, landing, "anon_card_txns", max_files_per_trigger))
    keyed = card.unionByName(wallet).withColumn("_digest", F.lit(None).cast("string"))
    return with_partitions(impute_defaults(keyed.unionByName(anon)), buckets, period)


def merge_batch(batch_id: int):
    """The idempotent merge of one micro-batch into the touched partitions."""

    def merge(old: DataFrame | None, new: DataFrame) -> DataFrame:
        keys = ["transaction_id", "timestamp", *PARTS]
        new_keyed = new.filter(F.col("_digest").isNull()).select(*CONFORMED, *PARTS)
        new_anon = new.filter(F.col("_digest").isNotNull())
        if old is None:
            old_keyed = new_keyed.limit(0)
            old_anon = new_anon.select(*CONFORMED, *PARTS, F.lit(0).alias("_batch")).limit(0)
        else:
            old_keyed = old.filter(F.col("_batch").isNull()).select(*CONFORMED, *PARTS)
            # Rows a replay of this batch wrote before are dropped, then re-added.
            old_anon = old.filter(F.col("_batch").isNotNull() & (F.col("_batch") != batch_id)) \
                .select(*CONFORMED, *PARTS, "_batch")
        keyed = dedupe_transactions(old_keyed.unionByName(new_keyed), keys) \
            .withColumn("_batch", F.lit(None).cast("long"))

        prefix = F.regexp_extract("transaction_id", r"^(.*)-[0-9]+$", 1)
        stored = old_anon.groupBy(prefix.alias("_p")).agg(F.count(F.lit(1)).alias("_have"))
        numbered = number_copies(new_anon.drop("transaction_id")) \
            .withColumn("_p", F.concat(F.lit("ulb-"), F.col("_digest")))
        fresh = (numbered.join(stored, "_p", "left")
                 .withColumn("transaction_id", F.concat_ws(
                     "-", F.col("_p"), (F.coalesce("_have", F.lit(0)) + F.col("_occurrence"))
                     .cast("string")))
                 .select(*CONFORMED, *PARTS, F.lit(batch_id).cast("long").alias("_batch")))
        anon = old_anon.withColumn("_batch", F.col("_batch").cast("long")).unionByName(fresh)
        return flag_outlier(keyed.unionByName(anon)).select(*SILVER, "_batch", *PARTS)

    return merge


def upsert_into(path: str, staging: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        rewrite_partitions(batch.sparkSession, path, batch, PARTS, merge_batch(batch_id),
                           f"{staging}/silver-{batch_id}")
    return run


def start_silver_stream(spark: SparkSession, landing: str, silver_path: str, checkpoint: str,
                        staging: str, buckets: int = 4, period: str = "day",
                        available_now: bool = True, max_files_per_trigger: int | None = None):
    """Start the silver upsert stream. ``period`` and ``buckets`` set the
    partition a micro-batch rewrites: pick them so one partition holds a
    few hundred megabytes at the target data rate."""
    stream = conformed_stream(spark, landing, buckets, period, max_files_per_trigger)
    writer = (stream.writeStream.foreachBatch(upsert_into(silver_path, staging))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_stream_silver(spark: SparkSession, path: str) -> DataFrame:
    """Silver as maintained by the stream, hidden columns removed."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], SILVER_SCHEMA)
    return read_table(spark, path, SILVER)


def stream_build_silver(spark: SparkSession, folder: str, root: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the silver stream over every feed file in ``folder`` and return silver.

    The partition grain follows the size of the feeds at the first run (see ``table_grain``).
    """
    ensure_utc(spark)
    root = root or work_root(spark, folder, "streams")
    path = f"{root}/silver"
    period, buckets = table_grain(spark, path, [feed_path(folder, f) for f in FEED_SCHEMAS])
    q = start_silver_stream(spark, folder, path, f"{root}/checkpoints/silver", f"{root}/staging",
                            buckets=buckets, period=period,
                            max_files_per_trigger=max_files_per_trigger)
    q.awaitTermination()
    return read_stream_silver(spark, path)
