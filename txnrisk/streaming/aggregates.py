"""Streaming aggregates kept exact under late data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.aggs import count_where, money_sum
from txnrisk.operators.wallet import dest_fan_in
from txnrisk.schemas import WALLET_SCHEMA, column_names
from txnrisk.session import ensure_utc, work_root
from txnrisk.sources.feeds import feed_path
from txnrisk.streaming.derived import follow_silver
from txnrisk.streaming.sources import feed_stream
from txnrisk.streaming.tables import (
    PERIOD_DAYS,
    path_exists,
    rewrite_partitions,
    table_grain,
)


def hourly_volume(silver: DataFrame) -> DataFrame:
    """Rows, amount and fraud rows in each one-hour window of event time per source."""
    return (silver.filter(F.col("timestamp").isNotNull())
            .groupBy(F.window("timestamp", "1 hour").alias("w"), "source_tag")
            .agg(F.count(F.lit(1)).alias("rows"), money_sum(F.col("amount")).alias("total_amount"),
                 count_where(F.col("fraud_label") == 1).alias("fraud_rows"))
            .select(F.col("w.start").alias("window_start"), "source_tag", "rows", "total_amount", "fraud_rows"))


def stream_hourly_volume(spark: SparkSession, folder: str, root: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly rows, amount and fraud per source, kept up to date as feed rows stream in."""
    found = follow_silver(spark, folder, root or work_root(spark, folder, "streams"), "hourly_volume",
                          hourly_volume, "window_start", max_files_per_trigger=max_files_per_trigger)
    return found if found is not None else spark.createDataFrame(
        [], "window_start timestamp, source_tag string, rows bigint, total_amount double, fraud_rows bigint")


FAN_IN_PARTS = ["_day", "_bucket"]


def _fan_in_rows(stream: DataFrame, buckets: int, period_days: int = 1) -> DataFrame:
    day = F.floor((F.col("step") - 1) / 24)
    return (stream.filter(F.col("nameDest").startswith("C") & F.col("nameOrig").isNotNull())
            .withColumn("_day", F.floor(day / period_days).cast("int"))
            .withColumn("_bucket", F.pmod(F.xxhash64("nameDest"), F.lit(buckets)).cast("int")))


def _merge_distinct(old: DataFrame | None, new: DataFrame) -> DataFrame:
    cols = column_names(WALLET_SCHEMA) + FAN_IN_PARTS
    both = new.select(*cols) if old is None else old.select(*cols).unionByName(new.select(*cols))
    return both.dropDuplicates()


def _fan_in_batch(rows_path: str, result_path: str, staging: str, min_originators: int,
                  buckets: int, period_days: int = 1):
    """Merge the batch into the distinct-rows table, then recompute fan-in
    for the (day, bucket) partitions it touched and replace them."""

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        rewrite_partitions(spark, rows_path, batch, FAN_IN_PARTS, _merge_distinct,
                           f"{staging}/fan_in_rows-{batch_id}")
        touched = batch.select(*FAN_IN_PARTS).distinct()
        rows = spark.read.parquet(rows_path)
        k = touched.select(*[F.col(c).alias(f"_t{c}") for c in FAN_IN_PARTS])
        part = rows.join(F.broadcast(k), (rows["_day"] == k["_t_day"])
                         & (rows["_bucket"] == k["_t_bucket"]), "left_semi")
        fresh = (dest_fan_in(part.drop(*FAN_IN_PARTS), min_originators)
                 .withColumn("_day", F.floor(F.col("day") / period_days).cast("int"))
                 .withColumn("_bucket", F.pmod(F.xxhash64("nameDest"), F.lit(buckets)).cast("int")))
        rewrite_partitions(spark, result_path, fresh, FAN_IN_PARTS,
                           lambda old_rows, new_rows: new_rows,
                           f"{staging}/dest_fan_in-{batch_id}", touched=touched)
        batch.unpersist()

    return run


def stream_dest_fan_in(spark: SparkSession, folder: str, root: str | None = None,
                       min_originators: int = 2, buckets: int | None = None,
                       period_days: int | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Customer accounts paid by many originators per day, as wallet files
    stream in; repeated deliveries count once however late they arrive.

    The distinct rows live in a table partitioned by period and destination
    bucket, so a late delivery rewrites only its own period's partition; the
    grain defaults to one that follows the size of the input.
    """
    ensure_utc(spark)
    root = root or work_root(spark, folder, "streams")
    period, auto_buckets = table_grain(spark, f"{root}/fan_in_rows", [feed_path(folder, "wallet_txns")])
    buckets = buckets or auto_buckets
    period_days = period_days or PERIOD_DAYS[period]
    rows_path, out = f"{root}/fan_in_rows", f"{root}/dest_fan_in"
    stream = _fan_in_rows(feed_stream(spark, folder, "wallet_txns", max_files_per_trigger),
                          buckets, period_days)
    q = (stream.writeStream.foreachBatch(
            _fan_in_batch(rows_path, out, f"{root}/staging", min_originators, buckets, period_days))
         .option("checkpointLocation", f"{root}/checkpoints/dest_fan_in")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    schema = ("nameDest string, day int, originators bigint, rows bigint, "
              "total_amount double, fraud_rows bigint")
    if not path_exists(spark, out):
        return spark.createDataFrame([], schema)
    # Declared, as there may be no account with several payers and so no file.
    return spark.read.schema(schema).parquet(out).select(
        "nameDest", "day", "originators", "rows", "total_amount", "fraud_rows")
