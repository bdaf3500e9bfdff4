"""Continuous landing of feed files into bronze."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.schemas import FEED_SCHEMAS, FEED_TAGS, bronze_schema
from txnrisk.session import ensure_utc, work_root
from txnrisk.sources.feeds import tag_source
from txnrisk.streaming.sources import feed_stream


def start_bronze_stream(spark: SparkSession, landing: str, feed: str, bronze_root: str,
                        checkpoint_root: str, available_now: bool = True,
                        max_files_per_trigger: int | None = None):
    """Append new files of ``feed`` to its bronze table, partitioned by tag.

    The file sink and the checkpoint make the landing exactly-once: a
    restarted query resumes after the last committed file, and readers of
    the bronze folder only see committed files.
    """
    stream = tag_source(feed_stream(spark, landing, feed, max_files_per_trigger), FEED_TAGS[feed])
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .partitionBy("source_tag")
              .option("path", f"{bronze_root}/{feed}")
              .option("checkpointLocation", f"{checkpoint_root}/bronze_{feed}"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def stream_ingest_bronze(spark: SparkSession, folder: str, root: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Land every feed file present in ``folder`` into streaming bronze tables,
    then return rows per source_tag in bronze."""
    ensure_utc(spark)
    root = root or work_root(spark, folder, "streams")
    bronze_root, checkpoints = f"{root}/bronze", f"{root}/checkpoints"
    queries = [start_bronze_stream(spark, folder, feed, bronze_root, checkpoints,
                                   max_files_per_trigger=max_files_per_trigger)
               for feed in FEED_SCHEMAS]
    for q in queries:
        q.awaitTermination()
    return reduce(DataFrame.unionByName, [
        spark.read.schema(bronze_schema(feed)).parquet(f"{bronze_root}/{feed}")
        .agg(F.count(F.lit(1)).alias("rows_written"))
        .select(F.lit(FEED_TAGS[feed]).alias("source_tag"), "rows_written")
        for feed in FEED_SCHEMAS])
