"""Streaming readers with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnrisk.schemas import FEED_SCHEMAS
from txnrisk.sources.feeds import feed_path


def feed_stream(spark: SparkSession, folder: str, feed: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """New files of one feed as they land in ``folder``.

    The feed's files and folders are those that batch jobs read, so a landing
    folder can receive many per feed (and hold other feeds beside them).
    """
    reader = spark.readStream.schema(FEED_SCHEMAS[feed])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(feed_path(folder, feed))
