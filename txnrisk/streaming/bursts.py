"""Bursts of swipes on one card, kept up to date as swipes stream in.

Spark's state holds the row that counts for each transaction, so a repeated
delivery changes nothing and an amended one replaces the row wherever it lay.
Swipes are stored by period and card bucket; a batch rewrites only the
partitions that it touches, and the stretches of swipes found in them.
Bursts that go on over several periods are put together from these.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.operators.bursts import PAUSE, bursts_of, stretches_in_periods
from txnrisk.operators.cards import dedupe_swipes
from txnrisk.session import ensure_utc, work_root
from txnrisk.sources.feeds import feed_path
from txnrisk.streaming.sources import feed_stream
from txnrisk.streaming.tables import PERIOD_DAYS, read_if_any, rewrite_partitions, table_grain

PLACE = ["_day", "_bucket"]
SWIPE = ["trans_num", "cc_num", "unix_time", "merchant", "is_fraud", "amt"]


def current_swipes(stream: DataFrame, period_days: int, buckets: int) -> DataFrame:
    """The row that counts for each transaction, and all partitions that its rows ever belonged to."""
    place = F.struct(F.floor(F.col("unix_time") / (86400 * period_days)).cast("int").alias("_day"),
                     F.pmod(F.xxhash64("cc_num"), F.lit(buckets)).cast("int").alias("_bucket"))
    return (dedupe_swipes(stream, F.collect_set(place).alias("_places")).withColumn("_place", place)
            .select(*SWIPE, "_place", "_places"))


def _replace_swipes(old: DataFrame | None, new: DataFrame) -> DataFrame:
    return new if old is None else old.join(new.select("trans_num"), "trans_num", "left_anti").select(new.columns).unionByName(new)


def _stretches(swipes: DataFrame, pause: int) -> DataFrame:
    """Stretches of each partition; swipes that moved away leave an empty one, so that no partition keeps old rows."""
    found = stretches_in_periods(swipes.filter("NOT moved"), PLACE, pause)
    return found.unionByName(swipes.filter("moved").select("cc_num", *PLACE).distinct(), allowMissingColumns=True)


def stream_card_bursts(spark: SparkSession, folder: str, root: str | None = None, pause: int = PAUSE,
                       grain: tuple[str, int] | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Bursts of two or more swipes on one card after all files so far, however late their rows came.

    ``pause`` is the longest pause within a burst, in seconds. ``grain`` is
    the (period, buckets) of the stored partitions and follows the size of the
    feed by default; both must stay the same for one ``root``.
    """
    ensure_utc(spark)
    root = root or work_root(spark, folder, "streams")
    swipes_path, out, staging = f"{root}/burst_swipes", f"{root}/card_stretches", f"{root}/staging"
    period, buckets = grain or table_grain(spark, swipes_path, [feed_path(folder, "card_swipes")])

    def run(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        changed = batch.select(*SWIPE, "_place", F.explode("_places").alias("_at")).select(
            *SWIPE, (F.col("_at") != F.col("_place")).alias("moved"), "_at.*").persist()
        touched = changed.select(*PLACE).distinct()
        rewrite_partitions(session, swipes_path, changed, PLACE, _replace_swipes, f"{staging}/burst_swipes-{batch_id}")
        stored = read_if_any(session, swipes_path)
        if stored is not None:
            fresh = _stretches(stored.join(F.broadcast(touched), PLACE, "left_semi"), pause)
            rewrite_partitions(session, out, fresh, PLACE, lambda old, new: new, f"{staging}/card_stretches-{batch_id}", touched)
        changed.unpersist()

    (current_swipes(feed_stream(spark, folder, "card_swipes", max_files_per_trigger), PERIOD_DAYS[period], buckets)
     .writeStream.outputMode("update").foreachBatch(run).option("checkpointLocation", f"{root}/checkpoints/card_bursts")
     .trigger(availableNow=True).start().awaitTermination())
    stretches = read_if_any(spark, out)
    if stretches is None:
        return spark.createDataFrame([], "cc_num bigint, burst_start timestamp, burst_end timestamp, swipes bigint, "
                                         "merchants bigint, fraud_swipes bigint, total_amt double")
    return bursts_of(stretches.filter("start IS NOT NULL").drop(*PLACE), pause)
