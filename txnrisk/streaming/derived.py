"""Tables computed from silver and kept up to date as feeds stream in.

Each micro-batch of raw rows is merged into silver; then the periods it
touched are computed anew from silver and replaced. Late and amended rows so
revise what was published, and a replayed batch gives the same tables.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.schemas import FEED_SCHEMAS
from txnrisk.session import ensure_utc
from txnrisk.sources.feeds import feed_path
from txnrisk.streaming.silver import SILVER, conformed_stream, upsert_into
from txnrisk.streaming.tables import PERIOD_DAYS, read_if_any, table_grain


def shifted(start: dt.date, period: str, steps: int) -> dt.date:
    """The first day of the period ``steps`` periods after the one that begins on ``start``."""
    if period == "month":
        months = start.year * 12 + start.month - 1 + steps
        return dt.date(months // 12, months % 12 + 1, 1)
    return start + dt.timedelta(days=PERIOD_DAYS[period] * steps)


def in_periods(starts: set[dt.date | None]) -> Column:
    """Whether a row's ``_day`` is one of ``starts``, where None stands for rows without a time."""
    found = F.coalesce(F.col("_day").isin([d for d in starts if d is not None]), F.lit(False))
    return found | F.col("_day").isNull() if None in starts else found


def follow_silver(spark: SparkSession, folder: str, root: str, name: str,
                  derive: Callable[[DataFrame], DataFrame], time: str = "timestamp",
                  look_back: bool = False, grain: tuple[str, int] | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame | None:
    """The table ``derive(silver)`` after all files of ``folder`` were taken in; None if it has no rows.

    ``derive`` sees whole periods of silver, and its column ``time`` tells
    which period a result row belongs to. With ``look_back``, rows also depend
    on the period before theirs (by less than its length), so the period after
    a changed one is computed anew as well. Only the starts of the touched
    periods reach the driver.
    """
    ensure_utc(spark)
    silver_path, out = f"{root}/{name}_silver", f"{root}/{name}"
    period, buckets = grain or table_grain(spark, silver_path, [feed_path(folder, f) for f in FEED_SCHEMAS])
    upsert = upsert_into(silver_path, f"{root}/staging/{name}")

    def run(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        changed = {r["_day"] for r in batch.select("_day").distinct().collect()}
        upsert(batch, batch_id)
        batch.unpersist()
        needed = changed
        if look_back:
            changed = changed | {shifted(d, period, 1) for d in changed if d}
            needed = changed | {shifted(d, period, -1) for d in changed if d}
        silver = read_if_any(batch.sparkSession, silver_path)
        if silver is None:
            return
        (derive(silver.filter(in_periods(needed)).select(*SILVER))
         .withColumn("_day", F.to_date(F.date_trunc(period, time))).filter(in_periods(changed))
         .hint("rebalance", "_day").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("_day").parquet(out))

    (conformed_stream(spark, folder, buckets, period, max_files_per_trigger)
     .writeStream.foreachBatch(run).option("checkpointLocation", f"{root}/checkpoints/{name}")
     .trigger(availableNow=True).start().awaitTermination())
    table = read_if_any(spark, out)
    return None if table is None else table.drop("_day")
