"""Grid-cell velocity maintained as feed rows stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnrisk.operators.features import tx_velocity
from txnrisk.session import work_root
from txnrisk.streaming.derived import follow_silver


def cell_velocity(silver: DataFrame) -> DataFrame:
    return tx_velocity(silver.select("transaction_id", "timestamp", "lat", "long")).select(
        "transaction_id", "timestamp", "tx_velocity")


def stream_cell_velocity(spark: SparkSession, folder: str, root: str | None = None,
                         grain: tuple[str, int] | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """One-hour grid-cell velocity of every silver row, revised when late rows fall into its hour.

    ``grain`` is the (period, buckets) of silver's partitions and follows the
    size of the feeds by default.
    """
    found = follow_silver(spark, folder, root or work_root(spark, folder, "streams"), "cell_velocity",
                          cell_velocity, look_back=True, grain=grain, max_files_per_trigger=max_files_per_trigger)
    return found if found is not None else spark.createDataFrame(
        [], "transaction_id string, timestamp timestamp, tx_velocity bigint")
