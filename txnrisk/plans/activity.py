"""Reports of unusual activity: busy grid cells and rows unlike the others."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.operators import outliers
from txnrisk.plans.layers import card_features_frame, features_frame, feeds
from txnrisk.plans.layers_sql import CARD_FEATURES_SQL, FEATURES_SQL


def busiest_cell_transactions(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The ``k`` card transactions with the most activity in their grid cell
    during the preceding hour, with the cardholder-to-merchant distance.

    Velocity counts card rows only, so cardholders without an address share
    one NULL cell. Ties at the cut-off are broken by id and time.
    """
    return (card_features_frame(spark, folder)
            .select("transaction_id", "timestamp", "amount", "transaction_type",
                    "fraud_label", "tx_velocity", "card_merchant_dist")
            .orderBy(F.desc("tx_velocity"), "transaction_id", "timestamp")
            .limit(k))


def cell_velocity_peaks(spark: SparkSession, folder: str) -> DataFrame:
    """Per grid cell: rows, the highest velocity and when it was first reached."""
    f = (features_frame(spark, folder)
         .filter(F.col("lat").isNotNull() & F.col("long").isNotNull()
                 & F.col("timestamp").isNotNull())
         .withColumn("lat_grid", F.round("lat", 2))
         .withColumn("long_grid", F.round("long", 2)))
    return f.groupBy("lat_grid", "long_grid").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max("tx_velocity").alias("peak_velocity"),
        F.min(F.struct(-F.col("tx_velocity"), F.col("timestamp"))).alias("_peak"),
        F.count(F.when(F.col("fraud_label") == 1, 1)).alias("fraud_rows"),
    ).select("lat_grid", "long_grid", "rows", "peak_velocity",
             F.col("_peak.timestamp").alias("peak_at"), "fraud_rows")


def unusual_anon_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Anonymised card rows by how far their components lie from those of all rows."""
    return outliers.unusual_anon_rows(feeds(spark, folder, "anon_card_txns")["anon_card_txns"])



# Reference SQL (DuckDB) for the flagship report, ties broken as above.

BUSIEST_CELL_TRANSACTIONS_SQL = f"""
SELECT transaction_id, "timestamp", amount, transaction_type, fraud_label, tx_velocity,
       card_merchant_dist
FROM ({CARD_FEATURES_SQL}) f
ORDER BY tx_velocity DESC, transaction_id, "timestamp"
LIMIT 100
"""

CELL_VELOCITY_PEAKS_SQL = f"""
SELECT CAST(round(CAST(lat AS DECIMAL(18, 4)), 2) AS DOUBLE) AS lat_grid,
       CAST(round(CAST(long AS DECIMAL(18, 4)), 2) AS DOUBLE) AS long_grid,
       count(*) AS "rows", max(tx_velocity) AS peak_velocity,
       arg_min("timestamp", struct_pack(v := -tx_velocity, t := "timestamp")) AS peak_at,
       count(*) FILTER (WHERE fraud_label = 1) AS fraud_rows
FROM ({FEATURES_SQL}) f
WHERE lat IS NOT NULL AND long IS NOT NULL AND "timestamp" IS NOT NULL
GROUP BY 1, 2
"""
