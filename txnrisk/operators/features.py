"""Calendar, grid-cell velocity and distance features of the feature table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.geo import geo_grid, haversine_km
from txnrisk.functions.timecols import day_of_week, epoch_second, hour_of_day, is_weekend
from txnrisk.operators.windows import join_totals_salted, trailing_totals
from txnrisk.schemas import FEATURE_SCHEMA, column_names

CELL_COLUMNS = ("lat_grid", "long_grid")


def calendar_features(df: DataFrame, col: str = "timestamp") -> DataFrame:
    """hour_of_day 0-23, day_of_week 1 (Sunday)-7, is_weekend 0/1, in UTC."""
    dow = day_of_week(F.col(col))
    return (df.withColumn("hour_of_day", hour_of_day(F.col(col)))
              .withColumn("day_of_week", dow)
              .withColumn("is_weekend", is_weekend(dow)))


def add_grid_cell(df: DataFrame, digits: int = 2) -> DataFrame:
    """Cardholder grid cell: lat and long rounded half-up to ``digits``."""
    return (df.withColumn("lat_grid", geo_grid(F.col("lat"), digits))
              .withColumn("long_grid", geo_grid(F.col("long"), digits)))


HOT_ROWS = 10_000_000


def tx_velocity(df: DataFrame, seconds: int = 3600,
                keys: Sequence[str] = CELL_COLUMNS, time_col: str = "timestamp",
                bucket: int = 86400, hot_rows: int = HOT_ROWS) -> DataFrame:
    """Add ``tx_velocity``: rows of the same key whose epoch second is in
    [t - seconds, t], the row itself and its whole second included.

    With the default keys the grid cell is derived first and dropped after;
    all rows without coordinates share one NULL cell. Rows with a NULL time
    count the NULL-time rows of their key.
    """
    keys = list(keys)
    made_cell = keys == list(CELL_COLUMNS) and "lat_grid" not in df.columns
    base = add_grid_cell(df) if made_cell else df
    base = base.withColumn("_t", epoch_second(F.col(time_col)))
    totals = trailing_totals(base, keys, "_t", seconds, bucket=bucket,
                             count_name="tx_velocity", at_time_name="_rows_at_t")
    # Rows sharing a cell and second (all wallet rows of one hour step share
    # the empty cell) are joined back with hot keys split across salts.
    # The time comes first, since most rows may share the empty cell: sorting then compares few other keys.
    out = join_totals_salted(base, totals, ["_t", *keys], "_rows_at_t", hot_rows).drop("_t")
    if made_cell:
        out = out.drop(*CELL_COLUMNS)
    return out


def card_merchant_distance(df: DataFrame) -> DataFrame:
    """``card_merchant_dist`` in km, 0.0 when any coordinate is NULL."""
    return df.withColumn("card_merchant_dist", haversine_km(
        F.col("lat"), F.col("long"), F.col("merch_lat"), F.col("merch_long")))


def build_features(silver: DataFrame, bucket: int = 86400, hot_rows: int = HOT_ROWS) -> DataFrame:
    """Silver plus calendar, velocity and distance features, in declared order."""
    out = card_merchant_distance(calendar_features(silver))
    out = tx_velocity(out, bucket=bucket, hot_rows=hot_rows)
    return out.select(*column_names(FEATURE_SCHEMA))
