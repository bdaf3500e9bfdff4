"""Time parsing, offsets and calendar parts. All results are UTC instants."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from txnrisk.schemas import ANCHOR_EPOCH_SECONDS, CARD_TIME_FORMAT

_UNIT_SECONDS = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}


def parse_timestamp(col: Column, fmt: str = CARD_TIME_FORMAT, strict: bool = True) -> Column:
    """Parse clock text. Strict parsing fails the job on malformed text (ANSI);
    ``strict=False`` turns malformed text into NULL instead. NULL stays NULL."""
    if strict:
        return F.to_timestamp(col, fmt)
    return F.try_to_timestamp(col, F.lit(fmt))


def offset_timestamp(col: Column, unit: str = "second",
                     anchor_epoch: int = ANCHOR_EPOCH_SECONDS) -> Column:
    """The anchor plus a whole number of units; fractions truncate toward zero.

    Built on epoch arithmetic, so the result does not depend on the session
    time zone or on daylight saving.
    """
    seconds = col.cast("long") * F.lit(_UNIT_SECONDS[unit])
    return F.timestamp_seconds(F.lit(anchor_epoch) + seconds)


def epoch_second(col: Column) -> Column:
    """Whole epoch seconds of a timestamp (NULL stays NULL)."""
    return F.unix_seconds(col)


def hour_of_day(col: Column) -> Column:
    return F.hour(col)


def day_of_week(col: Column) -> Column:
    """1 for Sunday to 7 for Saturday."""
    return F.dayofweek(col)


def is_weekend(day: Column) -> Column:
    """1 on Sunday and Saturday, else 0 (also 0 for an unknown day)."""
    return F.when(day.isin(1, 7), F.lit(1)).otherwise(F.lit(0))
