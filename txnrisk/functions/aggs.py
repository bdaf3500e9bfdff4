"""Aggregate expressions shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Summing amounts as decimals makes totals exact and independent of the order
# in which partitions are combined.
MONEY = "decimal(38,10)"


def cast_amount(col: Column, strict: bool = True) -> Column:
    """Amount as a double. Under ANSI mode a malformed text amount fails the
    job; ``strict=False`` turns it into NULL instead."""
    return col.cast("double") if strict else col.try_cast("double")


def money(col: Column) -> Column:
    """A double amount as a decimal, exact to ten places (NaN and NULL become NULL)."""
    return F.when(~F.isnan(col), col).cast(MONEY)


def money_sum(col: Column) -> Column:
    """Sum of amounts as a double, exact to ten decimals. NULL and NaN amounts are skipped."""
    return F.sum(money(col)).cast("double")


def count_where(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double, NULL when den is 0 or NULL."""
    return F.when(den > 0, num.cast("double") / den.cast("double"))


def labelled(label: Column) -> Column:
    return label.isin(0, 1)
