"""Score columns produced and consumed by the alert reports."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column
from pyspark.sql import functions as F


def positive_probability(col: Column) -> Column:
    """Class-1 entry of a probability vector."""
    return vector_to_array(col)[1]


def probability_bucket(col: Column) -> Column:
    """Round to one decimal, halves to even (0.25 -> 0.2, 0.75 -> 0.8)."""
    return F.rint(col * 10.0) / 10.0


def bucket_label(bucket: Column) -> Column:
    return F.format_string("Prob %.1f", bucket)
