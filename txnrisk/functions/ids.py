"""Transaction identifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def composite_id(*cols: Column, sep: str | None = None) -> Column:
    """Concatenate the parts as text. NULL when any part is NULL.

    With no separator, step 1 with 'C23' equals step 12 with 'C3'; pass
    ``sep`` to keep such ids apart.
    """
    parts = [c.cast("string") for c in cols]
    if sep:
        joined = []
        for i, p in enumerate(parts):
            if i:
                joined.append(F.lit(sep))
            joined.append(p)
        parts = joined
    return F.concat(*parts)


def content_digest(*cols: Column) -> Column:
    """128-bit hex digest of a row's values, stable across runs and engines
    of this library (values are rendered as JSON text first, NULLs included)."""
    return F.md5(F.to_json(F.struct(*cols)))
