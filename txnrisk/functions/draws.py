"""Reproducible pseudo-random draws.

Spark's seeded samplers depend on how rows are partitioned. These draws hash
the row's own values with a salt and a seed instead, so reruns and any
partitioning keep the same rows. Each operator uses its own salt so that
draws of different operators are independent.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA = 1 << 53


def uniform_draw(salt: str, seed: int, *cols: Column) -> Column:
    """A double in [0, 1) that depends only on the salt, seed and values.

    NULL flags are hashed beside the values, so NULL never collides with a
    shifted neighbour value.
    """
    parts: list[Column] = [F.lit(salt), F.lit(int(seed))]
    for c in cols:
        parts.extend([c, c.isNull()])
    h = F.xxhash64(*parts)
    return h.bitwiseAND(F.lit(_MANTISSA - 1)).cast("double") / F.lit(float(_MANTISSA))


def poisson_thresholds(mean: float, tail: float = 1e-16) -> list[float]:
    """Cumulative Poisson probabilities F(0), F(1), ... until the tail is negligible."""
    out, p, cdf, k = [], math.exp(-mean), 0.0, 0
    while True:
        cdf += p
        out.append(cdf)
        if 1.0 - cdf < tail or k > 10 * mean + 100:
            return out
        k += 1
        p *= mean / k


def poisson_count(u: Column, mean: float) -> Column:
    """Inverse-CDF Poisson draw: the number of thresholds F(j) at or below u."""
    arr = F.array(*[F.lit(t) for t in poisson_thresholds(mean)])
    return F.size(F.filter(arr, lambda t: t <= u))
