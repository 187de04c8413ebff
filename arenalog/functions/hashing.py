"""Deterministic pseudo-random numbers from row contents.

Sampling and fault injection must give the same rows for the same input and seed, on any
partitioning and any number of executors, so they hash the row instead of calling
``rand()``. ``xxhash64`` is a JVM built-in; 53 bits of it map to a double in [0, 1).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def unit_hash(*cols: Column | str, seed: int | str = 0) -> Column:
    """A uniform double in [0, 1) that depends only on the given columns and ``seed``."""
    parts = [F.lit(str(seed))] + [F.col(c) if isinstance(c, str) else c for c in cols]
    h = F.xxhash64(*parts)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(1 << 53))
