"""Repeatable stratified sampling.

Each row is kept when a hash of its identity and the seed falls below the fraction, so
every row has the same chance, the sample is the same on every run and partitioning, and
each stratum gets about ``fraction`` of its rows without counting strata first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenalog.functions import unit_hash


def stratified_sample(df: DataFrame, stratum: str, fraction: float, seed: int = 0,
                      identity: Sequence[str] | None = None) -> DataFrame:
    """Bernoulli sample of ``fraction`` within every value of ``stratum`` (null included)."""
    cols = list(identity or df.columns)
    return df.filter(unit_hash(F.col(stratum), *cols, seed=seed) < F.lit(fraction))
