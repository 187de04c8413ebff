"""Reusable aggregation shapes: per-role counts, top value per group, top-k per group."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def role_counts(df: DataFrame, roles: Mapping[str, str], key: str,
                weight: Column | None = None) -> DataFrame:
    """Count, per entity id, the rows where it appears in each role column.

    ``roles`` maps an id column to the name of its count. Each input row is expanded into
    one row per non-null role id and aggregated once, so an entity seen only in one role
    still gets zero counts in the others, without a full outer join. Partial aggregation
    keeps hot ids cheap.
    """
    names = list(roles.values())
    entries = [F.struct(F.col(src).alias("id"), F.lit(i).alias("role"))
               for i, src in enumerate(roles)]
    exploded = (df.select(F.inline(F.array(*entries)))
                  .filter(F.col("id").isNotNull()))
    aggs = [F.count_if(F.col("role") == i).alias(name) for i, name in enumerate(names)]
    return exploded.groupBy(F.col("id").alias(key)).agg(*aggs)


def top_value(counts: DataFrame, key: str, value: str, count: str, alias: str,
              with_count: str | None = None) -> DataFrame:
    """Per ``key``, the ``value`` with the largest ``count``; ties to the smallest value,
    null last. One aggregate with ``min_by`` over a composite order, no window."""
    order = F.struct((-F.col(count)).alias("c"), F.col(value).isNull().alias("n"),
                     F.col(value).alias("v"))
    out = counts.groupBy(key).agg(
        F.min_by(F.struct(F.col(value).alias("v"), F.col(count).alias("c")), order).alias("_t"))
    cols = [key, F.col("_t.v").alias(alias)]
    if with_count:
        cols.append(F.col("_t.c").alias(with_count))
    return out.select(*cols)


def top_k(df: DataFrame, partition: Sequence[str], order: Sequence[Column], k: int,
          rank: str = "rank") -> DataFrame:
    """The first ``k`` rows per partition by ``order``, numbered 1..k.

    ``row_number`` with a ``<= k`` filter lets Spark insert a group limit before the
    shuffle, so each task forwards at most ``k`` rows per group.
    """
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).filter(F.col(rank) <= k)
