"""Ordered lookups without putting all rows of the order, or of a hot key, in one task.

For row-count windows, rows are cut into buckets that follow the order (for example the hour of a timestamp).
Each bucket is processed by its own task together with a halo: the last ``lookback`` rows
of all earlier buckets, found from the per-bucket tails (at most ``lookback`` rows per
bucket). The result equals one window over the whole ordered table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_halo(df: DataFrame, order: Sequence[str], bucket: Column, lookback: int) -> DataFrame:
    """``df`` plus, for every bucket, copies of the ``lookback`` rows that precede the
    bucket's first row. Column ``_b`` is the bucket a row is processed in and ``_own``
    tells its own rows from halo copies."""
    rows = df.withColumn("_b", bucket)
    if lookback <= 0:
        return rows.withColumn("_own", F.lit(True))
    desc = [F.col(c).desc() for c in order]
    tails = (rows.withColumn("_r", F.row_number().over(Window.partitionBy("_b").orderBy(*desc)))
                 .filter(F.col("_r") <= lookback).drop("_r"))
    # The tails hold at most ``lookback`` rows per bucket, so one ordered pass over them is
    # bounded by the number of buckets, not by the data.
    pos = tails.withColumn("_pos", F.row_number().over(Window.orderBy(*[F.col(c) for c in order])))
    first = pos.groupBy("_b").agg(F.min("_pos").alias("_first"))
    targets = pos.withColumn("_target", F.explode(F.sequence(
        F.col("_pos") + 1, F.col("_pos") + F.lit(lookback))))
    halo = (targets.join(first.select(F.col("_b").alias("_tb"), "_first"),
                         F.col("_target") == F.col("_first"))
                   .filter(F.col("_tb") > F.col("_b"))
                   .select(*df.columns, F.col("_tb").alias("_b")))
    return (rows.withColumn("_own", F.lit(True))
                .unionByName(halo.withColumn("_own", F.lit(False))))


def next_marked(df: DataFrame, keys: Sequence[str], at: str, marked: Column, alias: str) -> DataFrame:
    """Add, for every row, the earliest time at or after its own of a marked row with its keys.

    Each hour of a key is searched by itself, so a key that holds a large share of all rows is
    spread over many tasks. Rows without a marked one left in their hour take the first of the
    later hours, found from one row per key and hour. Keys and times must not be null.
    """
    hour = [*keys, "_hour"]
    rows = df.withColumn("_hour", F.date_trunc("hour", at)).withColumn("_mark", F.when(marked, F.col(at)))
    # Ordered backwards, the default frame holds the rows at or after a row's time.
    within = F.min("_mark").over(Window.partitionBy(*hour).orderBy(F.desc(at)))
    later = F.min("_first").over(Window.partitionBy(*keys).orderBy(F.desc("_hour"))
                                 .rowsBetween(Window.unboundedPreceding, -1))
    hours = rows.groupBy(*hour).agg(F.min("_mark").alias("_first")).withColumn("_later", later)
    return (rows.withColumn("_within", within).join(hours.drop("_first"), hour)
            .select(*df.columns, F.coalesce("_within", "_later").alias(alias)))


def latest_until(df: DataFrame, keys: Sequence[str], at: str, value: str, alias: str) -> DataFrame:
    """Add, for every row, the latest non-null ``value`` of its keys at or before its own time.

    Of several values at that time the largest counts. Hours are searched as in ``next_marked``.
    Keys and times must not be null.
    """
    hour = [*keys, "_hour"]
    rows = (df.withColumn("_hour", F.date_trunc("hour", at))
            .withColumn("_mark", F.when(F.col(value).isNotNull(), F.struct(at, value))))
    within = F.max("_mark").over(Window.partitionBy(*hour).orderBy(at))
    earlier = F.max("_last").over(Window.partitionBy(*keys).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1))
    hours = rows.groupBy(*hour).agg(F.max("_mark").alias("_last")).withColumn("_earlier", earlier)
    return (rows.withColumn("_within", within).join(hours.drop("_last"), hour)
            .select(*df.columns, F.coalesce("_within", "_earlier")[value].alias(alias)))
