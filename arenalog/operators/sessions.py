"""Gap-based sessionization that never sorts one entity's whole history in one task.

A session is a run of an entity's activities whose consecutive gaps are at most ``gap``.
Sessions are first built inside (entity, time bucket) groups, then the per-bucket
sessions (a few rows per bucket) are merged across bucket edges with a second pass of the
same rule. A very active entity is therefore spread over as many tasks as it has buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _islands(df: DataFrame, keys: list[str], start: str, end: str, gap_us: int) -> DataFrame:
    """Number the runs of rows (ordered by ``start``) separated by more than ``gap_us``."""
    w = Window.partitionBy(*keys).orderBy(start, end)
    prev_end = F.max(F.col(end)).over(w.rowsBetween(Window.unboundedPreceding, -1))
    new = (prev_end.isNull() |
           (F.unix_micros(F.col(start)) - F.unix_micros(prev_end) > F.lit(gap_us))).cast("int")
    return (df.withColumn("_new", new)
              .withColumn("_sid", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0))))


def sessionize_spans(df: DataFrame, key: str, start: str, end: str, count: str,
                     gap_seconds: int = 1800, bucket_seconds: int = 3600) -> DataFrame:
    """Sessions per ``key`` from activity spans (``start``..``end`` holding ``count``
    activities whose inner gaps are already at most the gap). Returns (key,
    session_start, session_end, activities)."""
    gap_us = gap_seconds * 1_000_000
    spans = (df.select(F.col(key).alias("k"), F.col(start).alias("s0"), F.col(end).alias("e0"),
                       F.col(count).alias("n0"))
               .filter(F.col("k").isNotNull() & F.col("s0").isNotNull())
               .withColumn("b", F.floor(F.unix_micros("s0") /
                                        F.lit(bucket_seconds * 1_000_000))))
    local = (_islands(spans, ["k", "b"], "s0", "e0", gap_us)
             .groupBy("k", "b", "_sid")
             .agg(F.min("s0").alias("s"), F.max("e0").alias("e"), F.sum("n0").alias("n")))
    merged = (_islands(local, ["k"], "s", "e", gap_us)
              .groupBy("k", "_sid")
              .agg(F.min("s").alias("session_start"), F.max("e").alias("session_end"),
                   F.sum("n").cast("long").alias("activities")))
    return merged.select(F.col("k").alias(key), "session_start", "session_end", "activities")


def sessionize(df: DataFrame, key: str, time: str, gap_seconds: int = 1800,
               bucket_seconds: int = 3600) -> DataFrame:
    """Sessions per ``key`` from activity instants ``time``: (key, session_start,
    session_end, activities). Rows with a null key or time are ignored."""
    acts = (df.select(F.col(key).alias("k"), F.col(time).alias("t"))
              .filter(F.col("k").isNotNull() & F.col("t").isNotNull()))
    return sessionize_spans(acts.select("k", F.col("t").alias("s"), F.col("t").alias("e"),
                                        F.lit(1).alias("n")),
                            "k", "s", "e", "n", gap_seconds, bucket_seconds
                            ).withColumnRenamed("k", key)
