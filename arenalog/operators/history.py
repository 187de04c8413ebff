"""Type 2 slowly changing history from periodic snapshots.

A version starts at an account's first snapshot and at every snapshot whose tracked
columns differ (null-safely) from the previous one; equal consecutive snapshots extend the
version, so A, B, A gives three versions. ``valid_to`` is the next version's
``valid_from``. Windows are partitioned by the entity key, whose snapshots are bounded
(a few per season), so no window holds more than one entity's rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arenalog.operators.joins import shuffled_for_join

from arenalog.operators.dedup import keep_first


def nulls_last(*cols: str) -> list[Column]:
    """Order columns so that nulls sort after every value."""
    out: list[Column] = []
    for c in cols:
        out += [F.col(c).isNull(), F.col(c)]
    return out


def scd2(snapshots: DataFrame, keys: Sequence[str], at: str, tracked: Sequence[str],
         tie_break: Sequence[str], valid_from: str = "valid_from",
         valid_to: str = "valid_to", current: str = "is_current") -> DataFrame:
    """Collapse ``snapshots`` into validity intervals per ``keys``.

    Several snapshots of one key at the same ``at`` value are reduced first to the one
    smallest by ``tie_break`` (nulls last). Output columns: keys, tracked, valid_from,
    valid_to, current.
    """
    carried = list(dict.fromkeys([*tracked, *tie_break]))
    # One shuffle by entity: the per-date reduction and both windows then run in place.
    by_entity = snapshots.select(*keys, at, *carried).repartition(*keys)
    one_per_date = keep_first(by_entity,
                              [*keys, at], nulls_last(*tie_break))
    w = Window.partitionBy(*keys).orderBy(at)
    same_as_prev = None
    for c in tracked:
        eq = F.col(c).eqNullSafe(F.lag(c).over(w))
        same_as_prev = eq if same_as_prev is None else same_as_prev & eq
    starts = (one_per_date
              .withColumn("_first", F.row_number().over(w) == 1)
              .withColumn("_same", same_as_prev)
              .filter(F.col("_first") | ~F.col("_same")))
    w2 = Window.partitionBy(*keys).orderBy(at)
    return (starts
            .select(*keys, *tracked, F.col(at).alias(valid_from),
                    F.lead(at).over(w2).alias(valid_to))
            .withColumn(current, F.col(valid_to).isNull()))


def version_starts(history: DataFrame, keys: Sequence[str], tracked: Sequence[str],
                   at: str, valid_from: str = "valid_from") -> DataFrame:
    """Turn stored versions back into the snapshots that opened them."""
    return history.select(*keys, *tracked, F.col(valid_from).alias(at))


def merge_scd2(history: DataFrame, batch: DataFrame, keys: Sequence[str], at: str,
               tracked: Sequence[str], tie_break: Sequence[str]) -> DataFrame:
    """Upsert a batch of newer snapshots into stored Type 2 history.

    Only entities present in the batch are recomputed, from their stored version starts
    plus the batch rows; every other entity keeps its stored rows as they are. The batch
    must hold snapshots dated after the stored history (an incremental load).
    """
    cols = history.columns
    batch_keys = batch.select(*keys).distinct()
    untouched = history.join(batch_keys, list(keys), "left_anti")
    touched = history.join(batch_keys, list(keys), "left_semi")
    extra = [c for c in tie_break if c not in tracked]
    starts = version_starts(touched, keys, tracked, at)
    for c in extra:
        starts = starts.withColumn(c, F.lit(None).cast(batch.schema[c].dataType))
    rebuilt = scd2(starts.unionByName(batch.select(*keys, *tracked, at, *extra)),
                   keys, at, tracked, tie_break)
    return untouched.unionByName(rebuilt.select(*cols))


def as_of(history: DataFrame, moment: Column | str, valid_from: str = "valid_from",
          valid_to: str = "valid_to") -> DataFrame:
    """Versions valid at ``moment``: ``valid_from <= moment < valid_to`` (open end allowed)."""
    m = F.lit(moment) if isinstance(moment, str) else moment
    return history.filter((F.col(valid_from) <= m) &
                          (F.col(valid_to).isNull() | (m < F.col(valid_to))))


def attach_valid(facts: DataFrame, fact_key: str, fact_time: str, history: DataFrame,
                 key: str, value: str, alias: str, valid_from: str = "valid_from",
                 valid_to: str = "valid_to") -> DataFrame:
    """Point-in-time lookup: add ``alias`` = history ``value`` valid at each fact's time.

    An equi-join on the entity key with the interval as a residual predicate. History has
    a handful of versions per entity, so the join fans out by that handful at most; a hot
    entity only skews the fact side, which adaptive execution splits. Intervals do not
    overlap, so at most one version matches and the fact count is preserved.
    """
    h = shuffled_for_join(history, key).select(F.col(key).alias("_hk"), F.col(valid_from).alias("_vf"),
                       F.col(valid_to).alias("_vt"), F.col(value).alias(alias))
    cond = ((F.col(fact_key) == F.col("_hk")) & (F.col("_vf") <= F.col(fact_time)) &
            (F.col("_vt").isNull() | (F.col(fact_time) < F.col("_vt"))))
    return facts.join(h, cond, "left").drop("_hk", "_vf", "_vt")
