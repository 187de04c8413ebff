"""Keep one row per key, chosen by an explicit total order.

Built as one hash-partitioned aggregate with ``min_by`` over a struct of the carried
columns. Partial aggregation runs before the shuffle, so a hot key (for instance every
envelope whose id failed to decode, all sharing the null key) collapses map-side to one
row per task instead of landing whole in a single reducer. Rows are never compared by
arrival order: the order columns decide, and the remaining columns break exact ties so
the result is the same on every run, partitioning and input order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def order_struct(df: DataFrame, order: Sequence[str | Column], keys: Sequence[str] = (),
                 hashed: Sequence[str] = ()) -> Column:
    """Struct used as a sort key: ``order`` first, then every other column as tie-break
    (nulls first). Columns in ``hashed`` (wide text such as a payload) break ties through
    a 64-bit hash, so they are not carried through the shuffle a second time."""
    named = [c for c in order if isinstance(c, str)]
    rest = [c for c in df.columns if c not in named and c not in keys]
    parts = [F.col(c) if isinstance(c, str) else c for c in order]
    parts += [F.col(c) for c in rest if c not in hashed]
    wide = [F.col(c) for c in rest if c in hashed]
    if wide:
        parts.append(F.xxhash64(*wide))
    return F.struct(*[p.alias(f"o{i}") for i, p in enumerate(parts)])


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
               hashed: Sequence[str] = (), columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys`` (null keys form one group): the smallest by ``order``.

    Columns come back unchanged and in their original order. Callers that need only some
    name them in ``columns``, so that wide ones stay out of the shuffle; which row is kept
    does not depend on that choice.
    """
    cols = list(columns or df.columns)
    carried = [c for c in cols if c not in keys]
    order_key = order_struct(df, order, keys, hashed)
    kept = df.groupBy(*keys).agg(F.min_by(F.struct(*carried), order_key).alias("_kept"))
    return kept.select(*keys, *[F.col(f"_kept.{c}").alias(c) for c in carried]).select(*cols)


def keep_last(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
              hashed: Sequence[str] = ()) -> DataFrame:
    """One row per ``keys``: the largest by ``order``."""
    cols = df.columns
    carried = [c for c in cols if c not in keys]
    order_key = order_struct(df, order, keys, hashed)
    kept = df.groupBy(*keys).agg(F.max_by(F.struct(*carried), order_key).alias("_kept"))
    return kept.select(*keys, *[F.col(f"_kept.{c}").alias(c) for c in carried]).select(*cols)
