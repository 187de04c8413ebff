"""Fault injection for testing downstream jobs: unknown players, redelivery, disorder.

Every choice is a hash of the row and a seed, never ``rand()``, so the same input and
parameters give the same output on any cluster, partitioning or rerun.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arenalog.functions import is_json_object, json_fields, unit_hash


def blank_json_keys(text: Column | str, keys: Sequence[str]) -> Column:
    """Set every present top-level ``key`` of a JSON object to JSON null. Other keys keep
    their values and order, nested objects included; spacing may change."""
    blanked = F.transform_values(json_fields(text), lambda key, value: F.when(
        ~key.isin(*keys), value))
    return F.to_json(blanked, {"ignoreNullFields": "false"})


def null_out_ids(df: DataFrame, eligible: Column, id_keys: Sequence[str], rate: float,
                 seed: int = 0, payload: str = "payload") -> DataFrame:
    """In about ``rate`` of the eligible rows, blank all id keys of the JSON payload."""
    chosen = eligible & is_json_object(payload) & (unit_hash(*df.columns, seed=seed) < rate)
    return df.withColumn(payload, F.when(chosen, blank_json_keys(payload, id_keys))
                                   .otherwise(F.col(payload)))


def duplicate_rows(df: DataFrame, eligible: Column, rate: float, seed: int = 0) -> DataFrame:
    """Append one exact copy of about ``rate`` of the eligible rows."""
    chosen = df.filter(eligible & (unit_hash(*df.columns, seed=seed) < rate))
    return df.unionByName(chosen)


def shuffle_rows(df: DataFrame, seed: int = 0, ties: Sequence[str] = ()) -> DataFrame:
    """Reorder rows by a hash of their contents and ``seed`` (range-partitioned sort).

    Should two different rows have the same hash, the columns in ``ties`` order them.
    """
    return df.orderBy(unit_hash(*df.columns, seed=seed), *ties)
