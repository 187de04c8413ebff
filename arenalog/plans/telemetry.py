"""Profiling raw match telemetry: which record types each dump holds.

A dump is one JSON array per match, landed as one row per element (match_id, seq, body).
The record type is the element's top-level ``_T``; a body that is not a JSON object, or
has no ``_T``, has a null type. Only ``_T`` is parsed, once per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from arenalog import schemas as S
from arenalog.functions import parse_object
from arenalog.sources.records import envelopes, payload_json

_TYPE_ONLY = StructType([StructField("_T", StringType(), True)])

# Record types sampled by default: the five the event tables are built from.
DEFAULT_SAMPLE_TYPES = S.EVENT_TYPES


def with_record_type(dumps: DataFrame) -> DataFrame:
    return dumps.withColumn("record_type", F.from_json("body", _TYPE_ONLY)["_T"])


def telemetry_type_counts(dumps: DataFrame) -> DataFrame:
    """Records per (match, type), with the match's total beside each row."""
    per_type = (with_record_type(dumps).groupBy("match_id", "record_type")
                                       .agg(F.count(F.lit(1)).alias("records")))
    w = Window.partitionBy("match_id")
    return per_type.withColumn("match_records", F.sum("records").over(w).cast("long"))


def telemetry_type_ranking(dumps: DataFrame) -> DataFrame:
    """Record types by frequency over all dumps, with their share and a dense rank.

    Ranking runs over one row per distinct type, a small table however many dumps there are.
    """
    per_type = (with_record_type(dumps).groupBy("record_type")
                                       .agg(F.count(F.lit(1)).alias("records")))
    whole = Window.partitionBy()
    ordered = Window.orderBy(F.col("records").desc(), F.col("record_type").asc_nulls_last())
    return per_type.select(
        "record_type", "records",
        (F.col("records") / F.sum("records").over(whole)).alias("share"),
        F.row_number().over(ordered).cast("int").alias("rank"))


def telemetry_type_samples(dumps: DataFrame, types=DEFAULT_SAMPLE_TYPES,
                           max_chars: int = 2000) -> DataFrame:
    """The first record of each chosen type in every dump, cut to ``max_chars``."""
    chosen = with_record_type(dumps).filter(F.col("record_type").isin(*types))
    first = (chosen.groupBy("match_id", "record_type")
                   .agg(F.min_by(F.struct("seq", F.substring("body", 1, max_chars).alias("sample")),
                                 "seq").alias("_f")))
    return first.select("match_id", "record_type", "_f.seq", "_f.sample")


def matches_with_kills(dumps: DataFrame, kill_type: str = S.PLAYER_KILL) -> DataFrame:
    """Dumps holding at least one kill record, with kill and total record counts."""
    return (with_record_type(dumps).groupBy("match_id")
            .agg(F.count_if(F.col("record_type") == kill_type).alias("kill_records"),
                 F.count(F.lit(1)).alias("total_records"))
            .filter(F.col("kill_records") > 0))


_ACCOUNT = StructType().add("accountId", "string")
_RECORD = (StructType().add("_T", "string").add("_D", "string").add("mapName", "string")
           .add("teamSize", "integer").add("survivors", "integer").add("attacker", _ACCOUNT)
           .add("victim", _ACCOUNT).add("character", _ACCOUNT)
           .add("item", StructType().add("itemId", "string"))
           .add("distance", "double").add("damage", "double"))

# Where a telemetry record holds the payload fields of events; it has no others.
_RECORD_FIELDS = {
    "map_name": "mapName",
    "team_size": "teamSize",
    "survivor_count": "survivors",
    "attacker_account_id": "attacker.accountId",
    "victim_account_id": "victim.accountId",
    "account_id": "character.accountId",
    "item_id": "item.itemId",
    "distance": "distance",
    "damage": "damage",
}


def telemetry_to_envelopes(dumps: DataFrame) -> DataFrame:
    """New event envelopes for the telemetry records that the event tables know.

    Payload fields that a record lacks are null. Ids are random, so store the result before
    reading it more than once.
    """
    def payload(event_type: str):
        return payload_json(**{
            f.name: (F.col(f"r.{_RECORD_FIELDS[f.name]}") if f.name in _RECORD_FIELDS
                     else F.lit(None).cast(f.dataType)) for f in S.PAYLOADS[event_type]})

    record_type = F.col("r._T")
    readable = F.col("r._D").rlike(r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d")
    known = (dumps.select("match_id", parse_object("body", _RECORD).alias("r"))
                  .filter(record_type.isin(*S.EVENT_TYPES))
                  .withColumn("event_time", F.when(readable, F.col("r._D").try_cast("timestamp"))))
    payloads = F.coalesce(*[F.when(record_type == t, payload(t)) for t in S.EVENT_TYPES])
    return envelopes(known, record_type, payloads)
