"""Table and payload schemas of the match event pipeline.

The envelope is fixed, so a new event type never changes Bronze; each payload is read with
the schema registered for its event type (schema on read).
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Event type names written by the game, compared exactly.
MATCH_START = "LogMatchStart"
MATCH_END = "LogMatchEnd"
PLAYER_KILL = "LogPlayerKillV2"
PLAYER_DAMAGE = "LogPlayerTakeDamage"
ITEM_PICKUP = "LogItemPickup"
EVENT_TYPES = (MATCH_START, MATCH_END, PLAYER_KILL, PLAYER_DAMAGE, ITEM_PICKUP)
COMBAT_AND_PICKUP = (PLAYER_KILL, PLAYER_DAMAGE, ITEM_PICKUP)

# Profile tiers, lowest to highest.
TIERS = ("Bronze", "Silver", "Gold", "Platinum", "Diamond", "Master")

# Account id keys that a payload may carry.
ACCOUNT_ID_FIELDS = ("account_id", "attacker_account_id", "victim_account_id")


def _s(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


ENVELOPE = _s(
    ("event_id", StringType()),
    ("event_type", StringType()),
    ("match_id", StringType()),
    ("event_time", StringType()),
    ("payload", StringType()),
)
ENVELOPE_COLUMNS = tuple(ENVELOPE.fieldNames())

LINEAGE_COLUMNS = ("kafka_partition", "kafka_offset", "kafka_timestamp", "ingestion_date")

BRONZE = _s(
    *[(f.name, f.dataType) for f in ENVELOPE.fields],
    ("kafka_partition", IntegerType()),
    ("kafka_offset", LongType()),
    ("kafka_timestamp", TimestampType()),
    ("ingestion_date", DateType()),
)
BRONZE_COLUMNS = tuple(BRONZE.fieldNames())

# Columns a topic reader returns (the Kafka source schema).
TOPIC_RECORD = _s(
    ("key", BinaryType()),
    ("value", BinaryType()),
    ("topic", StringType()),
    ("partition", IntegerType()),
    ("offset", LongType()),
    ("timestamp", TimestampType()),
    ("timestampType", IntegerType()),
)

# Payload schema per event type.
PAYLOADS: dict[str, StructType] = {
    MATCH_START: _s(("map_name", StringType()), ("mode", StringType()),
                    ("team_size", IntegerType())),
    MATCH_END: _s(("duration_seconds", IntegerType()), ("survivor_count", IntegerType())),
    PLAYER_KILL: _s(
        ("attacker_account_id", StringType()),
        ("attacker_nickname", StringType()),
        ("victim_account_id", StringType()),
        ("victim_nickname", StringType()),
        ("weapon", StringType()),
        ("distance", DoubleType()),
    ),
    PLAYER_DAMAGE: _s(
        ("attacker_account_id", StringType()),
        ("victim_account_id", StringType()),
        ("damage", DoubleType()),
        ("damage_type", StringType()),
    ),
    ITEM_PICKUP: _s(
        ("account_id", StringType()),
        ("nickname", StringType()),
        ("item_id", StringType()),
        ("category", StringType()),
    ),
}

PROFILE_SNAPSHOT = _s(
    ("account_id", StringType()),
    ("nickname", StringType()),
    ("season", StringType()),
    ("tier", StringType()),
    ("snapshot_date", StringType()),
)

PROFILE_HISTORY = _s(
    ("account_id", StringType()),
    ("nickname", StringType()),
    ("tier", StringType()),
    ("valid_from", StringType()),
    ("valid_to", StringType()),
    ("is_current", BooleanType()),
)

QUALITY_ROW = _s(
    ("duplicate_count", LongType()),
    ("incomplete_matches", LongType()),
    ("loss_ratio", DoubleType()),
    ("total_events", LongType()),
    ("total_matches", LongType()),
    ("run_timestamp", TimestampType()),
)
