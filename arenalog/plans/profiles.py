"""Questions over the profile history: tiers at kill time, transitions, point-in-time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arenalog.operators.history import as_of, attach_valid


def kills_with_tier_at_time(kills: DataFrame, history: DataFrame) -> DataFrame:
    """Each kill with the attacker's and victim's tier valid at the kill's time."""
    base = kills.select("event_id", "match_id", "event_time", "attacker_account_id",
                        "victim_account_id")
    out = attach_valid(base, "attacker_account_id", "event_time", history, "account_id",
                       "tier", "attacker_tier")
    out = attach_valid(out, "victim_account_id", "event_time", history, "account_id",
                       "tier", "victim_tier")
    return out.select("event_id", "match_id", "event_time", "attacker_account_id",
                      "attacker_tier", "victim_account_id", "victim_tier")


def tier_matchup_kills(kills_with_tiers: DataFrame) -> DataFrame:
    """Kills by attacker tier against victim tier."""
    return (kills_with_tiers.groupBy("attacker_tier", "victim_tier")
                            .agg(F.count(F.lit(1)).alias("kills")))


def tier_transitions(history: DataFrame) -> DataFrame:
    """Players moving between tiers, per change date (nickname-only changes included)."""
    w = Window.partitionBy("account_id").orderBy("valid_from")
    return (history.select("account_id", "valid_from", F.col("tier").alias("to_tier"),
                           F.lag("tier").over(w).alias("from_tier"),
                           (F.row_number().over(w) > 1).alias("_later"))
                   .filter(F.col("_later"))
                   .groupBy("from_tier", "to_tier", F.col("valid_from").alias("changed_on"))
                   .agg(F.count(F.lit(1)).alias("players")))


def profile_as_of(history: DataFrame, moment: str = "2026-07-01T00:00:00") -> DataFrame:
    """Each player's profile version valid at ``moment`` (ISO text)."""
    return as_of(history, moment).select("account_id", "nickname", "tier", "valid_from")
