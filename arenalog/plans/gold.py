"""Silver to Gold: player, match and item-category summaries.

Per-player figures skip unknown (null) ids; per-match and per-category figures count every
fact, so kill totals across the marts need not agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenalog.operators.summaries import role_counts, top_value


def weapon_kill_counts(kills: DataFrame) -> DataFrame:
    """Kills per known attacker and weapon; a null weapon is a group of its own."""
    return (kills.filter(F.col("attacker_account_id").isNotNull())
                 .groupBy(F.col("attacker_account_id").alias("account_id"), "weapon")
                 .agg(F.count(F.lit(1)).alias("weapon_kill_count")))


def player_stats(kills: DataFrame, history: DataFrame) -> DataFrame:
    """K/D, favourite weapon and current profile of every player with a kill or a death.

    Kills and deaths come from one pass: each kill becomes an attacker row and a victim
    row, aggregated once (no full outer join of two aggregates). The favourite weapon is
    the most used one, ties to the smallest weapon text with null last. Nickname and tier
    are from the open history version, not the ones at event time.
    """
    counts = role_counts(kills, {"attacker_account_id": "kill_count",
                                 "victim_account_id": "death_count"}, "account_id")
    return player_table(counts, weapon_kill_counts(kills), history)


def player_table(counts: DataFrame, weapon_counts: DataFrame, history: DataFrame) -> DataFrame:
    """``player_stats`` from kills and deaths per player and kills per player and weapon."""
    favorite = top_value(weapon_counts, "account_id", "weapon", "weapon_kill_count", "favorite_weapon")
    current = (history.filter(F.col("is_current"))
                      .select("account_id", "nickname", F.col("tier").alias("current_tier")))
    return (counts.join(favorite, "account_id", "left")
                  .join(current, "account_id", "left")
                  .select("account_id", "kill_count", "death_count",
                          F.when(F.col("death_count") == 0, F.col("kill_count").cast("double"))
                           .otherwise(F.col("kill_count") / F.col("death_count"))
                           .alias("kd_ratio"),
                          F.when(F.col("kill_count") > 0, F.col("favorite_weapon"))
                           .alias("favorite_weapon"),
                          "nickname", "current_tier"))


def match_summary(matches: DataFrame, kills: DataFrame) -> DataFrame:
    """Every started match with its attributes and total kills (null ids included)."""
    return match_table(matches, kills.groupBy("match_id").agg(F.count(F.lit(1)).alias("total_kills")))


def match_table(matches: DataFrame, per_match: DataFrame) -> DataFrame:
    """``match_summary`` from matches and kills per match."""
    return (matches.join(per_match, "match_id", "left")
                   .select("match_id", "map_name", "mode", "team_size", "duration_seconds",
                           "survivor_count", "is_complete",
                           F.coalesce(F.col("total_kills"), F.lit(0)).cast("long")
                            .alias("total_kills")))


def item_category_stats(pickups: DataFrame) -> DataFrame:
    """Pickups per category; a null category is a group and case matters."""
    return pickups.groupBy("category").agg(F.count(F.lit(1)).alias("pickup_count"))
