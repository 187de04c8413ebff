"""Forecast the tier in which players open the next season, from how they fought.

Every tier is described by how its placed players did in fights: the mean and spread of two
log ratios, kills to deaths and damage dealt to taken. A player gets the tier that explains their
own ratios best. Their own placement is first taken out of its tier's figures, so each placed
player is forecast from all the others, and the placed players measure the forecast.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arenalog import schemas as S

RATIOS = ("kill_ratio", "damage_ratio")
# Ratios are whole numbers of this step, so that sums are exact in any order.
STEP = 1e-4
# Damage of about one hit on either side, so that players without damage have a ratio.
ONE_HIT = 50.0
# Spread of a tier before anyone is placed in it, in squared steps.
PRIOR_SPREAD = 0.1 / STEP ** 2


def fight_ratios(kills: DataFrame, damages: DataFrame) -> DataFrame:
    """Both ratios of every player who attacked or was attacked."""
    def side(facts: DataFrame, account: str, name: str, value: Column) -> DataFrame:
        return facts.select(F.col(account).alias("account_id"), value.cast("double").alias(name))

    sides = (side(kills, "attacker_account_id", "kills", F.lit(1))
             .unionByName(side(kills, "victim_account_id", "deaths", F.lit(1)), allowMissingColumns=True)
             .unionByName(side(damages, "attacker_account_id", "dealt", F.col("damage")), allowMissingColumns=True)
             .unionByName(side(damages, "victim_account_id", "taken", F.col("damage")), allowMissingColumns=True))
    total = lambda name, start: F.greatest(F.coalesce(F.sum(name), F.lit(0.0)), F.lit(0.0)) + start
    ratio = lambda a, b, start: F.round(F.log(total(a, start) / total(b, start)) / STEP).cast("decimal(12,0)")
    return sides.where(F.col("account_id").isNotNull()).groupBy("account_id").agg(
        ratio("kills", "deaths", 1.0).alias("kill_ratio"), ratio("dealt", "taken", ONE_HIT).alias("damage_ratio"))


def season_placement_forecast(kills: DataFrame, damages: DataFrame, placements: DataFrame) -> DataFrame:
    """The placed and the forecast tier of every row of ``placements``.

    Tiers are matched ignoring case; null and unknown ones mean that a player isn't placed yet. The
    forecast is null for players without a fight, and where no other placed player has fought. Only
    one row of figures per tier passes through the driver.
    """
    placed = F.initcap("tier")
    players = (placements.select("account_id", F.when(placed.isin(*S.TIERS), placed).alias("placed_tier"))
               .join(fight_ratios(kills, damages), "account_id", "left"))
    whole = lambda value: F.sum(value.cast("decimal(38,0)"))
    figures = players.where(F.col("placed_tier").isNotNull() & F.col("kill_ratio").isNotNull()).groupBy("placed_tier").agg(
        F.count("*").alias("n"), *[whole(F.col(r)).alias(r) for r in RATIOS],
        *[whole(F.col(r) * F.col(r)).alias(f"{r}_squared") for r in RATIOS]).collect()

    def likelihood(tier) -> Column:
        """Log likelihood of a player's ratios in the tier, by the tier's other players."""
        own = F.col("placed_tier").eqNullSafe(tier["placed_tier"])
        others = lambda total, value: (F.lit(Decimal(total)) - F.when(own, value).otherwise(F.lit(0))).cast("double")
        n = others(tier["n"], F.lit(1))
        score = F.log(n)
        for name in RATIOS:
            ratio = F.col(name)
            mean = others(tier[name], ratio) / n
            squares = others(tier[f"{name}_squared"], ratio * ratio)
            spread = (squares - n * mean * mean + PRIOR_SPREAD) / (n + 1)
            score -= (F.log(spread) + (ratio.cast("double") - mean) ** 2 / spread) / 2
        return F.when(n > 0, F.struct(score.alias("score"), F.lit(tier["placed_tier"]).alias("tier")))

    nobody = F.lit(None).cast("struct<score: double, tier: string>")
    best = F.array_max(F.array(nobody, *[likelihood(tier) for tier in figures]))
    return players.select("account_id", "placed_tier",
                          F.when(F.col("kill_ratio").isNotNull(), best["tier"]).alias("predicted_tier"))


def forecast_quality(forecast: DataFrame) -> DataFrame:
    """How many placed players have a forecast, the share that is right, and the commonest tier's share."""
    tiers = (forecast.where(F.col("placed_tier").isNotNull() & F.col("predicted_tier").isNotNull())
             .groupBy("placed_tier").agg(F.count("*").alias("n"),
                                         F.count_if(F.col("placed_tier") == F.col("predicted_tier")).alias("right")))
    total = F.sum("n")
    return tiers.agg(F.coalesce(total, F.lit(0)).alias("players"), (F.sum("right") / total).alias("right_share"),
                     (F.max("n") / total).alias("commonest_share"))
