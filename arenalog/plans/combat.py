"""How players and weapons fare against each other: standings, matchups and skill ratings."""

from __future__ import annotations

import math
import posixpath

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arenalog.functions import iso_instant, text_date
from arenalog.operators.joins import shuffled_for_join
from arenalog.operators.ordered import latest_until

START_RATING, START_DEVIATION = 1500.0, 350.0
# Converts rating points to natural log odds.
RATING_UNIT = math.log(10) / 400
RATINGS = "account_id string, games bigint, rating double, deviation double"


def match_standings(kills: DataFrame, damages: DataFrame, pickups: DataFrame, matches: DataFrame) -> DataFrame:
    """Every participant's place in each finished match, by when they died for the last time.

    Survivors share the first place, and so do players who died at the same instant theirs. Deaths
    without a readable time don't count. Places are counted from one row per match and instant, in
    two steps (within an hour, then over the hours after it), so no task sorts all players of the
    always-open match.
    """
    def seen(facts: DataFrame, account: str, died=F.lit(None).cast("timestamp")) -> DataFrame:
        return facts.select("match_id", F.col(account).alias("account_id"), died.alias("death_time"))

    players = (seen(kills, "attacker_account_id")
               .unionByName(seen(kills, "victim_account_id", iso_instant("event_time")))
               .unionByName(seen(damages, "attacker_account_id")).unionByName(seen(damages, "victim_account_id"))
               .unionByName(seen(pickups, "account_id"))
               .where(F.col("match_id").isNotNull() & F.col("account_id").isNotNull())
               .groupBy("match_id", "account_id").agg(F.max("death_time").alias("death_time")))
    finished = shuffled_for_join(matches.where("is_complete").select("match_id"), "match_id")
    players = players.join(finished, "match_id")

    # Survivors come after every death.
    hour = F.coalesce(F.date_trunc("hour", "death_time"), F.lit("9999-12-31").cast("timestamp"))
    instants = players.groupBy("match_id", hour.alias("hour"), "death_time").agg(F.count("*").alias("n"))
    later = Window.partitionBy("match_id").orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1)
    hours = (instants.groupBy("match_id", "hour").agg(F.sum("n").alias("n"))
             .select("match_id", "hour", F.coalesce(F.sum("n").over(later), F.lit(0)).alias("later_hours"),
                     F.sum("n").over(Window.partitionBy("match_id")).alias("players")))
    within = (Window.partitionBy("match_id", "hour").orderBy(F.desc("death_time"))
              .rowsBetween(Window.unboundedPreceding, -1))
    places = (instants.withColumn("later", F.coalesce(F.sum("n").over(within), F.lit(0)))
              .join(hours, ["match_id", "hour"])
              .select(F.col("match_id").alias("match"), F.col("death_time").alias("died"), "players",
                      (F.col("later") + F.col("later_hours") + 1).cast("int").alias("place")))
    same = (F.col("match_id") == F.col("match")) & F.col("death_time").eqNullSafe(F.col("died"))
    return players.join(places, same).select("match_id", "account_id", "place", "players", "death_time")


def weapon_matchups(kills: DataFrame, pickups: DataFrame, catalog: DataFrame) -> DataFrame:
    """Kills by the killer's weapon and the weapon that the victim had picked up last.

    ``win_share`` compares a pair of weapons with the same pair the other way round. A victim
    without a pickup in the match has a null weapon and no share.
    """
    player = ["match_id", "account_id"]
    weapons = catalog.where(F.col("category") == "Weapon").select("item_id")
    taken = (pickups.join(weapons, "item_id", "left_semi")
             .select(*player, iso_instant("event_time").alias("at"), F.col("item_id").alias("item")))
    deaths = kills.where(F.col("weapon").isNotNull()).select(
        "match_id", F.col("victim_account_id").alias("account_id"), iso_instant("event_time").alias("at"), "weapon")
    rows = (taken.unionByName(deaths, allowMissingColumns=True)
            .where(F.col("match_id").isNotNull() & F.col("account_id").isNotNull() & F.col("at").isNotNull()))
    pairs = (latest_until(rows, player, "at", "item", "carried").where(F.col("weapon").isNotNull())
             .groupBy(F.col("weapon").alias("attacker_weapon"), F.col("carried").alias("victim_weapon"))
             .agg(F.count("*").alias("kills")))
    swapped = pairs.select(F.col("victim_weapon").alias("attacker_weapon"), F.col("attacker_weapon").alias("victim_weapon"),
                           F.col("kills").alias("lost"))
    share = F.col("kills") / (F.col("kills") + F.coalesce("lost", F.lit(0)))
    return (pairs.join(swapped, ["attacker_weapon", "victim_weapon"], "left")
            .select("attacker_weapon", "victim_weapon", "kills",
                    F.when(F.col("victim_weapon").isNotNull(), share).alias("win_share")))


def daily_duels(kills: DataFrame) -> DataFrame:
    """Kills between two known players by event date, as games of the winner and of the loser."""
    won = (kills.where(F.col("attacker_account_id") != F.col("victim_account_id"))
           .groupBy(text_date("event_time").alias("event_date"), "attacker_account_id", "victim_account_id")
           .agg(F.count("*").alias("n")).where(F.col("event_date").isNotNull()))
    side = lambda account, other, score: F.struct(
        F.col(account).alias("account_id"), F.col(other).alias("opponent"), F.lit(score).alias("score"))
    return won.select("event_date", "n", F.inline(F.array(
        side("attacker_account_id", "victim_account_id", 1.0), side("victim_account_id", "attacker_account_id", 0.0))))


def rated(duels: DataFrame, ratings: DataFrame) -> DataFrame:
    """``ratings`` after a date's ``duels``, all judged by the ratings before that date (Glicko).

    Players without a duel keep their rating, with no games.
    """
    before = lambda name, start: F.coalesce(name, F.lit(start))
    opponents = ratings.select(F.col("account_id").alias("opponent"), F.col("rating").alias("other_rating"),
                               F.col("deviation").alias("other_deviation"))
    own = ratings.select("account_id", "rating", "deviation")
    trust = 1 / F.sqrt(1 + 3 * (RATING_UNIT * before("other_deviation", START_DEVIATION) / math.pi) ** 2)
    gap = before("rating", START_RATING) - before("other_rating", START_RATING)
    games = (duels.join(opponents, "opponent", "left").join(own, "account_id", "left")
             .withColumn("trust", trust)
             .withColumn("expected", 1 / (1 + F.exp(-RATING_UNIT * F.col("trust") * gap))))
    sums = games.groupBy("account_id").agg(
        F.sum("n").alias("games"),
        F.sum(F.col("n") * F.col("trust") * (F.col("score") - F.col("expected"))).alias("surprise"),
        F.sum(F.col("n") * F.col("trust") ** 2 * F.col("expected") * (1 - F.col("expected"))).alias("known"))
    information = 1 / before("deviation", START_DEVIATION) ** 2 + RATING_UNIT ** 2 * F.col("known")
    played = F.col("surprise").isNotNull()
    return sums.join(own, "account_id", "full").select(
        "account_id", F.coalesce("games", F.lit(0)).cast("bigint").alias("games"),
        F.when(played, before("rating", START_RATING) + RATING_UNIT / information * F.col("surprise"))
         .otherwise(F.col("rating")).alias("rating"),
        F.when(played, 1 / F.sqrt(information)).otherwise(F.col("deviation")).alias("deviation"))


def player_skill_history(kills: DataFrame, folder: str) -> DataFrame:
    """Every player's rating after each date on which they killed or were killed.

    A date's ratings need those of the date before, so dates run one after another; players are
    spread over tasks. Each date's ratings are written under ``folder`` before the next date.
    """
    spark = kills.sparkSession
    duels_path, ratings_path = (posixpath.join(folder, name) for name in ("duels", "ratings"))
    daily_duels(kills).write.partitionBy("event_date").parquet(duels_path)
    duels = spark.read.schema("n bigint, account_id string, opponent string, score double, event_date date").parquet(duels_path)
    ratings = spark.createDataFrame([], RATINGS)
    dates = [row["event_date"] for row in duels.select("event_date").distinct().orderBy("event_date").collect()]
    for date in dates:
        path = posixpath.join(ratings_path, f"event_date={date}")
        rated(duels.where(F.col("event_date") == date), ratings).write.parquet(path)
        ratings = spark.read.schema(RATINGS).parquet(path)
    dated = RATINGS + ", event_date date"
    history = spark.read.schema(dated).parquet(ratings_path) if dates else spark.createDataFrame([], dated)
    return history.where("games > 0").select("account_id", "event_date", "games", "rating", "deviation")
