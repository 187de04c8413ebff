"""Player, match and weapon analytics over the Silver facts.

Every figure is a hash aggregate with map-side partial aggregation, so the always-open
arena match and the handful of very active players, which hold a large share of rows,
are reduced inside each task before any shuffle. Where a result needs per-group ranking,
the rank is taken over already aggregated rows (one per player, weapon or type).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arenalog import schemas as S
from arenalog.functions import iso_instant, text_date
from arenalog.operators.joins import shuffled_for_join
from arenalog.operators.ordered import next_marked
from arenalog.operators.summaries import top_k


def _roles(kills: DataFrame, damages: DataFrame, pickups: DataFrame) -> DataFrame:
    """(event_time, account_id) for every non-null id in any role of the three facts."""
    def ids(df: DataFrame, cols: list[str]) -> DataFrame:
        return (df.select("event_time",
                          F.explode(F.array(*[F.col(c) for c in cols])).alias("account_id"))
                  .filter(F.col("account_id").isNotNull()))
    return (ids(kills, ["attacker_account_id", "victim_account_id"])
            .unionByName(ids(damages, ["attacker_account_id", "victim_account_id"]))
            .unionByName(ids(pickups, ["account_id"])))


def daily_active_players(kills: DataFrame, damages: DataFrame, pickups: DataFrame) -> DataFrame:
    """Distinct known players per event day, with that day's kills (null ids included)."""
    active = (_roles(kills, damages, pickups)
              .select(text_date("event_time").alias("event_date"), "account_id")
              .filter(F.col("event_date").isNotNull())
              .distinct()
              .groupBy("event_date").agg(F.count(F.lit(1)).alias("active_players")))
    per_day = (kills.select(text_date("event_time").alias("event_date"))
                    .filter(F.col("event_date").isNotNull())
                    .groupBy("event_date").agg(F.count(F.lit(1)).alias("kills")))
    return (active.join(per_day, "event_date", "left")
                  .select("event_date", "active_players",
                          F.coalesce(F.col("kills"), F.lit(0)).cast("long").alias("kills")))


def approx_daily_players(kills: DataFrame, damages: DataFrame, pickups: DataFrame,
                         rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of daily active players; 1% standard error by default,
    mergeable per task, so no exact distinct set is ever shuffled."""
    return (_roles(kills, damages, pickups)
            .select(text_date("event_time").alias("event_date"), "account_id")
            .filter(F.col("event_date").isNotNull())
            .groupBy("event_date")
            .agg(F.approx_count_distinct("account_id", rsd).cast("double")
                  .alias("approx_players")))


def weekly_retention(kills: DataFrame, damages: DataFrame, pickups: DataFrame) -> DataFrame:
    """Players active in a week (Monday start) and how many were active the week after."""
    weekly = (_roles(kills, damages, pickups)
              .select(F.date_trunc("week", text_date("event_time")).cast("date")
                      .alias("week_start"), "account_id")
              .filter(F.col("week_start").isNotNull())
              .distinct())
    later = weekly.select(F.date_sub("week_start", 7).alias("week_start"), "account_id",
                          F.lit(True).alias("_back"))
    return (weekly.join(later, ["week_start", "account_id"], "left")
                  .groupBy("week_start")
                  .agg(F.count(F.lit(1)).alias("active"),
                       F.count_if(F.col("_back").isNotNull()).alias("returned"))
                  .withColumn("retention", F.col("returned") / F.col("active")))


def player_match_stats(kills: DataFrame, damages: DataFrame, pickups: DataFrame) -> DataFrame:
    """Per (match, player): kills, deaths, damage dealt and taken, pickups."""
    def rows(df: DataFrame, entries: list[tuple[str, Column, Column, Column, Column, Column]]):
        structs = [F.struct(F.col(who).alias("account_id"), k.alias("k"), d.alias("d"),
                            dd.alias("dd"), dt.alias("dt"), p.alias("p"))
                   for who, k, d, dd, dt, p in entries]
        return df.filter(F.col("match_id").isNotNull()).select(
            "match_id", F.inline(F.array(*structs)))
    one, zero = F.lit(1), F.lit(0)
    nod = F.lit(None).cast("double")
    parts = (
        rows(kills, [("attacker_account_id", one, zero, nod, nod, zero),
                     ("victim_account_id", zero, one, nod, nod, zero)])
        .unionByName(rows(damages, [
            ("attacker_account_id", zero, zero, F.col("damage"), nod, zero),
            ("victim_account_id", zero, zero, nod, F.col("damage"), zero)]))
        .unionByName(rows(pickups, [("account_id", zero, zero, nod, nod, one)])))
    return (parts.filter(F.col("account_id").isNotNull())
                 .groupBy("match_id", "account_id")
                 .agg(F.sum("k").cast("long").alias("kills"),
                      F.sum("d").cast("long").alias("deaths"),
                      F.coalesce(F.sum("dd"), F.lit(0.0)).alias("damage_dealt"),
                      F.coalesce(F.sum("dt"), F.lit(0.0)).alias("damage_taken"),
                      F.sum("p").cast("long").alias("pickups")))


def weapon_stats(kills: DataFrame) -> DataFrame:
    """Per weapon: kills, distinct known killers, mean and longest distance."""
    return kills.groupBy("weapon").agg(
        F.count(F.lit(1)).alias("kills"),
        F.count_distinct("attacker_account_id").alias("known_attackers"),
        F.avg("distance").alias("avg_distance"),
        F.max("distance").alias("max_distance"))


def approx_distance_quantiles(kills: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of kill distance per weapon from a mergeable
    quantile summary (rank error 1/accuracy), exact kill counts."""
    q = F.percentile_approx("distance", [0.5, 0.9, 0.99], accuracy)
    return (kills.filter(F.col("distance").isNotNull())
                 .groupBy("weapon")
                 .agg(F.count(F.lit(1)).alias("kills"), q.alias("_q"))
                 .select("weapon", "kills", F.col("_q")[0].alias("p50"),
                         F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


def map_mode_stats(summary: DataFrame) -> DataFrame:
    """Per (map, mode): matches, completion rate, mean duration of complete ones, kills."""
    return (summary.groupBy("map_name", "mode")
                   .agg(F.count(F.lit(1)).alias("matches"),
                        F.count_if(F.col("is_complete")).alias("complete_matches"),
                        F.avg(F.when(F.col("is_complete"), F.col("duration_seconds")))
                         .alias("avg_duration_seconds"),
                        F.sum("total_kills").cast("long").alias("total_kills"))
                   .select("map_name", "mode", "matches", "complete_matches",
                           (F.col("complete_matches") / F.col("matches")).alias("completion_rate"),
                           "avg_duration_seconds", "total_kills"))


def category_pickups_rollup(pickups: DataFrame, matches: DataFrame) -> DataFrame:
    """Pickups per (map, category), per map, and in total, with the level spelled out."""
    joined = pickups.select("match_id", "category").join(
        shuffled_for_join(matches.select("match_id", "map_name"), "match_id"), "match_id", "inner")
    rolled = (joined.rollup("map_name", "category")
                    .agg(F.count(F.lit(1)).alias("pickups"), F.grouping_id().alias("_g")))
    level = (F.when(F.col("_g") == 0, "map_category")
              .when(F.col("_g") == 1, "map").otherwise("total"))
    return rolled.select(level.alias("level"), "map_name", "category", "pickups")


def top_killers_per_map(kills: DataFrame, matches: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` players with most kills on each map, ties by account id."""
    per_player = (kills.filter(F.col("attacker_account_id").isNotNull())
                       .select("match_id", F.col("attacker_account_id").alias("account_id"))
                       .join(shuffled_for_join(matches.select("match_id", "map_name"), "match_id"), "match_id")
                       .groupBy("map_name", "account_id")
                       .agg(F.count(F.lit(1)).alias("kills")))
    ranked = top_k(per_player, ["map_name"], [F.col("kills").desc(), F.col("account_id")], k)
    return ranked.select("map_name", F.col("rank").cast("int"), "account_id", "kills")


def nemesis(kills: DataFrame) -> DataFrame:
    """For each victim, the attacker who killed them most (ties to the smallest id)."""
    pairs = (kills.filter(F.col("attacker_account_id").isNotNull() &
                          F.col("victim_account_id").isNotNull())
                  .groupBy("victim_account_id", "attacker_account_id")
                  .agg(F.count(F.lit(1)).alias("n")))
    order = F.struct((-F.col("n")).alias("c"), F.col("attacker_account_id").alias("a"))
    return (pairs.groupBy(F.col("victim_account_id").alias("account_id"))
                 .agg(F.min_by(F.struct(F.col("attacker_account_id").alias("a"),
                                        F.col("n").alias("n")), order).alias("_t"),
                      F.sum("n").cast("long").alias("total_deaths"))
                 .select("account_id", F.col("_t.a").alias("nemesis_account_id"),
                         F.col("_t.n").alias("kills_by_nemesis"), "total_deaths"))


def nickname_history(kills: DataFrame, pickups: DataFrame) -> DataFrame:
    """Every (account, nickname) seen in events: occurrences, first and last time."""
    def pairs(df: DataFrame, specs: list[tuple[str, str]]) -> DataFrame:
        structs = [F.struct(F.col(a).alias("account_id"), F.col(n).alias("nickname"))
                   for a, n in specs]
        return df.select("event_time", F.inline(F.array(*structs)))
    both = (pairs(kills, [("attacker_account_id", "attacker_nickname"),
                          ("victim_account_id", "victim_nickname")])
            .unionByName(pairs(pickups, [("account_id", "nickname")])))
    return (both.filter(F.col("account_id").isNotNull() & F.col("nickname").isNotNull())
                .groupBy("account_id", "nickname")
                .agg(F.count(F.lit(1)).alias("events"),
                     F.min("event_time").alias("first_seen"),
                     F.max("event_time").alias("last_seen")))


# Item categories reported side by side, in this order.
PIVOT_CATEGORIES = ("Weapon", "Healing", "Armor", "Ammo")


def pickup_category_pivot(pickups: DataFrame) -> DataFrame:
    """Per player, pickup counts per catalog category; anything else counts as other."""
    counts = [F.count_if(F.col("category") == c).alias(c.lower()) for c in PIVOT_CATEGORIES]
    out = (pickups.filter(F.col("account_id").isNotNull())
                  .groupBy("account_id")
                  .agg(*counts, F.count(F.lit(1)).alias("total")))
    known = sum((F.col(c.lower()) for c in PIVOT_CATEGORIES), F.lit(0))
    return out.select("account_id", *[c.lower() for c in PIVOT_CATEGORIES],
                      (F.col("total") - known).alias("other"), "total")


def actions_after_death(kills: DataFrame, damages: DataFrame, pickups: DataFrame) -> DataFrame:
    """Kills, damage or pickups by a player in a match after their first death there."""
    deaths = (kills.filter(F.col("attacker_account_id").isNotNull() &
                           F.col("victim_account_id").isNotNull() &
                           F.col("match_id").isNotNull())
                   .select("match_id", F.col("victim_account_id").alias("account_id"),
                           iso_instant("event_time").alias("t"))
                   .filter(F.col("t").isNotNull())
                   .groupBy("match_id", "account_id").agg(F.min("t").alias("death_time")))

    def acts(df: DataFrame, who: str, kind: str) -> DataFrame:
        return df.select("match_id", F.col(who).alias("account_id"), "event_id",
                         F.lit(kind).alias("event_type"), "event_time")
    actions = (acts(kills, "attacker_account_id", S.PLAYER_KILL)
               .unionByName(acts(damages, "attacker_account_id", S.PLAYER_DAMAGE))
               .unionByName(acts(pickups, "account_id", S.ITEM_PICKUP))
               .withColumn("t", iso_instant("event_time"))
               .filter(F.col("t").isNotNull() & F.col("account_id").isNotNull()))
    player = ["match_id", "account_id"]
    return (actions.join(shuffled_for_join(deaths, *player), player, "inner")
                   .filter(F.col("t") > F.col("death_time"))
                   .select("match_id", "account_id", "death_time", "event_id", "event_type",
                           "event_time"))


def events_outside_match_window(events: DataFrame, matches: DataFrame) -> DataFrame:
    """Combat and pickup events timed before their match's start or after its end."""
    acts = (events.filter(F.col("event_type").isin(*S.COMBAT_AND_PICKUP))
                  .select("event_id", "match_id", "event_type", "event_time",
                          iso_instant("event_time").alias("t"))
                  .filter(F.col("t").isNotNull()))
    bounds = matches.select("match_id", iso_instant("match_start_time").alias("s"),
                            iso_instant("match_end_time").alias("e"), "is_complete")
    position = (F.when(F.col("t") < F.col("s"), "before_start")
                 .when(F.col("is_complete") & (F.col("t") > F.col("e")), "after_end"))
    return (acts.join(shuffled_for_join(bounds, "match_id"), "match_id", "inner")
                .select("event_id", "match_id", "event_type", "event_time",
                        position.alias("position"))
                .filter(F.col("position").isNotNull()))


def match_duration_mismatch(matches: DataFrame, tolerance_seconds: int = 60) -> DataFrame:
    """Complete matches whose reported duration is off from end minus start."""
    s, e = iso_instant("match_start_time"), iso_instant("match_end_time")
    observed = F.floor((F.unix_micros(e) - F.unix_micros(s)) / F.lit(1_000_000)).cast("long")
    return (matches.filter(F.col("is_complete"))
                   .select("match_id", F.col("duration_seconds").alias("reported_seconds"),
                           observed.alias("observed_seconds"))
                   .filter(F.col("observed_seconds").isNotNull())
                   .filter(F.col("reported_seconds").isNull() |
                           (F.abs(F.col("reported_seconds") - F.col("observed_seconds"))
                            > tolerance_seconds)))


def hourly_event_volume(events: DataFrame) -> DataFrame:
    """Distinct events and active matches per event hour and type."""
    from arenalog.functions import text_hour
    return (events.select(text_hour("event_time").alias("event_hour"), "event_type",
                          "match_id")
                  .filter(F.col("event_hour").isNotNull())
                  .groupBy("event_hour", "event_type")
                  .agg(F.count(F.lit(1)).alias("events"),
                       F.count_distinct("match_id").alias("matches")))


def orphan_match_events(events: DataFrame) -> DataFrame:
    """Matches with events but no start: the rows Silver match tables drop."""
    return (events.filter(F.col("match_id").isNotNull())
                  .groupBy("match_id")
                  .agg(F.count(F.lit(1)).alias("events"),
                       F.count_if(F.col("event_type") == S.MATCH_START).alias("_starts"),
                       F.count_if(F.col("event_type") == S.PLAYER_KILL).alias("kills"),
                       F.coalesce(F.bool_or(F.col("event_type") == S.MATCH_END), F.lit(False))
                        .alias("has_end"),
                       F.min("event_time").alias("first_event_time"))
                  .filter(F.col("_starts") == 0)
                  .select("match_id", "events", "kills", "has_end", "first_event_time"))


def late_arrivals(bronze: DataFrame) -> DataFrame:
    """Landed rows by landing date, event date and type, with the lag in days."""
    return (bronze.select("ingestion_date", text_date("event_time").alias("event_date"),
                          "event_type")
                  .groupBy("ingestion_date", "event_date", "event_type")
                  .agg(F.count(F.lit(1)).alias("events"))
                  .select("ingestion_date", "event_date", "event_type",
                          F.datediff("ingestion_date", "event_date").cast("int")
                           .alias("days_late"), "events"))


def event_type_counts(bronze: DataFrame, events: DataFrame) -> DataFrame:
    """Landed rows and distinct events per type, counted in one aggregate."""
    tagged = (bronze.select("event_type", F.lit(0).alias("_t"))
              .unionByName(events.select("event_type", F.lit(1).alias("_t"))))
    return tagged.groupBy("event_type").agg(
        F.count_if(F.col("_t") == 0).alias("landed"),
        F.count_if(F.col("_t") == 1).alias("distinct_events"))


def offset_gaps(bronze: DataFrame, block: int = 1 << 20) -> DataFrame:
    """Holes between landed offsets of each topic partition.

    A topic partition can hold a large share of all rows, so offsets are cut into blocks
    of ``block`` offsets: holes inside a block come from a window over that block only,
    holes between blocks from a window over one summary row per block.
    """
    offs = bronze.select(F.col("kafka_partition").alias("p"), F.col("kafka_offset").alias("o"))
    offs = offs.withColumn("b", F.floor(F.col("o") / F.lit(block)))
    w = Window.partitionBy("p", "b").orderBy("o")
    inner = (offs.withColumn("n", F.lead("o").over(w))
                 .filter(F.col("n") - F.col("o") > 1)
                 .select("p", (F.col("o") + 1).alias("gap_start"),
                         (F.col("n") - 1).alias("gap_end")))
    blocks = offs.groupBy("p", "b").agg(F.min("o").alias("lo"), F.max("o").alias("hi"))
    w2 = Window.partitionBy("p").orderBy("b")
    across = (blocks.withColumn("n", F.lead("lo").over(w2))
                    .filter(F.col("n") - F.col("hi") > 1)
                    .select("p", (F.col("hi") + 1).alias("gap_start"),
                            (F.col("n") - 1).alias("gap_end")))
    gaps = inner.unionByName(across)
    return gaps.select(F.col("p").alias("kafka_partition"), "gap_start", "gap_end",
                       (F.col("gap_end") - F.col("gap_start") + 1).alias("missing"))


def duplicate_conflicts(bronze: DataFrame) -> DataFrame:
    """Event ids delivered with differing contents, and the payload dedup keeps.

    Two aggregation levels: first per (id, contents) with the earliest delivery of each
    version, then per id; no join with the deduplicated table is needed.
    """
    from arenalog.plans.silver import DELIVERY_ORDER
    from arenalog.operators.dedup import order_struct
    body = ["event_type", "match_id", "event_time", "payload"]
    rows = bronze.filter(F.col("event_id").isNotNull())
    order = order_struct(rows.select(*S.BRONZE_COLUMNS), list(DELIVERY_ORDER), ["event_id"],
                         hashed=["payload"])
    versions = (rows.select("event_id", *body, order.alias("_o"))
                    .groupBy("event_id", *body)
                    .agg(F.count(F.lit(1)).alias("_n"), F.min("_o").alias("_o")))
    return (versions.groupBy("event_id")
                    .agg(F.sum("_n").cast("long").alias("deliveries"),
                         F.count(F.lit(1)).alias("versions"),
                         F.min_by("payload", "_o").alias("kept_payload"))
                    .filter(F.col("versions") > 1))


def player_sessions(events: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Play sessions per player from deduplicated events: kills and damage by their
    attacker and pickups by their player, split where activity pauses for more than
    ``gap_seconds``. The batch twin of the live session view, for backfills."""
    from arenalog.operators.sessions import sessionize
    from arenalog.plans.silver import typed_facts

    def actor(event_type: str, field: str) -> DataFrame:
        return typed_facts(events, event_type).select(
            F.col(field).alias("account_id"), iso_instant("event_time").alias("t"))
    acts = (actor(S.PLAYER_KILL, "attacker_account_id")
            .unionByName(actor(S.PLAYER_DAMAGE, "attacker_account_id"))
            .unionByName(actor(S.ITEM_PICKUP, "account_id")))
    return sessionize(acts, "account_id", "t", gap_seconds)


def weapon_pickup_conversion(kills: DataFrame, pickups: DataFrame) -> DataFrame:
    """Per weapon item: how often it was picked up, by how many players, and how many kills
    it made, with kills per pickup. Weapons are matched to pickups by exact item id; a
    weapon with kills but no pickups, or pickups but no kills, still gets a row."""
    tagged = (pickups.select(F.col("item_id").alias("weapon"), "account_id",
                             (F.col("category") == "Weapon").alias("_is_weapon"),
                             F.lit(True).alias("_pick"))
              .unionByName(kills.select("weapon", F.lit(None).cast("string").alias("account_id"),
                                        F.lit(False).alias("_is_weapon"),
                                        F.lit(False).alias("_pick")))
              .filter(F.col("weapon").isNotNull()))
    per_weapon = tagged.groupBy("weapon").agg(
        F.count_if(F.col("_pick")).alias("pickups"),
        F.count_distinct(F.when(F.col("_pick"), F.col("account_id"))).alias("pickers"),
        F.count_if(~F.col("_pick")).alias("kills"),
        F.count_if(F.col("_is_weapon")).alias("_weapon_rows"))
    return (per_weapon.filter((F.col("kills") > 0) | (F.col("_weapon_rows") > 0))
                      .select("weapon", "pickups", "pickers", "kills",
                              F.try_divide(F.col("kills").cast("double"), F.col("pickups"))
                               .alias("kills_per_pickup")))


def daily_match_loss(matches: DataFrame) -> DataFrame:
    """Matches started per day (first 10 characters of the start time) and the share whose
    end never arrived: the match-loss figure of the ledger, spread over start days."""
    return (matches.select(text_date("match_start_time").alias("start_date"), "is_complete")
                   .groupBy("start_date")
                   .agg(F.count(F.lit(1)).alias("matches"),
                        F.count_if(~F.col("is_complete")).alias("incomplete"))
                   .withColumn("loss_ratio", F.col("incomplete") / F.col("matches")))


def kill_assists(kills: DataFrame, damages: DataFrame) -> DataFrame:
    """Players who wounded a victim before someone else made the kill, with hits and damage.

    A wound counts for the victim's next death in the match, at its own instant or later, so for
    every kill only wounds since the previous death count. Killers and victims get no assist, nor
    do unknown players. Rows with an unreadable time or without a match or victim are left out.
    """
    def timed(facts: DataFrame, *columns) -> DataFrame:
        rows = facts.select("match_id", "victim_account_id", "attacker_account_id",
                            iso_instant("event_time").alias("at"), *columns)
        return rows.where(F.col("match_id").isNotNull() & F.col("victim_account_id").isNotNull()
                          & F.col("at").isNotNull())

    death = ["match_id", "victim_account_id"]
    dead = timed(kills, "event_id")
    wounds = timed(damages, "damage").where(F.col("attacker_account_id") != F.col("victim_account_id"))
    # Deaths join the wounds as one row per instant, whoever made the kill.
    marks = dead.select(*death, "at", F.lit(True).alias("is_death")).distinct()
    followed = next_marked(wounds.withColumn("is_death", F.lit(False)).unionByName(marks, allowMissingColumns=True),
                           death, "at", F.col("is_death"), "death_at")
    helped = (followed.where(~F.col("is_death") & F.col("death_at").isNotNull())
              .groupBy(*death, "death_at", F.col("attacker_account_id").alias("assist_account_id"))
              .agg(F.count("*").alias("hits"), F.coalesce(F.sum("damage"), F.lit(0.0)).alias("assist_damage")))
    made = dead.where(F.col("attacker_account_id").isNotNull()).withColumnRenamed("at", "death_at")
    return (made.join(helped, [*death, "death_at"])
            .where(F.col("assist_account_id") != F.col("attacker_account_id"))
            .select("event_id", "match_id", F.col("attacker_account_id").alias("killer_account_id"),
                    "victim_account_id", "assist_account_id", "hits", "assist_damage"))
