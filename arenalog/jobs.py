"""Entry points: one function per job, each taking a session and the folder of landed
source tables (``<name>.parquet`` per table) and returning the job's result DataFrame.

Jobs that own a table write it under a fresh folder in the session's shared checkpoint
root and return the table as stored; the others return a lazy DataFrame for the caller
to write or inspect. The scheduled jobs (ingest, refreshes, the quality ledger) take a
``lake_dir``: runs that name the same folder replace its Silver and Gold tables, add to its
ledger, and land only topic messages that no earlier run has landed.
"""

from __future__ import annotations

import datetime as dt
import logging
import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from arenalog import schemas as S
from arenalog.operators import faults, sampling
from arenalog.plans import (activity, analytics, checks, combat, gold, incremental_gold, models, placements,
                            profiles, pseudonyms, refresh, silver, telemetry)
from arenalog.session import ensure_utc, new_run_dir
from arenalog.sources import files, records
from arenalog.sources.tables import Lake, SourceTables, table_path
from arenalog.streaming import ingest, live


def _src(spark: SparkSession, tables_dir: str) -> SourceTables:
    ensure_utc(spark)
    return SourceTables(spark, tables_dir)


def _events(spark: SparkSession, tables_dir: str, columns=S.BRONZE_COLUMNS) -> DataFrame:
    return silver.deduplicated_events(_src(spark, tables_dir).envelopes(), columns)


def _owned(spark: SparkSession, job: str, df: DataFrame) -> DataFrame:
    """Overwrite the job's table with ``df`` and return it as stored."""
    path = posixpath.join(new_run_dir(spark, job), job)
    return refresh.write_and_read(spark, df, path)


def _lake(spark: SparkSession, job: str, lake_dir: str | None) -> Lake:
    return Lake(spark, lake_dir or new_run_dir(spark, job))


def _land(spark: SparkSession, tables_dir: str, lake: Lake, run_date, servers: str | None = None,
          topic: str | None = None) -> int:
    """Land new topic messages in the lake's Bronze: from a broker if one is named, otherwise
    from the table of broker records.

    ``run_date`` defaults to the date of the newest record of that table, so that a replay lands
    the same rows, and to today's date without any record.
    """
    ensure_utc(spark)
    if servers:
        stream = records.topic_stream(spark, servers, topic)
    else:
        stream = ingest.file_stream(spark, table_path(tables_dir, "broker_records"), S.TOPIC_RECORD)
        run_date = run_date or _broker_date(_src(spark, tables_dir).broker_records())
    return ingest.land_records(stream, lake.path("bronze", "landed"), lake.path("bronze", "_checkpoint"),
                               str(run_date or dt.datetime.now(dt.timezone.utc).date()))


def _bronze(spark: SparkSession, tables_dir: str, lake: Lake) -> DataFrame:
    """The landed history together with what runs on this lake have landed."""
    return _src(spark, tables_dir).envelopes().unionByName(lake.stored("bronze", "landed", S.BRONZE))


# Silver ------------------------------------------------------------------------------

def run_deduplicated_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _events(spark, tables_dir)


def run_silver_kills(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _owned(spark, "kills", silver.silver_kills(_events(spark, tables_dir)))


def run_silver_damages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _owned(spark, "damages", silver.silver_damages(_events(spark, tables_dir)))


def run_silver_pickups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _owned(spark, "pickups", silver.silver_pickups(_events(spark, tables_dir)))


def run_silver_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _owned(spark, "matches", silver.silver_matches(_events(spark, tables_dir)))


def run_incomplete_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver.incomplete_matches(silver.silver_matches(_events(spark, tables_dir)))


def run_player_profile_scd(spark: SparkSession, tables_dir: str) -> DataFrame:
    snaps = _src(spark, tables_dir).snapshots()
    return _owned(spark, "player_profile_scd", silver.player_profile_scd(snaps))


def run_quality_metrics(spark: SparkSession, tables_dir: str, run_ts=None,
                        lake_dir: str | None = None) -> DataFrame:
    """The ledger row for a run over all landed history, appended to the lake's ledger.

    ``run_ts`` defaults to the newest broker time in Bronze."""
    lake = _lake(spark, "quality_metrics", lake_dir)
    bronze = _bronze(spark, tables_dir, lake)
    events = silver.deduplicated_events(bronze)
    row = silver.quality_figures(bronze, events, silver.silver_matches(events),
                                 run_ts or refresh.default_run_ts(bronze)).first()
    ledger_row = spark.createDataFrame([row], S.QUALITY_ROW)
    lake.append(ledger_row, refresh.SILVER, "quality_ledger")
    return ledger_row


def run_silver_refresh(spark: SparkSession, tables_dir: str, run_ts=None,
                       lake_dir: str | None = None) -> DataFrame:
    """Rebuild the lake's Silver tables and return the appended ledger row.

    ``run_ts`` defaults to the newest broker time in Bronze."""
    lake = _lake(spark, "silver_refresh", lake_dir)
    ledger_row, _ = refresh.silver_refresh(spark, lake, _bronze(spark, tables_dir, lake),
                                           _src(spark, tables_dir).snapshots(), run_ts)
    return ledger_row


# Gold --------------------------------------------------------------------------------

def run_player_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    src = _src(spark, tables_dir)
    kills = silver.silver_kills(silver.deduplicated_events(src.envelopes()))
    history = silver.player_profile_scd(src.snapshots())
    return _owned(spark, "player_stats", gold.player_stats(kills, history))


def run_match_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = _events(spark, tables_dir)
    df = gold.match_summary(silver.silver_matches(events), silver.silver_kills(events))
    return _owned(spark, "match_summary", df)


def run_item_category_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = gold.item_category_stats(silver.silver_pickups(_events(spark, tables_dir)))
    return _owned(spark, "item_category_stats", df)


def run_weapon_kill_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.weapon_kill_counts(silver.silver_kills(_events(spark, tables_dir)))


def run_gold_refresh(spark: SparkSession, tables_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Rebuild Gold from the lake's Silver tables; one row per Gold table with the rows written.

    Without ``lake_dir`` there is no Silver yet, so it is built first."""
    lake = _lake(spark, "gold_refresh", lake_dir)
    if not lake_dir:
        src = _src(spark, tables_dir)
        refresh.silver_refresh(spark, lake, src.envelopes(), src.snapshots())
    report, _ = refresh.gold_refresh(lake)
    return report


def _facts(spark: SparkSession, tables_dir: str):
    events = _events(spark, tables_dir)
    return (silver.silver_kills(events), silver.silver_damages(events),
            silver.silver_pickups(events))


# Analytics ---------------------------------------------------------------------------

def run_daily_active_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.daily_active_players(*_facts(spark, tables_dir))


def run_approx_daily_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.approx_daily_players(*_facts(spark, tables_dir))


def run_rolling_active_players(spark: SparkSession, tables_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Weekly and monthly active players by day, from the lake's daily summaries.

    Events landed since the last run on the lake are merged into the summaries first. The last
    landing date is read again, since rows may have been added to it; repeats change nothing."""
    lake = _lake(spark, "rolling_active_players", lake_dir)
    summaries = lambda: lake.stored("silver", "daily_players", StructType.fromDDL(activity.SUMMARIES))
    bronze = _bronze(spark, tables_dir, lake)
    since = summaries().agg(F.max("landed_until")).first()[0]
    if since:
        bronze = bronze.where(F.col("ingestion_date") >= since)
    newest = bronze.agg(F.max("ingestion_date")).first()[0]
    events = silver.deduplicated_events(bronze)
    new = activity.daily_summaries(silver.silver_kills(events), silver.silver_damages(events),
                                   silver.silver_pickups(events))
    activity.merge_summaries(summaries(), new.withColumn("landed_until", F.lit(newest).cast("date")),
                             lake.path("silver", "daily_players"), new_run_dir(spark, "daily_players"))
    return activity.rolling_active_players(summaries())


def run_weekly_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.weekly_retention(*_facts(spark, tables_dir))


def run_player_match_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.player_match_stats(*_facts(spark, tables_dir))


def run_player_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.player_sessions(_events(spark, tables_dir))


def run_weapon_pickup_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = _events(spark, tables_dir)
    return analytics.weapon_pickup_conversion(silver.silver_kills(events),
                                              silver.silver_pickups(events))


def run_daily_match_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.daily_match_loss(silver.silver_matches(_events(spark, tables_dir)))


def run_weapon_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.weapon_stats(silver.silver_kills(_events(spark, tables_dir)))


def run_approx_distance_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.approx_distance_quantiles(silver.silver_kills(_events(spark, tables_dir)))


def run_map_mode_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = _events(spark, tables_dir)
    summary = gold.match_summary(silver.silver_matches(events), silver.silver_kills(events))
    return analytics.map_mode_stats(summary)


def run_category_pickups_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = _events(spark, tables_dir)
    return analytics.category_pickups_rollup(silver.silver_pickups(events),
                                             silver.silver_matches(events))


def run_top_killers_per_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = _events(spark, tables_dir)
    return analytics.top_killers_per_map(silver.silver_kills(events),
                                         silver.silver_matches(events))


def run_nemesis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.nemesis(silver.silver_kills(_events(spark, tables_dir)))


def run_nickname_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = _events(spark, tables_dir)
    return analytics.nickname_history(silver.silver_kills(events), silver.silver_pickups(events))


def run_pickup_category_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.pickup_category_pivot(silver.silver_pickups(_events(spark, tables_dir)))


def run_actions_after_death(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.actions_after_death(*_facts(spark, tables_dir))


def run_kill_assists(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = _events(spark, tables_dir)
    return analytics.kill_assists(silver.silver_kills(events), silver.silver_damages(events))


def run_match_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    matches = silver.silver_matches(_events(spark, tables_dir))
    return combat.match_standings(*_facts(spark, tables_dir), matches)


def run_weapon_matchups(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = _events(spark, tables_dir)
    return combat.weapon_matchups(silver.silver_kills(events), silver.silver_pickups(events),
                                  _src(spark, tables_dir).item_catalog())


def run_player_skill_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Skill ratings per player and date, stored as a table."""
    return combat.player_skill_history(silver.silver_kills(_events(spark, tables_dir)),
                                       new_run_dir(spark, "player_skill_history"))


def run_events_outside_match_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = _events(spark, tables_dir)
    return analytics.events_outside_match_window(events, silver.silver_matches(events))


def run_match_duration_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.match_duration_mismatch(silver.silver_matches(_events(spark, tables_dir)))


def run_hourly_event_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = _events(spark, tables_dir, ["event_type", "match_id", "event_time"])
    return analytics.hourly_event_volume(events)


def run_orphan_match_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = _events(spark, tables_dir, ["event_type", "match_id", "event_time"])
    return analytics.orphan_match_events(events)


def run_late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.late_arrivals(_src(spark, tables_dir).envelopes())


def run_event_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    bronze = _src(spark, tables_dir).envelopes()
    return analytics.event_type_counts(bronze, silver.deduplicated_events(bronze, ["event_type"]))


def run_offset_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.offset_gaps(_src(spark, tables_dir).envelopes())


def run_duplicate_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.duplicate_conflicts(_src(spark, tables_dir).envelopes())


def run_sampled_events(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """A repeatable sample of deduplicated events within every event type."""
    return sampling.stratified_sample(_events(spark, tables_dir), "event_type", fraction, seed=seed)


# Checks ------------------------------------------------------------------------------

def run_malformed_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _owned(spark, "malformed_events", checks.malformed_events(_events(spark, tables_dir)))


def run_payload_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.payload_schema_drift(_events(spark, tables_dir, ["event_type", "payload"]))


def run_quality_breaches(spark: SparkSession, tables_dir: str) -> DataFrame:
    src = _src(spark, tables_dir)
    return checks.quality_breaches(src.ledger(), src.quality_limits())


def run_quality_alerts(spark: SparkSession, tables_dir: str, lake_dir: str | None = None,
                       send: Callable[[str], None] | None = None) -> DataFrame:
    """Every incident of the ledger. ``send`` gets the message of each one that the lake doesn't
    list as sent; if it raises an error, the next run tries again."""
    src = _src(spark, tables_dir)
    incidents = checks.quality_alerts(src.ledger(), src.quality_limits())
    if send:
        lake = _lake(spark, "quality_alerts", lake_dir)
        sent = StructType([incidents.schema[name] for name in ("metric", "opened_at")])
        known = lake.stored("alerts", "sent", sent)
        for row in incidents.join(known, sent.fieldNames(), "left_anti").orderBy("opened_at", "metric").collect():
            try:
                send(row["message"])
            except Exception:
                logging.getLogger(__name__).exception("alert on %s not sent", row["metric"])
                continue
            lake.append(spark.createDataFrame([(row["metric"], row["opened_at"])], sent), "alerts", "sent")
    return incidents


def run_ledger_loss_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.ledger_loss_trend(_src(spark, tables_dir).ledger())


def run_quality_ledger_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger that a run after every landing day would have written, stored as a table."""
    return _owned(spark, "quality_ledger_backfill", checks.ledger_backfill(_src(spark, tables_dir).envelopes()))


def run_snapshot_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.snapshot_issues(_src(spark, tables_dir).snapshots())


def run_classify_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    src = _src(spark, tables_dir)
    pickups = silver.silver_pickups(silver.deduplicated_events(src.envelopes()))
    return checks.classify_items(pickups, src.item_catalog())


# Profile history ---------------------------------------------------------------------

def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver.player_profile_scd(_src(spark, tables_dir).snapshots())


def run_kills_with_tier_at_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    kills = silver.silver_kills(_events(spark, tables_dir))
    return profiles.kills_with_tier_at_time(kills, _history(spark, tables_dir))


def run_tier_matchup_kills(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.tier_matchup_kills(run_kills_with_tier_at_time(spark, tables_dir))


def run_tier_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.tier_transitions(_history(spark, tables_dir))


def run_profile_as_of(spark: SparkSession, tables_dir: str, as_of: str = "2026-07-01T00:00:00") -> DataFrame:
    return profiles.profile_as_of(_history(spark, tables_dir), as_of)


# Telemetry ---------------------------------------------------------------------------

def run_telemetry_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return telemetry.telemetry_type_counts(_src(spark, tables_dir).telemetry())


def run_telemetry_type_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return telemetry.telemetry_type_ranking(_src(spark, tables_dir).telemetry())


def run_telemetry_type_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return telemetry.telemetry_type_samples(_src(spark, tables_dir).telemetry())


def run_matches_with_kills(spark: SparkSession, tables_dir: str) -> DataFrame:
    return telemetry.matches_with_kills(_src(spark, tables_dir).telemetry())


def run_telemetry_to_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event envelopes of raw match telemetry, stored so that their new ids stay the same."""
    found = telemetry.telemetry_to_envelopes(_src(spark, tables_dir).telemetry())
    return _owned(spark, "telemetry_envelopes", found)


# Fault injection ---------------------------------------------------------------------

def run_inject_missing_ids(spark: SparkSession, tables_dir: str, rate: float = 0.03,
                           seed: int = 0) -> DataFrame:
    bronze = _src(spark, tables_dir).envelopes()
    eligible = F.col("event_type").isin(*S.COMBAT_AND_PICKUP)
    return faults.null_out_ids(bronze, eligible, S.ACCOUNT_ID_FIELDS, rate, seed)


def run_inject_duplicates(spark: SparkSession, tables_dir: str, rate: float = 0.01,
                          seed: int = 0) -> DataFrame:
    bronze = _src(spark, tables_dir).envelopes()
    eligible = (F.col("event_type").isNotNull() &
                ~F.col("event_type").isin(S.MATCH_START, S.MATCH_END))
    return faults.duplicate_rows(bronze, eligible, rate, seed)


def run_shuffle_events(spark: SparkSession, tables_dir: str, seed: int = 0) -> DataFrame:
    return faults.shuffle_rows(_src(spark, tables_dir).envelopes(), seed,
                               ties=["kafka_partition", "kafka_offset", "ingestion_date"])


# Records and files -------------------------------------------------------------------

def run_quarantine_bad_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    bad = records.quarantine(_src(spark, tables_dir).broker_records())
    return _owned(spark, "quarantine", bad)


def run_publish_events(spark: SparkSession, tables_dir: str, servers: str | None = None,
                       topic: str | None = None) -> DataFrame:
    """The messages of a replay, sent to ``topic`` if the broker's ``servers`` are named."""
    messages = records.encode_records(_src(spark, tables_dir).envelopes())
    if servers:
        records.publish(messages, servers, topic)
    return messages


def run_pseudonymized_events(spark: SparkSession, tables_dir: str, secret: str | None = None) -> DataFrame:
    """Bronze for use outside the team, stored as a table."""
    return _owned(spark, "pseudonymized_events",
                  pseudonyms.pseudonymized_events(_src(spark, tables_dir).envelopes(), secret))


def run_envelope_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    kills = silver.silver_kills(_events(spark, tables_dir))
    return records.encode_events(kills, S.PLAYER_KILL)


def run_export_daily_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = posixpath.join(new_run_dir(spark, "export_daily_json"), "daily")
    files.export_daily_json(_src(spark, tables_dir).envelopes(), folder)
    return files.read_daily_export(spark, folder)


# Ingest and live streams -------------------------------------------------------------

def _broker_date(records_df: DataFrame):
    row = records_df.agg(F.max("timestamp").alias("m")).first()
    return (row["m"].date() if row and row["m"] else None)


def run_bronze_ingest(spark: SparkSession, tables_dir: str, run_date=None, lake_dir: str | None = None,
                      servers: str | None = None, topic: str | None = None) -> DataFrame:
    """Land all new topic messages in the lake's Bronze, then return everything landed there."""
    lake = _lake(spark, "bronze_ingest", lake_dir)
    _land(spark, tables_dir, lake, run_date, servers, topic)
    return lake.stored("bronze", "landed", S.BRONZE)


def run_full_refresh(spark: SparkSession, tables_dir: str, run_date=None, run_ts=None,
                     lake_dir: str | None = None, servers: str | None = None,
                     topic: str | None = None) -> DataFrame:
    """Topic messages to Gold in one scheduled run: land, rebuild Silver, rebuild Gold.

    Bronze history is the landed ``match_envelopes`` table; landings go to the stream sink
    folder in the lake, and Silver reads both.
    """
    lake = _lake(spark, "full_refresh", lake_dir)
    landed = _land(spark, tables_dir, lake, run_date, servers, topic)
    _, silver_rows = refresh.silver_refresh(spark, lake, _bronze(spark, tables_dir, lake),
                                            _src(spark, tables_dir).snapshots(), run_ts)
    _, gold_rows = refresh.gold_refresh(lake)
    stages = [("bronze", landed), ("silver", sum(silver_rows.values()) + 1),
              ("gold", sum(gold_rows.values()))]
    return spark.createDataFrame(stages, "stage string, rows_written bigint")


def run_incremental_gold_refresh(spark: SparkSession, tables_dir: str, run_date=None,
                                 lake_dir: str | None = None, servers: str | None = None,
                                 topic: str | None = None) -> DataFrame:
    """Land new topic messages and update the stored Gold tables by what they change.

    Returns the matches whose summary is new or changed. The first run on a lake builds Gold from
    the landed ``match_envelopes`` before it lands anything.
    """
    lake = _lake(spark, "incremental_gold_refresh", lake_dir)
    store = incremental_gold.GoldStore(spark, lake.path("gold", "incremental"))
    history = silver.player_profile_scd(_src(spark, tables_dir).snapshots())
    if store.newest() is None:
        incremental_gold.update_gold(store, _src(spark, tables_dir).envelopes(), history, 0)
    before = store.newest()
    _land(spark, tables_dir, lake, run_date, servers, topic)
    if ingest.is_folder(spark, lake.path("bronze", "landed")):
        landed = ingest.file_stream(spark, lake.path("bronze", "landed"), S.BRONZE)
        incremental_gold.follow_bronze(store, landed, history, lake.path("gold", "_checkpoint"))
    return incremental_gold.changed_matches(store, before)


def _envelope_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return ingest.file_stream(spark, table_path(tables_dir, "match_envelopes"), S.BRONZE)


def run_stream_silver_kills(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the envelopes through exactly-once dedup into the kills table; return it."""
    run = new_run_dir(spark, "stream_silver_kills")
    out = posixpath.join(run, "kills")
    live.stream_silver_kills(_envelope_stream(spark, tables_dir), out,
                             posixpath.join(run, "_checkpoint"),
                             bronze=_src(spark, tables_dir).envelopes())
    return spark.read.parquet(out).drop("batch_id")


def run_stream_dedup_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the envelopes through the dedup within a day of broker time; return what it kept."""
    run = new_run_dir(spark, "stream_dedup_watermark")
    out = posixpath.join(run, "events")
    live.dedup_within_days(_envelope_stream(spark, tables_dir), out, posixpath.join(run, "_checkpoint"))
    return live.read_kept_events(spark, out).select(*S.BRONZE_COLUMNS)


def run_stream_kills_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the envelopes into running kill counts per (match, minute); return the latest
    count of every key."""
    run = new_run_dir(spark, "stream_kills_per_minute")
    log = live.Changelog(posixpath.join(run, "counts"), ["match_id", "minute"])
    live.kills_per_minute(_envelope_stream(spark, tables_dir), log,
                          posixpath.join(run, "_checkpoint"))
    return log.latest(spark, live.KILLS_PER_MINUTE)


def run_stream_match_status(spark: SparkSession, tables_dir: str,
                            timeout_seconds: int = 7200) -> DataFrame:
    """Stream start and end events into per-match state (raising lost-match alerts per
    batch); return every match's final status."""
    run = new_run_dir(spark, "stream_match_status")
    log = live.Changelog(posixpath.join(run, "state"), ["match_id"])
    alerts = live.Changelog(posixpath.join(run, "alerts"), ["match_id"])
    live.match_status(_envelope_stream(spark, tables_dir), log, alerts,
                      posixpath.join(run, "_checkpoint"), timeout_seconds)
    return live.match_status_result(spark, log, timeout_seconds)


def _first_deliveries(spark: SparkSession, tables_dir: str, run: str) -> DataFrame:
    """Stream the envelopes through exactly-once dedup into a table, and stream it back."""
    events = posixpath.join(run, "events")
    live.stream_first_deliveries(_envelope_stream(spark, tables_dir), events,
                                 posixpath.join(run, "_checkpoint_events"),
                                 bronze=_src(spark, tables_dir).envelopes())
    return ingest.file_stream(spark, events, S.BRONZE).select(*S.BRONZE_COLUMNS)


def run_stream_player_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream first deliveries into per-minute player activity; return the sessions built
    from it."""
    run = new_run_dir(spark, "stream_player_sessions")
    log = live.Changelog(posixpath.join(run, "minutes"), ["account_id", "minute"])
    live.activity_minutes(_first_deliveries(spark, tables_dir, run), log,
                          posixpath.join(run, "_checkpoint"))
    return live.sessions_from_minutes(spark, log)


def run_stream_live_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream first deliveries into kill counts; return the top ten after the last batch."""
    run = new_run_dir(spark, "stream_live_leaderboard")
    board = live.Changelog(posixpath.join(run, "board"), ["rank"])
    live.live_leaderboard(_first_deliveries(spark, tables_dir, run), board,
                          posixpath.join(run, "_checkpoint"))
    return live.leaderboard_result(spark, board)


# Graph analytics and models -----------------------------------------------------------

def run_kill_graph_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.kill_graph_rank(silver.silver_kills(_events(spark, tables_dir)))


def run_kill_graph_rank_by_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.kill_graph_rank_by_season(silver.silver_kills(_events(spark, tables_dir)),
                                            _src(spark, tables_dir).snapshots())


def run_coplay_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.coplay_components(*_facts(spark, tables_dir))


def run_tier_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    features = models.player_features(*_facts(spark, tables_dir))
    return models.tier_classifier(features, _history(spark, tables_dir))


def run_season_placement_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The forecast, stored as a table. Its measured quality goes to the log."""
    kills, damages, _ = _facts(spark, tables_dir)
    forecast = _owned(spark, "season_placement_forecast", placements.season_placement_forecast(
        kills, damages, _src(spark, tables_dir).read("season_placements")))
    logging.getLogger(__name__).info("placement forecast: %s", placements.forecast_quality(forecast).first())
    return forecast


def run_cheater_suspects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.cheater_suspects(*_facts(spark, tables_dir))
