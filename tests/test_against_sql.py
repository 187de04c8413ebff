"""Every job with a SQL formulation returns the same rows as that SQL on DuckDB."""

import pytest

from arenalog import jobs
from arenalog.plans import sql
from tests.compare import assert_same, duck

CHECKED = {
    "deduplicated_events": sql.DEDUPLICATED_EVENTS_SQL,
    "silver_kills": sql.SILVER_KILLS_SQL,
    "silver_damages": sql.SILVER_DAMAGES_SQL,
    "silver_pickups": sql.SILVER_PICKUPS_SQL,
    "silver_matches": sql.SILVER_MATCHES_SQL,
    "incomplete_matches": sql.INCOMPLETE_MATCHES_SQL,
    "player_profile_scd": sql.PLAYER_PROFILE_SCD_SQL,
    "item_category_stats": sql.ITEM_CATEGORY_STATS_SQL,
    "weapon_kill_counts": sql.WEAPON_KILL_COUNTS_SQL,
    "match_summary": sql.MATCH_SUMMARY_SQL,
    "player_stats": sql.PLAYER_STATS_SQL,
    "daily_active_players": sql.DAILY_ACTIVE_PLAYERS_SQL,
    "weekly_retention": sql.WEEKLY_RETENTION_SQL,
    "player_match_stats": sql.PLAYER_MATCH_STATS_SQL,
    "weapon_stats": sql.WEAPON_STATS_SQL,
    "map_mode_stats": sql.MAP_MODE_STATS_SQL,
    "category_pickups_rollup": sql.CATEGORY_PICKUPS_ROLLUP_SQL,
    "top_killers_per_map": sql.TOP_KILLERS_PER_MAP_SQL,
    "nemesis": sql.NEMESIS_SQL,
    "nickname_history": sql.NICKNAME_HISTORY_SQL,
    "pickup_category_pivot": sql.PICKUP_CATEGORY_PIVOT_SQL,
    "actions_after_death": sql.ACTIONS_AFTER_DEATH_SQL,
    "events_outside_match_window": sql.EVENTS_OUTSIDE_MATCH_WINDOW_SQL,
    "match_duration_mismatch": sql.MATCH_DURATION_MISMATCH_SQL,
    "hourly_event_volume": sql.HOURLY_EVENT_VOLUME_SQL,
    "orphan_match_events": sql.ORPHAN_MATCH_EVENTS_SQL,
    "late_arrivals": sql.LATE_ARRIVALS_SQL,
    "event_type_counts": sql.EVENT_TYPE_COUNTS_SQL,
    "offset_gaps": sql.OFFSET_GAPS_SQL,
    "duplicate_conflicts": sql.DUPLICATE_CONFLICTS_SQL,
    "malformed_events": sql.MALFORMED_EVENTS_SQL,
    "quality_breaches": sql.QUALITY_BREACHES_SQL,
    "ledger_loss_trend": sql.LEDGER_LOSS_TREND_SQL,
    "snapshot_issues": sql.SNAPSHOT_ISSUES_SQL,
    "classify_items": sql.CLASSIFY_ITEMS_SQL,
    "kills_with_tier_at_time": sql.KILLS_WITH_TIER_AT_TIME_SQL,
    "tier_matchup_kills": sql.TIER_MATCHUP_KILLS_SQL,
    "tier_transitions": sql.TIER_TRANSITIONS_SQL,
    "profile_as_of": sql.PROFILE_AS_OF_SQL,
    "telemetry_type_counts": sql.TELEMETRY_TYPE_COUNTS_SQL,
    "telemetry_type_ranking": sql.TELEMETRY_TYPE_RANKING_SQL,
    "telemetry_type_samples": sql.TELEMETRY_TYPE_SAMPLES_SQL,
    "matches_with_kills": sql.MATCHES_WITH_KILLS_SQL,
    "quality_metrics": sql.QUALITY_METRICS_SQL,
    "silver_refresh": sql.QUALITY_METRICS_SQL,
    "export_daily_json": sql.EXPORT_DAILY_JSON_SQL,
    "stream_kills_per_minute": sql.STREAM_KILLS_PER_MINUTE_SQL,
    "stream_match_status": sql.STREAM_MATCH_STATUS_SQL,
    "stream_player_sessions": sql.STREAM_PLAYER_SESSIONS_SQL,
    "player_sessions": sql.STREAM_PLAYER_SESSIONS_SQL,
    "weapon_pickup_conversion": sql.WEAPON_PICKUP_CONVERSION_SQL,
    "daily_match_loss": sql.DAILY_MATCH_LOSS_SQL,
    "stream_live_leaderboard": sql.STREAM_LIVE_LEADERBOARD_SQL,
    "stream_silver_kills": sql.SILVER_KILLS_SQL,
    "kill_assists": sql.KILL_ASSISTS_SQL,
    "quality_ledger_backfill": sql.QUALITY_LEDGER_BACKFILL_SQL,
    "match_standings": sql.MATCH_STANDINGS_SQL,
    "weapon_matchups": sql.WEAPON_MATCHUPS_SQL,
}

CORE = ["deduplicated_events", "silver_kills", "silver_matches", "player_profile_scd",
        "player_stats", "match_summary", "item_category_stats", "quality_metrics",
        "kill_assists", "quality_ledger_backfill", "match_standings", "weapon_matchups"]


@pytest.mark.parametrize("name", sorted(CHECKED))
def test_matches_sql_on_odd_rows(spark, odd, name):
    df = getattr(jobs, f"run_{name}")(spark, odd)
    assert_same(df, duck(odd), CHECKED[name])


@pytest.mark.parametrize("name", CORE)
def test_core_matches_sql(spark, sf001, name):
    df = getattr(jobs, f"run_{name}")(spark, sf001)
    assert_same(df, duck(sf001), CHECKED[name])
