"""Properties of the history and of the physical plans."""

import pytest

from arenalog import jobs


HOT_PATH = ["deduplicated_events", "silver_kills", "silver_matches", "player_stats",
            "match_summary", "player_match_stats", "daily_active_players", "offset_gaps",
            "actions_after_death", "kills_with_tier_at_time", "top_killers_per_map",
            "player_sessions", "ledger_loss_trend", "nemesis"]


def _first_argument(text: str) -> str:
    depth = 0
    for i, ch in enumerate(text):
        if ch == "(":
            depth += 1
        elif ch == ")":
            if depth == 0:
                return text[:i]
            depth -= 1
        elif ch == "," and depth == 0:
            return text[:i]
    return text


def unpartitioned_windows(plan: str) -> list[str]:
    """Window specs in a plan string that have no partition expressions: their first
    argument is already an ordering or the frame."""
    found = []
    for part in plan.split("windowspecdefinition(")[1:]:
        first = _first_argument(part).strip()
        if first.startswith("specifiedwindowframe") or first.endswith(
                ("ASC NULLS FIRST", "ASC NULLS LAST", "DESC NULLS FIRST", "DESC NULLS LAST")):
            found.append(first)
    return found


def test_window_detector(spark, sf0001):
    df = jobs.run_telemetry_type_ranking(spark, sf0001)
    df.collect()
    assert unpartitioned_windows(df._jdf.queryExecution().executedPlan().toString())


@pytest.mark.parametrize("job", [jobs.run_event_type_counts, jobs.run_hourly_event_volume,
                                 jobs.run_orphan_match_events])
def test_unread_payload_stays_out_of_the_shuffle(spark, sf0001, job):
    plan = job(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    kept = [line for line in plan.splitlines() if "min_by(" in line]
    assert kept and all("payload, payload#" not in line for line in kept)
