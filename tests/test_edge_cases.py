"""Hand-computed results on the edge-case fixture."""

from arenalog import schemas as S
from arenalog.plans import gold


def test_favorite_weapon_ties_and_self_kills(spark):
    from arenalog.operators.summaries import role_counts
    # made-up kills: q1 uses a null weapon and "axe" twice each, q2 kills itself once
    rows = [("k1", "q1", "v", None), ("k2", "q1", "v", None), ("k3", "q1", "v", "axe"),
            ("k4", "q1", "v", "axe"), ("k5", "q2", "q2", "bow"), ("k6", "q3", "v", None)]
    kills = spark.createDataFrame(rows, "event_id string, attacker_account_id string, "
                                        "victim_account_id string, weapon string")
    history = spark.createDataFrame([], S.PROFILE_HISTORY)
    got = {r["account_id"]: r for r in gold.player_stats(kills, history).collect()}
    assert got["q1"]["favorite_weapon"] == "axe"
    assert got["q3"]["favorite_weapon"] is None and got["q3"]["kill_count"] == 1
    assert (got["q2"]["kill_count"], got["q2"]["death_count"], got["q2"]["kd_ratio"]) == (1, 1, 1.0)
    counts = {r["account_id"]: (r["kills"], r["deaths"]) for r in role_counts(
        kills, {"attacker_account_id": "kills", "victim_account_id": "deaths"}, "account_id")
        .collect()}
    assert counts["v"] == (0, 5) and counts["q2"] == (1, 1)


def test_null_weapon_wins_when_it_has_most_kills(spark):
    rows = [("k1", "q1", "v", None), ("k2", "q1", "v", None), ("k3", "q1", "v", "axe")]
    kills = spark.createDataFrame(rows, "event_id string, attacker_account_id string, "
                                        "victim_account_id string, weapon string")
    history = spark.createDataFrame([], S.PROFILE_HISTORY)
    row = gold.player_stats(kills, history).filter("account_id = 'q1'").first()
    assert row["favorite_weapon"] is None and row["kill_count"] == 3
