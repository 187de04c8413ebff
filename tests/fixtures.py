"""A small hand-written set of envelopes and snapshots covering the edge cases.

All ids, names and times are made up for the tests.
"""

import datetime as dt

from arenalog import schemas as S

_T0 = dt.datetime(2026, 8, 3, 10, 0, 0)


def _kill(a, b, weapon, dist=50.0):
    import json
    return json.dumps({"attacker_account_id": a, "attacker_nickname": a and f"n{a}",
                       "victim_account_id": b, "victim_nickname": b and f"n{b}",
                       "weapon": weapon, "distance": dist})


ROWS = [
    ("e01", "LogMatchStart", "m1", '{"map_name": "north", "mode": "solo", "team_size": 1}'),
    ("e02", "LogPlayerKillV2", "m1", _kill("p1", "p2", "rifle")),
    ("e02", "LogPlayerKillV2", "m1", _kill("p1", "p2", "rifle")),
    ("e03", "LogPlayerKillV2", "m1", _kill("p1", "p3", "bow")),
    ("e04", "LogPlayerKillV2", "m1", _kill(None, None, "rifle")),
    ("e05", "LogPlayerTakeDamage", "m1",
     '{"attacker_account_id": "p1", "victim_account_id": "p2", "damage": 35.5, '
     '"damage_type": "Gun"}'),
    ("e06", "LogItemPickup", "m1",
     '{"account_id": "p5", "nickname": "np5", "item_id": "kit", "category": "Healing"}'),
    ("e07", "LogItemPickup", "m1",
     '{"account_id": null, "nickname": "x", "item_id": "ammo", "category": "Ammo"}'),
    ("e08", "LogMatchEnd", "m1", '{"duration_seconds": 1200, "survivor_count": 1}'),
    ("e09", "LogMatchStart", "m2", '{"map_name": "south", "mode": "duo", "team_size": 2}'),
    ("e10", "LogMatchEnd", "m3", '{"duration_seconds": 1080, "survivor_count": 2}'),
    ("e11", "LogPlayerKillV2", "m3", _kill("p2", "p4", "rifle")),
    ("e12", "LogItemPickup", "m2", "{bad"),
    ("e13", "LogOther", "m1", "{}"),
]


def envelopes(spark):
    rows = []
    for i, (eid, etype, mid, payload) in enumerate(ROWS):
        t = _T0 + dt.timedelta(seconds=10 * i, microseconds=250000 if eid == "e03" else 0)
        text = t.isoformat()
        rows.append((eid, etype, mid, text, payload, 0, i, t, t.date()))
    return spark.createDataFrame(rows, S.BRONZE)


SNAPSHOTS = [
    ("p1", "np1", "S1", "Gold", "2026-01-15"), ("p1", "np1", "S2", "Gold", "2026-04-15"),
    ("p1", "np1", "S3", "Platinum", "2026-07-15"),
    ("p2", "np2", "S1", "Silver", "2026-01-15"), ("p2", "np2", "S2", "Gold", "2026-04-15"),
    ("p2", "np2", "S3", "Silver", "2026-07-15"),
    ("p3", "a", "S1", "Bronze", "2026-01-15"), ("p3", "b", "S2", "Bronze", "2026-04-15"),
    ("p3", "a", "S3", "Bronze", "2026-07-15"),
    ("p5", "np5", "S1", "Gold", "2026-01-15"), ("p5", "np5", "S2", None, "2026-04-15"),
    ("p5", "np5", "S3", None, "2026-07-15"),
]


def snapshots(spark):
    return spark.createDataFrame(SNAPSHOTS, S.PROFILE_SNAPSHOT)
