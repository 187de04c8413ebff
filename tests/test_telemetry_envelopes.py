"""Telemetry records as event envelopes, on bodies made up for the test."""

import json
import re

from arenalog.plans.telemetry import telemetry_to_envelopes

BODIES = [
    '{"_T":"LogPlayerKillV2","_D":"2026-08-25T17:14:15.5Z","attacker":{"accountId":"a"},"distance":188.2}',
    '{"_T":"LogMatchStart","_D":"2026-08-25T23:30:00+02:00","mapName":"Dunewatch","teamSize":4}',
    '{"_T":"LogMatchEnd","_D":"soon","survivors":3}',
    '{"_T":"LogMatchEnd","survivors":3}',
    '{"_T":"LogItemPickup","character":{"accountId":"b"},"item":{"itemId":"i"}} junk',
    '{"_T":"logmatchend"}', '{"nested":{"_T":"LogMatchEnd"}}', None,
]


def test_known_records_become_envelopes(spark):
    dumps = spark.createDataFrame([("m", i, b) for i, b in enumerate(BODIES)],
                                  "match_id string, seq int, body string")
    rows = telemetry_to_envelopes(dumps).collect()
    assert len(rows) == 4 and len({r["event_id"] for r in rows}) == 4
    assert all(re.fullmatch(r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", r["event_id"]) for r in rows)
    found = {(r["event_type"], r["event_time"]): json.loads(r["payload"]) for r in rows}
    assert found == {
        ("LogPlayerKillV2", "2026-08-25T17:14:15.500000"): {
            "attacker_account_id": "a", "attacker_nickname": None, "victim_account_id": None,
            "victim_nickname": None, "weapon": None, "distance": 188.2},
        ("LogMatchStart", "2026-08-25T21:30:00"): {"map_name": "Dunewatch", "mode": None, "team_size": 4},
        ("LogMatchEnd", None): {"duration_seconds": None, "survivor_count": 3},
    }
