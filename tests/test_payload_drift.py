"""Payload fields against their declared types, on payloads made up for the test."""

from arenalog.operators.faults import blank_json_keys
from arenalog.plans.checks import payload_schema_drift


def test_drift(spark):
    end = "LogMatchEnd"
    events = spark.createDataFrame([
        (end, '{"duration_seconds":12,"survivor_count":"3"}'),
        (end, '{"duration_seconds":4.0,"extra":{"a":1}}'),
        (end, '{"duration_seconds":null,"extra":1e3,"extra":[1]}'),
        (end, '{"duration_seconds":1} junk'), ("logmatchend", "{}"), (end, None),
    ], "event_type string, payload string")
    assert sorted(tuple(r)[1:] for r in payload_schema_drift(events).collect()) == [
        ("duration_seconds", "integer", 1, "expected"), ("duration_seconds", "null", 1, "expected"),
        ("duration_seconds", "number", 1, "wrong_type"), ("extra", "array", 1, "undeclared"),
        ("extra", "object", 1, "undeclared"), ("survivor_count", "absent", 2, "missing"),
        ("survivor_count", "string", 1, "wrong_type")]


def test_only_top_level_ids_are_blanked(spark):
    text = '{"account_id":"x","n":1.5,"k":{"account_id":"y"},"u":null}'
    row = spark.createDataFrame([(text,)], "p string").select(blank_json_keys("p", ["account_id"])).first()
    assert row[0] == text.replace('"x"', "null")
