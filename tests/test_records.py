"""Topic records: quarantine reasons and Bronze decoding against plain Python decoding."""

import json

from arenalog import jobs
from arenalog import schemas as S


def _python_reason(value):
    if value is None:
        return "null_value"
    try:
        text = bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return "bad_utf8"
    try:
        obj = json.loads(text)
    except ValueError:
        return "not_json"
    if not isinstance(obj, dict):
        return "not_json"
    if not isinstance(obj.get("event_id"), str) or not isinstance(obj.get("event_type"), str):
        return "missing_field"
    return None


def test_quarantine_reasons(spark, odd):
    got = {(r["partition"], r["offset"]): r["reason"]
           for r in jobs.run_quarantine_bad_records(spark, odd).collect()}
    want = {}
    for r in spark.read.parquet(f"{odd}/broker_records.parquet").collect():
        reason = _python_reason(r["value"])
        if reason:
            want[(r["partition"], r["offset"])] = reason
    assert got == want


def test_bronze_decode_matches_python(spark, sf001):
    landed = {(r["kafka_partition"], r["kafka_offset"]): r
              for r in jobs.run_bronze_ingest(spark, sf001).collect()}
    for r in spark.read.parquet(f"{sf001}/broker_records.parquet").collect():
        row = landed[(r["partition"], r["offset"])]
        if _python_reason(r["value"]) in ("null_value", "not_json"):
            assert all(row[c] is None for c in S.ENVELOPE_COLUMNS)
        elif _python_reason(r["value"]) is None:
            obj = json.loads(bytes(r["value"]).decode("utf-8"))
            for c in S.ENVELOPE_COLUMNS:
                v = obj.get(c)
                assert row[c] == (v if v is None or isinstance(v, str) else json.dumps(v))
        assert row["kafka_timestamp"] == r["timestamp"]


def test_json_array_files(spark, tmp_path):
    from arenalog.sources import files
    # made-up snapshot rows, one with a null tier and outer spaces in the nickname
    rows = [{"account_id": "a1", "nickname": " Kax ", "season": "S1", "tier": None,
             "snapshot_date": "2026-01-15T00:00:00"},
            {"account_id": "a2", "nickname": "Ré", "season": "S2", "tier": "Gold",
             "snapshot_date": "2026-04-15T00:00:00"}]
    (tmp_path / "snaps.json").write_text(json.dumps(rows, indent=2), encoding="utf-8")
    (tmp_path / "notes.txt").write_text("ignored", encoding="utf-8")
    for infer in (False, True):
        got = [r.asDict() for r in files.read_profile_file(spark, str(tmp_path), infer)
               .filter("account_id is not null").orderBy("account_id").collect()]
        assert got == rows
    empty = tmp_path / "empty"
    empty.mkdir()
    assert files.read_envelope_files(spark, str(empty)).count() == 0
