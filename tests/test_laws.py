"""Properties that must hold on any input: idempotence, inverses, rates and bounds."""

import json
import math
from collections import Counter

from arenalog import jobs
from arenalog import schemas as S
from arenalog.sources.tables import SourceTables


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_missing_ids_only_blank_ids(spark, sf001):
    bronze = SourceTables(spark, sf001).envelopes()
    out = jobs.run_inject_missing_ids(spark, sf001)
    a = {(r["kafka_partition"], r["kafka_offset"], r["ingestion_date"]): r for r in bronze.collect()}
    changed = 0
    eligible = 0
    for r in out.collect():
        orig = a[(r["kafka_partition"], r["kafka_offset"], r["ingestion_date"])]
        if orig["event_type"] in S.COMBAT_AND_PICKUP and orig["payload"]:
            try:
                before = json.loads(orig["payload"])
                eligible += isinstance(before, dict)
            except ValueError:
                before = None
        if r["payload"] != orig["payload"]:
            changed += 1
            before, after = json.loads(orig["payload"]), json.loads(r["payload"])
            assert set(before) == set(after)
            for k in before:
                if k in S.ACCOUNT_ID_FIELDS:
                    assert after[k] is None
                else:
                    assert after[k] == before[k]
    assert eligible > 0 and 0.0 < changed / eligible < 0.06


def test_shuffle_keeps_rows(spark, sf0001):
    bronze = SourceTables(spark, sf0001).envelopes()
    out = jobs.run_shuffle_events(spark, sf0001)
    assert _rows(out) == _rows(bronze)
    assert [tuple(r) for r in out.collect()] == [tuple(r) for r in
                                                 jobs.run_shuffle_events(spark, sf0001).collect()]


def test_approx_players_within_five_percent(spark, sf001):
    exact = dict((r[0], r[1]) for r in jobs.run_daily_active_players(spark, sf001).collect())
    approx = dict(jobs.run_approx_daily_players(spark, sf001).collect())
    assert set(exact) == set(approx)
    for day, n in exact.items():
        assert abs(approx[day] - n) <= 0.05 * n


def test_blank_json_keys_on_awkward_payloads(spark):
    from arenalog.operators.faults import blank_json_keys
    # made-up payloads: spacing, escaped quotes, numbers, nulls, and id-like text in values
    cases = [
        json.dumps({"account_id": 'a"b\\', "nickname": "x"}),
        '{"attacker_account_id":"p1","victim_account_id" :  "p2","weapon":"w","distance":12.5}',
        json.dumps({"account_id": None, "item_id": "i"}),
        json.dumps({"account_id": 42, "nickname": '"account_id": "zz"'}),
        json.dumps({"nickname": "no ids here"}),
    ]
    df = spark.createDataFrame([(c,) for c in cases], "p string")
    out = [r[0] for r in df.select(blank_json_keys("p", S.ACCOUNT_ID_FIELDS)).collect()]
    for before, after in zip(cases, out):
        b, a = json.loads(before), json.loads(after)
        assert set(a) == set(b)
        for k in b:
            assert a[k] == (None if k in S.ACCOUNT_ID_FIELDS else b[k])
