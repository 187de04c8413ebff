"""Bucketed moving windows equal one window over the whole ordered table."""

import datetime as dt
import random

from arenalog.plans import checks
from tests.compare import normalise


def _ledger(spark, rows):
    return spark.createDataFrame(rows, "run_timestamp timestamp, total_events long, "
                                       "total_matches long, incomplete_matches long, "
                                       "duplicate_count long, loss_ratio double")


def test_single_run_window(spark):
    rows = [(dt.datetime(2026, 8, 3, h), 1, 1, 0, 0, 0.1 * h) for h in range(5)]
    got = sorted(tuple(r) for r in checks.ledger_loss_trend(_ledger(spark, rows), runs=1)
                 .collect())
    assert [r[2] for r in got] == [r[5] for r in rows]


def test_loss_trend_across_buckets(spark):
    # made-up ledger: runs minutes to hours apart, some hours empty, some rows repeated
    rng = random.Random(1)
    t = dt.datetime(2026, 8, 3)
    rows = []
    for _ in range(300):
        t += dt.timedelta(minutes=rng.choice([1, 5, 30, 90, 200, 600]))
        r = (t, rng.randint(0, 5), rng.randint(0, 5), rng.randint(0, 5), rng.randint(0, 5),
             rng.random())
        rows.append(r)
        if rng.random() < 0.1:
            rows.append(r)
    df = spark.createDataFrame(rows, "run_timestamp timestamp, total_events long, "
                                     "total_matches long, incomplete_matches long, "
                                     "duplicate_count long, loss_ratio double")
    got = normalise(tuple(r) for r in checks.ledger_loss_trend(df).collect())
    ordered = sorted(rows, key=lambda r: r[:5])
    want = []
    for i, r in enumerate(ordered):
        window = [x[5] for x in ordered[max(0, i - 4):i + 1]]
        want.append((r[0], r[5], sum(window) / len(window),
                     None if i == 0 else r[5] - ordered[i - 1][5]))
    assert got == normalise(want)
