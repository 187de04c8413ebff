"""Bucketed sessionization against a plain sort-and-scan version."""

import datetime as dt
import random

from arenalog.operators.sessions import sessionize


def _plain(rows, gap):
    out = []
    by_key = {}
    for k, t in rows:
        by_key.setdefault(k, []).append(t)
    for k, ts in by_key.items():
        ts.sort()
        start = prev = ts[0]
        n = 1
        for t in ts[1:]:
            if (t - prev).total_seconds() > gap:
                out.append((k, start, prev, n))
                start, n = t, 0
            prev = t
            n += 1
        out.append((k, start, prev, n))
    return sorted(out)


def test_sessions_cross_bucket_edges(spark):
    # made-up activity: bursts that straddle hour boundaries, long quiet spells, repeats
    rng = random.Random(5)
    base = dt.datetime(2026, 8, 3, 0, 0, 0)
    rows = []
    for k in ["a", "b", "c"]:
        t = base
        for _ in range(400):
            t += dt.timedelta(seconds=rng.choice([5, 60, 900, 1799, 1800, 1801, 3600, 7300]))
            rows.append((k, t))
            if rng.random() < 0.05:
                rows.append((k, t))
    df = spark.createDataFrame(rows, "k string, t timestamp")
    got = sorted(tuple(r) for r in sessionize(df, "k", "t", 1800, bucket_seconds=3600).collect())
    assert got == _plain(rows, 1800)
