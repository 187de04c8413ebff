"""Models without a fixed answer: held-out evaluation and score arithmetic."""

from collections import defaultdict

from pyspark.sql import functions as F

from arenalog import jobs
from arenalog import schemas as S


def test_tier_classifier_holdout(spark, sf001):
    out = jobs.run_tier_classifier(spark, sf001).cache()
    everyone = out.collect()
    assert {r["predicted_tier"] for r in everyone} <= set(S.TIERS)
    assert any(r["tier"] is None for r in everyone)
    assert all(r["correct"] is None and not r["holdout"] for r in everyone if r["tier"] is None)
    rows = [r for r in everyone if r["tier"]]
    assert rows and {r["tier"] for r in rows} <= set(S.TIERS)
    held = [r for r in rows if r["holdout"]]
    assert 0.05 < len(held) / len(rows) < 0.4
    train = [r for r in rows if not r["holdout"]]
    counts = defaultdict(int)
    for r in train:
        counts[r["tier"]] += 1
    majority = max(counts.values()) / len(train)
    train_acc = sum(r["correct"] for r in train) / len(train)
    assert train_acc >= majority - 0.02
    holdout_acc = sum(r["correct"] for r in held) / len(held)
    assert 0.0 <= holdout_acc <= 1.0
    again = {r["account_id"]: r["predicted_tier"] for r in jobs.run_tier_classifier(spark, sf001)
             .collect()}
    assert again == {r["account_id"]: r["predicted_tier"] for r in everyone}


def test_cheater_scores_recomputed(spark, sf0001):
    out = {r["account_id"]: r for r in jobs.run_cheater_suspects(spark, sf0001).collect()}
    after = defaultdict(int)
    for r in jobs.run_actions_after_death(spark, sf0001).collect():
        after[r["account_id"]] += 1
    for acc, r in out.items():
        assert r["actions_after_death"] == after[acc]
        long_share = r["long_range_kills"] / r["kills"] if r["kills"] else 0.0
        after_share = r["actions_after_death"] / r["actions"] if r["actions"] else 0.0
        assert abs(r["score"] - (long_share + after_share) / 2) < 1e-12
        assert 0.0 <= r["score"] <= 1.0


def test_stream_dedup_keeps_every_event(spark, sf001):
    out = jobs.run_stream_dedup_watermark(spark, sf001)
    events = jobs.run_deduplicated_events(spark, sf001)
    ids = {r[0] for r in events.select("event_id").collect()}
    got = [r[0] for r in out.select("event_id").collect()]
    assert set(got) == ids
    assert len(got) <= out.sparkSession.read.parquet(f"{sf001}/match_envelopes.parquet").count()
    assert out.filter(F.col("event_id").isNotNull()).groupBy("event_id").count() \
              .filter("count > 1").count() <= len(ids) // 100 + 5
