"""Streaming jobs: exactly-once landing, restarts, and live views equal to batch results."""

import posixpath
import uuid

from pyspark.sql import functions as F

from arenalog import jobs
from arenalog import schemas as S
from arenalog.session import checkpoint_root
from arenalog.sources.tables import SourceTables
from arenalog.streaming import ingest


def _run_dir(spark):
    return posixpath.join(checkpoint_root(spark), "tests", uuid.uuid4().hex)


def test_ingest_resumes_without_duplicates(spark, sf001):
    records = SourceTables(spark, sf001).broker_records()
    run = _run_dir(spark)
    watched, bronze, ckpt = (posixpath.join(run, x) for x in ("topic", "bronze", "ckpt"))
    first, second = records.randomSplit([0.5, 0.5], seed=3)
    first.write.parquet(watched)
    n1 = ingest.land_records(ingest.file_stream(spark, watched, S.TOPIC_RECORD), bronze, ckpt,
                             "2026-09-01")
    assert ingest.land_records(ingest.file_stream(spark, watched, S.TOPIC_RECORD), bronze, ckpt,
                               "2026-09-02") == 0
    second.write.mode("append").parquet(watched)
    n2 = ingest.land_records(ingest.file_stream(spark, watched, S.TOPIC_RECORD), bronze, ckpt,
                             "2026-09-03")
    landed = spark.read.parquet(bronze)
    assert n1 + n2 == records.count() == landed.count()
    assert landed.select("kafka_partition", "kafka_offset").distinct().count() == landed.count()
    assert landed.filter(F.col("ingestion_date") == F.lit("2026-09-02").cast("date")).count() == 0


def test_bronze_ingest_decodes_every_record(spark, sf001):
    landed = jobs.run_bronze_ingest(spark, sf001)
    records = SourceTables(spark, sf001).broker_records()
    assert landed.count() == records.count()
    assert landed.filter(F.col("kafka_offset").isNull()).count() == 0


def _feed(spark, sf_dir, parts=3):
    """Split the landed envelopes by landing date into ``parts`` files of a watched folder;
    return the folder and a function that adds the next file."""
    from arenalog.sources.tables import SourceTables
    env = SourceTables(spark, sf_dir).envelopes()
    dates = sorted(r[0] for r in env.select("ingestion_date").distinct().collect())
    bounds = [dates[len(dates) * i // parts] for i in range(1, parts)]
    run = _run_dir(spark)
    watched = posixpath.join(run, "watched")
    pieces = []
    lo = None
    for hi in bounds + [None]:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("ingestion_date") >= F.lit(lo))
        if hi is not None:
            cond = cond & (F.col("ingestion_date") < F.lit(hi))
        pieces.append(env.filter(cond))
        lo = hi
    state = {"next": 0}

    def add():
        pieces[state["next"]].coalesce(1).write.mode("append").parquet(watched)
        state["next"] += 1
    return run, watched, add, env


import pytest


def test_live_counts_and_sessions_match_batch(spark, sf001):
    from arenalog.streaming import live
    from tests.compare import assert_same, duck
    from arenalog.plans import sql
    run, watched, add, _ = _feed(spark, sf001)
    log = live.Changelog(posixpath.join(run, "counts"), ["match_id", "minute"])
    minutes = live.Changelog(posixpath.join(run, "minutes"), ["account_id", "minute"])
    for _ in range(3):
        add()
        live.kills_per_minute(ingest.file_stream(spark, watched, S.BRONZE), log,
                              posixpath.join(run, "ckpt_counts"))
        live.stream_first_deliveries(ingest.file_stream(spark, watched, S.BRONZE),
                                     posixpath.join(run, "events"),
                                     posixpath.join(run, "ckpt_events"))
        events = ingest.file_stream(spark, posixpath.join(run, "events"), S.BRONZE)
        live.activity_minutes(events.select(*S.BRONZE_COLUMNS), minutes,
                              posixpath.join(run, "ckpt_sessions"))
    con = duck(sf001)
    assert_same(log.latest(spark, live.KILLS_PER_MINUTE), con, sql.STREAM_KILLS_PER_MINUTE_SQL)
    assert_same(live.sessions_from_minutes(spark, minutes), con, sql.STREAM_PLAYER_SESSIONS_SQL)


def test_match_status_alerts_once(spark, sf001):
    from arenalog.streaming import live
    run, watched, add, _ = _feed(spark, sf001)
    log = live.Changelog(posixpath.join(run, "state"), ["match_id"])
    alerts = live.Changelog(posixpath.join(run, "alerts"), ["match_id"])
    for _ in range(3):
        add()
        live.match_status(ingest.file_stream(spark, watched, S.BRONZE), log, alerts,
                          posixpath.join(run, "ckpt"))
    raised = alerts.all(spark)
    assert raised.count() == raised.select("match_id").distinct().count()
    final = live.match_status_result(spark, log)
    lost_now = {r[0] for r in final.filter("status = 'lost'").select("match_id").collect()}
    assert lost_now <= {r[0] for r in raised.select("match_id").collect()}


def test_match_status_pending_across_batches(spark):
    from arenalog.streaming import live
    import datetime as dt
    run = _run_dir(spark)
    watched = posixpath.join(run, "watched")
    log = live.Changelog(posixpath.join(run, "state"), ["match_id"])
    alerts = live.Changelog(posixpath.join(run, "alerts"), ["match_id"])
    t0 = dt.datetime(2026, 8, 3, 10, 0, 0)

    def env(eid, etype, mid, minutes):
        t = t0 + dt.timedelta(minutes=minutes)
        return (eid, etype, mid, t.isoformat(), "{}", 0, 0, t, t.date())

    # made-up matches: m1 ends in time (its batch leaves nothing pending), m2 never ends,
    # m3 is alerted and ends later, m4 passes its timeout by the last batch
    batches = [
        [env("a", "LogMatchStart", "m1", 0)],
        [env("b", "LogMatchEnd", "m1", 30)],
        [env("c", "LogMatchStart", "m2", 40), env("d", "LogPlayerKillV2", "m2", 50)],
        [env("e", "LogMatchStart", "m3", 200)],
        [env("f", "LogMatchStart", "m4", 400)],
        [env("g", "LogMatchEnd", "m3", 600)],
    ]
    for rows in batches:
        spark.createDataFrame(rows, S.BRONZE).coalesce(1).write.mode("append").parquet(watched)
        live.match_status(ingest.file_stream(spark, watched, S.BRONZE), log, alerts,
                          posixpath.join(run, "ckpt"))
    raised = sorted(r[0] for r in alerts.all(spark).select("match_id").collect())
    assert raised == ["m2", "m3", "m4"]
    final = {r["match_id"]: r["status"] for r in live.match_status_result(spark, log).collect()}
    assert final == {"m1": "complete", "m2": "lost", "m3": "complete", "m4": "lost"}
