"""Scheduled refresh jobs: table contents, reruns, ledger appends and stage counts."""

import datetime as dt
import posixpath
import uuid
from collections import Counter

from arenalog import jobs
from arenalog.plans import gold, refresh
from arenalog.session import checkpoint_root
from arenalog.sources.tables import Lake, SourceTables


def _lake(spark):
    return Lake(spark, posixpath.join(checkpoint_root(spark), "tests", uuid.uuid4().hex))


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_empty_bronze_succeeds(spark, sf0001):
    src = SourceTables(spark, sf0001)
    lake = _lake(spark)
    empty = src.envelopes().limit(0)
    row, counts = refresh.silver_refresh(spark, lake, empty, src.snapshots())
    r = row.first()
    assert (r["total_events"], r["total_matches"], r["loss_ratio"]) == (0, 0, 0.0)
    assert counts["kills"] == 0


def test_a_second_run_on_a_lake_adds_a_ledger_row_only(spark, sf0001):
    lake = _lake(spark)
    tables = [("bronze", "landed"), ("silver", "kills"), ("silver", "matches"), ("gold", "player_stats"), ("gold", "match_summary")]
    runs = []
    for day in (1, 2):
        at = dt.datetime(2026, 9, day)
        stages = dict(jobs.run_full_refresh(spark, sf0001, run_date=f"2026-09-0{day}", run_ts=at, lake_dir=lake.root).collect())
        runs.append((stages["bronze"], [_rows(lake.read(*table)) for table in tables]))
    assert runs[0][0] > 0 and runs[1][0] == 0
    assert runs[0][1] == runs[1][1]
    ledger = lake.read("silver", "quality_ledger").orderBy("run_timestamp").collect()
    assert [r["run_timestamp"].day for r in ledger] == [1, 2]
    assert len({r["total_events"] for r in ledger}) == 1


def test_an_empty_topic_lands_nothing(spark, sf0001, tmp_path):
    SourceTables(spark, sf0001).broker_records().limit(0).write.parquet(str(tmp_path / "broker_records.parquet"))
    for name in ("match_envelopes", "profile_snapshots"):
        SourceTables(spark, sf0001).read(name).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert jobs.run_bronze_ingest(spark, str(tmp_path)).count() == 0
    assert dict(jobs.run_full_refresh(spark, str(tmp_path)).collect())["bronze"] == 0
    assert jobs.run_incremental_gold_refresh(spark, str(tmp_path)).count() == 0


def test_command_line_writes_a_job_result(spark, sf0001, tmp_path):
    from arenalog.__main__ import job_names, main
    assert "silver_refresh" in job_names() and "player_stats" in job_names()
    out = str(tmp_path / "categories")
    assert main(["item_category_stats", sf0001, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
