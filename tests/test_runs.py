"""Merging small files: same rows, fewer files, and runs may go on."""

import posixpath
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from arenalog import schemas as S
from arenalog.session import checkpoint_root
from arenalog.sources.runs import RunTable
from arenalog.sources.tables import SourceTables


def rows(df):
    return Counter(tuple(r) for r in df.select(*S.BRONZE_COLUMNS).collect())


@pytest.fixture
def table(spark):
    return RunTable(spark, posixpath.join(checkpoint_root(spark), "tests", uuid.uuid4().hex), S.BRONZE)


def test_compaction_keeps_every_row(spark, sf0001, table):
    bronze = SourceTables(spark, sf0001).envelopes().unionByName(SourceTables(spark, sf0001).envelopes().limit(50))
    part = F.pmod(F.col("kafka_offset"), F.lit(5))
    assert table.read().count() == 0 and table.compact().count() == 0
    for run in range(4):
        table.append(bronze.where(part == run), f"run {run}")
    table.append(bronze, "run 3")  # this run is in the table already
    landed = bronze.where(part < 4)
    assert rows(table.read()) == rows(landed)
    report = {r["ingestion_date"]: r for r in table.compact(8_000).collect()}
    assert rows(table.read()) == rows(landed)
    assert {d: r["row_count"] for d, r in report.items()} == dict(landed.groupBy("ingestion_date").count().collect())
    for r in table.files().collect():
        assert r["files"] == report[r["ingestion_date"]]["files_after"] <= -(-r["bytes"] // 8_000) + 1
    assert all(r["files_after"] <= r["files_before"] for r in report.values())
    assert sum(r["files_after"] for r in report.values()) < sum(r["files_before"] for r in report.values())
    version = table.live()[0]
    assert all(r["files_after"] == r["files_before"] for r in table.compact(8_000).collect())
    assert table.live()[0] == version
    table.append(bronze.where(part == 4), "run 4")
    assert rows(table.read()) == rows(bronze)


def test_a_compaction_that_stops_before_its_commit_changes_nothing(spark, sf0001, table, monkeypatch):
    bronze = SourceTables(spark, sf0001).envelopes()
    for run in range(3):
        table.append(bronze.where(F.pmod(F.col("kafka_offset"), F.lit(3)) == run), f"run {run}")

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(table, "commit", stop)
        with pytest.raises(RuntimeError):
            table.compact()
    assert rows(table.read()) == rows(bronze)
    assert {r["files_after"] for r in table.compact().collect()} <= {1, 2}
    assert rows(table.read()) == rows(bronze)
