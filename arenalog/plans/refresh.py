"""Scheduled jobs: rebuild Silver, rebuild Gold, and the full topic-to-Gold run.

Each job reads its inputs once, writes every table it owns, and reports row counts that
were observed during the writes. Silver first writes the deduplicated events as a table
of its own and derives the facts from that table, so the largest shuffle of the run (the
dedup on event_id) happens once and its lineage is cut before the fact splits.
The ledger row is appended last, so a ledger row always means a finished run.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from arenalog import schemas as S
from arenalog.plans import gold, silver
from arenalog.sources.tables import Lake, write_counted

SILVER = "silver"
GOLD = "gold"
GOLD_TABLES = ("player_stats", "match_summary", "item_category_stats")


def default_run_ts(bronze: DataFrame) -> dt.datetime:
    """Stamp a run with the newest broker time it saw, so unchanged input reproduces the
    ledger row exactly. Falls back to the epoch for empty Bronze."""
    row = bronze.agg(F.max("kafka_timestamp").alias("m")).first()
    return row["m"] if row and row["m"] is not None else dt.datetime(1970, 1, 1)


def write_tables(lake: Lake, layer: str, tables: dict[str, DataFrame]) -> dict[str, int]:
    """Overwrite several independent tables at once and return their row counts.

    Each write is its own Spark job submitted from its own thread, so the scheduler runs
    their stages side by side instead of leaving the cluster idle between small jobs. The
    first failure is raised once all writes have finished.
    """
    if len(tables) == 1:
        ((name, df),) = tables.items()
        return {name: lake.overwrite(df, layer, name)}
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        futures = {name: pool.submit(lake.overwrite, df, layer, name)
                   for name, df in tables.items()}
        return {name: f.result() for name, f in futures.items()}


def silver_refresh(spark: SparkSession, lake: Lake, bronze: DataFrame,
                   snapshots: DataFrame, run_ts=None) -> tuple[DataFrame, dict[str, int]]:
    """Rebuild every Silver table from all of Bronze; append and return the ledger row.

    ``run_ts`` defaults to the newest broker time in Bronze, so an unchanged input reproduces
    the ledger row exactly.

    Bronze is deduplicated once into the ``events`` table (alongside the profile history,
    which does not depend on it); the four fact tables are then split from that table.
    """
    first = write_tables(lake, SILVER, {
        "events": silver.deduplicated_events(bronze),
        "player_profile_scd": silver.player_profile_scd(snapshots),
    })
    total_events = first.pop("events")
    landed_rows = bronze.count()
    run_ts = run_ts or default_run_ts(bronze)
    events = lake.read(SILVER, "events")

    lost = Observation()
    matches = silver.silver_matches(events).observe(
        lost, F.count_if(~F.col("is_complete")).alias("incomplete"))
    written = write_tables(lake, SILVER, {
        "kills": silver.silver_kills(events),
        "damages": silver.silver_damages(events),
        "pickups": silver.silver_pickups(events),
        "matches": matches,
    })
    written.update(first)
    incomplete = int(lost.get["incomplete"] or 0)

    row = silver.quality_row(landed_rows, total_events, written["matches"], incomplete, run_ts)
    ledger_row = spark.createDataFrame([row], S.QUALITY_ROW)
    lake.append(ledger_row, SILVER, "quality_ledger")
    return ledger_row, written


def gold_refresh(lake: Lake) -> tuple[DataFrame, dict[str, int]]:
    """Rebuild the three Gold tables from the stored Silver tables."""
    kills = lake.read(SILVER, "kills")
    history = lake.read(SILVER, "player_profile_scd")
    matches = lake.read(SILVER, "matches")
    pickups = lake.read(SILVER, "pickups")
    written = write_tables(lake, GOLD, {
        "player_stats": gold.player_stats(kills, history),
        "match_summary": gold.match_summary(matches, kills),
        "item_category_stats": gold.item_category_stats(pickups),
    })
    report = lake.spark.createDataFrame(
        [(name, written[name]) for name in GOLD_TABLES], "table_name string, row_count bigint")
    return report, written


def write_and_read(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and return the table as stored."""
    write_counted(df, path, "overwrite")
    return spark.read.parquet(path)
