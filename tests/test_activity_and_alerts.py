"""Rolling player counts, alert incidents and the placement forecast against plain computations."""

import datetime as dt
import json

from pyspark.sql import functions as F

from arenalog import jobs
from arenalog.plans import checks, placements
from arenalog.plans.sql import ACTIVE_PLAYER_DAYS_SQL
from arenalog.sources.tables import SourceTables
from tests.compare import duck, sql_rows


def test_rolling_players(spark, sf001, tmp_path):
    days = {}
    for day, account in sql_rows(duck(sf001), ACTIVE_PLAYER_DAYS_SQL, ["event_date", "account_id"]):
        days.setdefault(day, set()).add(account)
    first = jobs.run_rolling_active_players(spark, sf001, str(tmp_path)).collect()
    assert {r["event_date"] for r in first} == set(days)
    for row in first:
        for span in (7, 28):
            period = [days.get(row["event_date"] - dt.timedelta(i), set()) for i in range(span)]
            exact = len(set().union(*period))
            assert abs(row[f"active_{span}d"] - exact) <= 0.05 * exact
    # A second run merges the last landing date again.
    assert sorted(jobs.run_rolling_active_players(spark, sf001, str(tmp_path)).collect()) == sorted(first)


def ledger(spark, values):
    rows = [(0, 0, value, 10, 1, dt.datetime(2026, 8, 1) + dt.timedelta(minutes=40 * at)) for at, value in values]
    return spark.createDataFrame(rows, "duplicate_count long, incomplete_matches long, loss_ratio double, "
                                       "total_events long, total_matches long, run_timestamp timestamp")


def test_incidents(spark):
    values = [(0, 0.1), (1, 0.5), (2, 0.7), (2, 0.1), (3, 0.6), (5, 0.2), (90, 0.9), (90, 0.8)]
    limits = spark.createDataFrame([("loss_ratio", 0.3), ("total_events", None), ("other", 0.0)], "metric string, max_value double")
    found = checks.quality_alerts(ledger(spark, values), limits).orderBy("opened_at").collect()
    at = lambda i: dt.datetime(2026, 8, 1) + dt.timedelta(minutes=40 * i)
    assert [tuple(r)[:7] for r in found] == [
        ("loss_ratio", at(1), at(3), at(5), 3, 0.7, 0.3), ("loss_ratio", at(90), at(90), None, 2, 0.9, 0.3)]
    assert "0.7" in json.loads(found[0]["message"])["text"]


def test_each_incident_is_sent_once(spark, tmp_path):
    tables, lake = str(tmp_path / "tables"), str(tmp_path / "lake")
    ledger(spark, [(0, 0.5), (1, 0.1), (2, 0.6), (3, 0.7)]).write.parquet(f"{tables}/quality_ledger.parquet")
    spark.createDataFrame([("loss_ratio", 0.3)], "metric string, max_value double").write.parquet(
        f"{tables}/quality_limits.parquet")
    sent = []

    def fail_first(message):
        sent.append(message)
        if len(sent) == 1:
            raise OSError("no connection")

    jobs.run_quality_alerts(spark, tables, lake, fail_first)
    assert len(sent) == 2
    jobs.run_quality_alerts(spark, tables, lake, sent.append)
    jobs.run_quality_alerts(spark, tables, lake, sent.append)
    assert len(sent) == 3 and sent[2] == sent[0]


def test_own_placement_does_not_change_the_forecast(spark, sf001):
    events = jobs._events(spark, sf001).cache()
    kills, damages = jobs.silver.silver_kills(events), jobs.silver.silver_damages(events)
    given = SourceTables(spark, sf001).read("season_placements")
    forecast = {r[0]: r[2] for r in placements.season_placement_forecast(kills, damages, given).collect()}
    assert len(forecast) == given.count()
    placed = given.where(F.initcap("tier").isin("Gold", "Platinum")).orderBy("account_id").limit(3).collect()
    for row in placed:
        moved = given.withColumn("tier", F.when(F.col("account_id") == row["account_id"], "bronze").otherwise(F.col("tier")))
        found = placements.season_placement_forecast(kills, damages, moved).where(F.col("account_id") == row["account_id"])
        assert found.first()["predicted_tier"] == forecast[row["account_id"]]
    only = given.where(F.col("account_id") == placed[0]["account_id"])
    assert placements.season_placement_forecast(kills, damages, only).first()["predicted_tier"] is None
    quality = placements.forecast_quality(placements.season_placement_forecast(kills, damages, given)).first()
    assert quality["right_share"] > 1.5 * quality["commonest_share"]
    events.unpersist()
