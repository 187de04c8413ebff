"""Joins on match and account ids split their hot keys at run time."""

import pytest

from arenalog import jobs

# Every partition counts as large, and no join becomes a broadcast.
SPLIT_EVERYTHING = {
    "spark.sql.shuffle.partitions": "40",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2000",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4000",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.05",
}


@pytest.fixture
def splitting(spark):
    before = {name: spark.conf.get(name, None) for name in SPLIT_EVERYTHING}
    for name, value in SPLIT_EVERYTHING.items():
        spark.conf.set(name, value)
    yield spark
    for name, value in before.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@pytest.mark.parametrize("job", [
    jobs.run_events_outside_match_window, jobs.run_top_killers_per_map, jobs.run_category_pickups_rollup,
    jobs.run_kills_with_tier_at_time, jobs.run_tier_matchup_kills, jobs.run_actions_after_death,
    jobs.run_cheater_suspects, jobs.run_match_standings])
def test_hot_keys_are_split(splitting, sf001, job):
    result = job(splitting, sf001)
    result.collect()
    assert "skew=true" in result._jdf.queryExecution().executedPlan().toString()
