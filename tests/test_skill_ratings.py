"""Skill ratings equal a plain computation, date by date."""

import math
from collections import defaultdict

import pytest

from arenalog.plans import combat

KILLS = "event_time string, attacker_account_id string, victim_account_id string"
# Made-up kills: a rematch, a new player on a later date, and rows that are no game.
GAMES = [("2026-08-03T10:00:00", "a", "b"), ("2026-08-03T11:00:00", "a", "b"), ("2026-08-03T12:00:00", "b", "a"),
         ("2026-08-03T12:00:00", "c", "a"), ("2026-08-05T00:00:00", "d", "a"), ("2026-08-05T01:00:00", "b", "c"),
         ("2026-08-06T00:00:00.5", "a", "d")]
NO_GAMES = [("2026-08-04T10:00:00", "a", "a"), ("2026-08-04T10:00:00", None, "b"), ("2026-08-04T10:00:00", "b", None),
            (None, "a", "b"), ("soon", "a", "b")]


def plain_ratings(games):
    q = math.log(10) / 400
    ratings, found = {}, {}
    by_date = defaultdict(list)
    for time, winner, loser in games:
        by_date[time[:10]] += [(winner, loser, 1), (loser, winner, 0)]
    for date in sorted(by_date):
        after = dict(ratings)
        for player in {game[0] for game in by_date[date]}:
            rating, deviation = ratings.get(player, (1500, 350))
            surprise, known, n = 0, 0, 0
            for _, other, score in (game for game in by_date[date] if game[0] == player):
                other_rating, other_deviation = ratings.get(other, (1500, 350))
                g = 1 / math.sqrt(1 + 3 * q ** 2 * other_deviation ** 2 / math.pi ** 2)
                expected = 1 / (1 + 10 ** (-g * (rating - other_rating) / 400))
                surprise, known, n = surprise + g * (score - expected), known + g * g * expected * (1 - expected), n + 1
            information = 1 / deviation ** 2 + q * q * known
            after[player] = rating + q / information * surprise, information ** -0.5
            found[player, date] = (n, *after[player])
        ratings = after
    return found


def test_ratings(spark, tmp_path):
    kills = spark.createDataFrame(GAMES + NO_GAMES, KILLS)
    rows = combat.player_skill_history(kills, str(tmp_path / "ratings")).collect()
    expected = plain_ratings(GAMES)
    assert len(rows) == len(expected)
    for row in rows:
        assert (row["games"], row["rating"], row["deviation"]) == pytest.approx(
            expected[row["account_id"], str(row["event_date"])])


def test_no_games(spark, tmp_path):
    kills = spark.createDataFrame(NO_GAMES, KILLS)
    assert combat.player_skill_history(kills, str(tmp_path / "ratings")).count() == 0
