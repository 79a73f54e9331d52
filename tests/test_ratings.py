"""Team strengths: the best fit is the one point where every slope is zero."""

from __future__ import annotations

import math
import os
import random
from collections import defaultdict

import pytest

from compare import data_root
from dugout.operators.ratings import team_ratings
from dugout.plans import outcome

GAME = "game_id long, home_team_id long, away_team_id long, local_date timestamp_ntz"
BOX = "game_id long, winner_home_or_away string"


def assert_best_fit(rated, played):
    """``played``: (year, home, away, home won) of every game that counts."""
    logit = lambda p: math.log(p / (1 - p))
    chance = lambda x: 1 / (1 + math.exp(-x))
    by_key = {(r.Year, r.team_id): r for r in rated}
    assert len(by_key) == len(rated) and set(by_key) == {(y, t) for y, *pair, _ in played for t in pair}
    slope = {key: 1 - 2 * r.chance for key, r in by_key.items()} | {r.Year: 1 - 2 * r.home_chance for r in rated}
    games, wins = defaultdict(int), defaultdict(int)
    for year, home, away, won in played:
        a, b = by_key[year, home], by_key[year, away]
        gap = won - chance(logit(a.chance) - logit(b.chance) + logit(a.home_chance))
        slope[year, home] += gap
        slope[year, away] -= gap
        slope[year] += gap
        for team, own in ((home, won), (away, not won)):
            games[year, team] += 1
            wins[year, team] += own
    assert max(map(abs, slope.values()), default=0) < 1e-8
    assert all((r.games, r.wins) == (games[key], wins[key]) for key, r in by_key.items())


def test_strengths_are_the_best_fit(spark):
    import datetime as dt
    rng, rows, box, played = random.Random(1), [], [], []
    for i in range(900):
        year, (home, away) = rng.choice([2010, 2011]), rng.sample(range(8), 2)
        won = home == 7 or (away != 7 and rng.random() < 0.55)  # team 7 never loses
        rows.append((i, home, away, dt.datetime(year, 5, 1)))
        box.append((i, "H" if won else "A"))
        played.append((year, home, away, won))
    rows += [(1000, 1, 2, dt.datetime(2012, 5, 1)), (1001, 3, 3, dt.datetime(2010, 5, 1)), (1002, 1, 2, None), (1003, 1, 2, dt.datetime(2010, 5, 1)),
             (1004, 1, 2, dt.datetime(2010, 5, 1)), (1005, 1, 2, dt.datetime(2010, 5, 1))]
    box += [(1000, "A"), (1001, "H"), (1002, "H"), (1003, None), (1004, "")]
    rated = team_ratings(spark.createDataFrame(rows, GAME), spark.createDataFrame(box, BOX)).collect()
    assert_best_fit(rated, [*played, (2012, 1, 2, False)])
    assert all(r.chance > 0.9 for r in rated if r.team_id == 7)


def test_no_games_give_no_ratings(spark):
    assert team_ratings(spark.createDataFrame([], GAME), spark.createDataFrame([], BOX)).count() == 0


@pytest.mark.parametrize("kind", ["sf0.01", "odd"])
def test_ratings_of_whole_tables(spark, kind):
    folder = os.path.join(data_root(), kind)
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} is missing")
    game, box = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("game", "boxscore"))
    played = game.join(box, "game_id").where("local_date is not null and home_team_id <> away_team_id and winner_home_or_away in ('H', 'A')")
    rows = played.selectExpr("year(local_date)", "home_team_id", "away_team_id", "winner_home_or_away = 'H'").collect()
    assert_best_fit(outcome.team_strength_ratings(spark, folder).collect(), [tuple(r) for r in rows])
