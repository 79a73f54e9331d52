"""Strength of teams from who beat whom, so that a win against a strong team counts for more.

The home team wins with probability ``p(s_home - s_away + h)``, where
``p(x) = 1 / (1 + exp(-x))``, ``s`` is a team's strength and ``h`` the home
advantage of the season (Bradley and Terry 1952).  Every strength, and ``h``,
also counts one win and one loss against strength 0, which keeps the strengths
of unbeaten teams finite and makes the best fit unique.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _chance(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _solve(times, diagonal: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Conjugate gradients for a positive definite matrix known by its products and its diagonal."""
    x, rest = np.zeros_like(target), target.copy()
    direction = scaled = rest / diagonal
    size = rest @ scaled
    for _ in range(10 * len(target)):
        if np.abs(rest).max() < 1e-15 * max(np.abs(target).max(), 1e-300) or size == 0:
            break
        image = times(direction)
        step = size / (direction @ image)
        x, rest = x + step * direction, rest - step * image
        scaled = rest / diagonal
        size, before = rest @ scaled, size
        direction = scaled + size / before * direction
    return x


def strengths(home: np.ndarray, away: np.ndarray, games: np.ndarray, home_wins: np.ndarray, teams: int) -> np.ndarray:
    """The strengths of teams 0 to ``teams - 1`` and, last, the home advantage; each pair of teams is one entry.

    Newton's method; memory grows with the pairs, not with the square of the teams.
    """
    def per_team(v):
        return np.append(np.bincount(home, v, teams) - np.bincount(away, v, teams), v.sum())

    def lead(x):
        return x[home] - x[away] + x[-1]

    def fit(x):
        return (home_wins * lead(x) - games * np.logaddexp(0, lead(x))).sum() + (x - 2 * np.logaddexp(0, x)).sum()

    x = np.zeros(teams + 1)
    for _ in range(100):
        p, own = _chance(lead(x)), _chance(x)
        weight, own_weight = games * p * (1 - p), 2 * own * (1 - own)
        diagonal = np.append(np.bincount(home, weight, teams) + np.bincount(away, weight, teams), weight.sum()) + own_weight
        step = _solve(lambda d: per_team(weight * lead(d)) + own_weight * d, diagonal, per_team(home_wins - games * p) + 1 - 2 * own)
        while np.abs(step).max() > 1e-9 and fit(x + step) < fit(x):
            step = step / 2
        x = x + step
        if np.abs(step).max() < 1e-12:
            break
    return x


def team_ratings(game: DataFrame, boxscore: DataFrame) -> DataFrame:
    """One row per year and team: its games, wins, ``chance`` against a team of strength 0 on neutral ground, and the year's ``home_chance``.

    Games without a time, of a team against itself, or without a winner
    (``winner_home_or_away`` other than ``H`` or ``A``) don't count.  Games are
    summed per pair of teams first, so a year's fit receives one row per pair
    that met, however many games there are.
    """
    played = (game.filter(F.col("local_date").isNotNull() & (F.col("home_team_id") != F.col("away_team_id")))
              .join(boxscore.filter(F.col("winner_home_or_away").isin("H", "A")).select("game_id", "winner_home_or_away"), "game_id"))
    pairs = (played.groupBy(F.year("local_date").alias("Year"), F.col("home_team_id").cast("long").alias("home"), F.col("away_team_id").cast("long").alias("away"))
             .agg(F.count("*").alias("games"), F.count_if(F.col("winner_home_or_away") == "H").alias("home_wins")))

    def rate(year: pd.DataFrame) -> pd.DataFrame:
        teams, place = np.unique(np.concatenate([year["home"], year["away"]]), return_inverse=True)
        home, away = place[: len(year)], place[len(year):]
        games, home_wins = year["games"].to_numpy(), year["home_wins"].to_numpy()
        chance = _chance(strengths(home, away, games, home_wins, len(teams)))
        total = lambda at_home, on_road: (np.bincount(home, at_home, len(teams)) + np.bincount(away, on_road, len(teams))).astype(np.int64)
        return pd.DataFrame({"Year": year["Year"].iloc[0], "team_id": teams, "games": total(games, games),
                             "wins": total(home_wins, games - home_wins), "chance": chance[:-1], "home_chance": chance[-1]})

    return pairs.groupBy("Year").applyInPandas(rate, "Year int, team_id long, games long, wins long, chance double, home_chance double")
