"""Keeping the matchup table up to date, and the state of pitchers and teams after their last known game.

Histories are ordered by ``game_id``, so a game that arrives late can lie
before games that are already in the table and change their features.  A
pitcher's career rates count every later start, team features a fixed number of
later games.  Only games that a late one reaches that way are computed again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.operators import baseball as bb
from dugout.operators.history import materialize, trailing_sums

#: An id after all games; the row that stands for a game still to come.
NEXT_GAME = 2**63 - 1


# ------------------------------------------------------------------ late games

def late_game_ids(late: dict[str, DataFrame]) -> DataFrame:
    """Ids of all games that the newly arrived rows of any table belong to."""
    return reduce(DataFrame.union, [t.select("game_id") for t in late.values()]).distinct()


def _reached(rows: DataFrame, late_games: DataFrame, frame: int) -> DataFrame:
    """Team games (``team_id``, ``game_id``) with a late game among the team's previous ``frame`` rows."""
    late = late_games.withColumn("late", F.lit(1))
    teams = rows.join(late_games, "game_id", "left_semi").select("team_id").distinct()
    flagged = (rows.select("team_id", "game_id").join(teams, "team_id", "left_semi").join(late, "game_id", "left")
               .select("team_id", "game_id", F.coalesce("late", F.lit(0)).cast("long").alias("late")))
    sums = trailing_sums(flagged, ["team_id"], ["game_id"], {"late": F.col("late")}, {"f": frame})
    return sums.filter("f__late > 0").select("team_id", "game_id")


def reached_games(late_games: DataFrame, game: DataFrame, pitcher_counts: DataFrame, team_batting: DataFrame,
                  team_pitching: DataFrame, boxscore: DataFrame) -> DataFrame:
    """Ids of all games whose matchup features can depend on the late games, those included."""
    since = (pitcher_counts.filter(F.col("startingPitcher") == 1).join(late_games, "game_id", "left_semi")
             .groupBy("pitcher").agg(F.min("game_id").alias("since")))
    starts = game.select("game_id", F.explode(F.array("home_pitcher", "away_pitcher")).alias("pitcher"))
    by_pitcher = starts.join(since, "pitcher").filter(F.col("game_id") >= F.col("since")).select("game_id")
    weather = team_batting.join(boxscore, "game_id", "left_semi").join(game, "game_id", "left_semi")
    frames = ((team_batting, max(bb.TEAM_FRAME, bb.WIN_PCT_FRAME)), (team_pitching, bb.BULLPEN_FRAME), (weather, 1))
    by_team = [_reached(rows, late_games, n).select("game_id") for rows, n in frames]
    return reduce(DataFrame.union, [late_games, by_pitcher, *by_team]).distinct()


def refresh_matchups(saved: DataFrame, tables: dict[str, DataFrame], late: dict[str, DataFrame], tolerance: float = 1e-9) -> DataFrame:
    """The saved matchup table after late rows have arrived, with ``change`` for each game.

    ``tables`` hold all rows known by now, the late ones included, by the
    argument names of :func:`dugout.operators.baseball.matchup_diff`; ``late``
    holds the newly arrived rows alone.  ``change`` is ``added``, ``updated``
    (a value differs, doubles by more than ``tolerance``) or ``same``.  The
    result equals a table built from all rows at once, however they were split
    into loads.
    """
    late_games = materialize(late_game_ids(late))
    if not late_games.limit(1).count():
        return saved.withColumn("change", F.lit("same"))
    fresh = bb.matchup_diff(**tables, only=materialize(reached_games(late_games, **tables)))
    old = saved.select(F.struct(*saved.columns).alias("old"), "game_id")
    both = old.join(fresh.select("game_id", F.struct(*saved.columns).alias("new")), "game_id", "full_outer")

    def differs(name: str, dtype: str):
        a, b = F.col(f"old.{name}"), F.col(f"new.{name}")
        if dtype == "double":
            return ~a.eqNullSafe(b) & (a.isNull() | b.isNull() | (F.abs(a - b) > tolerance))
        return ~a.eqNullSafe(b)

    changed = reduce(lambda a, b: a | b, [differs(*c) for c in saved.dtypes])
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNotNull() & changed, "updated").otherwise("same")
    return both.select(change.alias("change"), F.when(F.col("change") == "same", F.col("old")).otherwise(F.col("new")).alias("row")).select("row.*", "change")


# ------------------------------------------------------------------ games to come

def known_tables(tables: dict[str, DataFrame], cutoff: str) -> dict[str, DataFrame]:
    """The rows of all tables that belong to games before ``cutoff``."""
    known = tables["game"].filter(F.col("local_date") < F.lit(cutoff).cast(tables["game"].schema["local_date"].dataType))
    return {"game": known} | {name: t.join(known, "game_id", "left_semi") for name, t in tables.items() if name != "game"}


def _next_row(rows: DataFrame, entity: str, wanted: DataFrame) -> DataFrame:
    """``rows`` and, for each entity wanted, an empty row that comes after all its games."""
    empty = [F.lit(None).cast(f.dataType).alias(f.name) for f in rows.schema if f.name not in (entity, "game_id")]
    return rows.unionByName(wanted.select(entity, F.lit(NEXT_GAME).alias("game_id"), *empty))


def upcoming_features(games: DataFrame, game: DataFrame, pitcher_counts: DataFrame, team_batting: DataFrame,
                      team_pitching: DataFrame, **_: DataFrame) -> DataFrame:
    """``games`` with the pitcher and team differences they would have if played right after all known games.

    ``games`` has the matchup keys; the other tables hold known games alone.
    Frames end at the last known row of a pitcher or team.  A difference is
    NULL if either side has no value, as for a pitcher without a known start.
    """
    sides = lambda name, a, b: games.select(F.explode(F.array(a, b)).alias(name)).filter(F.col(name).isNotNull()).distinct()
    pitchers, teams = sides("pitcher", "home_pitcher", "away_pitcher"), sides("team_id", "home_team_id", "away_team_id")
    grain = bb.starter_game_grain(pitcher_counts.join(pitchers, "pitcher", "left_semi"), game)
    pitcher_state = bb.starter_features(_next_row(grain, "pitcher", pitchers)).filter(F.col("game_id") == NEXT_GAME)
    team_state = bb.team_form(*(_next_row(t.join(teams, "team_id", "left_semi"), "team_id", teams) for t in (team_batting, team_pitching))
                              ).filter(F.col("game_id") == NEXT_GAME)
    out = games
    for state, entity, names, roles in ((pitcher_state, "pitcher", bb.PITCHER_FEATURES, ("home_pitcher", "away_pitcher")),
                                        (team_state, "team_id", bb.TEAM_FEATURES, ("home_team_id", "away_team_id"))):
        for role in roles:
            out = out.join(state.select(F.col(entity).alias(role), F.struct(*names).alias(f"_{role}")), role, "left")
    difference = lambda pairs, home, away: [(F.col(f"_{home}.{f}") - F.col(f"_{away}.{f}")).cast("double").alias(n) for n, f in pairs]
    return out.select(*games.columns, *difference(bb.PITCHER_DIFFS, "home_pitcher", "away_pitcher"),
                      *difference(bb.TEAM_DIFFS, "home_team_id", "away_team_id"))
