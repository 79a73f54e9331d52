"""Rest, load, streaks and road trips of teams, from the schedule and the results so far.

Games of a team are ordered by time and then id.  Runs of equal results are
numbered by running sums (see :mod:`dugout.operators.history`), so even a team
with very many games never lies in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dugout.operators.history import materialize, prefix_sums, previous_values, time_key, time_range_sums


def team_games(game: DataFrame, team_batting: DataFrame) -> DataFrame:
    """One row per team of each timed game of two different teams: side, listed starter, and ``result`` (1 won, -1 lost, else 0)."""
    sides = F.array(*[F.struct(F.col(f"{side}_team_id").alias("team_id"), F.col(f"{side}_pitcher").alias("pitcher"), F.lit(int(side == "home")).alias("home"))
                      for side in ("home", "away")])
    rows = (game.filter(F.col("local_date").isNotNull() & (F.col("home_team_id") != F.col("away_team_id")))
            .select("game_id", "local_date", F.inline(sides)))
    result = team_batting.select("game_id", "team_id", F.signum(F.col("finalScore") - F.col("opponent_finalScore")).cast("int").alias("result"))
    return rows.join(result, ["game_id", "team_id"], "left").withColumn("result", F.coalesce("result", F.lit(0)))


def last_start_before(wanted: DataFrame, grain: DataFrame) -> DataFrame:
    """For each ``pitcher`` and ``local_date`` wanted, the time of the pitcher's latest earlier start (``last_start``)."""
    starts = grain.filter(F.col("local_date").isNotNull()).select("pitcher", "local_date", F.lit(1).alias("start"))
    asked = wanted.filter(F.col("pitcher").isNotNull()).select("pitcher", "local_date", F.lit(0).alias("start"))
    times = starts.union(asked).groupBy("pitcher", "local_date").agg(F.max("start").alias("start"))
    key = time_key(F.col("local_date"), times.schema["local_date"].dataType)
    counted = materialize(prefix_sums(times, ["pitcher"], [F.col("local_date")], {"starts": F.col("start")}, key))
    numbered = counted.filter("start = 1").select("pitcher", F.col("starts").alias("before"), F.col("local_date").alias("last_start"))
    return (counted.select("pitcher", "local_date", (F.col("starts") - F.col("start")).alias("before"))
            .join(numbered, ["pitcher", "before"]).select("pitcher", "local_date", "last_start"))


def rest_and_streaks(game: DataFrame, team_batting: DataFrame, grain: DataFrame) -> DataFrame:
    """Per team and game, what is known before it: rest, recent load, streak, road trip and the starter's rest.

    ``rest_days`` since the previous game and ``starter_rest_days`` since the
    listed starter's latest earlier start are differences of calendar dates,
    NULL without such a game.  ``games_last_7_days`` counts earlier games.
    ``streak`` is n after n wins in a row and -n after n losses, 0 after a tie
    or an unknown result.  ``road_games`` counts away games in a row, this one
    included.
    """
    order = ["local_date", "game_id"]
    rows = materialize(previous_values(team_games(game, team_batting), ["team_id"], order, ["local_date", "result"]))
    new_run = (~F.col("result").eqNullSafe(F.col("prev_result"))).cast("int")
    key = time_key(F.col("local_date"), rows.schema["local_date"].dataType)
    placed = materialize(prefix_sums(rows.withColumn("new_run", new_run), ["team_id"], [F.col(c) for c in order],
                                     {"run": F.col("new_run"), "stay": F.col("home")}, key, materialize_input=False))
    run_starts = placed.groupBy("team_id", F.col("run").alias("last_run")).agg(F.min("_pos").alias("run_start"))
    trip_starts = placed.groupBy("team_id", "stay").agg(F.min("_pos").alias("trip_start"))
    week = time_range_sums(rows, ["team_id"], ["team_id", "game_id"], "local_date", F.date_sub(F.to_date("local_date"), 7).cast("timestamp_ntz"), {"near": F.lit(1)})
    # Games at the very same time count as earlier only if their id is smaller.
    not_earlier = F.row_number().over(Window.partitionBy("team_id", "local_date").orderBy(F.desc("game_id")))
    days = lambda since: F.date_diff(F.to_date("local_date"), F.to_date(since))
    out = (placed.withColumn("last_run", F.col("run") - F.col("new_run")).withColumn("not_earlier", not_earlier)
           .join(run_starts, ["team_id", "last_run"], "left").join(trip_starts, ["team_id", "stay"])
           .join(week, ["team_id", "game_id"]).join(last_start_before(rows, grain), ["pitcher", "local_date"], "left"))
    return out.select(
        "game_id", "team_id", days("prev_local_date").alias("rest_days"), (F.col("near") - F.col("not_earlier")).cast("int").alias("games_last_7_days"),
        F.coalesce(F.col("prev_result") * (F.col("_pos") - F.col("run_start")), F.lit(0)).cast("int").alias("streak"),
        # A trip is counted from the home game before it; there is none before the first one.
        (F.col("_pos") - F.col("trip_start") + (F.col("stay") == 0).cast("int")).cast("int").alias("road_games"),
        days("last_start").alias("starter_rest_days"))
