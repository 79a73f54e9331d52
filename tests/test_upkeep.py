"""Late games, games still to come, and models of earlier seasons."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import assert_rows_close
from dugout.operators import baseball as bb
from dugout.operators.history import chunk_bounds, materialize
from dugout.operators.upkeep import known_tables, upcoming_features
from dugout.plans import features, outcome
from dugout.sources.sinks import overwrite_table

CUTOFF = "2012-09-01 00:00:00"


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_refreshed_table_does_not_depend_on_the_loads(spark, small_dir, tmp_path):
    tables = features.game_tables(spark, small_dir)
    whole = rows(bb.matchup_diff(**tables))
    path = str(tmp_path / "final_diff_features")
    # The first load lacks every seventh game, a few box scores, and the lines of one pitcher.
    hot = tables["game"].agg(F.mode("home_pitcher")).collect()[0][0]
    first = {n: t.filter("game_id % 7 != 3") for n, t in tables.items()}
    first["boxscore"] = first["boxscore"].filter("game_id % 11 != 5")
    first["pitcher_counts"] = first["pitcher_counts"].filter(F.col("pitcher") != hot)
    late = {n: t.exceptAll(first[n]) for n, t in tables.items()}
    overwrite_table(bb.matchup_diff(**first), path)
    before = spark.read.parquet(path).count()
    refreshed = features.refresh_matchup_table(spark, path, tables, late)
    assert_rows_close(rows(refreshed.drop("change")), whole)
    assert_rows_close(rows(spark.read.parquet(path)), whole)
    changes = {r["change"]: r["count"] for r in refreshed.groupBy("change").count().collect()}
    assert changes["added"] == len(whole) - before and changes["updated"] > 0 and changes["same"] > 0
    again = features.refresh_matchup_table(spark, path, tables, {n: t.limit(0) for n, t in tables.items()})
    assert {r["change"] for r in again.select("change").distinct().collect()} == {"same"}


def test_upcoming_game_has_the_features_of_a_game_played_next(spark, small_dir):
    tables = features.game_tables(spark, small_dir)
    known = {n: materialize(t) for n, t in known_tables(tables, CUTOFF).items()}
    games = tables["game"].filter(F.col("local_date") >= CUTOFF)
    forecast = {r["game_id"]: r.asDict() for r in upcoming_features(games.select(*bb.MATCHUP_KEYS), **known).collect()}
    assert len(forecast) == games.count()
    full = [f for f in forecast.values() if all(v is not None for v in f.values())]
    game = full[0]
    # The same game, made up as played after all others, with any result.
    last = 10**12
    lines = lambda table, key, values: table.limit(0).union(table.filter(F.col(key).isNotNull()).limit(1)).withColumns(
        {"game_id": F.lit(last)} | {c: F.lit(v).cast(table.schema[c].dataType) for c, v in values.items()})
    played = dict(known)
    played["game"] = known["game"].union(lines(known["game"], "game_id", {k: game[k] for k in bb.MATCHUP_KEYS[1:]}))
    played["boxscore"] = known["boxscore"].union(lines(known["boxscore"], "game_id", {}))
    for side in ("home", "away"):
        pitched = {"pitcher": game[f"{side}_pitcher"], "startingPitcher": 1, "outsPlayed": 9, "atBat": 12}
        played["pitcher_counts"] = played["pitcher_counts"].union(lines(known["pitcher_counts"], "game_id", pitched))
        for name in ("team_batting", "team_pitching"):
            played[name] = played[name].union(lines(known[name], "game_id", {"team_id": game[f"{side}_team_id"]}))
    expected = bb.matchup_diff(**played).filter(F.col("game_id") == last).collect()[0]
    for name in [n for n, _ in bb.PITCHER_DIFFS + bb.TEAM_DIFFS]:
        assert game[name] == pytest.approx(expected[name]), name


def test_later_results_change_no_forecast(spark, small_dir, tmp_path):
    game = spark.read.parquet(f"{small_dir}/game.parquet")
    later = game.filter(F.col("local_date") >= CUTOFF).select("game_id", F.lit(True).alias("later"))
    # Results after the cutoff are replaced by made-up ones.
    changes = {"pitcher_counts": {"Strikeout": 27}, "team_batting_counts": {"Hit": 40, "win": 1}, "team_pitching_counts": {"bullpenHit": 30},
               "boxscore": {"winner_home_or_away": "A"}}
    game.write.parquet(f"{tmp_path}/game.parquet")
    for name, values in changes.items():
        table = spark.read.parquet(f"{small_dir}/{name}.parquet").join(later, "game_id", "left")
        table = table.withColumns({c: F.when(F.col("later"), F.lit(v).cast(table.schema[c].dataType)).otherwise(F.col(c)) for c, v in values.items()})
        table.drop("later").write.parquet(f"{tmp_path}/{name}.parquet")
    assert_rows_close(rows(outcome.upcoming_game_forecast(spark, str(tmp_path))), rows(outcome.upcoming_game_forecast(spark, small_dir)))


def model_table(spark, n: int = 1200):
    """Made-up seasons with two features that tell something about the label."""
    rng = np.random.default_rng(3)
    x = rng.normal(size=(n, 2))
    label = (rng.random(n) < 1 / (1 + np.exp(-(0.3 + x @ [1.0, -0.5])))).astype(int)
    return spark.createDataFrame([(i, 2000 + i % 4, int(y), *map(float, v)) for i, (y, v) in enumerate(zip(label, x))],
                                 "game_id long, Year int, label int, a double, b double")


def test_as_many_ranges_as_asked_for(spark):
    cuts = chunk_bounds(spark.range(500_000), "id", 5000)
    assert len(cuts) == 4999
