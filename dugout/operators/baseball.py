"""Game-statistics features: per-start pitcher rates, team form, weather change,
batting averages and home-versus-away matchup tables.

All functions take and return DataFrames.  Per-entity history (previous
starts of a pitcher, previous games of a team, a batter's trailing 100 days)
goes through :mod:`dugout.operators.history`, which spreads even a very
active entity over many tasks.  Histories are ordered by ``game_id``, as the
feature definitions require, not by time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dugout.functions.columns import ratio, replace_text, strip_unit_to_int
from dugout.operators.history import previous_values, time_range_sums, trailing_sums

# Count columns of a starter line, in the order that decides which of several
# differing lines for one pitcher and game is kept (largest first).
STARTER_COUNTS = ["outsPlayed", "atBat", "Hit", "Walk", "Strikeout", "Home_Run",
                  "Hit_By_Pitch", "Intent_Walk", "Strikeout_DP", "Strikeout_TP"]
STARTER_GRAIN_COLUMNS = ["pitcher", "game_id", "local_date", "outsPlayed", "atBat", "Hit",
                         "Home_Run", "Walk", "Intent_Walk", "Hit_By_Pitch", "Strikeout",
                         "Strikeout_DP", "Strikeout_TP"]

# Frame lengths of the named features: the "10 game" pitcher frames hold the
# previous 11 starts, the bullpen frame 21 games, runs allowed 20 games and the
# season win share 162 games.
PITCHER_FRAME = 11
TEAM_FRAME = 11
BULLPEN_FRAME = 21
RUNS_ALLOWED_FRAME = 20
WIN_PCT_FRAME = 162

ROLLING_RATE_COLUMNS = ["rolling_k9", "rolling_hr9", "rolling_hits9", "rolling_whip", "rolling_oba"]
CAREER_RATE_COLUMNS = ["historic_k9", "historic_hr9", "historic_hits9", "historic_oba"]
FIP_KBB_COLUMNS = ["rolling_fip", "rolling_kbb"]
TEAM_FORM_COLUMNS = ["rolling_BA", "rolling_runs_scored", "rolling_win_pct",
                     "rolling_runs_allowed", "rolling_bullpen_whip"]


def starter_game_grain(pitcher_counts: DataFrame, game: DataFrame) -> DataFrame:
    """One row per starting pitcher and game, with the game time.

    Lines of the same pitcher and game are collapsed: exact repeats count
    once, and of differing lines the one with the most outs is kept, then the
    most at-bats, hits, walks, strikeouts, home runs, hit batsmen, intentional
    walks (NULL lowest), double-play and triple-play strikeouts.  Lines are
    dealt by game, for the collapse and the join alike, so each moves once and
    a pitcher with many lines spreads over the games.  Lines of games missing from ``game``
    are dropped; a NULL game time is kept.
    """
    best = F.max(F.struct(*[F.col(c) for c in STARTER_COUNTS])).alias("_best")
    kept = (pitcher_counts.filter(F.col("startingPitcher") == 1)
            .select("pitcher", "game_id", *STARTER_COUNTS).repartition("game_id")
            .groupBy("pitcher", "game_id").agg(best)
            .select("pitcher", "game_id", *[F.col(f"_best.{c}").alias(c) for c in STARTER_COUNTS]))
    joined = kept.join(game.select("game_id", "local_date"), "game_id", "inner")
    return joined.select(*STARTER_GRAIN_COLUMNS)


def _starter_measures(grain: DataFrame) -> dict[str, Column]:
    k = F.col("Strikeout") + F.col("Strikeout_DP") + F.col("Strikeout_TP")
    bb = F.col("Walk") + F.col("Intent_Walk")
    return {
        "k": k.cast("long"),
        "outs": F.col("outsPlayed").cast("long"),
        "hr": F.col("Home_Run").cast("long"),
        "hit": F.col("Hit").cast("long"),
        "hit_bb": (F.col("Hit") + bb).cast("long"),
        "ab": F.col("atBat").cast("long"),
        "fip": (13 * F.col("Home_Run") + 3 * (F.col("Hit_By_Pitch") + F.col("Walk")) - 2 * k).cast("long"),
        "kbb": F.try_divide(k.cast("double"), F.nullif(bb, F.lit(0)).cast("double")),
    }


def corrected_starter_rates(grain: DataFrame) -> DataFrame:
    """Trailing rates of each start by their textbook formulas, over the pitcher's previous 11 starts.

    Nothing of the current start enters its row.  Sums skip their own NULL
    terms; empty frames and zero denominators give NULL.
    """
    k = F.col("Strikeout") + F.col("Strikeout_DP") + F.col("Strikeout_TP")
    bb = F.col("Walk") + F.col("Intent_Walk")
    terms = {"k": k, "outs": F.col("outsPlayed"), "hr": F.col("Home_Run"), "hit": F.col("Hit"), "hit_bb": F.col("Hit") + bb,
             "ab": F.col("atBat"), "bb": bb, "fip": 13 * F.col("Home_Run") + 3 * (F.col("Hit_By_Pitch") + F.col("Walk")) - 2 * k}
    sums = trailing_sums(grain, ["pitcher"], ["game_id"], {n: c.cast("long") for n, c in terms.items()}, {"r": PITCHER_FRAME})
    s = {n: F.col(f"r__{n}") for n in terms}
    innings = s["outs"] / 3.0
    return sums.select(
        "pitcher", "game_id", ratio(9 * s["k"], innings).alias("rolling_k9"), ratio(9 * s["hr"], innings).alias("rolling_hr9"),
        ratio(9 * s["hit"], innings).alias("rolling_hits9"), ratio(s["hit_bb"], innings).alias("rolling_whip"),
        ratio(s["hit"], s["ab"]).alias("rolling_oba"), (ratio(s["fip"], innings) + 3.2).alias("rolling_fip"), ratio(s["k"], s["bb"]).alias("rolling_kbb"))


def starter_features(grain: DataFrame, n_chunks: int | None = None) -> DataFrame:
    """All per-start pitcher features from the starter grain, one row per (pitcher, game_id).

    Rolling features use the previous 11 starts, career features every
    earlier start; the current start is never in its own frame.  Innings are
    ``outsPlayed / 3``.  Empty frames and zero denominators give NULL.  The
    rolling rates carry a guard on the *current* start: when it recorded no
    outs, K/9 becomes 0 and HR/9, hits/9 and WHIP become 90, 90 and 10 times
    the frame sums; when it had no at-bats, the opponent average is 0.  FIP
    adds 3.2 to the innings sum, and K/BB sums each start's own ratio,
    skipping walk-free starts.
    """
    frames = {"r": PITCHER_FRAME, "c": None}
    h = trailing_sums(grain, ["pitcher"], ["game_id"], _starter_measures(grain), frames,
                      n_chunks=n_chunks)

    def s(frame: str, m: str) -> Column:
        return F.col(f"{frame}__{m}")

    def ip(frame: str) -> Column:
        return s(frame, "outs") / 3.0

    no_outs = F.col("outsPlayed") == 0
    no_ab = F.col("atBat") == 0
    return h.select(
        "pitcher", "game_id",
        F.when(no_outs, F.lit(0.0)).otherwise(ratio(9 * s("r", "k"), ip("r"))).alias("rolling_k9"),
        F.when(no_outs, 90.0 * s("r", "hr")).otherwise(ratio(9 * s("r", "hr"), ip("r"))).alias("rolling_hr9"),
        F.when(no_outs, 90.0 * s("r", "hit")).otherwise(ratio(9 * s("r", "hit"), ip("r"))).alias("rolling_hits9"),
        F.when(no_outs, 10.0 * s("r", "hit_bb")).otherwise(ratio(s("r", "hit_bb"), ip("r"))).alias("rolling_whip"),
        F.when(no_ab, F.lit(0.0)).otherwise(ratio(s("r", "hit"), s("r", "ab"))).alias("rolling_oba"),
        ratio(9 * s("c", "k"), ip("c")).alias("historic_k9"),
        ratio(9 * s("c", "hr"), ip("c")).alias("historic_hr9"),
        ratio(9 * s("c", "hit"), ip("c")).alias("historic_hits9"),
        ratio(s("c", "hit"), s("c", "ab")).alias("historic_oba"),
        ratio(s("r", "fip"), ip("r") + 3.2).alias("rolling_fip"),
        s("r", "kbb").cast("double").alias("rolling_kbb"),
    )


def team_form(team_batting: DataFrame, team_pitching: DataFrame,
              n_chunks: int | None = None) -> DataFrame:
    """Per team and game: trailing batting average, runs scored and allowed,
    win share and bullpen WHIP over the team's previous games.

    One row per ``team_batting`` row.  Frames hold previous rows only.  The
    bullpen WHIP is computed over the team's ``team_pitching`` rows on their
    own (a game may be missing from one of the two tables) and is NULL for a
    game without a pitching row.  Extra column ``has_pitching`` tells whether
    that row exists.
    """
    batting = trailing_sums(
        team_batting.select("team_id", "game_id", "Hit", "atBat", "finalScore", "win",
                            "opponent_finalScore"),
        ["team_id"], ["game_id"],
        {"hit": F.col("Hit").cast("long"), "ab": F.col("atBat").cast("long"),
         "runs": F.col("finalScore").cast("long"), "win": F.col("win").cast("long"),
         "allowed": F.col("opponent_finalScore").cast("long")},
        {"t": TEAM_FRAME, "w": WIN_PCT_FRAME, "a": RUNS_ALLOWED_FRAME}, n_chunks=n_chunks,
        materialize_input=False)
    batting = batting.select(
        "team_id", "game_id",
        ratio(F.col("t__hit"), F.col("t__ab")).alias("rolling_BA"),
        ratio(F.col("t__runs"), F.col("t__rows")).alias("rolling_runs_scored"),
        ratio(F.col("w__win"), F.col("w__rows")).alias("rolling_win_pct"),
        ratio(F.col("a__allowed"), F.col("a__rows")).alias("rolling_runs_allowed"))

    bullpen = trailing_sums(
        team_pitching.select("team_id", "game_id", "bullpenWalk", "bullpenIntentWalk",
                             "bullpenHit", "bullpenOutsPlayed"),
        ["team_id"], ["game_id"],
        {"on_base": (F.col("bullpenWalk") + F.col("bullpenIntentWalk") + F.col("bullpenHit")).cast("long"),
         "outs": F.col("bullpenOutsPlayed").cast("long")},
        {"b": BULLPEN_FRAME}, n_chunks=n_chunks, materialize_input=False)
    bullpen = bullpen.select("team_id", "game_id",
                             ratio(F.col("b__on_base"), F.col("b__outs") / 3.0).alias("rolling_bullpen_whip"),
                             F.lit(True).alias("has_pitching"))
    out = batting.join(bullpen, ["team_id", "game_id"], "left")
    return out.select("team_id", "game_id", *TEAM_FORM_COLUMNS,
                      F.coalesce(F.col("has_pitching"), F.lit(False)).alias("has_pitching"))


def parse_temperature(text: Column) -> Column:
    """``"72 degrees"`` -> 72; other forms (``"43°F"``, empty, NULL) -> NULL."""
    return strip_unit_to_int(text, " degrees")


def parse_wind(text: Column) -> Column:
    """``"9 mph"`` -> 9 and ``"Indoors"`` -> 0; other forms (``" 12 MPH"``) -> NULL."""
    return strip_unit_to_int(replace_text(text, "Indoors", "0"), " mph")


def weather_changes(boxscore: DataFrame, game: DataFrame, team_batting: DataFrame,
                    n_chunks: int | None = None) -> DataFrame:
    """Per team and game: parsed temperature and wind and their change since
    the team's previous row (rows of a team ordered by ``game_id``)."""
    rows = (boxscore.select("game_id", "temp", "wind")
            .join(game.select("game_id"), "game_id")
            .join(team_batting.select("game_id", "team_id"), "game_id")
            .select("team_id", "game_id", parse_temperature(F.col("temp")).alias("temp"),
                    parse_wind(F.col("wind")).alias("wind")))
    prev = previous_values(rows, ["team_id"], ["game_id"], ["temp", "wind"], n_chunks=n_chunks)
    return prev.select("team_id", "game_id", "temp", "wind",
                       (F.col("temp") - F.col("prev_temp")).alias("temp_diff"),
                       (F.col("wind") - F.col("prev_wind")).alias("wind_diff"))


PITCHER_FEATURES = ROLLING_RATE_COLUMNS + CAREER_RATE_COLUMNS + FIP_KBB_COLUMNS
TEAM_FEATURES = ["rolling_BA", "rolling_runs_scored", "rolling_win_pct", "rolling_runs_allowed",
                 "rolling_bullpen_whip"]

# Matchup table columns: (output name, side feature name), home minus away.
PITCHER_DIFFS = [
    ("rolling_k9_diff", "rolling_k9"), ("historic_k9_diff", "historic_k9"),
    ("rolling_hr9_diff", "rolling_hr9"), ("historic_HR9_diff", "historic_hr9"),
    ("rolling_hits9_diff", "rolling_hits9"), ("historic_hits9_diff", "historic_hits9"),
    ("rolling_oba_diff", "rolling_oba"), ("historic_oba_diff", "historic_oba"),
    ("rolling_whip_diff", "rolling_whip"), ("rolling10_fip_diff", "rolling_fip"),
    ("rolling10_kbb_diff", "rolling_kbb"),
]
TEAM_DIFFS = [
    ("rolling_BA_diff", "rolling_BA"), ("rolling_bullwhip_diff", "rolling_bullpen_whip"),
    ("rolling_avgrunsScored_diff", "rolling_runs_scored"), ("diff_team_win_pct", "rolling_win_pct"),
]
WEATHER_COLUMNS = ["temp_diff_home", "temp_diff_away", "wind_diff_home", "wind_diff_away"]
MATCHUP_FEATURES = [name for name, _ in PITCHER_DIFFS + TEAM_DIFFS] + WEATHER_COLUMNS
MATCHUP_KEYS = ["game_id", "home_team_id", "away_team_id", "home_pitcher", "away_pitcher"]


def _sides(games: DataFrame, features: DataFrame, entity: str, home: str, away: str,
           names: list[str]) -> DataFrame:
    """Home and away feature structs per game.

    The feature table is joined on ``game_id`` alone and the two roles are
    picked by a conditional aggregate, so both sides and the game table share
    one hash partitioning by ``game_id`` (no second shuffle per role).
    """
    payload = F.struct(*[F.col(n) for n in names])
    joined = (games.select("game_id", home, away)
              .join(features.select("game_id", entity, *names), "game_id"))
    return joined.groupBy("game_id").agg(
        F.max(F.when(F.col(entity) == F.col(home), payload)).alias("_home"),
        F.max(F.when(F.col(entity) == F.col(away), payload)).alias("_away"))


def _team_side_features(game: DataFrame, team_batting: DataFrame, team_pitching: DataFrame,
                        boxscore: DataFrame, n_chunks: int) -> DataFrame:
    """Team form plus weather change per (team_id, game_id), for teams with
    both a batting and a pitching row in the game."""
    weather = (weather_changes(boxscore, game, team_batting, n_chunks=n_chunks)
               .select("team_id", "game_id", "temp_diff", "wind_diff"))
    return (team_form(team_batting, team_pitching, n_chunks=n_chunks)
            .filter(F.col("has_pitching"))
            .join(weather, ["team_id", "game_id"], "left"))


def matchup_frame(games: DataFrame, game: DataFrame, pitcher_counts: DataFrame,
                  team_batting: DataFrame, team_pitching: DataFrame, boxscore: DataFrame,
                  n_chunks: int | None = None) -> DataFrame:
    """``games`` (one row per game with the matchup keys) extended with home and
    away feature structs: ``ph``/``pa`` for the starters and ``th``/``ta`` for
    the teams.  Games lacking a starter grain row or a team row on either side
    are dropped.
    """
    grain = starter_game_grain(pitcher_counts, game)
    pitchers = starter_features(grain, n_chunks=n_chunks)
    teams = _team_side_features(game, team_batting, team_pitching, boxscore, n_chunks)
    p = _sides(games, pitchers, "pitcher", "home_pitcher", "away_pitcher", PITCHER_FEATURES)
    t = _sides(games, teams, "team_id", "home_team_id", "away_team_id",
               TEAM_FEATURES + ["temp_diff", "wind_diff"])
    p = p.select("game_id", F.col("_home").alias("ph"), F.col("_away").alias("pa"))
    t = t.select("game_id", F.col("_home").alias("th"), F.col("_away").alias("ta"))
    return (games.join(p, "game_id").join(t, "game_id")
            .filter(F.col("ph").isNotNull() & F.col("pa").isNotNull()
                    & F.col("th").isNotNull() & F.col("ta").isNotNull()))


def matchup_diff(game: DataFrame, pitcher_counts: DataFrame, team_batting: DataFrame,
                 team_pitching: DataFrame, boxscore: DataFrame,
                 n_chunks: int | None = None, only: DataFrame | None = None) -> DataFrame:
    """The per-game home-minus-away feature table (26 columns), unordered.

    One row per game with a box score, a starter grain row for both listed
    starters and batting and pitching rows for both teams.  Each difference
    is NULL when either side is NULL; the weather columns are each side's
    own change since its previous game.  ``only`` (``game_id``) restricts the
    result to some games; the history of their pitchers and teams still counts.
    """
    games = (game.join(boxscore.select("game_id", "winner_home_or_away"), "game_id")
             .select(*MATCHUP_KEYS, "local_date", "winner_home_or_away"))
    if only is not None:
        games = games.join(only, "game_id", "left_semi")
        pitchers, teams = (games.select(F.explode(F.array(*pair)).alias(name)).distinct() for name, pair in (
            ("pitcher", ("home_pitcher", "away_pitcher")), ("team_id", ("home_team_id", "away_team_id"))))
        pitcher_counts = pitcher_counts.join(pitchers, "pitcher", "left_semi")
        team_batting, team_pitching = (t.join(teams, "team_id", "left_semi") for t in (team_batting, team_pitching))
    both = matchup_frame(games, game, pitcher_counts, team_batting, team_pitching, boxscore, n_chunks)
    return both.select(
        *MATCHUP_KEYS,
        F.year("local_date").cast("int").alias("Year"),
        *[(F.col(f"ph.{f}") - F.col(f"pa.{f}")).cast("double").alias(n) for n, f in PITCHER_DIFFS],
        *[(F.col(f"th.{f}") - F.col(f"ta.{f}")).cast("double").alias(n) for n, f in TEAM_DIFFS],
        F.col("th.temp_diff").alias("temp_diff_home"), F.col("ta.temp_diff").alias("temp_diff_away"),
        F.col("th.wind_diff").alias("wind_diff_home"), F.col("ta.wind_diff").alias("wind_diff_away"),
        "winner_home_or_away")


# Side-by-side table columns: (output stem, side feature name).
PITCHER_SIDES = [
    ("rolling_k9", "rolling_k9"), ("historic_k9", "historic_k9"), ("rolling_hr9", "rolling_hr9"),
    ("historic_hr9", "historic_hr9"), ("rolling_hits9", "rolling_hits9"),
    ("historic_hits9", "historic_hits9"), ("rolling_oba", "rolling_oba"),
    ("historic_oba", "historic_oba"), ("rolling10_fip", "rolling_fip"),
    ("rolling10_kbb", "rolling_kbb"), ("rolling_whip", "rolling_whip"),
]


def matchup_sides(game: DataFrame, pitcher_counts: DataFrame, team_batting: DataFrame,
                  team_pitching: DataFrame, boxscore: DataFrame, pregame: DataFrame,
                  n_chunks: int | None = None) -> DataFrame:
    """Home and away features side by side per game, with runs allowed, the
    announced start time and weather change; games need a pregame row too."""
    games = (game.join(boxscore.select("game_id", "winner_home_or_away"), "game_id")
             .join(pregame.select("game_id", "start_time", "ampm"), "game_id")
             .select(*MATCHUP_KEYS, "local_date", "winner_home_or_away", "start_time", "ampm"))
    both = matchup_frame(games, game, pitcher_counts, team_batting, team_pitching, boxscore, n_chunks)
    pitcher_cols = []
    for stem, f in PITCHER_SIDES:
        pitcher_cols += [F.col(f"ph.{f}").alias(f"{stem}_home"), F.col(f"pa.{f}").alias(f"{stem}_away")]
    return both.select(
        *MATCHUP_KEYS,
        F.year("local_date").cast("int").alias("Year"),
        *pitcher_cols,
        F.col("th.rolling_bullpen_whip").alias("rolling_bull_whip_home"),
        F.col("ta.rolling_bullpen_whip").alias("rolling_bull_whip_away"),
        F.col("th.rolling_BA").alias("rolling_BA_home"), F.col("ta.rolling_BA").alias("rolling_BA_away"),
        F.col("th.rolling_runs_scored").alias("home_team_rolling_avgrunsScored"),
        F.col("ta.rolling_runs_scored").alias("away_team_rolling_avgrunsScored"),
        F.col("th.rolling_runs_allowed").alias("home_team_rolling_avgrunsAllowed"),
        F.col("ta.rolling_runs_allowed").alias("away_team_rolling_avgrunsAllowed"),
        F.col("th.rolling_win_pct").alias("home_team_win_pct"),
        F.col("ta.rolling_win_pct").alias("away_team_win_pct"),
        "start_time", "ampm",
        F.col("th.temp_diff").alias("temp_diff_home"), F.col("ta.temp_diff").alias("temp_diff_away"),
        F.col("th.wind_diff").alias("wind_diff_home"), F.col("ta.wind_diff").alias("wind_diff_away"),
        "winner_home_or_away")


# ---------------------------------------------------------------- batting averages

def lifetime_batting_average(batter_counts: DataFrame) -> DataFrame:
    """Career hits, at-bats and average per batter; every line counts as often as it occurs."""
    return (batter_counts.groupBy("batter")
            .agg(F.sum(F.col("Hit").cast("long")).alias("hits"),
                 F.sum(F.col("atBat").cast("long")).alias("at_bats"))
            .select("batter", "hits", "at_bats", ratio(F.col("hits"), F.col("at_bats")).alias("batting_average")))


def annual_batting_average(batter_counts: DataFrame, game: DataFrame) -> DataFrame:
    """Hits, at-bats and average per batter and calendar year of the game time.

    Lines of games missing from ``game`` are dropped; a NULL game time gives year NULL.
    No task sorts its lines, and lines of a batter are brought together before
    they are added up, so that a task holds games and sums of its own batters
    alone; a batter with very many lines is still spread over tasks.
    """
    lines = batter_counts.select("game_id", "batter", "Hit", "atBat").join(
        game.select("game_id", F.year("local_date").cast("int").alias("year")).hint("shuffle_hash"), "game_id")
    return (lines.select("batter", "year", "Hit", "atBat").hint("rebalance", "batter").groupBy("batter", "year")
            .agg(F.sum(F.col("Hit").cast("long")).alias("hits"),
                 F.sum(F.col("atBat").cast("long")).alias("at_bats"))
            .select("batter", "year", "hits", "at_bats",
                    ratio(F.col("hits"), F.col("at_bats")).alias("batting_average")))


def collapse_batter_lines(lines: DataFrame) -> DataFrame:
    """Lines with at-bats and a game time, one row per batter and game.

    ``lines`` carries ``batter``, ``game_id``, ``local_date``, ``Hit`` and
    ``atBat``.  Hits and at-bats are summed over every line of the batter in
    the game (repeats included), so later frames see each line as often as
    it occurs.  The sums are combined map-side, so a placeholder batter with
    many lines per game costs no more than any other.
    """
    return (lines.filter((F.col("atBat") > 0) & F.col("local_date").isNotNull())
            .groupBy("batter", "game_id", "local_date")
            .agg(F.sum(F.col("Hit").cast("long")).alias("hits"),
                 F.sum(F.col("atBat").cast("long")).alias("at_bats")))


def batter_game_lines(batter_counts: DataFrame, game: DataFrame) -> DataFrame:
    """Batter lines with at-bats, one row per batter and game, joined to the game time.

    Lines are dealt by game, which serves both the sums per batter and game
    and the join, so each line moves once.
    """
    lines = (batter_counts.filter(F.col("atBat") > 0)
             .select("game_id", "batter", "Hit", "atBat").repartition("game_id")
             .groupBy("batter", "game_id")
             .agg(F.sum(F.col("Hit").cast("long")).alias("hits"),
                  F.sum(F.col("atBat").cast("long")).alias("at_bats")))
    timed = game.filter(F.col("local_date").isNotNull()).select("game_id", "local_date")
    return lines.join(timed, "game_id")


def _rolling_ratio(collapsed: DataFrame, days: int, floor_to_midnight: bool, n_chunks: int) -> DataFrame:
    if floor_to_midnight:
        lower = F.date_sub(F.to_date("local_date"), days).cast("timestamp_ntz")
    else:
        lower = F.col("local_date") - F.make_dt_interval(F.lit(days))
    sums = time_range_sums(collapsed, ["batter"], ["batter", "game_id"], "local_date", lower,
                           {"hits": F.col("hits"), "at_bats": F.col("at_bats")}, carry=["local_date"],
                           n_chunks=n_chunks)
    return sums.select("batter", "game_id", "local_date", ratio(F.col("hits"), F.col("at_bats")).alias("BA"))


def rolling_average_from_lines(lines: DataFrame, days: int = 100, floor_to_midnight: bool = False,
                               n_chunks: int | None = None) -> DataFrame:
    """Trailing batting average from batter lines that already carry the game time."""
    return _rolling_ratio(collapse_batter_lines(lines), days, floor_to_midnight, n_chunks)


def rolling_batting_average(batter_counts: DataFrame, game: DataFrame, days: int = 100,
                            floor_to_midnight: bool = False,
                            n_chunks: int | None = None) -> DataFrame:
    """Each batter's hits over at-bats in the trailing ``days`` days, per game.

    The frame runs from ``local_date - days`` (or, with ``floor_to_midnight``,
    from midnight at the start of the day ``days`` days earlier) up to and
    including ``local_date``; both ends count, as do other games at the same
    instant.  Only lines with at-bats count.  One row per (batter, game_id).
    """
    return _rolling_ratio(batter_game_lines(batter_counts, game), days, floor_to_midnight, n_chunks)


def duplicate_keys(batter_counts: DataFrame, pitcher_counts: DataFrame) -> DataFrame:
    """Player-game keys that occur on more than one line of their table.

    ``n_rows`` counts the lines with the key and ``n_distinct`` the distinct
    lines among them (all columns compared, NULL equal to NULL).  Lines are
    dealt by game, which serves both the count of equal lines and that of a
    key's lines, so each line moves once and a player with many lines spreads
    over the games.
    """
    def report(df: DataFrame, source: str, player: str) -> DataFrame:
        lines = df.repartition("game_id").groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
        per_key = (lines.groupBy("game_id", player)
                   .agg(F.sum("_copies").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct")))
        return per_key.filter(F.col("n_rows") > 1).select(
            F.lit(source).alias("source"), "game_id", F.col(player).alias("player_id"),
            "n_rows", "n_distinct")
    return report(batter_counts, "batter_counts", "batter").unionByName(
        report(pitcher_counts, "pitcher_counts", "pitcher"))


def head_to_head(game: DataFrame, team_batting: DataFrame, n_chunks: int | None = None) -> DataFrame:
    """Per game, the home team's record in all earlier meetings of the same two teams.

    Meetings are games with a batting row for both teams, ordered by
    ``game_id`` within the unordered team pair (either side at home).
    Returns ``game_id``, both team ids, ``prior_meetings``,
    ``home_prior_wins`` and ``home_prior_win_pct`` (NULL before the first
    meeting).  A tied game is a win for neither team.
    """
    wins = team_batting.select("game_id", "team_id", "win")
    games = (game.select("game_id", "home_team_id", "away_team_id")
             .join(wins.select("game_id", F.col("team_id").alias("home_team_id"), F.col("win").alias("home_win")),
                   ["game_id", "home_team_id"])
             .join(wins.select("game_id", F.col("team_id").alias("away_team_id"), F.col("win").alias("away_win")),
                   ["game_id", "away_team_id"]))
    low_home = F.col("home_team_id") <= F.col("away_team_id")
    keyed = games.select(
        "game_id", "home_team_id", "away_team_id",
        F.least("home_team_id", "away_team_id").alias("team_low"),
        F.greatest("home_team_id", "away_team_id").alias("team_high"),
        F.when(low_home, F.col("home_win")).otherwise(F.col("away_win")).cast("long").alias("low_win"),
        F.when(low_home, F.col("away_win")).otherwise(F.col("home_win")).cast("long").alias("high_win"))
    h = trailing_sums(keyed, ["team_low", "team_high"], ["game_id"],
                      {"low": F.col("low_win"), "high": F.col("high_win")}, {"all": None}, n_chunks=n_chunks)
    home_wins = F.when(F.col("home_team_id") == F.col("team_low"), F.col("all__low")).otherwise(F.col("all__high"))
    return h.select("game_id", "home_team_id", "away_team_id", F.col("all__rows").alias("prior_meetings"),
                    F.coalesce(home_wins, F.lit(0)).cast("long").alias("home_prior_wins"),
                    ratio(home_wins, F.col("all__rows")).alias("home_prior_win_pct"))
