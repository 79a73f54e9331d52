"""Runnable feature jobs over a folder of game tables.

Each job takes a session and the folder holding the Parquet tables
(``game``, ``batter_counts``, ``pitcher_counts``, ``team_batting_counts``,
``team_pitching_counts``, ``boxscore``, ``pregame``) and returns a DataFrame.
Jobs that materialise tables write them under
:func:`dugout.session.results_root`, one folder per input folder.

The ``*_SQL`` constants state the same results as plain SQL (window frames
and self-joins over the tables registered under their own names); tests run
them on DuckDB and compare.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.operators import baseball as bb
from dugout.operators.drift import yearly_drift
from dugout.operators.history import materialize
from dugout.operators.schedule import rest_and_streaks
from dugout.operators.stages import RollingBattingAverage
from dugout.operators.upkeep import refresh_matchups
from dugout.session import results_root
from dugout.sources.sinks import overwrite_table, table_exists, write_table_if_absent
from dugout.sources.tables import read_table


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


# ------------------------------------------------------------------ starters

def starter_game_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per starting pitcher and game (repeated and conflicting lines collapsed)."""
    return bb.starter_game_grain(_t(spark, data_dir, "pitcher_counts"), _t(spark, data_dir, "game"))


def _starter_features(spark: SparkSession, data_dir: str) -> DataFrame:
    grain = bb.starter_game_grain(_t(spark, data_dir, "pitcher_counts"), _t(spark, data_dir, "game"))
    return bb.starter_features(grain)


def starter_rolling_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """K/9, HR/9, hits/9, WHIP and opponent average over each starter's previous 11 starts."""
    return _starter_features(spark, data_dir).select("pitcher", "game_id", *bb.ROLLING_RATE_COLUMNS)


def corrected_starter_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """All trailing starter rates by their textbook formulas, free of the current game."""
    return bb.corrected_starter_rates(starter_game_grain(spark, data_dir))


def starter_career_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """K/9, HR/9, hits/9 and opponent average over all of a starter's earlier starts."""
    return _starter_features(spark, data_dir).select("pitcher", "game_id", *bb.CAREER_RATE_COLUMNS)


def starter_fip_kbb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fielding-independent pitching and summed K/BB over the previous 11 starts."""
    return _starter_features(spark, data_dir).select("pitcher", "game_id", *bb.FIP_KBB_COLUMNS)


STARTER_GAME_GRAIN_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY pitcher, game_id
    ORDER BY outsPlayed DESC, atBat DESC, Hit DESC, Walk DESC, Strikeout DESC, Home_Run DESC,
             Hit_By_Pitch DESC, Intent_Walk DESC NULLS LAST, Strikeout_DP DESC, Strikeout_TP DESC) AS rn
  FROM pitcher_counts WHERE startingPitcher = 1)
SELECT r.pitcher, r.game_id, g.local_date, r.outsPlayed, r.atBat, r.Hit, r.Home_Run, r.Walk,
       r.Intent_Walk, r.Hit_By_Pitch, r.Strikeout, r.Strikeout_DP, r.Strikeout_TP
FROM ranked r JOIN game g ON g.game_id = r.game_id
WHERE r.rn = 1
"""

_STARTER_FRAMES_SQL = f"""
WITH grain AS ({STARTER_GAME_GRAIN_SQL}),
framed AS (
  SELECT pitcher, game_id, outsPlayed, atBat,
    sum(CAST(Strikeout + Strikeout_DP + Strikeout_TP AS DOUBLE)) OVER r AS r_k,
    sum(outsPlayed / 3) OVER r AS r_ip,
    sum(CAST(Home_Run AS DOUBLE)) OVER r AS r_hr,
    sum(CAST(Hit AS DOUBLE)) OVER r AS r_hit,
    sum(CAST(Hit + Walk + Intent_Walk AS DOUBLE)) OVER r AS r_hbb,
    sum(CAST(atBat AS DOUBLE)) OVER r AS r_ab,
    sum(CAST(13 * Home_Run + 3 * (Hit_By_Pitch + Walk) - 2 * (Strikeout + Strikeout_DP + Strikeout_TP) AS DOUBLE)) OVER r AS r_fip,
    sum((Strikeout + Strikeout_DP + Strikeout_TP) / nullif(Walk + Intent_Walk, 0)) OVER r AS r_kbb,
    sum(CAST(Strikeout + Strikeout_DP + Strikeout_TP AS DOUBLE)) OVER c AS c_k,
    sum(outsPlayed / 3) OVER c AS c_ip,
    sum(CAST(Home_Run AS DOUBLE)) OVER c AS c_hr,
    sum(CAST(Hit AS DOUBLE)) OVER c AS c_hit,
    sum(CAST(atBat AS DOUBLE)) OVER c AS c_ab
  FROM grain
  WINDOW r AS (PARTITION BY pitcher ORDER BY game_id ROWS BETWEEN 11 PRECEDING AND 1 PRECEDING),
         c AS (PARTITION BY pitcher ORDER BY game_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
"""

STARTER_ROLLING_RATES_SQL = _STARTER_FRAMES_SQL + """
SELECT pitcher, game_id,
  CASE WHEN outsPlayed = 0 THEN 0.0 ELSE 9 * r_k / nullif(r_ip, 0) END AS rolling_k9,
  CASE WHEN outsPlayed = 0 THEN 90 * r_hr ELSE 9 * r_hr / nullif(r_ip, 0) END AS rolling_hr9,
  CASE WHEN outsPlayed = 0 THEN 90 * r_hit ELSE 9 * r_hit / nullif(r_ip, 0) END AS rolling_hits9,
  CASE WHEN outsPlayed = 0 THEN 10 * r_hbb ELSE r_hbb / nullif(r_ip, 0) END AS rolling_whip,
  CASE WHEN atBat = 0 THEN 0.0 ELSE r_hit / nullif(r_ab, 0) END AS rolling_oba
FROM framed
"""

CORRECTED_STARTER_RATES_SQL = f"""
WITH grain AS ({STARTER_GAME_GRAIN_SQL}),
terms AS (
  SELECT *, Strikeout + Strikeout_DP + Strikeout_TP AS k, Walk + Intent_Walk AS bb FROM grain),
framed AS (
  SELECT pitcher, game_id, sum(k) OVER r AS k, sum(outsPlayed) OVER r / 3 AS ip, sum(Home_Run) OVER r AS hr,
    sum(Hit) OVER r AS hit, sum(Hit + bb) OVER r AS hit_bb, sum(atBat) OVER r AS ab, sum(bb) OVER r AS bb,
    sum(13 * Home_Run + 3 * (Hit_By_Pitch + Walk) - 2 * k) OVER r AS fip
  FROM terms WINDOW r AS (PARTITION BY pitcher ORDER BY game_id ROWS BETWEEN 11 PRECEDING AND 1 PRECEDING))
SELECT pitcher, game_id, 9 * k / nullif(ip, 0) AS rolling_k9, 9 * hr / nullif(ip, 0) AS rolling_hr9,
  9 * hit / nullif(ip, 0) AS rolling_hits9, hit_bb / nullif(ip, 0) AS rolling_whip, hit / nullif(ab, 0) AS rolling_oba,
  fip / nullif(ip, 0) + 3.2 AS rolling_fip, k / nullif(bb, 0) AS rolling_kbb
FROM framed
"""

STARTER_CAREER_RATES_SQL = _STARTER_FRAMES_SQL + """
SELECT pitcher, game_id,
  9 * c_k / nullif(c_ip, 0) AS historic_k9,
  9 * c_hr / nullif(c_ip, 0) AS historic_hr9,
  9 * c_hit / nullif(c_ip, 0) AS historic_hits9,
  c_hit / nullif(c_ab, 0) AS historic_oba
FROM framed
"""

STARTER_FIP_KBB_SQL = _STARTER_FRAMES_SQL + """
SELECT pitcher, game_id,
  r_fip / nullif(r_ip + 3.2, 0) AS rolling_fip,
  r_kbb AS rolling_kbb
FROM framed
"""


# ------------------------------------------------------------------ teams

def team_form_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing batting average, runs scored and allowed, win share and bullpen WHIP per team game."""
    return bb.team_form(_t(spark, data_dir, "team_batting_counts"),
                        _t(spark, data_dir, "team_pitching_counts")).drop("has_pitching")


def weather_change_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed temperature and wind per team game and their change since the team's previous game."""
    return bb.weather_changes(_t(spark, data_dir, "boxscore"), _t(spark, data_dir, "game"),
                              _t(spark, data_dir, "team_batting_counts"))


TEAM_FORM_FEATURES_SQL = """
WITH bat AS (
  SELECT team_id, game_id,
    sum(CAST(Hit AS DOUBLE)) OVER t / nullif(sum(CAST(atBat AS DOUBLE)) OVER t, 0) AS rolling_BA,
    avg(CAST(finalScore AS DOUBLE)) OVER t AS rolling_runs_scored,
    avg(CAST(win AS DOUBLE)) OVER w AS rolling_win_pct,
    avg(CAST(opponent_finalScore AS DOUBLE)) OVER a AS rolling_runs_allowed
  FROM team_batting_counts
  WINDOW t AS (PARTITION BY team_id ORDER BY game_id ROWS BETWEEN 11 PRECEDING AND 1 PRECEDING),
         w AS (PARTITION BY team_id ORDER BY game_id ROWS BETWEEN 162 PRECEDING AND 1 PRECEDING),
         a AS (PARTITION BY team_id ORDER BY game_id ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)),
pen AS (
  SELECT team_id, game_id,
    sum(CAST(bullpenWalk + bullpenIntentWalk + bullpenHit AS DOUBLE)) OVER b
      / nullif(sum(bullpenOutsPlayed / 3) OVER b, 0) AS rolling_bullpen_whip
  FROM team_pitching_counts
  WINDOW b AS (PARTITION BY team_id ORDER BY game_id ROWS BETWEEN 21 PRECEDING AND 1 PRECEDING))
SELECT bat.team_id, bat.game_id, rolling_BA, rolling_runs_scored, rolling_win_pct,
       rolling_runs_allowed, rolling_bullpen_whip
FROM bat LEFT JOIN pen ON pen.team_id = bat.team_id AND pen.game_id = bat.game_id
"""

WEATHER_CHANGE_FEATURES_SQL = """
WITH parsed AS (
  SELECT t.team_id, b.game_id,
    CASE WHEN regexp_full_match(trim(replace(b.temp, ' degrees', '')), '[+-]?[0-9]+')
         THEN TRY_CAST(trim(replace(b.temp, ' degrees', '')) AS INTEGER) END AS temp,
    CASE WHEN regexp_full_match(trim(replace(replace(b.wind, 'Indoors', '0'), ' mph', '')), '[+-]?[0-9]+')
         THEN TRY_CAST(trim(replace(replace(b.wind, 'Indoors', '0'), ' mph', '')) AS INTEGER) END AS wind
  FROM boxscore b JOIN game g ON g.game_id = b.game_id
  JOIN team_batting_counts t ON t.game_id = b.game_id)
SELECT team_id, game_id, temp, wind,
  temp - lag(temp) OVER w AS temp_diff,
  wind - lag(wind) OVER w AS wind_diff
FROM parsed
WINDOW w AS (PARTITION BY team_id ORDER BY game_id)
"""


# ------------------------------------------------------------------ matchups

def game_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The raw tables behind the matchup features, by the argument names of ``matchup_diff``."""
    return {
        "game": _t(spark, data_dir, "game"),
        "pitcher_counts": _t(spark, data_dir, "pitcher_counts"),
        "team_batting": _t(spark, data_dir, "team_batting_counts"),
        "team_pitching": _t(spark, data_dir, "team_pitching_counts"),
        "boxscore": _t(spark, data_dir, "boxscore"),
    }


def matchup_table_path(spark: SparkSession, data_dir: str, root: str | None = None) -> str:
    return f"{results_root(spark, data_dir, root)}/final_diff_features"


def build_matchup_table(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write the home-minus-away table ``final_diff_features`` if it is absent and read it back.

    A complete existing table is left as it is, so reruns are cheap and
    consistent.  Reading the written table back also cuts the long lineage of
    windows and joins for the modelling steps that follow.
    """
    path = matchup_table_path(spark, data_dir, root)
    if not table_exists(spark, path):
        write_table_if_absent(bb.matchup_diff(**game_tables(spark, data_dir)).orderBy("game_id"), path)
    return spark.read.parquet(path)


def refresh_matchup_table(spark: SparkSession, path: str, tables: dict[str, DataFrame], late: dict[str, DataFrame]) -> DataFrame:
    """Bring the matchup table saved at ``path`` up to date with rows that arrived late, and tell what changed.

    See :func:`dugout.operators.upkeep.refresh_matchups`.  The new table is
    complete in the checkpoint folder before the saved one is replaced, and
    nothing is written if no row has changed.
    """
    refreshed = materialize(refresh_matchups(spark.read.parquet(path), tables, late))
    if refreshed.filter("change != 'same'").limit(1).count():
        overwrite_table(refreshed.drop("change").orderBy("game_id"), path)
    return refreshed


def matchup_feature_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-game home-minus-away feature table, ordered by ``game_id``."""
    return build_matchup_table(spark, data_dir).orderBy("game_id")


def matchup_side_features(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Home and away features side by side (table ``final_individual_features``)."""
    path = f"{results_root(spark, data_dir, root)}/final_individual_features"
    if not table_exists(spark, path):
        table = bb.matchup_sides(pregame=_t(spark, data_dir, "pregame"), **game_tables(spark, data_dir))
        write_table_if_absent(table.orderBy("game_id"), path)
    return spark.read.parquet(path).orderBy("game_id")


_SIDES_SQL = f"""
WITH
pf AS (
  SELECT r.pitcher, r.game_id, rolling_k9, rolling_hr9, rolling_hits9, rolling_whip, rolling_oba,
         historic_k9, historic_hr9, historic_hits9, historic_oba, rolling_fip, rolling_kbb
  FROM ({STARTER_ROLLING_RATES_SQL}) r
  JOIN ({STARTER_CAREER_RATES_SQL}) c ON c.pitcher = r.pitcher AND c.game_id = r.game_id
  JOIN ({STARTER_FIP_KBB_SQL}) f ON f.pitcher = r.pitcher AND f.game_id = r.game_id),
tf AS (
  SELECT f.*, w.temp_diff, w.wind_diff
  FROM ({TEAM_FORM_FEATURES_SQL}) f
  JOIN team_pitching_counts tp ON tp.team_id = f.team_id AND tp.game_id = f.game_id
  LEFT JOIN ({WEATHER_CHANGE_FEATURES_SQL}) w ON w.team_id = f.team_id AND w.game_id = f.game_id),
joined AS (
  SELECT g.game_id, g.home_team_id, g.away_team_id, g.home_pitcher, g.away_pitcher,
         CAST(year(g.local_date) AS INTEGER) AS Year, b.winner_home_or_away,
         ph.rolling_k9 AS ph_rolling_k9, pa.rolling_k9 AS pa_rolling_k9,
         ph.historic_k9 AS ph_historic_k9, pa.historic_k9 AS pa_historic_k9,
         ph.rolling_hr9 AS ph_rolling_hr9, pa.rolling_hr9 AS pa_rolling_hr9,
         ph.historic_hr9 AS ph_historic_hr9, pa.historic_hr9 AS pa_historic_hr9,
         ph.rolling_hits9 AS ph_rolling_hits9, pa.rolling_hits9 AS pa_rolling_hits9,
         ph.historic_hits9 AS ph_historic_hits9, pa.historic_hits9 AS pa_historic_hits9,
         ph.rolling_oba AS ph_rolling_oba, pa.rolling_oba AS pa_rolling_oba,
         ph.historic_oba AS ph_historic_oba, pa.historic_oba AS pa_historic_oba,
         ph.rolling_whip AS ph_rolling_whip, pa.rolling_whip AS pa_rolling_whip,
         ph.rolling_fip AS ph_rolling_fip, pa.rolling_fip AS pa_rolling_fip,
         ph.rolling_kbb AS ph_rolling_kbb, pa.rolling_kbb AS pa_rolling_kbb,
         th.rolling_BA AS th_rolling_BA, ta.rolling_BA AS ta_rolling_BA,
         th.rolling_bullpen_whip AS th_bullpen, ta.rolling_bullpen_whip AS ta_bullpen,
         th.rolling_runs_scored AS th_runs, ta.rolling_runs_scored AS ta_runs,
         th.rolling_runs_allowed AS th_allowed, ta.rolling_runs_allowed AS ta_allowed,
         th.rolling_win_pct AS th_win, ta.rolling_win_pct AS ta_win,
         th.temp_diff AS temp_diff_home, ta.temp_diff AS temp_diff_away,
         th.wind_diff AS wind_diff_home, ta.wind_diff AS wind_diff_away
  FROM game g
  JOIN boxscore b ON b.game_id = g.game_id
  JOIN pf ph ON ph.game_id = g.game_id AND ph.pitcher = g.home_pitcher
  JOIN pf pa ON pa.game_id = g.game_id AND pa.pitcher = g.away_pitcher
  JOIN tf th ON th.game_id = g.game_id AND th.team_id = g.home_team_id
  JOIN tf ta ON ta.game_id = g.game_id AND ta.team_id = g.away_team_id)
"""

MATCHUP_FEATURE_BUILD_SQL = _SIDES_SQL + """
SELECT game_id, home_team_id, away_team_id, home_pitcher, away_pitcher, Year,
  ph_rolling_k9 - pa_rolling_k9 AS rolling_k9_diff,
  ph_historic_k9 - pa_historic_k9 AS historic_k9_diff,
  ph_rolling_hr9 - pa_rolling_hr9 AS rolling_hr9_diff,
  ph_historic_hr9 - pa_historic_hr9 AS historic_HR9_diff,
  ph_rolling_hits9 - pa_rolling_hits9 AS rolling_hits9_diff,
  ph_historic_hits9 - pa_historic_hits9 AS historic_hits9_diff,
  ph_rolling_oba - pa_rolling_oba AS rolling_oba_diff,
  ph_historic_oba - pa_historic_oba AS historic_oba_diff,
  ph_rolling_whip - pa_rolling_whip AS rolling_whip_diff,
  ph_rolling_fip - pa_rolling_fip AS rolling10_fip_diff,
  ph_rolling_kbb - pa_rolling_kbb AS rolling10_kbb_diff,
  th_rolling_BA - ta_rolling_BA AS rolling_BA_diff,
  th_bullpen - ta_bullpen AS rolling_bullwhip_diff,
  th_runs - ta_runs AS rolling_avgrunsScored_diff,
  th_win - ta_win AS diff_team_win_pct,
  temp_diff_home, temp_diff_away, wind_diff_home, wind_diff_away,
  winner_home_or_away
FROM joined
ORDER BY game_id
"""

MATCHUP_SIDE_FEATURES_SQL = _SIDES_SQL + """
SELECT j.game_id, home_team_id, away_team_id, home_pitcher, away_pitcher, Year,
  ph_rolling_k9 AS rolling_k9_home, pa_rolling_k9 AS rolling_k9_away,
  ph_historic_k9 AS historic_k9_home, pa_historic_k9 AS historic_k9_away,
  ph_rolling_hr9 AS rolling_hr9_home, pa_rolling_hr9 AS rolling_hr9_away,
  ph_historic_hr9 AS historic_hr9_home, pa_historic_hr9 AS historic_hr9_away,
  ph_rolling_hits9 AS rolling_hits9_home, pa_rolling_hits9 AS rolling_hits9_away,
  ph_historic_hits9 AS historic_hits9_home, pa_historic_hits9 AS historic_hits9_away,
  ph_rolling_oba AS rolling_oba_home, pa_rolling_oba AS rolling_oba_away,
  ph_historic_oba AS historic_oba_home, pa_historic_oba AS historic_oba_away,
  ph_rolling_fip AS rolling10_fip_home, pa_rolling_fip AS rolling10_fip_away,
  ph_rolling_kbb AS rolling10_kbb_home, pa_rolling_kbb AS rolling10_kbb_away,
  ph_rolling_whip AS rolling_whip_home, pa_rolling_whip AS rolling_whip_away,
  th_bullpen AS rolling_bull_whip_home, ta_bullpen AS rolling_bull_whip_away,
  th_rolling_BA AS rolling_BA_home, ta_rolling_BA AS rolling_BA_away,
  th_runs AS home_team_rolling_avgrunsScored, ta_runs AS away_team_rolling_avgrunsScored,
  th_allowed AS home_team_rolling_avgrunsAllowed, ta_allowed AS away_team_rolling_avgrunsAllowed,
  th_win AS home_team_win_pct, ta_win AS away_team_win_pct,
  p.start_time, p.ampm,
  temp_diff_home, temp_diff_away, wind_diff_home, wind_diff_away,
  winner_home_or_away
FROM joined j JOIN pregame p ON p.game_id = j.game_id
ORDER BY j.game_id
"""


# ------------------------------------------------------------------ batting

def lifetime_batting_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Career batting average per batter."""
    return bb.lifetime_batting_average(_t(spark, data_dir, "batter_counts"))


def annual_batting_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batting average per batter and calendar year."""
    return bb.annual_batting_average(_t(spark, data_dir, "batter_counts"), _t(spark, data_dir, "game"))


def batting_average_tables(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write the lifetime, annual and trailing-100-day batting average tables.

    ``historic_batting_average``, ``annual_batting_average`` and
    ``rolling_100`` are overwritten; a report of (game_id, batter) lookup
    keys seen more than once is written as ``duplicate_lookup_keys``.  Returns
    ``rolling_100`` read back from storage.
    """
    batter_counts = _t(spark, data_dir, "batter_counts")
    game = _t(spark, data_dir, "game")
    base = results_root(spark, data_dir, root)
    overwrite_table(bb.lifetime_batting_average(batter_counts)
                    .select("batter", F.col("batting_average").alias("ratio")),
                    f"{base}/historic_batting_average")
    overwrite_table(bb.annual_batting_average(batter_counts, game)
                    .select("batter", "year", F.col("batting_average").alias("ratio")),
                    f"{base}/annual_batting_average")
    lookup = batter_counts.filter(F.col("atBat") > 0).join(
        game.filter(F.col("local_date").isNotNull()).select("game_id"), "game_id")
    overwrite_table(lookup.groupBy("game_id", "batter").agg(F.count(F.lit(1)).alias("n_rows"))
                    .filter(F.col("n_rows") > 1), f"{base}/duplicate_lookup_keys")
    overwrite_table(bb.rolling_batting_average(batter_counts, game), f"{base}/rolling_100")
    return spark.read.parquet(f"{base}/rolling_100")


def rolling_batting_transform(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Trailing 100-day batting average (frame floored to midnight) through the saved transform stage.

    Both inputs are kept on disk for reuse; the stage is saved, loaded back
    and applied, sorted by batter and game time.
    """
    batters = _t(spark, data_dir, "batter_counts").select("game_id", "batter", "atBat", "Hit")
    games = _t(spark, data_dir, "game").select("game_id", "local_date")
    batters = batters.persist(StorageLevel.DISK_ONLY)
    games = games.persist(StorageLevel.DISK_ONLY)
    path = f"{results_root(spark, data_dir, root)}/stages/rolling_batting_average"
    RollingBattingAverage(days=100, floorToMidnight=True).write().overwrite().save(path)
    return RollingBattingAverage.load(path).transform(batters.join(games, "game_id"))


ROLLING_BATTING_TRANSFORM_SQL = """
WITH lines AS (
  SELECT b.batter, b.game_id, g.local_date, b.Hit, b.atBat
  FROM batter_counts b JOIN game g ON g.game_id = b.game_id
  WHERE b.atBat > 0 AND g.local_date IS NOT NULL),
targets AS (SELECT DISTINCT batter, game_id, local_date FROM lines)
SELECT t.batter, t.game_id, t.local_date, sum(l.Hit) / nullif(sum(l.atBat), 0) AS BA
FROM targets t JOIN lines l
  ON l.batter = t.batter
 AND l.local_date BETWEEN CAST(CAST(t.local_date AS DATE) - INTERVAL 100 DAY AS TIMESTAMP) AND t.local_date
GROUP BY t.batter, t.game_id, t.local_date
ORDER BY t.batter, t.local_date
"""


def head_to_head_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home team's wins and win share in earlier meetings of the same two teams, per game."""
    return bb.head_to_head(_t(spark, data_dir, "game"), _t(spark, data_dir, "team_batting_counts"))


HEAD_TO_HEAD_RECORD_SQL = """
WITH g AS (
  SELECT g.game_id, g.home_team_id, g.away_team_id, h.win AS home_win, a.win AS away_win,
         least(g.home_team_id, g.away_team_id) AS lo, greatest(g.home_team_id, g.away_team_id) AS hi
  FROM game g
  JOIN team_batting_counts h ON h.game_id = g.game_id AND h.team_id = g.home_team_id
  JOIN team_batting_counts a ON a.game_id = g.game_id AND a.team_id = g.away_team_id),
f AS (
  SELECT *, count(*) OVER w AS prior_meetings,
         sum(CASE WHEN home_team_id = lo THEN home_win ELSE away_win END) OVER w AS low_wins,
         sum(CASE WHEN home_team_id = lo THEN away_win ELSE home_win END) OVER w AS high_wins
  FROM g WINDOW w AS (PARTITION BY lo, hi ORDER BY game_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT game_id, home_team_id, away_team_id, prior_meetings,
       CAST(coalesce(CASE WHEN home_team_id = lo THEN low_wins ELSE high_wins END, 0) AS BIGINT) AS home_prior_wins,
       (CASE WHEN home_team_id = lo THEN low_wins ELSE high_wins END) / nullif(prior_meetings, 0) AS home_prior_win_pct
FROM f
"""


def rest_and_streak_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rest, recent load, streak, road trip and the starter's rest, per team and game."""
    return rest_and_streaks(_t(spark, data_dir, "game"), _t(spark, data_dir, "team_batting_counts"), starter_game_grain(spark, data_dir))


REST_AND_STREAK_FEATURES_SQL = f"""
WITH grain AS ({STARTER_GAME_GRAIN_SQL}),
sides AS (
  SELECT game_id, local_date, home_team_id AS team_id, home_pitcher AS pitcher, 1 AS home FROM game WHERE local_date IS NOT NULL AND home_team_id <> away_team_id
  UNION ALL
  SELECT game_id, local_date, away_team_id, away_pitcher, 0 FROM game WHERE local_date IS NOT NULL AND home_team_id <> away_team_id),
numbered AS (
  SELECT s.*, coalesce(sign(b.finalScore - b.opponent_finalScore), 0) AS result,
    row_number() OVER (PARTITION BY s.team_id ORDER BY s.local_date, s.game_id) AS i
  FROM sides s LEFT JOIN team_batting_counts b ON b.game_id = s.game_id AND b.team_id = s.team_id)
SELECT t.game_id, t.team_id,
  CAST(date_diff('day', CAST(p.local_date AS DATE), CAST(t.local_date AS DATE)) AS INTEGER) AS rest_days,
  (SELECT count(*) FROM numbered o WHERE o.team_id = t.team_id AND o.i < t.i
     AND date_diff('day', CAST(o.local_date AS DATE), CAST(t.local_date AS DATE)) <= 7) AS games_last_7_days,
  CAST(coalesce(p.result, 0) * (t.i - 1 - coalesce(
     (SELECT max(o.i) FROM numbered o WHERE o.team_id = t.team_id AND o.i < t.i AND o.result <> p.result), 0)) AS INTEGER) AS streak,
  t.i - coalesce((SELECT max(o.i) FROM numbered o WHERE o.team_id = t.team_id AND o.i <= t.i AND o.home = 1), 0) AS road_games,
  CAST(date_diff('day', CAST((SELECT max(g.local_date) FROM grain g WHERE g.pitcher = t.pitcher AND g.local_date < t.local_date) AS DATE),
                 CAST(t.local_date AS DATE)) AS INTEGER) AS starter_rest_days
FROM numbered t LEFT JOIN numbered p ON p.team_id = t.team_id AND p.i = t.i - 1
"""


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each matchup feature's values in one season depart from all other seasons."""
    return yearly_drift(build_matchup_table(spark, data_dir), bb.MATCHUP_FEATURES)


FEATURE_DRIFT_REPORT_SQL = f"""
WITH long AS (
  SELECT Year, unnest({bb.MATCHUP_FEATURES}) AS feature, unnest([{", ".join(f"CAST({f} AS DOUBLE)" for f in bb.MATCHUP_FEATURES)}]) AS v
  FROM ({MATCHUP_FEATURE_BUILD_SQL}) WHERE Year IS NOT NULL),
sides AS (
  SELECT y.Year, l.feature, l.v, l.Year = y.Year AS own, coalesce(round(l.v / nullif(max(abs(l.v)) OVER (PARTITION BY l.feature), 0), 9), 0) AS place
  FROM (SELECT DISTINCT Year FROM long) y, long l),
stats AS (
  SELECT Year, feature, count(*) FILTER (own) AS n, count(*) FILTER (NOT own) AS n_other, count(v) FILTER (own) AS m, count(v) FILTER (NOT own) AS m_other,
    avg(v) FILTER (own) - avg(v) FILTER (NOT own) AS shift, stddev_pop(v) FILTER (NOT own) AS spread
  FROM sides GROUP BY ALL),
below AS (
  SELECT Year, feature, count(*) FILTER (own) OVER w AS a, count(*) FILTER (NOT own) OVER w AS b FROM sides WHERE v IS NOT NULL
  WINDOW w AS (PARTITION BY Year, feature ORDER BY place RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT s.Year, s.feature, s.n, s.n_other, (s.n - s.m) / nullif(s.n, 0), (s.n_other - s.m_other) / nullif(s.n_other, 0),
  s.shift / nullif(s.spread, 0), max(abs(b.a / nullif(s.m, 0) - b.b / nullif(s.m_other, 0)))
FROM stats s LEFT JOIN below b ON b.Year = s.Year AND b.feature = s.feature
GROUP BY ALL
"""


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player-game keys seen on more than one line of the batter or pitcher tables."""
    return bb.duplicate_keys(_t(spark, data_dir, "batter_counts"), _t(spark, data_dir, "pitcher_counts"))


LIFETIME_BATTING_AVERAGE_SQL = """
SELECT batter, CAST(sum(Hit) AS BIGINT) AS hits, CAST(sum(atBat) AS BIGINT) AS at_bats,
       sum(Hit) / nullif(sum(atBat), 0) AS batting_average
FROM batter_counts GROUP BY batter
"""

ANNUAL_BATTING_AVERAGE_SQL = """
SELECT b.batter, CAST(year(g.local_date) AS INTEGER) AS year,
       CAST(sum(b.Hit) AS BIGINT) AS hits, CAST(sum(b.atBat) AS BIGINT) AS at_bats,
       sum(b.Hit) / nullif(sum(b.atBat), 0) AS batting_average
FROM batter_counts b JOIN game g ON g.game_id = b.game_id
GROUP BY b.batter, year(g.local_date)
"""

# The trailing 100-day average as a self-join of the qualifying lines.
BATTING_AVERAGE_TABLES_SQL = """
WITH lines AS (
  SELECT b.batter, b.game_id, g.local_date, b.Hit, b.atBat
  FROM batter_counts b JOIN game g ON g.game_id = b.game_id
  WHERE b.atBat > 0 AND g.local_date IS NOT NULL),
targets AS (SELECT DISTINCT batter, game_id, local_date FROM lines)
SELECT t.batter, t.game_id, t.local_date,
       sum(l.Hit) / nullif(sum(l.atBat), 0) AS BA
FROM targets t JOIN lines l
  ON l.batter = t.batter
 AND l.local_date BETWEEN t.local_date - INTERVAL 100 DAY AND t.local_date
GROUP BY t.batter, t.game_id, t.local_date
"""

DUPLICATE_KEY_REPORT_SQL = """
WITH b AS (
  SELECT game_id, batter AS player_id, sum(c) AS n_rows, count(*) AS n_distinct
  FROM (SELECT game_id, batter, team_id, homeTeam, atBat, Hit, Home_Run, Walk, Strikeout,
               count(*) AS c
        FROM batter_counts GROUP BY ALL)
  GROUP BY game_id, batter),
p AS (
  SELECT game_id, pitcher AS player_id, sum(c) AS n_rows, count(*) AS n_distinct
  FROM (SELECT game_id, pitcher, team_id, homeTeam, startingPitcher, outsPlayed, atBat, Hit,
               Home_Run, Walk, Intent_Walk, Hit_By_Pitch, Strikeout, Strikeout_DP, Strikeout_TP,
               count(*) AS c
        FROM pitcher_counts GROUP BY ALL)
  GROUP BY game_id, pitcher)
SELECT 'batter_counts' AS source, game_id, player_id, CAST(n_rows AS BIGINT) AS n_rows,
       CAST(n_distinct AS BIGINT) AS n_distinct FROM b WHERE n_rows > 1
UNION ALL
SELECT 'pitcher_counts', game_id, player_id, CAST(n_rows AS BIGINT), CAST(n_distinct AS BIGINT)
FROM p WHERE n_rows > 1
"""
