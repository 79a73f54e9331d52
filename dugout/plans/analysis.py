"""Runnable profiling, association, ranking and screening jobs on the analysis tables.

The three flat analysis tables each carry a response: ``passengers``
(0/1 ``survived``), ``meal_checks`` (continuous ``tip``) and
``flower_measurements`` (three-class ``species``).  Each job applies a
generic operator from :mod:`dugout.operators` with that table's natural
parameters; the operators themselves take any DataFrame, column list and
response.  ``*_SQL`` constants state the same results in SQL over the tables
registered under their own names.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.operators import association as assoc
from dugout.operators import distributions as dist
from dugout.operators import profile as prof
from dugout.operators import ranking as rank
from dugout.operators import screening as screen
from dugout.session import results_root
from dugout.sources.sinks import overwrite_table
from dugout.sources.tables import read_table

PASSENGER_COLUMNS = ["survived", "pclass", "sex", "age", "sibsp", "parch", "fare", "embarked", "class"]
PASSENGER_PREDICTORS = ["pclass", "sex", "age", "sibsp", "parch", "fare", "embarked"]
PASSENGER_CONTINUOUS = ["age", "fare", "sibsp", "parch"]
PASSENGER_CATEGORICAL = ["pclass", "sex", "embarked"]
MEAL_PREDICTORS = ["total_bill", "size", "sex", "smoker", "day", "time"]
FLOWER_MEASURES = ["sepal_length", "sepal_width", "petal_length", "petal_width"]


def passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "passengers")


def meal_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "meal_checks")


def flowers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flower_measurements")


# ------------------------------------------------------------------ profiling

def column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Role (continuous or categorical) and binary flag of every passenger column."""
    return prof.column_roles(passengers(spark, data_dir), PASSENGER_COLUMNS)


def binary_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passenger sex coded 0/1 in sorted order."""
    return prof.binary_encode(passengers(spark, data_dir).select("passenger_id", "sex"), "sex")


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Port of embarkation coded by its rank among the sorted levels."""
    return prof.label_encode(passengers(spark, data_dir).select("passenger_id", "embarked"), "embarked")


def equal_width_bins_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total bill in ten left-closed equal-width bins (1..10, the maximum in 11)."""
    return prof.bins_left(meal_checks(spark, data_dir).select("check_id", "total_bill"), "total_bill")


def equal_width_bins_right(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total bill in ten right-closed equal-width bins (0..9) with their edges."""
    return prof.bins_right(meal_checks(spark, data_dir).select("check_id", "total_bill"), "total_bill")


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flower measurements standardised with the population deviation."""
    return prof.standard_scale(flowers(spark, data_dir).select("sample_id", *FLOWER_MEASURES), FLOWER_MEASURES)


def column_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of the numeric meal-check columns."""
    return prof.describe(meal_checks(spark, data_dir), ["tip", "total_bill", "size"])


def column_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upper quartile (with mean, minimum and maximum) of each flower measurement."""
    return prof.column_quantiles(flowers(spark, data_dir), FLOWER_MEASURES, [0.75])


def approx_column_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch quantiles of the count columns of the pitcher-line table (rank error 0.001)."""
    lines = read_table(spark, data_dir, "pitcher_counts")
    out = prof.approx_quantiles(lines, ["outsPlayed", "atBat", "Hit", "Walk", "Strikeout"],
                                [0.01, 0.25, 0.5, 0.75, 0.99], rel_error=0.001)
    return out.select("column_name", "probability", F.col("value").cast("int").alias("value"), "n")


def distinct_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Levels and their counts for the categorical passenger columns."""
    return prof.level_counts(passengers(spark, data_dir), ["pclass", "sex", "embarked", "class"])


def contingency_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sex by port of embarkation, empty cells included."""
    return prof.contingency(passengers(spark, data_dir), "sex", "embarked")


# ------------------------------------------------------------------ distributions

def box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box statistics of petal length per species."""
    return dist.box_summary(flowers(spark, data_dir), "species", "petal_length")


def violin_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kernel density of sepal width per species on 50 grid points."""
    return dist.violin_density(flowers(spark, data_dir), "species", "sepal_width", 50)


def density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """2-D histogram of total bill and tip with both marginals."""
    return dist.density_grid(meal_checks(spark, data_dir), "total_bill", "tip")


def scatter_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-species 2-D bin counts for every pair of flower measurements."""
    return dist.scatter_summary(flowers(spark, data_dir), FLOWER_MEASURES, "species")


def fitted_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares trend of tip on total bill, per check."""
    return dist.fitted_curve(meal_checks(spark, data_dir), "check_id", "total_bill", "tip")


def fitted_logistic_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic trend of survival on fare, per passenger."""
    return dist.fitted_logistic_curve(passengers(spark, data_dir), "passenger_id", "fare", "survived")


def predictor_response_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart summaries of every passenger predictor against survival, chosen by roles."""
    df = rank.complete_rows(passengers(spark, data_dir), PASSENGER_PREDICTORS + ["survived"])
    roles = {k: v["role"] for k, v in prof.roles_of(df, PASSENGER_PREDICTORS + ["survived"]).items()}
    return dist.predictor_response_profile(df, PASSENGER_PREDICTORS, "survived", roles)


# ------------------------------------------------------------------ association

def pearson_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return assoc.pearson_pairs(passengers(spark, data_dir), PASSENGER_CONTINUOUS)


def pearson_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return assoc.pearson_matrix(passengers(spark, data_dir), PASSENGER_CONTINUOUS)


def point_biserial(spark: SparkSession, data_dir: str) -> DataFrame:
    return assoc.point_biserial(passengers(spark, data_dir), "sex", PASSENGER_CONTINUOUS)


def correlation_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return assoc.correlation_ratio(passengers(spark, data_dir), PASSENGER_CATEGORICAL, PASSENGER_CONTINUOUS)


def eta_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return assoc.eta_matrix(passengers(spark, data_dir), PASSENGER_CATEGORICAL, PASSENGER_CONTINUOUS)


def chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    return assoc.chi_square(passengers(spark, data_dir), PASSENGER_CATEGORICAL)


def cramers_v(spark: SparkSession, data_dir: str) -> DataFrame:
    return assoc.cramers_v(passengers(spark, data_dir), PASSENGER_CATEGORICAL)


def tschuprows_t(spark: SparkSession, data_dir: str) -> DataFrame:
    return assoc.tschuprows_t(passengers(spark, data_dir), PASSENGER_CATEGORICAL)


def cont_cat_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return assoc.cont_cat_pairs(passengers(spark, data_dir), PASSENGER_CONTINUOUS, PASSENGER_CATEGORICAL)


def cat_cat_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return assoc.cat_cat_pairs(passengers(spark, data_dir), PASSENGER_CATEGORICAL)


def cramers_v_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return assoc.cramers_v_matrix(passengers(spark, data_dir), PASSENGER_CATEGORICAL)


# ------------------------------------------------------------------ ranking

def univariate_ols(spark: SparkSession, data_dir: str) -> DataFrame:
    return rank.univariate_ols(meal_checks(spark, data_dir), ["total_bill", "size"], "tip")


def univariate_logit(spark: SparkSession, data_dir: str) -> DataFrame:
    return rank.univariate_logit(passengers(spark, data_dir), PASSENGER_CONTINUOUS, "survived")


def mean_response_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    return rank.mean_response_bins(meal_checks(spark, data_dir), "total_bill", "tip")


def dmr_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return rank.dmr_scores(meal_checks(spark, data_dir), MEAL_PREDICTORS, "tip")


def corrected_dmr_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Difference with mean of response per predictor of the tip, with true bin weights."""
    return screen.corrected_dmr_scores(meal_checks(spark, data_dir), MEAL_PREDICTORS, "tip")


def forest_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    return rank.forest_importance(passengers(spark, data_dir), PASSENGER_PREDICTORS, "survived")


def predictor_ranking_report(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Rank the passenger predictors against survival and write the ranking table."""
    ranking = rank.rank_predictors(passengers(spark, data_dir), PASSENGER_PREDICTORS, "survived")
    overwrite_table(ranking, f"{results_root(spark, data_dir, root)}/passenger_predictor_ranking")
    return ranking


# ------------------------------------------------------------------ screening

def screen_cont_cont(spark: SparkSession, data_dir: str) -> DataFrame:
    return screen.screen_cont_cont(passengers(spark, data_dir), PASSENGER_CONTINUOUS, "survived")


def screen_cont_cat(spark: SparkSession, data_dir: str) -> DataFrame:
    return screen.screen_cont_cat(passengers(spark, data_dir), PASSENGER_CONTINUOUS, PASSENGER_CATEGORICAL,
                                  "survived")


def screen_cat_cat(spark: SparkSession, data_dir: str) -> DataFrame:
    return screen.screen_cat_cat(passengers(spark, data_dir), PASSENGER_CATEGORICAL, "survived")


def dmr2d_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return screen.dmr2d_grid(passengers(spark, data_dir), PASSENGER_CONTINUOUS, PASSENGER_CATEGORICAL, "survived")


def pair_interaction_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return screen.pair_interaction_scores(passengers(spark, data_dir), PASSENGER_CONTINUOUS,
                                          PASSENGER_CATEGORICAL, "survived")


def pair_screening_report(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Roles, pair associations, matrices and 2-D screens of the passenger predictors.

    Writes each of the nine tables under the result folder and returns an
    index of them: one row per table with its name, family and row count.
    """
    from dugout.plans.reports import pair_screening
    return pair_screening(passengers(spark, data_dir), PASSENGER_PREDICTORS, "survived",
                          f"{results_root(spark, data_dir, root)}/passenger_pair_screening")


# ------------------------------------------------------------------ the same results stated in SQL

def _nan_free(c: str, double: bool) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END" if double else c


COLUMN_ROLES_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, CAST(count(DISTINCT {_nan_free(c, c in ('age', 'fare'))}) AS BIGINT) AS n_distinct,
  CASE WHEN {'TRUE' if c not in ('sex', 'embarked', 'class') else 'FALSE'}
        AND count(DISTINCT {_nan_free(c, c in ('age', 'fare'))}) > 5 THEN 'continuous' ELSE 'categorical' END AS role,
  count(DISTINCT {_nan_free(c, c in ('age', 'fare'))}) = 2 AS is_binary
FROM passengers""" for c in PASSENGER_COLUMNS)

BINARY_ENCODE_SQL = """
WITH lv AS (SELECT count(DISTINCT sex) AS k, min(sex) AS lo, max(sex) AS hi FROM passengers)
SELECT passenger_id, sex,
       CASE WHEN lv.k = 2 AND sex IS NOT NULL THEN CAST(sex = lv.hi AS INTEGER) END AS code
FROM passengers, lv
"""

LABEL_ENCODE_SQL = """
WITH lv AS (
  SELECT embarked, CAST(row_number() OVER (ORDER BY embarked) - 1 AS INTEGER) AS code
  FROM (SELECT DISTINCT embarked FROM passengers WHERE embarked IS NOT NULL))
SELECT p.passenger_id, p.embarked, lv.code
FROM passengers p LEFT JOIN lv ON lv.embarked = p.embarked
"""

_EDGES = """
edges AS (
  SELECT i, CASE WHEN i = 10 THEN s.hi ELSE i * ((s.hi - s.lo) / 10) + s.lo END AS e
  FROM range(0, 11) r(i), s)
"""

EQUAL_WIDTH_BINS_LEFT_SQL = f"""
WITH s AS (SELECT min(total_bill) AS lo, max(total_bill) AS hi FROM meal_checks),
{_EDGES}
SELECT m.check_id, m.total_bill,
  CASE WHEN m.total_bill IS NOT NULL
       THEN CAST((SELECT count(*) FROM edges WHERE e <= m.total_bill) AS INTEGER) END AS bin
FROM meal_checks m
"""

EQUAL_WIDTH_BINS_RIGHT_SQL = f"""
WITH s AS (SELECT min(total_bill) AS lo, max(total_bill) AS hi FROM meal_checks),
{_EDGES},
b AS (
  SELECT m.check_id, m.total_bill,
    CASE WHEN m.total_bill IS NOT NULL THEN CAST(
      (SELECT count(*) FROM edges WHERE i BETWEEN 1 AND 9 AND e < m.total_bill) AS INTEGER) END AS bin
  FROM meal_checks m)
SELECT b.check_id, b.total_bill, b.bin,
  CASE WHEN b.bin = 0 THEN s.lo - 0.001 * (s.hi - s.lo) ELSE lo_e.e END AS lower,
  hi_e.e AS upper
FROM b CROSS JOIN s
LEFT JOIN edges lo_e ON lo_e.i = b.bin
LEFT JOIN edges hi_e ON hi_e.i = b.bin + 1
"""

STANDARD_SCALE_SQL = "WITH s AS (SELECT " + ", ".join(
    f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in FLOWER_MEASURES) + " FROM flower_measurements)\n" + \
    "SELECT sample_id, " + ", ".join(
        f"CASE WHEN {c} IS NULL THEN NULL WHEN s_{c} = 0 THEN 0.0 ELSE ({c} - m_{c}) / s_{c} END AS {c}"
        for c in FLOWER_MEASURES) + " FROM flower_measurements, s"

COLUMN_DESCRIBE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(v) AS n, avg(v) AS mean,
  CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std, min(v) AS min,
  quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM (SELECT CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END AS v FROM meal_checks)"""
    for c in ["tip", "total_bill", "size"])

COLUMN_QUANTILES_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, CAST(0.75 AS DOUBLE) AS probability, quantile_cont({c}, 0.75) AS value,
  avg({c}) AS mean, min({c}) AS min, max({c}) AS max FROM flower_measurements""" for c in FLOWER_MEASURES)

DISTINCT_LEVEL_COUNTS_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS n
FROM passengers WHERE {c} IS NOT NULL GROUP BY {c}""" for c in ["pclass", "sex", "embarked", "class"])

CONTINGENCY_COUNTS_SQL = """
WITH rows AS (SELECT sex AS x, embarked AS y FROM passengers WHERE sex IS NOT NULL AND embarked IS NOT NULL),
xs AS (SELECT DISTINCT x FROM rows), ys AS (SELECT DISTINCT y FROM rows),
obs AS (SELECT x, y, count(*) AS n FROM rows GROUP BY x, y)
SELECT xs.x, ys.y, CAST(coalesce(obs.n, 0) AS BIGINT) AS n
FROM xs CROSS JOIN ys LEFT JOIN obs ON obs.x = xs.x AND obs.y = ys.y
"""

BOX_SUMMARY_SQL = """
WITH r AS (SELECT species, CAST(petal_length AS DOUBLE) AS v FROM flower_measurements
           WHERE species IS NOT NULL AND petal_length IS NOT NULL),
q AS (SELECT species, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM r GROUP BY species)
SELECT q.species, count(*) AS n, q.q1, q.median, q.q3,
  min(CASE WHEN v >= q.q1 - 1.5 * (q.q3 - q.q1) THEN v END) AS lower_whisker,
  max(CASE WHEN v <= q.q3 + 1.5 * (q.q3 - q.q1) THEN v END) AS upper_whisker,
  CAST(sum(CASE WHEN v < q.q1 - 1.5 * (q.q3 - q.q1) OR v > q.q3 + 1.5 * (q.q3 - q.q1) THEN 1 ELSE 0 END) AS BIGINT) AS n_outliers
FROM r JOIN q ON q.species = r.species
GROUP BY q.species, q.q1, q.median, q.q3
"""

VIOLIN_DENSITY_SQL = """
WITH r AS (SELECT species, sepal_width AS v FROM flower_measurements
           WHERE species IS NOT NULL AND sepal_width IS NOT NULL),
g AS (SELECT species, count(*) AS n, stddev_samp(v) AS s, min(v) AS lo, max(v) AS hi
      FROM r GROUP BY species HAVING count(DISTINCT v) >= 2),
pts AS (SELECT g.*, k, lo + k * (hi - lo) / 49.0 AS x, 1.06 * s * pow(n, -0.2) AS h
        FROM g, range(0, 50) t(k))
SELECT pts.species, CAST(pts.k AS INTEGER) AS k, pts.x,
  sum(exp(-0.5 * pow((pts.x - r.v) / pts.h, 2))) / (pts.n * pts.h * sqrt(2 * pi())) AS density
FROM pts JOIN r ON r.species = pts.species
GROUP BY pts.species, pts.k, pts.x, pts.n, pts.h
"""

_RIGHT_BIN = """CAST((SELECT count(*) FROM range(1, 10) e(i)
    WHERE i * (({hi} - {lo}) / 10) + {lo} < {x}) AS INTEGER)"""

DENSITY_GRID_SQL = f"""
WITH r AS (SELECT total_bill AS x, tip AS y FROM meal_checks WHERE total_bill IS NOT NULL AND tip IS NOT NULL),
s AS (SELECT min(x) AS xl, max(x) AS xh, min(y) AS yl, max(y) AS yh FROM r),
b AS (SELECT {_RIGHT_BIN.format(hi='s.xh', lo='s.xl', x='r.x')} AS x_bin,
             {_RIGHT_BIN.format(hi='s.yh', lo='s.yl', x='r.y')} AS y_bin FROM r, s)
SELECT 'cell' AS kind, x_bin, y_bin, count(*) AS n FROM b GROUP BY x_bin, y_bin
UNION ALL SELECT 'x', x_bin, NULL, count(*) FROM b GROUP BY x_bin
UNION ALL SELECT 'y', NULL, y_bin, count(*) FROM b GROUP BY y_bin
"""

SCATTER_SUMMARY_SQL = "WITH s AS (SELECT " + ", ".join(
    f"min({c}) AS l_{c}, max({c}) AS h_{c}" for c in FLOWER_MEASURES) + " FROM flower_measurements),\n" + \
    "b AS (SELECT species, " + ", ".join(
        f"CASE WHEN {c} IS NOT NULL THEN " + _RIGHT_BIN.format(hi=f"s.h_{c}", lo=f"s.l_{c}", x=c) + f" END AS b_{c}"
        for c in FLOWER_MEASURES) + " FROM flower_measurements, s WHERE species IS NOT NULL)\n" + \
    " UNION ALL ".join(
        f"SELECT '{a}' AS column_x, '{b}' AS column_y, species, b_{a} AS x_bin, b_{b} AS y_bin, count(*) AS n "
        f"FROM b WHERE b_{a} IS NOT NULL AND b_{b} IS NOT NULL GROUP BY species, b_{a}, b_{b}"
        for a, b in combinations(FLOWER_MEASURES, 2))

FITTED_CURVE_SQL = """
WITH c AS (SELECT regr_slope(tip, total_bill) AS b, regr_intercept(tip, total_bill) AS a,
                  regr_sxx(tip, total_bill) AS sxx FROM meal_checks)
SELECT check_id, total_bill, CASE WHEN total_bill IS NOT NULL AND sxx > 0 THEN a + b * total_bill END AS fitted
FROM meal_checks, c
"""

_PAIRS_CONT = list(combinations(PASSENGER_CONTINUOUS, 2))


def _pearson_sql(a: str, b: str) -> str:
    return f"""(SELECT CASE WHEN count(*) >= 2 AND var_pop({a}) > 0 AND var_pop({b}) > 0
      THEN covar_pop({a}, {b}) / sqrt(var_pop({a}) * var_pop({b})) END
    FROM passengers WHERE {a} IS NOT NULL AND {b} IS NOT NULL)"""


PEARSON_PAIRS_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS predictor_1, '{b}' AS predictor_2, {_pearson_sql(a, b)} AS r" for a, b in _PAIRS_CONT)

PEARSON_MATRIX_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS row_name, '{b}' AS col_name, {_pearson_sql(a, b)} AS value"
    for a in PASSENGER_CONTINUOUS for b in PASSENGER_CONTINUOUS)

POINT_BISERIAL_SQL = "WITH lv AS (SELECT max(sex) AS hi FROM passengers), c AS (SELECT CAST(sex = lv.hi AS DOUBLE) AS code, * FROM passengers, lv WHERE sex IS NOT NULL)\n" + " UNION ALL ".join(
    f"""SELECT 'sex' AS binary_column, '{x}' AS continuous_column,
  (SELECT CASE WHEN var_pop(code) > 0 AND var_pop({x}) > 0
     THEN covar_pop(code, {x}) / sqrt(var_pop(code) * var_pop({x})) END FROM c WHERE {x} IS NOT NULL) AS r"""
    for x in PASSENGER_CONTINUOUS)


def _eta_sql(cat: str, x: str) -> str:
    rows = f"(SELECT {cat} AS g, CAST({x} AS DOUBLE) AS v FROM passengers WHERE {cat} IS NOT NULL AND {x} IS NOT NULL)"
    return f"""(WITH r AS {rows}, o AS (SELECT avg(v) AS m, count(*) AS n FROM r),
      b AS (SELECT sum(gn * pow(gm - o.m, 2)) AS between FROM (SELECT count(*) AS gn, avg(v) AS gm FROM r GROUP BY g), o),
      t AS (SELECT sum(pow(v - o.m, 2)) AS total FROM r, o)
    SELECT CASE WHEN o.n = 0 THEN NULL WHEN b.between <= 1e-12 * t.total OR b.between = 0 THEN 0.0
                ELSE sqrt(b.between / t.total) END FROM o, b, t)"""


CORRELATION_RATIO_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS categorical, '{x}' AS continuous, {_eta_sql(c, x)} AS eta"
    for c in PASSENGER_CATEGORICAL for x in PASSENGER_CONTINUOUS)

ETA_MATRIX_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS categorical, '{x}' AS continuous, {_eta_sql(c, x)} AS value"
    for c in PASSENGER_CATEGORICAL for x in PASSENGER_CONTINUOUS)


def _filled(c: str) -> str:
    return f"coalesce(CAST({c} AS VARCHAR), '0')" if c in ("sex", "embarked") else f"CAST(coalesce({c}, 0) AS VARCHAR)"


def _chi_sql(a: str, b: str) -> str:
    """chi2, Yates chi2, N, r, c of the filled-in crosstab of a and b, all cells included."""
    return f"""
  SELECT '{a}' AS column_1, '{b}' AS column_2, n, r, c, (r - 1) * (c - 1) AS dof, chi2,
         CASE WHEN r = 2 AND c = 2 THEN chi2_yates ELSE chi2 END AS chi2_yates
  FROM (
    WITH t AS (SELECT {_filled(a)} AS x, {_filled(b)} AS y FROM passengers),
    xs AS (SELECT x, count(*) AS rt FROM t GROUP BY x), ys AS (SELECT y, count(*) AS ct FROM t GROUP BY y),
    tot AS (SELECT count(*) AS n FROM t),
    o AS (SELECT x, y, count(*) AS o FROM t GROUP BY x, y),
    cells AS (SELECT xs.x, ys.y, xs.rt * ys.ct * 1.0 / tot.n AS e, coalesce(o.o, 0) AS o
              FROM xs CROSS JOIN ys CROSS JOIN tot LEFT JOIN o ON o.x = xs.x AND o.y = ys.y)
    SELECT (SELECT n FROM tot) AS n, CAST((SELECT count(*) FROM xs) AS INTEGER) AS r,
           CAST((SELECT count(*) FROM ys) AS INTEGER) AS c,
           sum(pow(o - e, 2) / e) AS chi2,
           sum(pow(abs(o - e) - least(0.5, abs(o - e)), 2) / e) AS chi2_yates
    FROM cells)"""


_PAIRS_CAT = list(combinations(PASSENGER_CATEGORICAL, 2))
CHI_SQUARE_SQL = " UNION ALL ".join(_chi_sql(a, b) for a, b in _PAIRS_CAT)

_ASSOC_SQL = f"""
WITH s AS ({CHI_SQUARE_SQL}),
p AS (SELECT *, greatest(0, chi2 / n - (r - 1) * (c - 1) / (n - 1.0)) AS phi2,
             r - pow(r - 1, 2) / (n - 1.0) AS r2, c - pow(c - 1, 2) / (n - 1.0) AS c2 FROM s)
"""

CRAMERS_V_SQL = _ASSOC_SQL + """
SELECT column_1, column_2,
  CASE WHEN least(r2 - 1, c2 - 1) > 0 THEN sqrt(phi2 / least(r2 - 1, c2 - 1)) END AS v_corrected,
  CASE WHEN least(r - 1, c - 1) > 0 THEN sqrt((chi2_yates / n) / least(r - 1, c - 1)) END AS v_plain
FROM p
"""

TSCHUPROWS_T_SQL = _ASSOC_SQL + """
SELECT column_1, column_2,
  CASE WHEN r2 - 1 > 0 AND c2 - 1 > 0 THEN sqrt(phi2 / sqrt((r2 - 1) * (c2 - 1))) END AS t_corrected,
  CASE WHEN (r - 1) * (c - 1) > 0 THEN sqrt((chi2_yates / n) / sqrt((r - 1) * (c - 1))) END AS t_plain
FROM p
"""

CAT_CAT_PAIRS_SQL = _ASSOC_SQL + """
SELECT column_1 AS predictor_1, column_2 AS predictor_2,
  CASE WHEN least(r2 - 1, c2 - 1) > 0 THEN sqrt(phi2 / least(r2 - 1, c2 - 1)) END AS v
FROM p ORDER BY v DESC NULLS LAST
"""

_ALL_CAT_PAIRS = [(a, b) for a in PASSENGER_CATEGORICAL for b in PASSENGER_CATEGORICAL]
CRAMERS_V_MATRIX_SQL = f"""
WITH s AS ({" UNION ALL ".join(_chi_sql(a, b) for a, b in _ALL_CAT_PAIRS)}),
p AS (SELECT *, greatest(0, chi2 / n - (r - 1) * (c - 1) / (n - 1.0)) AS phi2,
             r - pow(r - 1, 2) / (n - 1.0) AS r2, c - pow(c - 1, 2) / (n - 1.0) AS c2 FROM s)
SELECT column_1 AS row_name, column_2 AS col_name,
  CASE WHEN least(r2 - 1, c2 - 1) > 0 THEN sqrt(phi2 / least(r2 - 1, c2 - 1)) END AS value
FROM p
"""

MEAN_RESPONSE_BINS_SQL = """
WITH r AS (SELECT total_bill AS x, tip AS y FROM meal_checks WHERE total_bill IS NOT NULL AND tip IS NOT NULL),
s AS (SELECT min(x) AS lo, max(x) AS hi, avg(y) AS mu, count(*) AS n FROM r),
edges AS (SELECT i, CASE WHEN i = 10 THEN s.hi ELSE i * ((s.hi - s.lo) / 10) + s.lo END AS e
          FROM range(0, 11) t(i), s),
b AS (SELECT CAST((SELECT count(*) FROM edges WHERE e <= r.x) AS INTEGER) AS bin, y FROM r)
SELECT b.bin,
  (SELECT e FROM edges WHERE i = least(b.bin - 1, 10)) AS lower,
  (SELECT e FROM edges WHERE i = least(b.bin, 10)) AS upper,
  count(*) AS n, avg(y) AS bin_mean, avg(y) - s.mu AS mean_diff, count(*) / s.n AS weight
FROM b, s GROUP BY b.bin, s.mu, s.n ORDER BY b.bin
"""

_PAIR_PREDICTORS = PASSENGER_CONTINUOUS + PASSENGER_CATEGORICAL


def _interaction_sql() -> str:
    rows = ("SELECT CAST(survived AS DOUBLE) AS y, " + ", ".join(_PAIR_PREDICTORS) +
            " FROM passengers WHERE " + " AND ".join(f"{c} IS NOT NULL" for c in _PAIR_PREDICTORS + ["survived"]))
    codes = ", ".join(
        [f"CAST({_RIGHT_BIN.format(hi=f's.h_{c}', lo=f's.l_{c}', x=f'r.{c}')} AS VARCHAR) AS k_{c}"
         for c in PASSENGER_CONTINUOUS] + [f"CAST(r.{c} AS VARCHAR) AS k_{c}" for c in PASSENGER_CATEGORICAL])
    ext = ", ".join(f"min({c}) AS l_{c}, max({c}) AS h_{c}" for c in PASSENGER_CONTINUOUS)
    pairs = " UNION ALL ".join(
        f"SELECT '{a}' AS predictor_1, '{b}' AS predictor_2, count(*) AS n, avg(y) AS m FROM k GROUP BY k_{a}, k_{b}"
        for a, b in combinations(_PAIR_PREDICTORS, 2))
    return f"""
WITH r AS ({rows}), s AS (SELECT {ext}, avg(y) AS mu, count(*) AS total FROM r),
k AS (SELECT r.y, {codes} FROM r, s),
cells AS ({pairs})
SELECT predictor_1, predictor_2, count(*) AS n_cells,
  sum(pow(m - s.mu, 2)) / count(*) AS dmr_unweighted,
  sum(n * 1.0 / s.total * pow(m - s.mu, 2)) AS dmr_weighted
FROM cells, s GROUP BY predictor_1, predictor_2
"""


PAIR_INTERACTION_SCORES_SQL = _interaction_sql()

CORRECTED_DMR_SCORES_SQL = """
WITH complete AS (
  SELECT * FROM meal_checks
  WHERE tip IS NOT NULL AND NOT isnan(tip) AND total_bill IS NOT NULL AND NOT isnan(total_bill)
    AND size IS NOT NULL AND sex IS NOT NULL AND smoker IS NOT NULL AND day IS NOT NULL AND time IS NOT NULL),
spread AS (SELECT count(DISTINCT size) AS sizes, min(size) AS s0, max(size) AS s1, min(total_bill) AS b0, max(total_bill) AS b1,
  avg(tip) AS mu, count(*) AS total FROM complete),
binned AS (
  SELECT 'total_bill' AS predictor, tip, CAST(list_aggregate([CAST(total_bill > b0 + i * (b1 - b0) / 10 AS INT) FOR i IN range(1, 10)], 'sum') AS VARCHAR) AS bin
  FROM complete, spread
  UNION ALL SELECT 'size', tip, CASE WHEN sizes > 5
    THEN CAST(list_aggregate([CAST(size > s0 + i * (s1 - s0) / 10 AS INT) FOR i IN range(1, 10)], 'sum') AS VARCHAR) ELSE CAST(size AS VARCHAR) END
  FROM complete, spread
  UNION ALL SELECT 'sex', tip, sex FROM complete
  UNION ALL SELECT 'smoker', tip, smoker FROM complete
  UNION ALL SELECT 'day', tip, day FROM complete
  UNION ALL SELECT 'time', tip, time FROM complete),
bins AS (SELECT predictor, bin, count(*) AS n, avg(tip) AS m FROM binned GROUP BY ALL)
SELECT predictor, count(*) AS n_bins, sum((m - mu) ** 2) / count(*) AS dmr_unweighted, sum(n / total * (m - mu) ** 2) AS dmr_weighted
FROM bins, spread GROUP BY predictor
"""
