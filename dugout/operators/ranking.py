"""Single-predictor ranking against a response.

* :func:`univariate_ols` and :func:`univariate_logit`: slope, t (or Wald z)
  and two-sided p-value of a one-predictor model with intercept, for every
  predictor in the same passes over the rows.
* :func:`mean_response_bins` and :func:`dmr_scores`: difference with mean of
  response -- how far the response mean of each predictor bin strays from the
  overall mean -- unweighted and weighted by bin population.
* :func:`forest_importance`: impurity importance from one random forest.
* :func:`rank_predictors`: all of the above joined by predictor name.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from dugout.functions.bins import edge, equal_width_edges, left_closed_bin
from dugout.functions.tails import normal_two_sided, student_t_two_sided
from dugout.operators.forests import forest_gains
from dugout.operators.history import row_ranks
from dugout.operators.logistic import fit_each
from dugout.operators.profile import CONTINUOUS_MIN_LEVELS, clean, sorted_levels


def _stack(df: DataFrame, predictors: list[str], response: str) -> DataFrame:
    """``(predictor, x, y)`` over rows where both the predictor and the response are present."""
    y = clean(df, response).cast("double")
    items = F.array(*[F.struct(F.lit(p).alias("predictor"), clean(df, p).cast("double").alias("x"))
                      for p in predictors])
    return (df.select(y.alias("y"), F.inline(items))
            .filter(F.col("x").isNotNull() & F.col("y").isNotNull()))


def univariate_ols(df: DataFrame, predictors: list[str], response: str) -> DataFrame:
    """Slope, t and p of ``response ~ 1 + x`` per predictor (pairwise complete rows).

    ``t = b / sqrt((Syy - b Sxy) / ((N - 2) Sxx))`` against Student's t with
    ``N - 2`` degrees of freedom.  NULL when ``N < 3`` or ``Sxx = 0``; t and p
    are NULL when the residual sum of squares is 0.
    """
    sums = _stack(df, predictors, response).groupBy("predictor").agg(
        F.count(F.lit(1)).alias("n"), F.regr_sxx("y", "x").alias("sxx"),
        F.regr_sxy("y", "x").alias("sxy"), F.regr_syy("y", "x").alias("syy"))
    rows = {r["predictor"]: r for r in sums.collect()}
    out = []
    for p in predictors:
        r = rows.get(p)
        n = int(r["n"]) if r else 0
        slope = t = pv = None
        if r and n >= 3 and r["sxx"] and r["sxx"] > 0:
            slope = r["sxy"] / r["sxx"]
            rss = r["syy"] - slope * r["sxy"]
            if rss > 0:
                t = slope / ((rss / ((n - 2) * r["sxx"])) ** 0.5)
                pv = student_t_two_sided(df.sparkSession, t, n - 2)
        out.append((p, n, slope, t, pv))
    return df.sparkSession.createDataFrame(
        out, "predictor string, n bigint, slope double, t_value double, p_value double")


def univariate_logit(df: DataFrame, predictors: list[str], response: str) -> DataFrame:
    """Slope, Wald z and p of a one-predictor logistic model per predictor.

    All predictors are fitted together: each Newton step is one pass over the
    rows.  NULL when the likelihood has no finite maximum.
    """
    columns = [clean(df, p).cast("double").alias(f"x{i}") for i, p in enumerate(predictors)]
    fitted = fit_each(df.select(clean(df, response).cast("double").alias("y"), *columns), [f"x{i}" for i in range(len(predictors))], "y")
    fits = {p: fitted[f"x{i}"] for i, p in enumerate(predictors)}
    out = []
    for p in predictors:
        fit = fits.get(p)
        if fit is None or not fit.converged:
            out.append((p, fit.n if fit else 0, None, None, None))
            continue
        slope, se = float(fit.coef[1]), float(fit.std_err[1])
        z = slope / se
        out.append((p, fit.n, slope, z, normal_two_sided(z)))
    return df.sparkSession.createDataFrame(
        out, "predictor string, n bigint, slope double, z_value double, p_value double")


# ------------------------------------------------------------------ binned mean response

def complete_rows(df: DataFrame, columns: list[str]) -> DataFrame:
    cond = F.lit(True)
    for c in columns:
        cond = cond & clean(df, c).isNotNull()
    return df.filter(cond)


def mean_response_bins(df: DataFrame, predictor: str, response: str, n: int = 10) -> DataFrame:
    """Per occupied left-closed bin of ``predictor``: edges, rows, response mean,
    its gap to the overall mean and its population share."""
    rows = complete_rows(df, [predictor, response])
    x, y = clean(rows, predictor).cast("double"), clean(rows, response).cast("double")
    stats = rows.agg(F.min(x).alias("lo"), F.max(x).alias("hi"), F.avg(y).alias("mu"),
                     F.count(F.lit(1)).alias("N")).collect()[0]
    schema = "bin int, lower double, upper double, n bigint, bin_mean double, mean_diff double, weight double"
    if stats["N"] == 0:
        return df.sparkSession.createDataFrame([], schema)
    lo, hi, mu, total = F.lit(float(stats["lo"])), F.lit(float(stats["hi"])), float(stats["mu"]), stats["N"]
    binned = rows.select(left_closed_bin(x, lo, hi, n).alias("bin"), y.alias("y"))
    agg = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("n"), F.avg("y").alias("bin_mean"))
    return agg.select(
        F.col("bin").cast("int").alias("bin"),
        edge(F.col("bin") - 1, lo, hi, n).alias("lower"), edge(F.col("bin"), lo, hi, n).alias("upper"),
        F.col("n").cast("long").alias("n"), "bin_mean",
        (F.col("bin_mean") - F.lit(mu)).alias("mean_diff"),
        (F.col("n") / F.lit(float(total))).alias("weight")).orderBy("bin")


def bin_means(rows: DataFrame, edges: dict[str, list[float]], response: Column, side: str) -> DataFrame:
    """``(predictor, bin, n, mean)``: rows and response mean per occupied bin of numeric columns without missing values.

    A value's bin is the number of ``edges`` at or below it (``side`` "right")
    or below it ("left").  Each partition adds up its rows for all
    predictors, so only sums per bin are shuffled.
    """
    names, cuts = list(edges), [np.array(e, "f8") for e in edges.values()]

    def add_up(batches):
        n, total = ([np.zeros(len(c) + 1) for c in cuts] for _ in range(2))
        for batch in batches:
            y, *columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            for i, x in enumerate(columns):
                place = np.searchsorted(cuts[i], x, side)
                n[i] += np.bincount(place, minlength=len(n[i]))
                total[i] += np.bincount(place, y, len(n[i]))
        found = [(p, b, int(n[i][b]), total[i][b]) for i, p in enumerate(names) for b in np.flatnonzero(n[i])]
        yield pa.RecordBatch.from_pydict({c: pa.array([f[j] for f in found], kind) for j, (c, kind) in enumerate(
            (("predictor", "string"), ("bin", "int32"), ("n", "int64"), ("total", "float64")))})

    columns = [clean(rows, p).cast("double").alias(f"x{i}") for i, p in enumerate(names)]
    sums = rows.select(response.alias("y"), *columns).mapInArrow(add_up, "predictor string, bin int, n bigint, total double")
    return sums.groupBy("predictor", "bin").agg(F.sum("n").alias("n"), (F.sum("total") / F.sum("n")).alias("mean"))


def _bin_profile(rows: DataFrame, predictors: list[str], min_levels: int = CONTINUOUS_MIN_LEVELS) -> dict[str, dict]:
    """Minimum, maximum and distinct count of each predictor over ``rows``.

    Only the counts of columns with few levels matter and are exact.  Which
    these are follows from estimates, whose error is far below the margin.
    """
    aggs = []
    for i, p in enumerate(predictors):
        c = clean(rows, p)
        aggs.append(F.approx_count_distinct(c, 0.05).alias(f"k{i}"))
        if isinstance(rows.schema[p].dataType, NumericType):
            aggs += [F.min(c).cast("double").alias(f"lo{i}"), F.max(c).cast("double").alias(f"hi{i}")]
    row = rows.agg(*aggs).collect()[0].asDict()
    few = [i for i in range(len(predictors)) if row[f"k{i}"] <= 100 + 10 * min_levels]
    if few:
        row |= rows.agg(*[F.count_distinct(clean(rows, predictors[i])).alias(f"k{i}") for i in few]).collect()[0].asDict()
    out = {}
    for i, p in enumerate(predictors):
        numeric = isinstance(rows.schema[p].dataType, NumericType)
        out[p] = {"k": row[f"k{i}"], "numeric": numeric,
                  "lo": row[f"lo{i}"] if numeric else None, "hi": row[f"hi{i}"] if numeric else None}
    return out


def predictor_bins(rows: DataFrame, predictors: list[str], response: str,
                   profile: dict[str, dict] | None = None,
                   min_levels: int = CONTINUOUS_MIN_LEVELS) -> DataFrame:
    """Bin table ``(predictor, bin, j, n, mean)`` of the response for every predictor; ``j`` numbers the occupied bins from 1.

    Continuous predictors (numeric, more than ``min_levels`` levels) use the
    left-closed bins 1..11; numeric categoricals with ``k`` levels use
    ``k - 1`` equal-width intervals counted the same way (the maximum gets
    bin ``k``); string predictors use the 1-based rank of their sorted level.
    One pass over the rows builds the bins of all numeric predictors.
    """
    profile = profile or _bin_profile(rows, predictors, min_levels)
    y = clean(rows, response).cast("double")
    numeric = [p for p in predictors if profile[p]["numeric"] and profile[p]["k"] >= 2]
    strings = [p for p in predictors if not profile[p]["numeric"] and profile[p]["k"] >= 1]
    parts = []
    if numeric:
        edges = {}
        for p in numeric:
            n = 10 if profile[p]["k"] > min_levels else profile[p]["k"] - 1
            edges[p] = equal_width_edges(float(profile[p]["lo"]), float(profile[p]["hi"]), n)
        occupied = bin_means(rows, edges, y, "right")
        # A numeric predictor has a dozen bins at most, or as many as a categorical one may have levels.
        listed = occupied.groupBy("predictor").agg(F.array_sort(F.collect_list(F.struct("bin", "n", "mean"))).alias("bins"))
        parts.append(listed.select("predictor", F.posexplode("bins").alias("j", "b")).select(
            "predictor", "b.bin", (F.col("j") + 1).alias("j"), "b.n", "b.mean"))
    if strings:
        items = F.array(*[F.struct(F.lit(p).alias("predictor"), clean(rows, p).cast("string").alias("level"))
                          for p in strings])
        levels = (rows.select(y.alias("y"), F.inline(items))
                  .groupBy("predictor", "level").agg(F.count(F.lit(1)).alias("n"), F.avg("y").alias("mean")))
        parts.append(row_ranks(levels, ["predictor"], ["level"], "bin").select("predictor", "bin", F.col("bin").alias("j"), "n", "mean"))
    if not parts:
        return rows.sparkSession.createDataFrame([], "predictor string, bin int, j int, n bigint, mean double")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dmr_from_bins(bins: DataFrame, mu: float, total: int) -> DataFrame:
    """Unweighted and weighted difference with mean of response per predictor.

    With occupied bins ``b_1 < ... < b_m`` and means ``mu_j``:
    unweighted ``sum (mu_j - mu)^2 / b_m``; weighted
    ``sum (c[j] / N) (mu_j - mu)^2`` where ``c[j]`` is the count of bin
    *number* ``j`` (the position), 0 when that bin is empty.  A predictor with
    one occupied bin scores NULL.
    """
    counts = bins.select("predictor", F.col("bin").alias("j"), F.col("n").alias("c"))
    joined = bins.join(counts, ["predictor", "j"], "left")
    sq = (F.col("mean") - F.lit(mu)) ** 2
    agg = joined.groupBy("predictor").agg(
        F.count(F.lit(1)).alias("m"), F.max("bin").alias("b_m"), F.sum(sq).alias("_ss"),
        F.sum(F.coalesce(F.col("c"), F.lit(0)) / F.lit(float(total)) * sq).alias("_ws"))
    return agg.select("predictor",
                      F.when(F.col("m") >= 2, F.col("_ss") / F.col("b_m")).alias("dmr_unweighted"),
                      F.when(F.col("m") >= 2, F.col("_ws")).alias("dmr_weighted"))


def dmr_scores(df: DataFrame, predictors: list[str], response: str) -> DataFrame:
    """Difference with mean of response per predictor over rows complete in every listed column."""
    rows = complete_rows(df, predictors + [response])
    y = clean(rows, response).cast("double")
    stats = rows.agg(F.avg(y).alias("mu"), F.count(F.lit(1)).alias("N")).collect()[0]
    names = df.sparkSession.createDataFrame([(p,) for p in predictors], "predictor string")
    if not stats["N"]:
        return names.select("predictor", F.lit(None).cast("double").alias("dmr_unweighted"),
                            F.lit(None).cast("double").alias("dmr_weighted"))
    bins = predictor_bins(rows, predictors, response)
    scores = dmr_from_bins(bins, float(stats["mu"]), int(stats["N"]))
    return names.join(scores, "predictor", "left").select("predictor", "dmr_unweighted", "dmr_weighted")


# ------------------------------------------------------------------ forests

def index_strings(df: DataFrame, predictors: list[str]) -> tuple[DataFrame, list[str]]:
    """Replace string predictors by their sorted level index; returns the frame and feature names."""
    out, names = df, []
    for i, p in enumerate(predictors):
        name = f"_f{i}"
        if isinstance(df.schema[p].dataType, StringType):
            codes = sorted_levels(df, p, name).withColumnRenamed("level", f"_lv{i}")
            out = out.join(codes, clean(out, p) == codes[f"_lv{i}"], "left").drop(f"_lv{i}")
        else:
            out = out.withColumn(name, clean(df, p).cast("double"))
        names.append(name)
    return out, names


def forest_importance(df: DataFrame, predictors: list[str], response: str, num_trees: int = 100,
                      seed: int = 0, classifier: bool | None = None) -> DataFrame:
    """Impurity importance of each predictor in one random forest without a depth limit (sums to 1).

    Rows incomplete in any listed column are dropped.  String predictors
    enter as their sorted level index.  A two-valued response gets a
    classifier, anything else a regressor (unless ``classifier`` is given).
    """
    rows = complete_rows(df, predictors + [response])
    if classifier is None:
        classifier = rows.select(clean(rows, response)).distinct().limit(3).count() == 2
    indexed, names = index_strings(rows, predictors)
    label = clean(indexed, response).cast("double")
    targets = {"_y": label}
    if classifier:
        levels = sorted(r[0] for r in indexed.select(label).distinct().collect())
        targets = {f"_y{i}": (label == level).cast("int") for i, level in enumerate(levels if len(levels) > 2 else levels[-1:])}
    data = indexed.select(*[F.col(n).cast("double").alias(n) for n in names], *[y.alias(name) for name, y in targets.items()])
    importances = forest_gains(data, names, list(targets), num_trees, None if classifier else math.ceil(len(names) / 3), seed)
    return df.sparkSession.createDataFrame([(p, float(v)) for p, v in zip(predictors, importances)],
                                           "predictor string, importance double")


def rank_predictors(df: DataFrame, predictors: list[str], response: str, num_trees: int = 100,
                    seed: int = 0, min_levels: int = CONTINUOUS_MIN_LEVELS) -> DataFrame:
    """One row per predictor: role, regression t and p (continuous only), both
    difference-with-mean scores and forest importance; sorted by the weighted
    score descending (NULL last), then name.

    The regression is logistic when the response has exactly two values,
    least squares otherwise.  Rows incomplete in any listed column are dropped
    first.
    """
    rows = complete_rows(df, predictors + [response]).persist()
    try:
        profile = _bin_profile(rows, predictors + [response], min_levels)
        roles = {p: ("continuous" if profile[p]["numeric"] and profile[p]["k"] > min_levels else "categorical")
                 for p in predictors}
        binary = profile[response]["k"] == 2
        continuous = [p for p in predictors if roles[p] == "continuous"]
        if continuous and binary:
            levels = rows.agg(F.max(clean(rows, response)).alias("hi")).collect()[0]["hi"]
            coded = rows.withColumn("_y01", (clean(rows, response) == F.lit(levels)).cast("int"))
            reg = univariate_logit(coded, continuous, "_y01").select(
                "predictor", F.col("z_value").alias("t_value"), "p_value")
        elif continuous:
            reg = univariate_ols(rows, continuous, response).select("predictor", "t_value", "p_value")
        else:
            reg = df.sparkSession.createDataFrame([], "predictor string, t_value double, p_value double")
        y = clean(rows, response).cast("double")
        stats = rows.agg(F.avg(y).alias("mu"), F.count(F.lit(1)).alias("N")).collect()[0]
        bins = predictor_bins(rows, predictors, response, profile={p: profile[p] for p in predictors},
                              min_levels=min_levels)
        dmr = dmr_from_bins(bins, float(stats["mu"]), int(stats["N"]))
        imp = forest_importance(rows, predictors, response, num_trees=num_trees, seed=seed,
                                classifier=binary)
        base = df.sparkSession.createDataFrame([(p, roles[p]) for p in predictors], "predictor string, role string")
        out = (base.join(reg, "predictor", "left").join(dmr, "predictor", "left")
               .join(imp, "predictor", "left")
               .select("predictor", "role", "t_value", "p_value", "dmr_unweighted", "dmr_weighted", "importance"))
        out = out.orderBy(F.col("dmr_weighted").desc_nulls_last(), "predictor")
        return _materialise(out)
    finally:
        rows.unpersist()


def _materialise(df: DataFrame) -> DataFrame:
    """Collect a small result (one row per predictor) into a local DataFrame."""
    return df.sparkSession.createDataFrame(df.collect(), df.schema)
