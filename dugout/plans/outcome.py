"""Game-outcome modelling on the home-minus-away matchup table.

The matchup table (see :func:`dugout.plans.features.build_matchup_table`) is
turned into model rows (ties and incomplete rows dropped, ``H``/``A`` coded
1/0), split into a test season and the training seasons, and used to rank
features, select them by logistic p-value, tune and fit six classifiers and
compare their test metrics.  Fitted tuned models are saved and reused unless
retraining is asked for.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.functions.tails import normal_two_sided
from dugout.operators import evaluation as ev
from dugout.operators import models as mdl
from dugout.operators.baseball import MATCHUP_FEATURES, MATCHUP_KEYS, WEATHER_COLUMNS, matchup_diff
from dugout.operators.history import materialize
from dugout.operators.logistic import fit_logistic
from dugout.operators.ranking import rank_predictors
from dugout.operators.ratings import team_ratings
from dugout.operators.upkeep import known_tables, upcoming_features
from dugout.plans.features import build_matchup_table, game_tables, starter_game_grain
from dugout.plans.reports import pair_screening
from dugout.session import results_root
from dugout.sources.sinks import overwrite_table
from dugout.sources.tables import read_table

TEST_YEAR = 2012
P_THRESHOLD = 0.5
# Features always left out of the selected set, whatever their p-value.
DENY_LIST = ["rolling_whip_diff", "historic_oba_diff", "rolling_hr9_diff", "historic_k9_diff", "wind_diff_away"]
SEARCH_DRAWS = 10
SEARCH_SEED = 0


# ------------------------------------------------------------------ model rows

def model_rows(matchup: DataFrame, features: list[str] = MATCHUP_FEATURES) -> DataFrame:
    """Drop ties, missing and unknown results and incomplete rows; code ``H`` as 1 and ``A`` as 0."""
    keep = F.col("winner_home_or_away").isin("H", "A") & F.col("Year").isNotNull()
    for f in features:
        keep = keep & F.col(f).isNotNull()
    return matchup.filter(keep).select(
        "game_id", "Year", *features,
        F.when(F.col("winner_home_or_away") == "H", F.lit(1)).otherwise(F.lit(0)).cast("int").alias("label"))


def prepared_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_rows(build_matchup_table(spark, data_dir))


def model_input_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model rows of the matchup table: game id, year, the 19 features and the 0/1 label."""
    return prepared_rows(spark, data_dir)


def season_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """``test`` for games of the test season, ``train`` for every other season."""
    return mdl.holdout_split(prepared_rows(spark, data_dir), test_year=TEST_YEAR).select("game_id", "Year", "split")


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepared_rows(spark, data_dir).filter(F.col("Year") != TEST_YEAR)


def test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepared_rows(spark, data_dir).filter(F.col("Year") == TEST_YEAR)


# ------------------------------------------------------------------ inference and selection

def logit_terms(rows: DataFrame, features: list[str]) -> DataFrame:
    """Unpenalised logit with intercept: one row per term (``const`` first).

    Every value is NULL when the likelihood has no finite maximum.
    """
    fit = fit_logistic(rows, features, "label")[None]
    names = ["const"] + features
    out = []
    for i, name in enumerate(names):
        if not fit.converged:
            out.append((name, None, None, None, None, None))
            continue
        coef, se = float(fit.coef[i]), float(fit.std_err[i])
        z = coef / se
        out.append((name, coef, se, z, normal_two_sided(z), float(fit.log_likelihood)))
    return rows.sparkSession.createDataFrame(
        out, "term string, coef double, std_err double, z_value double, p_value double, log_likelihood double")


def logit_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients, errors, z and p of the full logit over the training seasons."""
    return logit_terms(training_rows(spark, data_dir), MATCHUP_FEATURES)


def select_features(terms: DataFrame, features: list[str], threshold: float = P_THRESHOLD,
                    deny: list[str] = DENY_LIST) -> DataFrame:
    """Feature terms with ``p_value < threshold`` not on ``deny``, with their position in ``features``."""
    positions = terms.sparkSession.createDataFrame([(f, i) for i, f in enumerate(features)],
                                                   "feature string, position int")
    chosen = terms.filter((F.col("term") != "const") & (F.col("p_value") < threshold)
                          & ~F.col("term").isin(*deny)).select(F.col("term").alias("feature"), "p_value")
    return positions.join(chosen, "feature").select("feature", "position", "p_value").orderBy("position")


def select_by_pvalue(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_features(logit_inference(spark, data_dir), MATCHUP_FEATURES)


def selected_features(spark: SparkSession, data_dir: str) -> list[str]:
    return [r["feature"] for r in select_by_pvalue(spark, data_dir).collect()]


CONSTANT = "_constant"


def with_fallback(features: list[str], *frames: DataFrame) -> tuple[list[str], list[DataFrame]]:
    """When no feature is selected, give models one constant column instead.

    A model on a constant alone is the intercept-only model (a forest
    predicts the training share of wins, a logit its intercept), which is
    the right answer when no feature carries evidence.
    """
    if features:
        return features, list(frames)
    return [CONSTANT], [f.withColumn(CONSTANT, F.lit(1.0)) for f in frames]


def _selected_inputs(spark: SparkSession, data_dir: str) -> tuple[list[str], DataFrame, DataFrame]:
    features = selected_features(spark, data_dir)
    features, (train, test) = with_fallback(features, training_rows(spark, data_dir), test_rows(spark, data_dir))
    return features, train, test


def time_series_folds(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Expanding time folds over the training rows ordered by game id."""
    return mdl.time_series_folds(training_rows(spark, data_dir).select("game_id"), "game_id", k).select(
        "game_id", "position", "test_fold")


# ------------------------------------------------------------------ classifiers

def _model_dir(spark: SparkSession, data_dir: str, name: str) -> str:
    return f"{results_root(spark, data_dir)}/models/{name}"


def forest_classifier(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Default forest (100 trees, full depth) on all 19 features; one row per test game."""
    return mdl.full_forest_scores(training_rows(spark, data_dir), test_rows(spark, data_dir), MATCHUP_FEATURES, seed=seed)


def fit_tuned_forest(train: DataFrame, features: list[str], seed: int = 0) -> PipelineModel:
    """200 trees, depth 10, two rows per leaf, ten to split a node, no bootstrap."""
    return mdl.fit_limited_forest(train, features, num_trees=200, max_depth=10, min_leaf=2, min_split=10, seed=seed)


def forest_tuned(spark: SparkSession, data_dir: str, model_path: str | None = None,
                 retrain: bool = False) -> DataFrame:
    """Tuned forest on the selected features, saved and reused unless ``retrain``."""
    features, train, test = _selected_inputs(spark, data_dir)
    path = model_path or _model_dir(spark, data_dir, "forest_tuned")
    model = mdl.fit_or_load(path, lambda: fit_tuned_forest(train, features), retrain)
    return mdl.score_binary(model, test)


def _svm_model(train: DataFrame, features: list[str], c: float = 1.0, gamma: float | None = None,
               seed: int = 0):
    n = train.count()
    if gamma is None:
        var = mdl.pooled_variance(train, features)
        gamma = 1.0 / (len(features) * var) if var > 0 else 1.0
    return mdl.rbf_svm_pipeline(features, gamma, c, n, seed=seed).fit(train)


def svm_classifier(spark: SparkSession, data_dir: str, model_path: str | None = None,
                   retrain: bool = False) -> DataFrame:
    """RBF-kernel classifier (C = 1, gamma = 1 / (p var)) on the selected, unscaled features."""
    features, train, test = _selected_inputs(spark, data_dir)
    path = model_path or _model_dir(spark, data_dir, "svm_rbf")
    model = mdl.fit_or_load(path, lambda: _svm_model(train, features), retrain)
    return mdl.score_binary(model, test).select("game_id", "label", "prediction")


def _search_logit(train: DataFrame, features: list[str], k: int = 4, draws: int = SEARCH_DRAWS,
                  seed: int = SEARCH_SEED) -> list[tuple]:
    n = train.count()
    folded = mdl.time_series_folds(train, "game_id", k).persist()
    try:
        folds = mdl.fold_frames(folded, k, n)
        out = []
        for c, penalty, max_iter in mdl.draw_settings(mdl.LOGIT_GRID, draws, seed):
            def pipeline_for(fold_train, n_fold, c=c, penalty=penalty, max_iter=max_iter):
                return mdl.logistic_pipeline(features, reg=1.0 / (c * n_fold), l1=penalty == "l1",
                                             max_iter=max_iter)
            out.append((c, penalty, max_iter, mdl.fold_accuracy(pipeline_for, folds)))
    finally:
        folded.unpersist()
    return out


def logit_random_search(spark: SparkSession, data_dir: str, model_path: str | None = None,
                        retrain: bool = False) -> DataFrame:
    """Ten logistic settings scored on four time folds; the best is refitted, saved and reused."""
    features, (train,) = with_fallback(selected_features(spark, data_dir), training_rows(spark, data_dir))
    train = train.persist()
    try:
        results = _search_logit(train, features)
        best = max(range(len(results)), key=lambda i: (results[i][3], -i))
        c, penalty, max_iter, _ = results[best]
        n = train.count()
        path = model_path or _model_dir(spark, data_dir, "logit_tuned")
        mdl.fit_or_load(path, lambda: mdl.logistic_pipeline(features, reg=1.0 / (c * n), l1=penalty == "l1",
                                                            max_iter=max_iter).fit(train), retrain)
    finally:
        train.unpersist()
    rows = [(float(c), p, int(m), float(a), i == best) for i, (c, p, m, a) in enumerate(results)]
    return spark.createDataFrame(rows, "C double, penalty string, max_iter int, cv_accuracy double, is_best boolean")


FOREST_GRID = [(trees, depth, leaf, boot) for trees in range(200, 2001, 200)
               for depth in list(range(10, 111, 10)) + [None] for leaf in (1, 2, 4) for boot in (True, False)]
SVM_GRID = [(c, g, kernel) for c in (0.1, 1.0, 10.0) for g in (1.0, 0.1, 0.01) for kernel in ("rbf", "linear", "poly")]


def _svm_setting_pipeline(features: list[str], c: float, gamma: float, kernel: str, n: int):
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LinearSVC
    from pyspark.ml.feature import PolynomialExpansion
    svm = LinearSVC(featuresCol="features", labelCol="label", regParam=1.0 / (c * max(n, 1)), maxIter=100,
                    standardization=False)
    if kernel == "rbf":
        return mdl.rbf_svm_pipeline(features, gamma, c, n)
    if kernel == "poly":
        poly = PolynomialExpansion(inputCol="raw", outputCol="features", degree=3)
        return Pipeline(stages=[mdl.assembler(features, "raw"), poly, svm])
    return Pipeline(stages=[mdl.assembler(features), svm])


def model_random_search(spark: SparkSession, data_dir: str, k: int = 5, draws: int = SEARCH_DRAWS,
                        seed: int = SEARCH_SEED) -> DataFrame:
    """Ten forest and ten support-vector settings scored on five expanding time folds."""
    features, (train,) = with_fallback(selected_features(spark, data_dir), training_rows(spark, data_dir))
    train = train.persist()
    n = train.count()
    folded = mdl.time_series_folds(train, "game_id", k).persist()
    rows = []
    try:
        folds = mdl.fold_frames(folded, k, n)
        forest = []
        for trees, depth, leaf, boot in mdl.draw_settings(FOREST_GRID, draws, seed):
            def pipeline_for(t, m, trees=trees, depth=depth, leaf=leaf, boot=boot):
                return mdl.forest_pipeline(features, num_trees=trees, max_depth=depth or 30, min_leaf=leaf,
                                           bootstrap=boot)
            setting = f"n_estimators={trees};max_depth={depth};min_samples_leaf={leaf};bootstrap={boot}"
            forest.append(("forest", setting, mdl.fold_accuracy(pipeline_for, folds)))
        svm = []
        for c, g, kernel in mdl.draw_settings(SVM_GRID, draws, seed):
            def pipeline_for(t, m, c=c, g=g, kernel=kernel):
                return _svm_setting_pipeline(features, c, g, kernel, m)
            svm.append(("svm", f"C={c};gamma={g};kernel={kernel}", mdl.fold_accuracy(pipeline_for, folds)))
        for family in (forest, svm):
            best = max(range(len(family)), key=lambda i: (family[i][2], -i))
            rows += [(f, s, float(a), i == best) for i, (f, s, a) in enumerate(family)]
    finally:
        folded.unpersist()
        train.unpersist()
    return spark.createDataFrame(rows, "family string, setting string, cv_accuracy double, is_best boolean")


def saved_model_reuse(spark: SparkSession, data_dir: str, model_path: str | None = None,
                      retrain: bool = True) -> DataFrame:
    """Fit (or load) the tuned forest, then load it back from its path and predict again.

    ``prediction_before`` comes from the model as fitted or loaded in a first
    run; ``prediction_after`` from the model loaded from ``model_path`` in a
    second run without retraining.  The two must agree on every row.
    """
    features, train, test = _selected_inputs(spark, data_dir)
    path = model_path or _model_dir(spark, data_dir, "forest_reuse")
    first = mdl.fit_or_load(path, lambda: fit_tuned_forest(train, features), retrain)
    second = mdl.fit_or_load(path, lambda: fit_tuned_forest(train, features), False)
    before = mdl.score_binary(first, test).select("game_id", "label", F.col("prediction").alias("prediction_before"))
    after = mdl.score_binary(second, test).select("game_id", F.col("prediction").alias("prediction_after"))
    return before.join(after, "game_id")


# ------------------------------------------------------------------ games to come, and past seasons

def upcoming_game_forecast(spark: SparkSession, data_dir: str, cutoff: str = "2012-09-01 00:00:00") -> DataFrame:
    """Home-win probability of all games from ``cutoff`` on, from what was known before it.

    Nothing but the schedule is used of later games.  The logistic model has
    the pitcher and team differences, and is fitted to the model rows of the
    games before ``cutoff``.  ``probability`` is NULL if a difference is, or if
    the likelihood has no finite maximum.
    """
    tables = game_tables(spark, data_dir)
    known = known_tables(tables, cutoff)
    features = [f for f in MATCHUP_FEATURES if f not in WEATHER_COLUMNS]
    fit = fit_logistic(model_rows(matchup_diff(**known)), features, "label").get(None)
    games = tables["game"].join(known["game"], "game_id", "left_anti").filter("local_date is not null").select("game_id", "local_date", *MATCHUP_KEYS[1:])
    coef = F.array(*map(F.lit, fit.coef.tolist())) if fit and fit.converged else F.lit(None).cast("array<double>")
    return upcoming_features(games, **known).withColumn("probability", _probability(coef, features))


def _probability(coef: Column, features: list[str]) -> Column:
    """Logistic probability with the coefficients in an array, intercept first."""
    eta = F.get(coef, F.lit(0))
    for i, f in enumerate(features):
        eta = eta + F.get(coef, F.lit(i + 1)) * F.col(f)
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-eta))


def backtest(rows: DataFrame, features: list[str], num_trees: int = 100, seed: int = 0) -> DataFrame:
    """Score every year but the first with models fitted to the rows of all earlier years.

    ``rows`` has ``game_id``, ``Year``, ``label`` and the features.  A default
    forest and an unpenalised logit are fitted anew for each year; all logits
    are fitted together.  Returns one row per year and model with the metrics
    of :func:`dugout.operators.evaluation.metrics_by`, which are NULL for a
    logit without a finite maximum.
    """
    spark = rows.sparkSession
    rows = materialize(rows.select("game_id", "Year", "label", *features))
    sizes = {r["Year"]: r["count"] for r in rows.groupBy("Year").count().collect()}
    years = sorted(sizes)[1:]
    n_train = {y: sum(n for earlier, n in sizes.items() if earlier < y) for y in years}
    logits = fit_logistic(rows, features, "label", group="Year", earlier=True)
    fitted = spark.createDataFrame([(y, n_train[y], logits[y].coef.tolist() if logits[y].converged else None) for y in years],
                                   "Year int, n_train bigint, coef array<double>")
    scored = rows.join(fitted, "Year").select("Year", F.lit("logit_full").alias("model"), "label", _probability(F.col("coef"), features).alias("probability"))
    for year in years:
        test = mdl.full_forest_scores(rows.filter(F.col("Year") < year), rows.filter(F.col("Year") == year), features, num_trees, seed)
        scored = scored.union(test.select(F.lit(year).alias("Year"), F.lit("forest_default"), "label", "probability"))
    metrics = ev.metrics_by(materialize(scored), ["Year", "model"])
    return metrics.join(fitted.select("Year", "n_train"), "Year").select(
        F.col("Year").cast("int").alias("test_year"), "model", "n_train", "n_test", "home_win_share", "accuracy", "auc", "brier")


def team_strength_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strength of every team per year, from who beat whom."""
    return team_ratings(read_table(spark, data_dir, "game"), read_table(spark, data_dir, "boxscore"))


def season_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well models of earlier seasons predict the home wins of each season."""
    return backtest(prepared_rows(spark, data_dir), MATCHUP_FEATURES)


# ------------------------------------------------------------------ comparison

def _logit_scores(rows: DataFrame, terms: DataFrame, features: list[str]) -> DataFrame:
    coef = {r["term"]: r["coef"] for r in terms.collect()}
    if coef.get("const") is None:
        prob = F.lit(None).cast("double")
    else:
        eta = F.lit(float(coef["const"]))
        for f in features:
            eta = eta + F.lit(float(coef[f])) * F.col(f)
        prob = F.lit(1.0) / (F.lit(1.0) + F.exp(-eta))
    return rows.select("game_id", "label", prob.alias("probability"),
                       F.coalesce((prob > 0.5).cast("int"), F.lit(0)).alias("prediction"))


def _metrics(name: str, scored: DataFrame, n_train: int, n_features: int) -> tuple:
    cells = {(r["label"], r["prediction"]): r["n"] for r in ev.confusion_matrix(scored).collect()}
    tp, fp, tn, fn = cells[(1, 1)], cells[(0, 1)], cells[(0, 0)], cells[(1, 0)]
    n_test = tp + fp + tn + fn
    acc = (tp + tn) / n_test if n_test else None
    auc = ev.roc_auc(scored, "label", "prediction")
    return (name, n_train, n_test, n_features, acc, auc, tp, fp, tn, fn)


def rank_selected(train: DataFrame, chosen: list[str], base: str) -> DataFrame:
    """Rank and pair-screen the selected features on training rows, and write both under ``base``."""
    if chosen:
        ranking = rank_predictors(train, chosen, "label")
    else:
        ranking = train.sparkSession.createDataFrame([], "predictor string, role string, t_value double, p_value double, "
                                                         "dmr_unweighted double, dmr_weighted double, importance double")
    overwrite_table(ranking, f"{base}/selected_feature_ranking")
    pair_screening(train, chosen, "label", f"{base}/selected_pair_screening")
    return ranking


def selected_feature_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the selected matchup features again, without the test season, and write their pair screens."""
    return rank_selected(training_rows(spark, data_dir), selected_features(spark, data_dir), results_root(spark, data_dir))


def game_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every scheduled game: which inputs it has, and whether it reaches the matchup table and the model rows."""
    game = read_table(spark, data_dir, "game").select("game_id", "home_team_id", "away_team_id", "home_pitcher", "away_pitcher")
    box = read_table(spark, data_dir, "boxscore").select("game_id", F.col("winner_home_or_away").isin("H", "A").alias("has_winner"), F.lit(True).alias("has_boxscore"))
    out = game.join(box, "game_id", "left")
    sources = [("starter", "pitcher", starter_game_grain(spark, data_dir))]
    sources += [(part, "team_id", read_table(spark, data_dir, table)) for table, part in (("team_batting_counts", "batting"), ("team_pitching_counts", "bullpen"))]
    for part, entity, rows in sources:
        # One row per game lists who has such a row, so every table moves once, by game, for both sides.
        present = rows.groupBy("game_id").agg(F.collect_set(entity).alias("_present"))
        name = {"pitcher": "{}_pitcher", "team_id": "{}_team_id"}[entity]
        out = out.join(present, "game_id", "left").withColumns({
            f"has_{side}_{part}": F.array_contains("_present", F.col(name.format(side))) for side in ("home", "away")}).drop("_present")
    complete = F.lit(True)
    for name in ["Year", *MATCHUP_FEATURES]:
        complete = complete & F.col(name).isNotNull()
    matchups = build_matchup_table(spark, data_dir).select("game_id", F.lit(True).alias("in_matchup"), complete.alias("has_features"))
    model_rows = prepared_rows(spark, data_dir).select("game_id", F.lit(True).alias("is_model_row"))
    out = out.join(matchups, "game_id", "left").join(model_rows, "game_id", "left")
    flags = ["has_boxscore", "has_home_starter", "has_away_starter", "has_home_batting", "has_away_batting", "has_home_bullpen",
             "has_away_bullpen", "in_matchup", "has_features", "has_winner", "is_model_row"]
    return out.select("game_id", *[F.coalesce(F.col(f), F.lit(False)).alias(f) for f in flags])


def game_outcome_model_comparison(spark: SparkSession, data_dir: str, retrain: bool = False) -> DataFrame:
    """Fit the six outcome models and report their test metrics, one row per model.

    Also writes the predictor ranking and pair screens of the model rows and
    saves each tuned model (reused on later runs unless ``retrain``).
    """
    base = results_root(spark, data_dir)
    rows = prepared_rows(spark, data_dir).persist()
    train, test = rows.filter(F.col("Year") != TEST_YEAR), rows.filter(F.col("Year") == TEST_YEAR)
    try:
        overwrite_table(rank_predictors(rows, MATCHUP_FEATURES, "label"), f"{base}/matchup_predictor_ranking")
        pair_screening(rows, MATCHUP_FEATURES, "label", f"{base}/matchup_pair_screening")
        n_train = train.count()
        full_terms = logit_terms(train, MATCHUP_FEATURES)
        chosen = [r["feature"] for r in select_features(full_terms, MATCHUP_FEATURES).collect()]
        out = []
        forest = materialize(mdl.full_forest_scores(train, test, MATCHUP_FEATURES))
        out.append(_metrics("forest_default", forest, n_train, len(MATCHUP_FEATURES)))
        out.append(_metrics("logit_full", _logit_scores(test, full_terms, MATCHUP_FEATURES), n_train,
                            len(MATCHUP_FEATURES)))
        rank_selected(train, chosen, base)
        n_chosen = len(chosen)
        out.append(_metrics("logit_selected", _logit_scores(test, logit_terms(train, chosen), chosen), n_train, n_chosen))
        chosen, (train, test) = with_fallback(chosen, train, test)
        if chosen:
            results = _search_logit(train, chosen)
            best = max(range(len(results)), key=lambda i: (results[i][3], -i))
            c, penalty, max_iter, _ = results[best]
            tuned = mdl.fit_or_load(f"{base}/models/logit_tuned",
                                    lambda: mdl.logistic_pipeline(chosen, reg=1.0 / (c * n_train), l1=penalty == "l1",
                                                                  max_iter=max_iter).fit(train), retrain)
            out.append(_metrics("logit_tuned", mdl.score_binary(tuned, test), n_train, n_chosen))
            ftuned = mdl.fit_or_load(f"{base}/models/forest_tuned",
                                     lambda: fit_tuned_forest(train, chosen), retrain)
            out.append(_metrics("forest_tuned", mdl.score_binary(ftuned, test), n_train, n_chosen))
            svm = mdl.fit_or_load(f"{base}/models/svm_rbf", lambda: _svm_model(train, chosen), retrain)
            out.append(_metrics("svm_rbf", mdl.score_binary(svm, test), n_train, n_chosen))
    finally:
        rows.unpersist()
    return spark.createDataFrame(out, "model string, n_train bigint, n_test bigint, n_features int, "
                                      "accuracy double, auc double, tp bigint, fp bigint, tn bigint, fn bigint")


def matchup_predictor_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 19 matchup features against the home-win label and write the ranking."""
    ranking = rank_predictors(prepared_rows(spark, data_dir), MATCHUP_FEATURES, "label")
    overwrite_table(ranking, f"{results_root(spark, data_dir)}/matchup_predictor_ranking")
    return ranking


def matchup_pair_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair associations, matrices and 2-D screens of the matchup features against the label."""
    return pair_screening(prepared_rows(spark, data_dir), MATCHUP_FEATURES, "label",
                          f"{results_root(spark, data_dir)}/matchup_pair_screening")
