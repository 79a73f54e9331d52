"""Every job with a SQL statement of its result matches DuckDB on the small and the dirty tables."""

from __future__ import annotations

import os

import pytest

from compare import assert_rows_close, data_root, duckdb_rows
from dugout.plans import analysis, features

JOBS = [(features, n) for n in [
    "starter_game_grain", "starter_rolling_rates", "starter_career_rates", "starter_fip_kbb", "corrected_starter_rates",
    "team_form_features", "weather_change_features", "lifetime_batting_average",
    "annual_batting_average", "duplicate_key_report", "matchup_feature_build", "matchup_side_features",
    "batting_average_tables", "rolling_batting_transform", "head_to_head_record",
    "rest_and_streak_features", "feature_drift_report"]] + [(analysis, n) for n in [
    "column_roles", "binary_encode", "label_encode", "equal_width_bins_left", "equal_width_bins_right",
    "standard_scale", "column_describe", "column_quantiles", "distinct_level_counts", "contingency_counts",
    "box_summary", "violin_density", "density_grid", "scatter_summary", "fitted_curve", "pearson_pairs",
    "pearson_matrix", "point_biserial", "correlation_ratio", "eta_matrix", "chi_square", "cramers_v",
    "tschuprows_t", "cat_cat_pairs", "cramers_v_matrix", "mean_response_bins", "corrected_dmr_scores", "pair_interaction_scores"]]


def _folder(kind: str) -> str:
    path = os.path.join(data_root(), kind)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is missing")
    return path


@pytest.mark.parametrize("kind", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,name", JOBS, ids=[n for _, n in JOBS])
def test_job_matches_reference_sql(spark, module, name, kind):
    folder = _folder(kind)
    got = [tuple(r) for r in getattr(module, name)(spark, folder).collect()]
    expected = duckdb_rows(folder, getattr(module, name.upper() + "_SQL"))
    assert_rows_close(got, expected)
