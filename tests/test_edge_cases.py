"""Cases that only large, tiny or degenerate tables bring up."""

from __future__ import annotations

import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from compare import data_root
from dugout.operators import history, profile
from dugout.plans import outcome


def test_null_keys_come_first_with_any_number_of_cuts(spark):
    df = spark.createDataFrame([(None,), (-5.0,), (150.5,), (1e9,), (float("nan"),)], "k double")
    rows = history.chunk_of(df, "k", [float(i) for i in range(200)]).collect()
    assert [r["_chunk"] for r in rows][:4] == [0, 0, 151, 200] and rows[4]["_chunk"] >= 200
    assert history.chunks_for(500_000_000_000) == 500_000


def test_all_combinations_in_several_blocks(spark):
    df = spark.createDataFrame([(str(i), str(i % 9)) for i in range(20)], "x string, y string")
    found = profile.contingency(df, "x", "y", block=2).collect()
    assert len({(r.x, r.y) for r in found}) == len(found) == 180 and sum(r.n for r in found) == 20


def test_levels_are_numbered_in_order(spark):
    df = spark.range(5000).select(F.lpad(F.col("id").cast("string"), 5, "0").alias("level"))
    assert all(int(r["level"]) == r["code"] for r in profile.sorted_levels(df.repartition(9), "level").collect())


def test_without_features_the_logit_predicts_the_majority(spark):
    rows = spark.createDataFrame([(i, int(i % 10 < 7)) for i in range(100)], "game_id long, label int")
    assert {r["prediction"] for r in outcome._logit_scores(rows, outcome.logit_terms(rows, []), []).collect()} == {1}


def test_selection_of_nothing_gives_empty_reports(spark, tmp_path):
    rows = spark.createDataFrame([(1, 1), (2, 0)], "game_id long, label int")
    assert outcome.rank_selected(rows, [], str(tmp_path)).count() == 0


def test_jobs_run_without_a_checkpoint_setting(tmp_path):
    code = ("from dugout.session import build_session\nfrom dugout.plans import features\n"
            f"s = build_session('local[2]', shuffle_partitions=2, extra_conf={{'spark.sql.warehouse.dir': '{tmp_path}/w'}})\n"
            "assert s.conf.get('spark.checkpoint.dir', None) is None\n"
            f"print('rows', features.team_form_features(s, '{data_root()}/sf0.001').count())")
    settings = {"PYTHONPATH": os.getcwd(), "SPARK_CONF_DIR": str(tmp_path)}  # a folder without default settings
    done = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, timeout=300, env={**os.environ, **settings})
    assert "rows" in done.stdout, done.stderr[-2000:]


def test_coverage_flags_explain_the_matchup_table(spark):
    rows = outcome.game_coverage_audit(spark, f"{data_root()}/sf0.001").collect()
    assert len({r.game_id for r in rows}) == len(rows) > 0
    for r in rows:
        assert r.in_matchup == all(r[1:8]), r
        assert r.is_model_row == (r.has_features and r.has_winner), r
    assert any(not r.in_matchup for r in rows) and any(r.is_model_row for r in rows)


def test_selected_features_are_ranked_on_training_rows(spark):
    folder = f"{data_root()}/sf0.001"
    rows = outcome.selected_feature_report(spark, folder).collect()
    assert sorted(r.predictor for r in rows) == sorted(outcome.selected_features(spark, folder))
    assert not rows or sum(r.importance for r in rows) == pytest.approx(1)
