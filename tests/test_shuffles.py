"""Jobs over the large line tables read and move each table once."""

from __future__ import annotations

from dugout.operators import baseball as bb
from dugout.plans import outcome
from dugout.sources.tables import read_table


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_duplicate_keys_moves_each_line_once(spark, small_dir):
    plan = _plan(bb.duplicate_keys(read_table(spark, small_dir, "batter_counts"), read_table(spark, small_dir, "pitcher_counts")))
    assert plan.count("Exchange") == 2


def test_coverage_audit_reads_each_team_table_once(spark, small_dir):
    plan = _plan(outcome.game_coverage_audit(spark, small_dir))
    tree = plan[:plan.index("== Initial Plan ==")] if "== Initial Plan ==" in plan else plan
    for table in ("team_batting_counts", "team_pitching_counts", "pitcher_counts"):
        assert tree.count(f"{small_dir}/{table}.parquet") == 1


def test_annual_average_neither_sorts_lines_nor_sums_all_batters_in_each_task(spark, small_dir):
    plan = _plan(bb.annual_batting_average(read_table(spark, small_dir, "batter_counts"), read_table(spark, small_dir, "game")))
    assert "ShuffledHashJoin" in plan and "Sort" not in plan
    assert plan.index("HashAggregate") < plan.index("REBALANCE_PARTITIONS_BY_COL") < plan.index("ShuffledHashJoin")
