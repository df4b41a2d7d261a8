"""Laws of the models without reference SQL, and plan properties."""

import pytest
from pyspark.sql import functions as F

from touchline.plans import jobs
from touchline.plans.models import MatchModels
from touchline.sources.tables import read_sources


def test_shot_xg_laws(spark, medium_dir):
    xg = jobs.score_shot_xg(spark, medium_dir)
    facts = jobs.event_facts(spark, medium_dir)
    assert xg.count() == facts.where("is_shot").count()
    stats = xg.agg(F.min("xg"), F.max("xg"), F.avg("xg"), F.avg(F.col("is_goal").cast("double"))).first()
    assert 0.0 <= stats[0] <= stats[1] <= 1.0
    assert abs(stats[2] - stats[3]) <= 0.01


def test_team_xg_bounds(spark, medium_dir):
    teams = jobs.team_match_xg(spark, medium_dir)
    rows = teams.collect()
    assert all(0.0 <= r["xg_total"] <= r["shots"] for r in rows)
    shots = sum(r["shots"] for r in rows)
    assert abs(sum(r["xg_total"] for r in rows) - sum(r["goals"] for r in rows)) <= 0.01 * shots


def test_chain_numbers_start_at_one_and_step_by_at_most_one(spark, small_dir):
    chains = jobs.possession_chains(spark, small_dir)
    from pyspark.sql import Window
    w = Window.partitionBy("match_id").orderBy(
        F.col("minute").asc_nulls_last(), F.col("second").asc_nulls_last(),
        F.col("event_id").asc_nulls_last(), "id")
    steps = chains.select("match_id", "possession_chain",
                          (F.col("possession_chain") - F.lag("possession_chain").over(w)).alias("step"),
                          F.row_number().over(w).alias("rn"))
    assert steps.where("rn = 1 AND possession_chain <> 1").count() == 0
    assert steps.where("step NOT IN (0, 1)").count() == 0


@pytest.mark.parametrize("name", ["event_facts", "team_match_summary", "player_match_summary",
                                  "event_zones", "enriched_events"])
def test_plans_have_no_python_udf_or_cartesian_product(spark, small_dir, name):
    df = MatchModels(read_sources(spark, small_dir)).model(name)
    plan = df._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad
