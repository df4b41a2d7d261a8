"""How often the models move and store the rows of the feed."""

import re

from feeds import event_row, feed
from touchline.plans import models
from touchline.plans.build import build_models
from touchline.plans.models import MatchModels


def _small_feed(spark):
    event = event_row(matchId=1, id=1, eventId=1, teamId=1, playerId=7, playerName="Ann", minute=1, second=0,
                      type="Pass", outcomeType="Successful", x=50.0, y=50.0)
    return feed(spark, [event], id_lists=[(1, 1, 1, 1, "{0,2}")])


def test_the_fact_moves_each_input_once_in_any_session(spark):
    names = {"spark.sql.requireAllClusterKeysForCoPartition": "true", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in names}
    try:
        for name, value in names.items():
            spark.conf.set(name, value)
        plan = MatchModels(_small_feed(spark)).event_facts._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert "SortMergeJoin" in plan
    assert plan.count("Exchange hashpartitioning") == 5  # events with all columns, as keys, and as keys with types; both tag tables


def test_partitions_follow_the_rows_of_the_feed(spark, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(models, "ROWS_PER_PARTITION", 2)
    events = [event_row(matchId=i, id=i, eventId=1, teamId=1, type="Pass") for i in range(3 * cores)]
    large = MatchModels(feed(spark, events, id_lists=[(i, 1, 1, i, "{0}") for i in range(3 * cores)]))
    shuffles = re.findall(r"Exchange hashpartitioning\(\w+#\d+L, (\d+)\)", large.event_facts_draft._jdf.queryExecution().executedPlan().toString())
    assert set(shuffles) == {str(3 * cores)}
    assert large.event_facts_draft.where("satisfied_types[0] = 'touches'").count() == 3 * cores
    assert MatchModels(_small_feed(spark)).match_partitions is None


def test_enriched_rows_are_not_moved_by_player(spark):
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    try:
        plan = MatchModels(_small_feed(spark)).enriched_events._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(name, before)
    assert re.search(r"BroadcastHashJoin \[player_id#", plan) and not re.search(r"SortMergeJoin \[player_id#", plan)


def test_a_full_build_makes_no_checkpoint_of_the_fact(spark, tmp_path, monkeypatch):
    def checkpoint(df, *args, **options):
        raise AssertionError(f"checkpoint of {df.columns}")

    monkeypatch.setattr(type(spark.range(1)), "checkpoint", checkpoint)
    rows = {row["model"]: row["rows"] for row in build_models(spark, _small_feed(spark), str(tmp_path)).collect()}
    assert rows["event_facts"] == rows["enriched_events"] == rows["team_match_summary"] == 1
