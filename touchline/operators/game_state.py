"""How teams play while leading, level or trailing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.text import is_true, text_is
from touchline.operators.metrics import row_tests
from touchline.operators.possession import match_order

STATE_METRICS = ["touches", "passes_attempted", "passes_completed", "shots_total", "goals", "tackles",
                 "interceptions", "turnovers"]


def game_state_summary(facts: DataFrame) -> DataFrame:
    """Team metrics per match, split by the score before each fact row.

    Goals count for the acting team.  Fact rows with equal `id` are copies of one event:
    they stand side by side in the match order, and a goal counts once, after all of them.
    Rows without a team have no state.
    """
    tests = row_tests()
    rows = facts.select("match_id", "team_id", "minute", "second", "event_id", "id",
                        is_true(text_is("main_type", "goal") & F.col("team_id").isNotNull()).alias("is_goal"),
                        *[is_true(tests[name]).alias(name) for name in STATE_METRICS])
    order = match_order()
    rows = rows.withColumn("scores", F.when(F.col("is_goal") & ~F.lag("id").over(order).eqNullSafe(F.col("id")), 1)
                           .otherwise(0))
    # Both sums run up to the row's last copy, so they hold the row's own goal.
    team_order = Window.partitionBy("match_id", "team_id").orderBy(
        *[F.col(c).asc_nulls_last() for c in ("minute", "second", "event_id", "id")])
    rows = rows.withColumn("by_all", F.sum("scores").over(order)).withColumn("by_team", F.sum("scores").over(team_order))
    lead = F.col("by_team") - F.col("is_goal").cast("int") - (F.col("by_all") - F.col("by_team"))
    state = F.when(F.col("team_id").isNull(), None).when(lead > 0, "leading").when(lead < 0, "trailing").otherwise("level")
    return (rows.groupBy("match_id", "team_id", state.alias("game_state"))
            .agg(F.count(F.lit(1)).alias("events"), *[F.count_if(name).alias(name) for name in STATE_METRICS]))
