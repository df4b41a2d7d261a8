"""Possession chains: who had the ball, and where each possession starts.

Events of a match are ordered by (minute, second, event_id) with NULLs last,
then the feed row id.  The order ignores the period, so first-half added time
interleaves with the start of the second half, as the feed's clock does.

Smoothing is a single pass: an event between two events of one other team
belongs to that team (``A B A B A`` becomes ``A A B A A``).  A chain starts
when the possessing team changes, after any foul, and after a failed pass.
All of it is one window specification, so Spark plans one shuffle on
``match_id`` and one sort for the three dependent window layers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.text import failed, text_has, text_is
from touchline.operators.staging import STAGED_EVENT_COLUMNS

CHAIN_COLUMNS = [
    "prev_team_id",
    "next_team_id",
    "possessing_team_id",
    "previous_possessing_team",
    "previous_event_type",
    "previous_outcome_type",
    "is_chain_start",
    "possession_chain",
]


def match_order():
    """Window over one match in clock order (NULLs last, row id breaks ties)."""
    return (Window.partitionBy("match_id")
            .orderBy(F.col("minute").asc_nulls_last(), F.col("second").asc_nulls_last(),
                     F.col("event_id").asc_nulls_last(), F.col("id").asc_nulls_last()))


def possession_chains(staged_events: DataFrame) -> DataFrame:
    """Staged events plus neighbouring teams, possessing team and chain numbers."""
    w = match_order()
    team = F.col("team_id")
    prev_team, next_team = F.col("prev_team_id"), F.col("next_team_id")
    context = staged_events.select(
        *STAGED_EVENT_COLUMNS,
        F.lag("team_id").over(w).alias("prev_team_id"),
        F.lead("team_id").over(w).alias("next_team_id"),
        F.lag("type").over(w).alias("previous_event_type"),
        F.lag("outcome_type").over(w).alias("previous_outcome_type"),
    )
    sandwiched = prev_team.isNotNull() & next_team.isNotNull() & (prev_team == next_team) & (team != prev_team)
    owned = context.withColumn("possessing_team_id", F.when(sandwiched, prev_team).otherwise(team))
    owned = owned.withColumn("previous_possessing_team", F.lag("possessing_team_id").over(w))

    prev_owner, owner = F.col("previous_possessing_team"), F.col("possessing_team_id")
    prev_type, prev_outcome = F.col("previous_event_type"), F.col("previous_outcome_type")
    starts = (prev_owner.isNull() | (prev_owner != owner) | text_has(prev_type, "foul")
              | (text_is(prev_type, "pass") & failed(prev_outcome)))
    flagged = owned.withColumn("is_chain_start", F.when(starts, F.lit(1)).otherwise(F.lit(0)))
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = flagged.withColumn(
        "possession_chain", F.sum("is_chain_start").over(running).cast("bigint"))
    return numbered.select(*STAGED_EVENT_COLUMNS, *CHAIN_COLUMNS)
