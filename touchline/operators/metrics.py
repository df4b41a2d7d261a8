"""Per-match team and player metrics from the event fact.

Metrics count fact rows (tag-join copies included) grouped by the *acting*
team, on raw coordinates (no clamping or mirroring).  A NULL test does not
count.  Definitions worth knowing:

* ``shots_on_target`` adds the saves a side *makes* to its goals;
* ``aerials_won`` equals ``aerials_attempted`` because ``is_aerial`` already
  requires success;
* every goal counts for the acting team and player, own goals included;
* ``avg_chain_length`` averages the size of the chains a team *possessed*,
  including chains it owns only through smoothing, where it never acted -
  those do not count in ``possessions_total``.

The team summary is computed in one pass over the fact at the grain
(match, acting team, possessing team, chain); team totals and chain means
are both re-aggregations of that small intermediate, in a single aggregate,
so the fact is computed once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.pitch import safe_ratio
from touchline.functions.text import lowered, succeeded, text_has

# Thresholds of the attacking metrics, on the raw 0-100 scale.
FINAL_THIRD_X = 66.0
BOX_X = 83.0
HALFWAY_X = 50.0
PROGRESSIVE_GAIN = 25.0
SWITCH_WIDTH = 40.0


def _ok() -> Column:
    return succeeded("outcome_type")


def _done() -> Column:
    return F.col("is_pass") & _ok()


def row_tests() -> dict[str, Column]:
    """Row predicates; each metric counts the rows where its test is TRUE."""
    x, end_x, y, end_y = F.col("x"), F.col("end_x"), F.col("y"), F.col("end_y")
    done = _done()
    return {
        "touches": F.col("is_touch"),
        "touches_attacking_half": F.col("is_touch") & (x > HALFWAY_X),
        "final_third_entries": done & (x < FINAL_THIRD_X) & (end_x >= FINAL_THIRD_X),
        "box_entries": _ok() & (text_has("main_type", "takeon") | F.col("is_pass"))
        & (x < BOX_X) & (end_x >= BOX_X),
        "passes_attempted": F.col("is_pass"),
        "passes_completed": done,
        "progressive_passes": done & ((end_x - x) >= PROGRESSIVE_GAIN),
        "switches": done & (F.abs(end_y - y) >= SWITCH_WIDTH),
        "shots_total": F.col("is_shot"),
        "goals": lowered("main_type") == "goal",
        "offsides": F.col("is_offside"),
        "tackles": F.col("is_tackle"),
        "interceptions": F.col("is_interception"),
        "blocks": F.col("is_block"),
        "clearances": F.col("is_clearance"),
        "aerials_won": F.col("is_aerial") & _ok(),
        "aerials_attempted": F.col("is_aerial"),
        "saves": F.col("is_save"),
        "claims": F.col("is_claim"),
        "punches": F.col("is_punch"),
        "fouls_committed": F.col("is_foul"),
        "turnovers": F.col("is_loss_possession"),
        "errors": F.col("is_error"),
        "dribbles_attempted": F.col("is_dribble"),
        "dribbles_completed": F.col("is_dribble") & _ok(),
        "box_touches": F.col("is_touch") & (x >= BOX_X),
    }


TEAM_SUMMARY_COLUMNS = [
    "match_id", "team_id", "possessions_total", "avg_chain_length", "touches", "field_tilt",
    "final_third_entries", "box_entries", "passes_attempted", "passes_completed",
    "pass_accuracy", "progressive_passes", "switches", "shots_total", "goals",
    "shots_on_target", "offsides", "tackles", "interceptions", "blocks", "clearances",
    "aerials_won", "aerials_attempted", "saves", "claims", "punches", "fouls_committed",
    "turnovers", "errors",
]

PLAYER_SUMMARY_COLUMNS = [
    "match_id", "team_id", "player_id", "touches", "passes_attempted", "passes_completed",
    "pass_accuracy", "progressive_passes", "dribbles_attempted", "dribbles_completed",
    "shots_total", "goals", "shots_on_target", "box_touches", "tackles", "interceptions",
    "blocks", "clearances", "aerials_attempted", "aerials_won", "fouls_committed",
    "turnovers", "errors",
]

_TEAM_COUNTS = [
    "touches", "touches_attacking_half", "final_third_entries", "box_entries",
    "passes_attempted", "passes_completed", "progressive_passes", "switches", "shots_total",
    "goals", "offsides", "tackles", "interceptions", "blocks", "clearances", "aerials_won",
    "aerials_attempted", "saves", "claims", "punches", "fouls_committed", "turnovers", "errors",
]

_PLAYER_COUNTS = [
    "touches", "passes_attempted", "passes_completed", "progressive_passes",
    "dribbles_attempted", "dribbles_completed", "shots_total", "goals", "saves", "box_touches",
    "tackles", "interceptions", "blocks", "clearances", "aerials_attempted", "aerials_won",
    "fouls_committed", "turnovers", "errors",
]


def chain_grain(facts: DataFrame) -> DataFrame:
    """Counts per (match, acting team, possessing team, chain): the shared intermediate."""
    tests = row_tests()
    return (facts.groupBy("match_id", "team_id", "possessing_team_id", "possession_chain")
                 .agg(F.count(F.lit(1)).alias("fact_rows"),
                      *[F.count_if(tests[name]).alias(name) for name in _TEAM_COUNTS]))


def chain_sizes(facts: DataFrame) -> DataFrame:
    """Fact rows per possession chain of each match, keyed by the possessing team."""
    return (facts.groupBy("match_id", F.col("possessing_team_id").alias("team_id"),
                          "possession_chain")
                 .agg(F.count(F.lit(1)).alias("events_in_chain")))


def team_match_summary(facts: DataFrame) -> DataFrame:
    """Twenty-seven metrics per (match, acting team).

    Each grain row is counted twice in one aggregation: as its acting team's
    (the counts) and as its possessing team's (chain sizes).  A team's mean
    chain length is then its owned fact rows over its owned chains, so team
    totals and chain means come from one pass over the fact with no join.
    A NULL match or team has no chain mean, as NULL never equals a chain key.
    """
    grain = chain_grain(facts)
    acting = F.col("role") == F.lit("act")
    owning = ~acting
    roles = grain.withColumn("role", F.explode(F.array(F.lit("act"), F.lit("own"))))
    keyed = roles.withColumn(
        "key", F.when(acting, F.col("team_id")).otherwise(F.col("possessing_team_id")))
    own_chain = (acting & (F.col("possessing_team_id") == F.col("team_id"))
                 & F.col("possession_chain").isNotNull())
    teams = (keyed.groupBy("match_id", "key")
                  .agg(F.count_if(acting).alias("_acting_rows"),
                       F.count_if(own_chain).alias("possessions_total"),
                       F.sum(F.when(owning, F.col("fact_rows"))).alias("_owned_rows"),
                       F.count_distinct(F.when(owning, F.col("possession_chain"))).alias("_owned_chains"),
                       *[F.sum(F.when(acting, F.col(name))).alias(name) for name in _TEAM_COUNTS])
                  .where(F.col("_acting_rows") > 0))
    mean = F.when(F.col("match_id").isNotNull() & F.col("key").isNotNull() & (F.col("_owned_chains") > 0),
                  F.col("_owned_rows").cast("double") / F.col("_owned_chains").cast("double"))
    return teams.select(
        F.col("match_id"), F.col("key").alias("team_id"), "possessions_total",
        mean.alias("avg_chain_length"), "touches",
        safe_ratio(F.col("touches_attacking_half"), F.col("touches")).alias("field_tilt"),
        "final_third_entries", "box_entries", "passes_attempted", "passes_completed",
        safe_ratio(F.col("passes_completed"), F.col("passes_attempted")).alias("pass_accuracy"),
        "progressive_passes", "switches", "shots_total", "goals",
        (F.col("saves") + F.col("goals")).alias("shots_on_target"),
        "offsides", "tackles", "interceptions", "blocks", "clearances", "aerials_won",
        "aerials_attempted", "saves", "claims", "punches", "fouls_committed", "turnovers",
        "errors")


def player_match_summary(facts: DataFrame) -> DataFrame:
    """Twenty metrics per (match, team, player); team-level rows form a NULL player."""
    tests = row_tests()
    players = (facts.groupBy("match_id", "team_id", "player_id")
                    .agg(*[F.count_if(tests[name]).alias(name) for name in _PLAYER_COUNTS]))
    return players.select(
        "match_id", "team_id", "player_id", "touches", "passes_attempted", "passes_completed",
        safe_ratio(F.col("passes_completed"), F.col("passes_attempted")).alias("pass_accuracy"),
        "progressive_passes", "dribbles_attempted", "dribbles_completed", "shots_total", "goals",
        (F.col("saves") + F.col("goals")).alias("shots_on_target"), "box_touches", "tackles",
        "interceptions", "blocks", "clearances", "aerials_attempted", "aerials_won",
        "fouls_committed", "turnovers", "errors")


def chain_outcomes(facts: DataFrame) -> DataFrame:
    """What each possession chain achieved: size, own passes, shots, goals, start minute."""
    own = F.col("team_id") == F.col("possessing_team_id")
    chains = (facts.groupBy("match_id", F.col("possessing_team_id").alias("team_id"),
                            "possession_chain")
                   .agg(F.count(F.lit(1)).alias("events"),
                        F.count_if(own).alias("own_events"),
                        F.count_if(own & F.col("is_pass")).alias("passes"),
                        F.count_if(own & F.col("is_shot")).alias("shots"),
                        F.count_if(own & (lowered("main_type") == "goal")).alias("goals"),
                        F.min("minute").alias("start_minute")))
    return chains.withColumn("ended_in_shot", F.col("shots") > 0)
