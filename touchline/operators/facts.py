"""The event fact: chain-numbered events, both tag lists and sixteen flags.

Chains are numbered first; the tag lists are then joined on the three-part
key (match, event, team) without the row id.  The feed repeats that key for
about one event in a hundred, so such events meet each other's tag rows and
multiply (k qualifier rows and j statistic rows give k*j fact rows).  That is
the fact's defined grain; the ``duplicate_event_keys`` diagnostic measures it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.rules import FACT_FLAGS, RULE_SETS, FACT_COLUMNS, fact_flag_columns

FACT_BASE_COLUMNS = [
    "match_id", "possession_chain", "possessing_team_id", "event_id", "team_id", "player_id",
    "id", "main_type", "outcome_type", "player_name", "minute", "second", "x", "y",
    "end_x", "end_y", "qualifier_type", "satisfied_types",
]

FACT_COLUMNS_ORDER = FACT_BASE_COLUMNS + FACT_FLAGS

ON_BALL_FLAGS = ["is_pass", "is_shot", "is_dribble", "is_touch", "is_aerial", "is_foul",
                 "is_offside", "is_loss_possession"]
DEFENSIVE_FLAGS = ["is_save", "is_error", "is_claim", "is_punch", "is_block", "is_clearance",
                   "is_interception", "is_tackle"]


def tagged_chain_rows(chains: DataFrame, qualifier_tags: DataFrame,
                      satisfied_tags: DataFrame) -> DataFrame:
    """Chain rows left-joined to both tag lists on the three-part key."""
    qt = qualifier_tags.select(
        F.col("match_id").alias("q_match_id"), F.col("event_id").alias("q_event_id"),
        F.col("team_id").alias("q_team_id"), "qualifier_type")
    st = satisfied_tags.select(
        F.col("match_id").alias("s_match_id"), F.col("event_id").alias("s_event_id"),
        F.col("team_id").alias("s_team_id"), "satisfied_types")
    c = chains.select(
        "match_id", "possession_chain", "possessing_team_id", "event_id", "team_id",
        "player_id", "id", F.col("type").alias("main_type"), "outcome_type", "player_name",
        "minute", "second", "x", "y", "end_x", "end_y", "is_touch")
    with_q = c.join(qt, (c["match_id"] == qt["q_match_id"]) & (c["event_id"] == qt["q_event_id"])
                    & (c["team_id"] == qt["q_team_id"]), "left")
    with_s = with_q.join(st, (with_q["match_id"] == st["s_match_id"])
                         & (with_q["event_id"] == st["s_event_id"])
                         & (with_q["team_id"] == st["s_team_id"]), "left")
    return with_s.select(*FACT_BASE_COLUMNS, F.col("is_touch").alias("feed_is_touch"))


def classify(rows: DataFrame, rule_set: str = "current") -> DataFrame:
    """Add the sixteen flags of ``rule_set`` to tagged chain rows."""
    renamed = rows.withColumnRenamed("feed_is_touch", "is_touch")
    return renamed.select(*FACT_BASE_COLUMNS, *fact_flag_columns(rule_set))


def event_facts(chains: DataFrame, qualifier_tags: DataFrame, satisfied_tags: DataFrame,
                rule_set: str = "current") -> DataFrame:
    """The 34-column event fact under ``rule_set`` ('current' or 'draft')."""
    return classify(tagged_chain_rows(chains, qualifier_tags, satisfied_tags), rule_set)


def flags_on_ball(facts: DataFrame) -> DataFrame:
    """Ball-play flags of each fact row with its event key."""
    return facts.select("match_id", "event_id", "team_id", "id", *ON_BALL_FLAGS)


def flags_defensive(facts: DataFrame) -> DataFrame:
    """Defending and goalkeeping flags of each fact row with its event key."""
    return facts.select("match_id", "event_id", "team_id", "id", *DEFENSIVE_FLAGS)


def rule_set_differences(tagged_rows: DataFrame) -> DataFrame:
    """Per flag, how many fact rows only the current or only the draft rules flag.

    Both rule sets are evaluated on the same joined row in one pass, so the
    pairing is exact and the whole comparison is a single aggregate.
    """
    rows = tagged_rows.withColumnRenamed("feed_is_touch", "is_touch")
    current = RULE_SETS["current"](FACT_COLUMNS)
    draft = RULE_SETS["draft"](FACT_COLUMNS)
    aggs = []
    for name in FACT_FLAGS:
        cur = F.coalesce(current[name], F.lit(False))
        dft = F.coalesce(draft[name], F.lit(False))
        aggs.append(F.count_if(cur & ~dft).alias(f"{name}__c"))
        aggs.append(F.count_if(dft & ~cur).alias(f"{name}__d"))
    totals = rows.agg(*aggs)
    pairs = ", ".join(f"'{n}', `{n}__c`, `{n}__d`" for n in FACT_FLAGS)
    return totals.selectExpr(f"stack({len(FACT_FLAGS)}, {pairs}) as (flag, only_current, only_draft)")
