"""Single-match reports of the prototype: one statistic per team.

Two families exist.  The event reports count raw event rows whose type (and
for clearances, end point) passes a test; the flag reports count prototype
rows (tag-join copies included) carrying one prototype flag.  Both take the
match id as a parameter; ``first_match_id`` supplies a default from the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.text import text_has, text_is

# Event-type tests of the event reports, on the raw feed's columns.
EVENT_REPORT_TESTS = {
    "shots": lambda: text_has("type", "shot") | text_is("type", "goal"),
    "dribbles": lambda: text_has("type", "takeon"),
    "tackles": lambda: text_has("type", "tackle") | text_has("type", "challenge"),
    "interceptions": lambda: text_has("type", "interception"),
    "offsides": lambda: text_has("type", "offsidegiven"),
    "claims": lambda: text_has("type", "claim"),
    "punches": lambda: text_has("type", "punch"),
    "clearances": lambda: (text_has("type", "clearance") | text_has("type", "punch"))
    & (F.col("endX").isNotNull() | F.col("endY").isNotNull()),
    "errors": lambda: text_has("type", "error"),
}

# Prototype flag behind each flag report.
FLAG_REPORTS = {
    "fouls": "is_foul",
    "aerials": "is_aerial",
    "blocks": "is_block",
    "saves": "is_save",
    "touches": "is_touch",
    "possession_loss": "is_loss_possession",
}

# Qualifier types that exclude a pass from the prototype's net pass count.
EXCLUDED_PASS_TYPES = ["KeeperThrow", "Cross", "ThrowIn"]


def first_match_id(event_main: DataFrame) -> int | None:
    """The smallest match id in the feed: the default subject of a match report."""
    return event_main.agg(F.min("matchId")).first()[0]


def first_minute(event_main: DataFrame, match_id: int) -> int | None:
    """The earliest clock minute of a match: the default subject of a timeline."""
    return (event_main.where(F.col("matchId") == F.lit(match_id))
            .agg(F.min("minute")).first()[0])


def match_events(event_main: DataFrame, match_id: int) -> DataFrame:
    """All raw events of one match, repeated rows kept."""
    return event_main.where(F.col("matchId") == F.lit(match_id))


def count_by_team(rows: DataFrame, test: Column) -> DataFrame:
    """Rows passing ``test`` per team (NULL team a value), ordered by team, NULL last."""
    return (rows.where(test).groupBy(F.col("teamId").alias("team_id"))
                .agg(F.count(F.lit(1)).alias("n"))
                .orderBy(F.col("team_id").asc_nulls_last()))


def event_report(event_main: DataFrame, match_id: int, statistic: str) -> DataFrame:
    """(team_id, n) of one event statistic in one match."""
    return count_by_team(match_events(event_main, match_id), EVENT_REPORT_TESTS[statistic]())


def flag_report(flags: DataFrame, match_id: int, statistic: str) -> DataFrame:
    """(match_id, team_id, n) of prototype rows carrying one flag in one match."""
    rows = flags.where((F.col("matchId") == F.lit(match_id)) & F.col(FLAG_REPORTS[statistic]))
    return (rows.groupBy(F.col("matchId").alias("match_id"), F.col("teamId").alias("team_id"))
                .agg(F.count(F.lit(1)).alias("n")))


def excluded_pass_tags(event_qualifiers: DataFrame) -> DataFrame:
    """Distinct qualifier rows naming a keeper throw, cross or throw-in exactly."""
    return (event_qualifiers.where(F.col("type").isin(EXCLUDED_PASS_TYPES))
            .select("matchId", "eventId", "teamId", "type", "value").distinct())


def report_passes(event_main: DataFrame, event_qualifiers: DataFrame, match_id: int) -> DataFrame:
    """Gross passes per team of one match, and net passes without an excluded tag.

    Gross counts joined rows, so a pass with two excluded tag rows counts twice.
    """
    passes = match_events(event_main, match_id).where(text_is("type", "pass"))
    ex = excluded_pass_tags(event_qualifiers).select(
        F.col("matchId").alias("x_matchId"), F.col("eventId").alias("x_eventId"),
        F.col("teamId").alias("x_teamId"))
    cond = ((passes["matchId"] == ex["x_matchId"]) & (passes["eventId"] == ex["x_eventId"])
            & (passes["teamId"] == ex["x_teamId"]))
    joined = passes.join(ex, cond, "left")
    return (joined.groupBy(F.col("teamId").alias("team_id"))
                  .agg(F.count(F.lit(1)).alias("gross"),
                       F.count_if(F.col("x_matchId").isNull()).alias("net")))
