"""What happens while a player is on the pitch, and shots soon after winning the ball."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.pitch import GRID_X, GRID_Y, clamp, pitch_bin, zone_label
from touchline.functions.text import is_true, lowered, succeeded, text_has, text_is

#: Event types that win the ball, and the longest time from there to the shot of a fast break.
BALL_WINS = ["ballrecovery", "interception", "tackle"]
FAST_BREAK_SECONDS = 15


def _zone(x: str, y: str) -> Column:
    return zone_label(pitch_bin(clamp(x), GRID_X), pitch_bin(clamp(y), GRID_Y))


def on_pitch_impact(staged_events: DataFrame, minutes: DataFrame, grid: DataFrame) -> DataFrame:
    """Goals and expected threat for and against each player's team while the player is on the pitch.

    ``minutes`` are ``player_minutes`` rows and ``grid`` the expected threat of the zones.  A player's time
    runs from coming on until before the minute of going off, which counts if it is the match's last.
    Rows with equal ``id`` are one event, own goals count for the acting team, and a completed pass adds the
    threat of its end zone minus that of its start zone.

    The events of a match are summed by team and minute first.  Players meet their match's few minutes with
    a goal or a pass as one list, so no row is made per player and minute.
    """
    start = F.broadcast(grid.select(F.col("zone_id").alias("from_zone"), F.col("xt").alias("from_xt")))
    end = F.broadcast(grid.select(F.col("zone_id").alias("to_zone"), F.col("xt").alias("to_xt")))
    events = staged_events.where("match_id IS NOT NULL AND minute IS NOT NULL")
    last = events.groupBy("match_id").agg(F.max("minute").alias("last_minute"))
    goal = is_true(text_is("type", "goal"))
    passed = is_true(text_is("type", "pass") & succeeded("outcome_type") & F.col("end_x").isNotNull() & F.col("end_y").isNotNull())
    counted = (events.where(F.col("team_id").isNotNull() & (goal | passed)).dropDuplicates(["match_id", "id"])
               .select("match_id", "team_id", "minute", goal.cast("bigint").alias("goals"),
                       F.when(passed, _zone("x", "y")).alias("from_zone"), F.when(passed, _zone("end_x", "end_y")).alias("to_zone"))
               .join(start, "from_zone", "left").join(end, "to_zone", "left")
               .groupBy("match_id", "team_id", "minute")
               .agg(F.sum("goals").alias("goals"), F.coalesce(F.sum(F.col("to_xt") - F.col("from_xt")), F.lit(0.0)).alias("threat")))
    listed = counted.groupBy("match_id").agg(F.collect_list(F.struct("team_id", "minute", "goals", "threat")).alias("played"))
    rows = minutes.join(last, "match_id", "left").join(listed, "match_id", "left")
    seen = F.filter("played", lambda own: (own["minute"] >= F.col("on_minute")) & (
        (own["minute"] < F.col("off_minute")) | ((own["minute"] == F.col("off_minute")) & (F.col("off_minute") == F.col("last_minute")))))
    rows = rows.withColumn("seen", F.coalesce(seen, F.array().cast("array<struct<team_id:bigint,minute:int,goals:bigint,threat:double>>")))

    def total(name: str, own_team: bool, zero: Column) -> Column:
        counts = lambda own: (own["team_id"] == F.col("team_id")) == F.lit(own_team)
        return F.aggregate("seen", zero, lambda sum_, own: sum_ + F.when(counts(own), own[name]).otherwise(zero))

    none = F.lit(0).cast("bigint")
    return rows.select("match_id", "team_id", "player_id", "minutes",
                       total("goals", True, none).alias("goals_for"), total("goals", False, none).alias("goals_against"),
                       total("threat", True, F.lit(0.0)).alias("threat_for"), total("threat", False, F.lit(0.0)).alias("threat_against"))


def fast_breaks(staged_events: DataFrame) -> DataFrame:
    """Shots within 15 seconds of their team winning the ball, one row per shot.

    The last ball win before the shot, by whichever team, must be the shot's own team's.  Rows with
    equal ``id`` are one event; events without match, team, minute or second take no part.
    """
    events = (staged_events.dropna(subset=["match_id", "team_id", "minute", "second"]).dropDuplicates(["match_id", "id"])
              .select("match_id", "period", "team_id", "event_id", "id", "minute", "second",
                      (F.col("minute") * 60 + F.col("second")).alias("clock"), lowered("type").alias("type"),
                      is_true(text_is("type", "pass") & succeeded("outcome_type")).cast("int").alias("passed"),
                      is_true(lowered("type").isin(BALL_WINS) & succeeded("outcome_type")).alias("wins")))
    order = [F.col(name) for name in ("minute", "second", "event_id", "id")]
    # Running pass counts of each team: the difference between two events is the passes between them.
    so_far = F.sum("passed").over(Window.partitionBy("match_id", "period", "team_id").orderBy(*order))
    before = Window.partitionBy("match_id", "period").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    win = F.last(F.when(F.col("wins"), F.struct("team_id", "id", "clock", "passes_so_far")), ignorenulls=True)
    shots = (events.withColumn("passes_so_far", so_far).withColumn("win", win.over(before))
             .where(is_true(text_has("type", "shot") | text_is("type", "goal")))
             .where((F.col("win.team_id") == F.col("team_id")) & (F.col("clock") - F.col("win.clock") <= FAST_BREAK_SECONDS)))
    return shots.select("match_id", "team_id", F.col("win.id").alias("win_id"), F.col("id").alias("shot_id"),
                        (F.col("clock") - F.col("win.clock")).alias("seconds"),
                        (F.col("passes_so_far") - F.col("win.passes_so_far")).cast("bigint").alias("passes"),
                        text_is("type", "goal").alias("is_goal"))
