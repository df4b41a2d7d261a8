"""Match forecasts from team strengths fitted to all results.

Each team has an attack and a defence.  A match's mean goals are the product of one
team's attack, the other's defence and a factor for playing at home or away.  The
strengths are the fixed point of goals scored (and conceded) over goals expected, with
one goal added to both, which keeps teams with few results near the average.

Results are counted once by pairing.  Each pass over the pairings is a Spark job that sums
the opponents' strengths per team; the driver holds two numbers per team and takes
the next step.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.sources.sinks import materialise

#: The largest step of a logarithm at which the strengths have settled.
TOLERANCE = 1e-11
MAX_PASSES = 500
#: Earlier passes from which the next step is extrapolated.
_MEMORY = 20


@dataclass(frozen=True)
class TeamStrengths:
    """`attack` and `defence` of each of `teams`, and the factors for the home and the away side."""

    teams: list[int]
    attack: np.ndarray
    defence: np.ndarray
    home: float
    away: float


def scored_matches(match_dim: DataFrame) -> DataFrame:
    """The different results in the match dimension, whatever seasons and kick-off times they stand under."""
    return (match_dim.where("home_score IS NOT NULL AND away_score IS NOT NULL")
            .select("match_id", "home_team_id", "away_team_id", "home_score", "away_score").distinct())


def _next_step(points: list[np.ndarray], steps: list[np.ndarray]) -> np.ndarray:
    """Anderson's extrapolation of a fixed-point iteration, with half of each plain step."""
    move = points[-1] + steps[-1] / 2
    if len(points) == 1:
        return move
    step_changes, point_changes = np.diff(steps, axis=0).T, np.diff(points, axis=0).T
    share = np.linalg.lstsq(step_changes, steps[-1], rcond=None)[0]
    return move - (point_changes + step_changes / 2) @ share


def fit_strengths(match_dim: DataFrame) -> TeamStrengths | None:
    """Strengths of every team of ``match_dim`` from all results; None without results.

    A team without results has strength 1 in both.
    """
    spark = match_dim.sparkSession
    side = lambda team, other, at_home, scored, conceded: F.struct(
        F.col(team).alias("team_id"), F.col(other).alias("opponent_id"), F.lit(at_home).alias("at_home"),
        F.col(scored).cast("bigint").alias("scored"), F.col(conceded).cast("bigint").alias("conceded"))
    sides = scored_matches(match_dim).select(F.explode(F.array(
        side("home_team_id", "away_team_id", True, "home_score", "away_score"),
        side("away_team_id", "home_team_id", False, "away_score", "home_score"))).alias("side")).select("side.*")
    pairings = materialise(sides.groupBy("team_id", "opponent_id", "at_home").agg(
        F.count(F.lit(1)).alias("played"), F.sum("scored").alias("scored"), F.sum("conceded").alias("conceded")))
    goals = {row["team_id"]: row for row in pairings.groupBy("team_id").agg(
        F.sum("scored").alias("scored"), F.sum("conceded").alias("conceded"),
        F.sum(F.when(F.col("at_home"), F.col("scored")).otherwise(0)).alias("at_home")).collect()}
    if not goals:
        return None
    teams = sorted(goals)
    place = {team: number for number, team in enumerate(teams)}
    scored, conceded, at_home = (np.array([float(goals[team][name]) for team in teams]) for name in ("scored", "conceded", "at_home"))

    def faced(logs: np.ndarray) -> np.ndarray:
        """Per team, the opponents' defences and attacks summed over its home and its away matches."""
        attack, defence = np.exp(logs).reshape(2, -1).tolist()
        strengths = F.broadcast(spark.createDataFrame(list(zip(teams, attack, defence)), "opponent_id bigint, attack double, defence double"))
        weighed = lambda name, home: F.sum(F.when(F.col("at_home") == home, F.col(name) * F.col("played")).otherwise(0.0))
        rows = pairings.join(strengths, "opponent_id").groupBy("team_id").agg(
            weighed("defence", True), weighed("defence", False), weighed("attack", True), weighed("attack", False)).collect()
        sums = np.zeros((4, len(teams)))
        for row in rows:
            sums[:, place[row["team_id"]]] = row[1:]
        return sums

    logs = np.zeros(2 * len(teams))
    points, steps = [], []
    for _ in range(MAX_PASSES):
        home_defences, away_defences, home_attacks, away_attacks = faced(logs)
        attack, defence = np.exp(logs).reshape(2, -1)
        home = at_home.sum() / (attack @ home_defences)
        away = (scored - at_home).sum() / (attack @ away_defences)
        better = np.log(np.concatenate([(1 + scored) / (1 + home * home_defences + away * away_defences),
                                        (1 + conceded) / (1 + away * home_attacks + home * away_attacks)]))
        points, steps = [*points[-_MEMORY:], logs], [*steps[-_MEMORY:], better - logs]
        if np.abs(steps[-1]).max() <= TOLERANCE:
            return TeamStrengths(teams, attack, defence, float(home), float(away))
        logs = _next_step(points, steps)
    raise RuntimeError("the team strengths did not settle")


def outcome_chances(home_mean: Column, away_mean: Column) -> Column:
    """`home_win`, `draw` and `away_win` if both scores are independent Poisson counts with these means.

    Scores are added up from 0 to far beyond the larger mean, until what is left is below rounding.
    """
    larger = F.greatest(home_mean, away_mean)
    scores = F.sequence(F.lit(0), F.ceil(larger + 12 * F.sqrt(larger) + 30).cast("int"))
    start = F.struct(F.exp(-home_mean).alias("home"), F.exp(-away_mean).alias("away"), F.lit(0.0).alias("home_below"),
                     F.lit(0.0).alias("away_below"), F.lit(0.0).alias("home_win"), F.lit(0.0).alias("draw"), F.lit(0.0).alias("away_win"))

    def add(sums: Column, score: Column) -> Column:
        home, away = sums["home"], sums["away"]
        return F.struct((home * home_mean / (score + 1)).alias("home"), (away * away_mean / (score + 1)).alias("away"),
                        (sums["home_below"] + home).alias("home_below"), (sums["away_below"] + away).alias("away_below"),
                        (sums["home_win"] + home * sums["away_below"]).alias("home_win"), (sums["draw"] + home * away).alias("draw"),
                        (sums["away_win"] + away * sums["home_below"]).alias("away_win"))

    return F.aggregate(scores, start, add)


def match_forecast(match_dim: DataFrame) -> DataFrame:
    """Mean goals and chances of each listed match, played or not.

    A match listed with several pairs of teams has a row for each; the scores and seasons it is
    listed under make no difference.  All forecasts are NULL if there are no results.
    """
    spark = match_dim.sparkSession
    matches = match_dim.select("match_id", "home_team_id", "away_team_id").distinct()
    found = fit_strengths(match_dim)
    names = ["home_goals_mean", "away_goals_mean", "home_win", "draw", "away_win"]
    if found is None:
        return matches.select("*", *[F.lit(None).cast("double").alias(name) for name in names])
    values = list(zip(found.teams, found.attack.tolist(), found.defence.tolist()))
    home = F.broadcast(spark.createDataFrame(values, "home_team_id bigint, home_attack double, home_defence double"))
    away = F.broadcast(spark.createDataFrame(values, "away_team_id bigint, away_attack double, away_defence double"))
    strength = lambda name: F.coalesce(name, F.lit(1.0))
    means = (matches.join(home, "home_team_id", "left").join(away, "away_team_id", "left")
             .withColumn("home_goals_mean", F.lit(found.home) * strength("home_attack") * strength("away_defence"))
             .withColumn("away_goals_mean", F.lit(found.away) * strength("away_attack") * strength("home_defence")))
    chances = outcome_chances(F.col("home_goals_mean"), F.col("away_goals_mean"))
    return (means.withColumn("chances", chances)
            .select("match_id", "home_team_id", "away_team_id", *names[:2], *[f"chances.{name}" for name in names[2:]]))
