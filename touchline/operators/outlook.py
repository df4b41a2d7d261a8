"""Chances of every final position, from the results so far and simulated scores of the unplayed matches."""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.forecast import match_forecast
from touchline.operators.seasons import league_table

#: Simulated seasons, in blocks that Spark deals out: the standard error of a chance is at most 0.0016.
BLOCKS = 20
SEASONS_PER_BLOCK = 5000
SEASON = ["competition_name", "season_name"]


def _finish(rows: pd.DataFrame) -> pd.DataFrame:
    """How often each team of one season ends in each position, over one block of simulated seasons."""
    first = rows.iloc[0]
    rows = rows.sort_values(["unplayed", "match_id", "home_team_id", "away_team_id"])
    matches, standing = rows[rows["unplayed"]], rows[~rows["unplayed"]]
    teams = np.unique(rows[["home_team_id", "away_team_id"]].to_numpy(np.int64))
    points, difference, goals = np.zeros((3, SEASONS_PER_BLOCK, len(teams)), np.int64)
    places = np.searchsorted(teams, standing["home_team_id"])
    for totals, name in ((points, "points"), (difference, "goal_difference"), (goals, "goals_for")):
        totals[:, places] = standing[name]
    chance = np.random.default_rng(zlib.crc32(repr((first["competition_name"], first["season_name"], int(first["block"]))).encode()))
    known = bool(matches[["home_goals_mean", "away_goals_mean"]].notna().all(axis=None))
    for match in matches.itertuples() if known else ():
        scores = chance.poisson([[match.home_goals_mean], [match.away_goals_mean]], (2, SEASONS_PER_BLOCK))
        for team, own, other in ((match.home_team_id, *scores), (match.away_team_id, *scores[::-1])):
            place = np.searchsorted(teams, team)
            points[:, place] += 3 * (own > other) + (own == other)
            difference[:, place] += own - other
            goals[:, place] += own
    # The last key decides first; equal teams are put in order by lot.
    ranking = np.lexsort((chance.random(points.shape), goals, difference, points), axis=1)[:, ::-1]
    times = np.stack([np.bincount(ranked, minlength=len(teams)) for ranked in ranking.T], axis=1)
    team, position = np.indices(times.shape)
    return pd.DataFrame({"competition_name": first["competition_name"], "season_name": first["season_name"],
                         "team_id": teams[team.ravel()], "position": position.ravel() + 1,
                         "times": times.ravel() if known else None})


def season_outlook(match_dim: DataFrame) -> DataFrame:
    """The chance of each position for each team of a competition season; NULL if there are no results at all.

    A match counts as played if any listing with a competition has its score.  Teams are ranked by points,
    goal difference and goals scored, then by lot.  The draws are seeded by season, so reruns agree.
    """
    match = ["match_id", "home_team_id", "away_team_id"]
    filed = match_dim.where("competition_name IS NOT NULL")
    played = filed.where("home_score IS NOT NULL AND away_score IS NOT NULL").select(*match).distinct()
    means = match_forecast(match_dim).select(*match, "home_goals_mean", "away_goals_mean")
    unplayed = filed.select(*SEASON, *match).distinct().join(played, match, "left_anti").join(means, match, "left")
    standings = league_table(filed).select(
        *SEASON, F.col("team_id").alias("home_team_id"), F.col("team_id").alias("away_team_id"), "points",
        (F.col("goals_for") - F.col("goals_against")).alias("goal_difference"), "goals_for", F.lit(False).alias("unplayed"))
    rows = standings.unionByName(unplayed.withColumn("unplayed", F.lit(True)), allowMissingColumns=True)
    blocks = rows.withColumn("block", F.explode(F.sequence(F.lit(1), F.lit(BLOCKS))))
    counts = blocks.groupBy(*SEASON, "block").applyInPandas(
        _finish, "competition_name string, season_name string, team_id bigint, position int, times bigint")
    return (counts.groupBy(*SEASON, "team_id", "position")
            .agg((F.sum("times") / F.lit(BLOCKS * SEASONS_PER_BLOCK)).alias("chance")))
