"""Adjusted plus-minus: what each player adds to the goal difference, allowing for everyone else on the pitch.

Every minute of a match is one observation of a ridge regression: the goal difference of that
minute against the summed values of one team's players minus those of the other's.  The normal equations
are solved by conjugate gradients.  Each pass is a Spark job over one row per match, whose cost grows with a
match's players and minutes, not with pairs of players.  The driver holds a few numbers per player.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.text import text_is
from touchline.sources.sinks import materialise

#: Weight of the squared player values next to the squared errors.
PENALTY = 1000.0
#: Largest error of a rating, in goals per 90 minutes.
TOLERANCE = 1e-7
MAX_PASSES = 2000


def match_spells(staged_events: DataFrame, minutes: DataFrame) -> DataFrame:
    """One row per match between exactly two teams: its length, its players' spells and its goals.

    ``minutes`` are ``player_minutes`` rows.  ``sides`` is 1 for the team with the smaller id and -1 for the other.
    A spell runs from ``starts`` until before ``ends``.  Event rows with equal ``id`` are one goal.
    """
    teams = (minutes.groupBy("match_id").agg(F.min("team_id").alias("first_team"), F.max("team_id").alias("second_team"),
                                             F.count_distinct("team_id").alias("teams")).where("teams = 2").drop("teams"))
    length = (staged_events.where("match_id IS NOT NULL").groupBy("match_id")
              .agg((F.coalesce(F.max("minute"), F.lit(-1)) + 1).alias("length")))
    side = F.when(F.col("team_id") == F.col("first_team"), 1.0).otherwise(-1.0)
    end = F.when(F.col("off_minute") == F.col("length") - 1, F.col("length")).otherwise(F.coalesce("off_minute", "on_minute"))
    spells = (minutes.join(teams, "match_id").join(length, "match_id")
              .groupBy("match_id", "length", "first_team", "second_team")
              .agg(F.collect_list(F.struct("player_id", side.alias("side"), F.col("on_minute").alias("start"), end.alias("end"))).alias("spells")))
    goals = (staged_events.where(text_is("type", "goal") & F.col("minute").isNotNull() & F.col("team_id").isNotNull())
             .dropDuplicates(["match_id", "id"]).groupBy("match_id")
             .agg(F.collect_list(F.struct("team_id", "minute")).alias("goals")))
    known = F.filter(F.coalesce("goals", F.array().cast("array<struct<team_id:bigint,minute:int>>")),
                     lambda goal: goal["team_id"].isin(F.col("first_team"), F.col("second_team")))
    return (spells.join(goals, "match_id", "left").withColumn("goals", known)
            .select("match_id", "length", F.col("spells.player_id").alias("players"), F.col("spells.side").alias("sides"),
                    F.col("spells.start").alias("starts"), F.col("spells.end").alias("ends"),
                    F.col("goals.minute").alias("goal_minutes"),
                    F.transform("goals", lambda goal: F.when(goal["team_id"] == F.col("first_team"), 1.0).otherwise(-1.0)).alias("goal_sides")))


def _observed(matches: DataFrame, players: np.ndarray, values: np.ndarray | None) -> np.ndarray:
    """Per player, the sum over their minutes of their side's goal difference, or of what ``values`` predict for it."""

    def sums(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if frame.empty:
                continue
            # The matches' minutes lie one after the other on one line.
            line = np.concatenate([[0], np.cumsum(frame["length"].to_numpy())])
            flat = lambda name, kind: np.concatenate(frame[name].to_list()).astype(kind)
            place = lambda name: np.repeat(line[:-1], frame[name].str.len()) + flat(name, np.int64)
            starts, ends, sides, ids = place("starts"), place("ends"), flat("sides", float), flat("players", np.int64)
            if values is None:
                minutes = np.bincount(place("goal_minutes"), flat("goal_sides", float), line[-1])
            else:
                worth = sides * values[np.searchsorted(players, ids)]
                size = line[-1] + 1
                minutes = np.cumsum(np.bincount(starts, worth, size) - np.bincount(ends, worth, size))[:-1]
            so_far = np.concatenate([[0.0], np.cumsum(minutes)])
            yield pd.DataFrame({"player_id": ids, "total": sides * (so_far[ends] - so_far[starts])})

    rows = matches.mapInPandas(sums, "player_id bigint, total double").groupBy("player_id").agg(F.sum("total").alias("total")).toPandas()
    totals = np.zeros(len(players))
    totals[np.searchsorted(players, rows["player_id"].to_numpy(np.int64))] = rows["total"]
    return totals


def player_ratings(staged_events: DataFrame, minutes: DataFrame) -> DataFrame:
    """Minutes observed and goals added per 90 minutes of each player in matches between two teams."""
    spark = staged_events.sparkSession
    matches = materialise(match_spells(staged_events, minutes))
    # A player listed for both teams of a match is observed once in minutes that both spells hold.
    spells = matches.select("match_id", F.explode(F.arrays_zip("players", "starts", "ends")).alias("spell")).select("match_id", "spell.*")
    both = F.when(F.count(F.lit(1)) > 1, F.greatest(F.min("ends") - F.max("starts"), F.lit(0))).otherwise(0)
    played = (spells.groupBy("match_id", "players").agg((F.sum(F.col("ends") - F.col("starts")) - both).alias("minutes"))
              .groupBy(F.col("players").alias("player_id")).agg(F.sum("minutes").alias("minutes")).orderBy("player_id").toPandas())
    schema = "player_id bigint, minutes bigint, rating double"
    if played.empty:
        return spark.createDataFrame([], schema)
    players, scale = played["player_id"].to_numpy(np.int64), played["minutes"].to_numpy(float) + PENALTY
    values, rest = np.zeros(len(players)), _observed(matches, players, None)
    step = rest / scale
    size = rest @ step
    for _ in range(MAX_PASSES):
        # No eigenvalue is below the penalty, so this bounds the distance to the solution.
        if 90 * np.linalg.norm(rest) / PENALTY <= TOLERANCE:
            break
        image = _observed(matches, players, step) + PENALTY * step
        share = size / (step @ image)
        values, rest = values + share * step, rest - share * image
        size, before = rest @ (rest / scale), size
        step = rest / scale + size / before * step
    else:
        raise RuntimeError("the ratings did not settle")
    return spark.createDataFrame(list(zip(players.tolist(), played["minutes"].tolist(), (90 * values).tolist())), schema)
