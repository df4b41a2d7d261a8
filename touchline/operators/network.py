"""Who passes to whom within a team, and who its passing runs through."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.text import succeeded, text_is


def pass_network(chains: DataFrame) -> DataFrame:
    """Completed passes from each player to each team-mate, per match.

    The receiver is the next player of the passing team to act in the same possession
    chain.  ``chains`` are ``possession_chains`` rows; rows with equal ``id`` are copies of one
    event, which counts once, in the first of their chains.
    """
    own = chains.where("match_id IS NOT NULL AND player_id IS NOT NULL AND team_id = possessing_team_id")
    event = F.struct("possession_chain", "minute", "second", "event_id", "team_id", "player_id", "type", "outcome_type")
    events = own.groupBy("match_id", "id").agg(F.min(event).alias("event")).select("match_id", "id", "event.*")
    order = (Window.partitionBy("match_id", "possession_chain")
             .orderBy(*[F.col(c).asc_nulls_last() for c in ("minute", "second", "event_id", "id")]))
    passes = events.withColumn("receiver_id", F.lead("player_id").over(order)).where(
        text_is("type", "pass") & succeeded("outcome_type") & (F.col("receiver_id") != F.col("player_id")))
    return (passes.groupBy("match_id", "team_id", F.col("player_id").alias("passer_id"), "receiver_id")
                  .agg(F.count(F.lit(1)).alias("passes")))


#: The share of a player's weight that moves on with the passes; the rest is spread evenly.
PASSED_ON = 0.85


def _weights(passes: np.ndarray) -> np.ndarray:
    """The players' weights in one network, from the passes of each (row) to each (column)."""
    players, made = len(passes), passes.sum(axis=1, keepdims=True)
    shares = np.where(made > 0, passes / np.maximum(made, 1), 1 / players)
    return np.linalg.solve(np.eye(players) - PASSED_ON * shares.T, np.full(players, (1 - PASSED_ON) / players))


def network_centrality(passes: DataFrame) -> DataFrame:
    """The weight of each player in the passing network of each match and team; a team's weights sum to 1.

    ``passes`` are ``pass_network`` rows.  A player's weight is a small equal share, plus most of the weight of
    those who passed to the player, in proportion to their passes.  The weight of players who made no pass is
    spread evenly.  Networks are as small as a squad, so each is solved directly; those of a match share a task.
    """
    def solve(match: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for team_id, own in match.groupby("team_id"):
            players = np.unique(own[["passer_id", "receiver_id"]])
            counts = np.zeros((len(players), len(players)))
            np.add.at(counts, (np.searchsorted(players, own["passer_id"]), np.searchsorted(players, own["receiver_id"])), own["passes"])
            rows.append(pd.DataFrame({"match_id": own["match_id"].iloc[0], "team_id": team_id, "player_id": players, "centrality": _weights(counts)}))
        return pd.concat(rows)

    return passes.groupBy("match_id").applyInPandas(solve, "match_id bigint, team_id bigint, player_id bigint, centrality double")
