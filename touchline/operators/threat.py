"""Expected threat (xT) of the 30 pitch zones, and the threat each pass adds.

The zone statistics are counted on Spark in one aggregation over all of
``event_zones``: shots, goals, moves (passes) and completed moves by (start
zone, end zone).  What reaches the driver is therefore bounded by the grid -
at most 30 x 31 rows, whatever the data size - and the fixed
point ``xt(z) = s_z g_z + m_z sum_w T(z,w) xt(w)`` is iterated there with
numpy, from ``xt = 0`` until no value moves by more than the tolerance.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from touchline.functions.pitch import GRID_X, GRID_Y, clamp, pitch_bin, zone_label
from touchline.functions.text import succeeded, text_has, text_is
from touchline.operators.spatial import completed_passes

TOLERANCE = 1e-12
MAX_ITERATIONS = 1_000_000

GRID_SCHEMA = StructType([
    StructField("zone_id", StringType()), StructField("bin_x", IntegerType()),
    StructField("bin_y", IntegerType()), StructField("shots", LongType()),
    StructField("moves", LongType()), StructField("xt", DoubleType()),
])


def zone_ids() -> list[tuple[str, int, int]]:
    return [(f"Z{i}_{j}", i, j) for i in range(1, GRID_X + 1) for j in range(1, GRID_Y + 1)]


def zone_flows(zones: DataFrame) -> DataFrame:
    """One pass over the zones: per (start zone, end zone), shots, goals, moves, completed moves.

    Summing over end zones gives the per-zone counts, so the grid needs a
    single aggregation whose output is bounded by 30 x 31 rows.
    """
    completed = text_is("main_type", "pass") & succeeded("outcome_type") & F.col("end_zone_id").isNotNull()
    return (zones.groupBy("start_zone_id", "end_zone_id")
                 .agg(F.count_if(text_has("main_type", "shot") | text_is("main_type", "goal")).alias("shots"),
                      F.count_if(text_is("main_type", "goal")).alias("goals"),
                      F.count_if(text_is("main_type", "pass")).alias("moves"),
                      F.count_if(completed).alias("completed")))


def solve_threat(shots, goals, moves, transitions, tolerance=TOLERANCE,
                 max_iterations=MAX_ITERATIONS) -> np.ndarray:
    """Iterate the xT recursion from zero until the largest change <= ``tolerance``."""
    shots, goals, moves = (np.asarray(a, dtype=float) for a in (shots, goals, moves))
    actions = shots + moves
    s = np.divide(shots, actions, out=np.zeros_like(shots), where=actions > 0)
    m = np.divide(moves, actions, out=np.zeros_like(moves), where=actions > 0)
    g = np.divide(goals, shots, out=np.zeros_like(goals), where=shots > 0)
    t = np.divide(transitions, moves[:, None], out=np.zeros_like(transitions, dtype=float),
                  where=moves[:, None] > 0)
    base = s * g
    xt = np.zeros_like(base)
    for _ in range(max_iterations):
        new = base + m * (t @ xt)
        done = np.max(np.abs(new - xt)) <= tolerance
        xt = new
        if done:
            return xt
    raise RuntimeError("expected threat did not converge")


def expected_threat_grid(spark: SparkSession, zones: DataFrame) -> DataFrame:
    """The 30 zones with their shot and move counts and expected threat."""
    ids = zone_ids()
    index = {z: k for k, (z, _, _) in enumerate(ids)}
    n = len(ids)
    shots, goals, moves = np.zeros(n), np.zeros(n), np.zeros(n)
    transitions = np.zeros((n, n))
    for row in zone_flows(zones).collect():
        a = index.get(row["start_zone_id"])
        if a is None:
            continue
        shots[a] += row["shots"]
        goals[a] += row["goals"]
        moves[a] += row["moves"]
        b = index.get(row["end_zone_id"])
        if b is not None:
            transitions[a, b] += row["completed"]
    xt = solve_threat(shots, goals, moves, transitions)
    rows = [(z, i, j, int(shots[k]), int(moves[k]), float(xt[k]))
            for k, (z, i, j) in enumerate(ids)]
    return spark.createDataFrame(rows, GRID_SCHEMA)


def event_threat_values(zones: DataFrame, grid: DataFrame) -> DataFrame:
    """Threat added by each completed pass: xt(end zone) - xt(start zone).

    The grid has exactly 30 rows by construction, so it is broadcast.
    """
    start = F.broadcast(grid.select(F.col("zone_id").alias("s_zone"), F.col("xt").alias("s_xt")))
    end = F.broadcast(grid.select(F.col("zone_id").alias("e_zone"), F.col("xt").alias("e_xt")))
    passes = completed_passes(zones)
    out = (passes.join(start, passes["start_zone_id"] == start["s_zone"], "left")
                 .join(end, F.col("end_zone_id") == end["e_zone"], "left"))
    return out.select("match_id", "event_id", "team_id", "player_id", "start_zone_id",
                      "end_zone_id", (F.col("e_xt") - F.col("s_xt")).alias("xt_added"))


def chain_threat(chains: DataFrame, grid: DataFrame) -> DataFrame:
    """Expected threat each possession chain gained through its own completed passes.

    ``chains`` are ``possession_chains`` rows; rows with equal ``id`` are copies of one
    event, which counts once, in the first of their chains.  One row per (match, possessing
    team, chain): ``passes`` counts the possessing team's completed passes with an end
    point, and ``xt_gained`` sums their threat added (0 for a chain without such passes).
    """
    start = F.broadcast(grid.select(F.col("zone_id").alias("s_zone"), F.col("xt").alias("s_xt")))
    end = F.broadcast(grid.select(F.col("zone_id").alias("e_zone"), F.col("xt").alias("e_xt")))
    event = F.struct("possession_chain", "possessing_team_id", "team_id", "type", "outcome_type", "x", "y", "end_x", "end_y")
    events = chains.groupBy("match_id", "id").agg(F.min(event).alias("event")).select("match_id", "event.*")

    def zone(x: str, y: str):
        return zone_label(pitch_bin(clamp(x), GRID_X), pitch_bin(clamp(y), GRID_Y))

    completed = (text_is("type", "pass") & succeeded("outcome_type") & F.col("end_x").isNotNull()
                 & F.col("end_y").isNotNull() & (F.col("team_id") == F.col("possessing_team_id")))
    rows = (events.withColumn("from_zone", zone("x", "y")).withColumn("to_zone", zone("end_x", "end_y"))
                  .join(start, F.col("from_zone") == F.col("s_zone"), "left")
                  .join(end, F.col("to_zone") == F.col("e_zone"), "left"))
    gain = F.when(completed, F.col("e_xt") - F.col("s_xt"))
    return (rows.groupBy("match_id", F.col("possessing_team_id").alias("team_id"), "possession_chain")
                .agg(F.count_if(completed).alias("passes"),
                     F.coalesce(F.sum(gain), F.lit(0.0)).alias("xt_gained")))
