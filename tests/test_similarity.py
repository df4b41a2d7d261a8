"""Similar players against a comparison of all pairs (random profiles)."""

import math
import random

from pyspark.sql import functions as F

from touchline.operators.similarity import STYLE_METRICS, nearest_profiles, style_profiles


def test_neighbours_equal_brute_force(spark):
    draw = random.Random(6)  # eighths, so that equal distances are exactly equal
    profiles = {player: [round(draw.gauss(0, 1) * 8) / 8 for _ in range(3)] for player in range(400)}
    profiles.update({player: [0.0, 0.0, 0.0] for player in range(400, 460)})
    frame = spark.createDataFrame(list(profiles.items()), "player_id long, profile array<double>")
    found = {}
    for row in nearest_profiles(frame, 10, block_profiles=20).orderBy("player_id", "rank").collect():
        found.setdefault(row["player_id"], []).append((round(row["distance"], 9), row["similar_player_id"]))
    for player, own in profiles.items():
        others = sorted((round(math.dist(own, other), 9), number) for number, other in profiles.items() if number != player)
        assert found[player] == others[:10]


def test_few_players_and_none(spark):
    frame = spark.createDataFrame([(1, [0.0]), (2, [1.0]), (3, [1.0])], "player_id long, profile array<double>")
    rows = {tuple(row) for row in nearest_profiles(frame, 10).collect()}
    assert rows == {(1, 1, 2, 1.0), (1, 2, 3, 1.0), (2, 1, 3, 0.0), (2, 2, 1, 1.0), (3, 1, 2, 0.0), (3, 2, 1, 1.0)}
    assert not nearest_profiles(frame.limit(0), 10).count()
    assert not nearest_profiles(frame.limit(1), 10).count()


def test_profiles_are_standardised_rates(spark):
    """Three made-up players: one over two matches, one without touches."""
    rows = [(1, 10, 4), (1, 10, 6), (2, 10, 10), (3, 0, 1), (None, 5, 5)]
    summary = spark.createDataFrame(rows, "player_id long, touches long, passes_attempted long")
    summary = summary.select("*", *[F.lit(2).alias(name) for name in STYLE_METRICS[2:]], F.lit(None).cast("long").alias("passes_completed"))
    found = {row["player_id"]: row["profile"] for row in style_profiles(summary).collect()}
    assert set(found) == {1, 2}
    assert [round(value, 9) for value in found[1]] == [-1, 0] + [0] * 8
