"""Team strengths against the equations they solve, and chances against plain Poisson sums."""

import math

import pytest
from pyspark.sql import functions as F

from touchline.operators.forecast import fit_strengths, match_forecast, outcome_chances, scored_matches
from touchline.plans.models import MatchModels
from touchline.sources.tables import read_sources


def test_strengths_solve_their_equations(spark, odd_dir):
    match_dim = MatchModels(read_sources(spark, odd_dir)).match_dim
    found = fit_strengths(match_dim)
    attack, defence = dict(zip(found.teams, found.attack)), dict(zip(found.teams, found.defence))
    scored, conceded, faced, threat = ({team: 1.0 for team in found.teams} for _ in range(4))
    means, goals = [0.0, 0.0], [0, 0]
    for _, home, away, home_score, away_score in scored_matches(match_dim).collect():
        for number, (team, other, factor, own_goals, other_goals, other_factor) in enumerate((
                (home, away, found.home, home_score, away_score, found.away), (away, home, found.away, away_score, home_score, found.home))):
            scored[team] += own_goals
            conceded[team] += other_goals
            faced[team] += factor * defence[other]
            threat[team] += other_factor * attack[other]
            means[number] += factor * attack[team] * defence[other]
            goals[number] += own_goals
    for team in found.teams:
        assert attack[team] == pytest.approx(scored[team] / faced[team], rel=1e-8)
        assert defence[team] == pytest.approx(conceded[team] / threat[team], rel=1e-8)
    assert means == pytest.approx(goals, rel=1e-8)


def test_chances_equal_plain_sums(spark):
    means = [(0.0, 0.0), (0.0, 1.3), (1.7, 0.9), (12.0, 3.5), (60.0, 55.0)]
    frame = spark.createDataFrame(means, "home double, away double")
    for row in frame.withColumn("chances", outcome_chances(F.col("home"), F.col("away"))).collect():
        chance = lambda mean, goals: math.exp(-mean) * mean ** goals / math.factorial(goals)
        sums = [0.0, 0.0, 0.0]
        for home in range(130):
            for away in range(130):
                sums[0 if home > away else 1 if home == away else 2] += chance(row["home"], home) * chance(row["away"], away)
        assert list(row["chances"])[-3:] == pytest.approx(sums, abs=1e-12)


def test_every_listed_match_has_a_row(spark):
    """Made-up listings: a team without results, a match listed twice, and no results at all."""
    names = "match_id long, home_team_id long, away_team_id long, home_score int, away_score int, season_name string"
    rows = [(1, 5, 6, 2, 1, "a"), (1, 5, 6, 2, 1, "b"), (2, 6, 5, 0, 0, "a"), (3, 5, 7, None, None, "a"), (3, 5, 7, None, None, None)]
    found = {row["match_id"]: row for row in match_forecast(spark.createDataFrame(rows, names)).collect()}
    assert sorted(found) == [1, 2, 3]
    assert all(sum(row[5:]) == pytest.approx(1) for row in found.values())
    assert found[1]["home_win"] > found[2]["home_win"] and found[2]["away_win"] > found[1]["away_win"]
    unplayed = match_forecast(spark.createDataFrame(rows[3:], names)).collect()
    assert [tuple(row) for row in unplayed] == [(3, 5, 7) + (None,) * 5]
