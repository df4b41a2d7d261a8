"""Final positions of small made-up seasons against exact chances."""

from collections import defaultdict

import pytest

from touchline.operators.forecast import match_forecast
from touchline.operators.outlook import season_outlook

FIELDS = ("match_id long, home_team_id long, away_team_id long, home_score int, away_score int, match_date timestamp_ntz, "
          "competition_name string, season_name string")


def _match(number, home, away, home_score=None, away_score=None, competition="cup", season="a"):
    return number, home, away, home_score, away_score, None, competition, season


def test_chances_of_small_seasons(spark):
    rows = [_match(1, 1, 2, 1, 1), _match(2, 1, 2), _match(2, 1, 2), _match(3, 3, 4, 2, 0, season=None), _match(4, 5, 6, 1, 1, season="level"),
            _match(5, 7, 8, competition=None)]
    match_dim = spark.createDataFrame(rows, FIELDS)
    chances = {tuple(row[:4]): row["chance"] for row in season_outlook(match_dim).collect()}
    forecast = match_forecast(match_dim).where("match_id = 2").first()
    # Teams 1 and 2 are level before their last match, so its winner is first and a draw is decided by lot.
    first = forecast["home_win"] + forecast["draw"] / 2
    expected = {("cup", "a", 1, 1): first, ("cup", "a", 1, 2): 1 - first, ("cup", "a", 2, 1): 1 - first, ("cup", "a", 2, 2): first,
                ("cup", None, 3, 1): 1, ("cup", None, 3, 2): 0, ("cup", None, 4, 1): 0, ("cup", None, 4, 2): 1,
                **{("cup", "level", team, position): 0.5 for team in (5, 6) for position in (1, 2)}}
    assert chances == pytest.approx(expected, abs=0.01)
    sums = defaultdict(float)
    for (_, season, team, position), chance in chances.items():
        sums[season, "team", team] += chance
        sums[season, "position", position] += chance
    assert all(total == pytest.approx(1) for total in sums.values())


def test_no_results_give_no_chances(spark):
    found = season_outlook(spark.createDataFrame([_match(1, 1, 2)], FIELDS)).collect()
    assert len(found) == 4 and all(row["chance"] is None for row in found)
