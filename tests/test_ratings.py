"""Ratings against the regression solved directly, minute by minute."""

import numpy as np
import pytest

from touchline.operators.playing_time import player_minutes
from touchline.operators.ratings import player_ratings
from touchline.plans.models import MatchModels
from touchline.sources.tables import read_sources


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_ratings_solve_the_regression(spark, request, folder):
    models = MatchModels(read_sources(spark, request.getfixturevalue(folder)))
    minutes = player_minutes(models.stage_events, models.sources.event_qualifiers)
    listed, events = minutes.collect(), models.stage_events.select("match_id", "team_id", "id", "minute", "type").distinct().collect()
    players = sorted({row["player_id"] for row in listed})
    lines, goals = [], []
    for match in {row["match_id"] for row in listed}:
        own = [row for row in listed if row["match_id"] == match]
        teams = sorted({row["team_id"] for row in own})
        if len(teams) != 2:
            continue
        last = max(event["minute"] for event in events if event["match_id"] == match and event["minute"] is not None)
        scored = {event["id"]: event for event in events if event["match_id"] == match and (event["type"] or "").lower() == "goal"}
        for minute in range(last + 1):
            line = np.zeros(len(players))
            for row in own:
                if row["on_minute"] <= minute < row["off_minute"] or minute == row["off_minute"] == last:
                    line[players.index(row["player_id"])] += 1 if row["team_id"] == teams[0] else -1
            lines.append(line)
            goals.append(sum((event["team_id"] == teams[0]) - (event["team_id"] == teams[1])
                             for event in scored.values() if event["minute"] == minute))
    lines, goals = np.array(lines), np.array(goals)
    values = np.linalg.solve(lines.T @ lines + 1000 * np.eye(len(players)), lines.T @ goals)
    expected = {player: (np.count_nonzero(lines[:, place]), 90 * values[place]) for place, player in enumerate(players)}
    found = player_ratings(models.stage_events, minutes).collect()
    assert found
    for player, played, rating in found:
        assert played == expected[player][0]
        assert rating == pytest.approx(expected[player][1], abs=1e-6)


def test_no_matches_give_no_ratings(spark, small_dir):
    models = MatchModels(read_sources(spark, small_dir))
    events = models.stage_events.limit(0)
    assert player_ratings(events, player_minutes(events, models.sources.event_qualifiers)).collect() == []
