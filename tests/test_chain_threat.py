"""Passing analyses on a small hand-worked match (made up for the tests)."""

import pytest

from feeds import event_row, feed
from touchline.operators import threat
from touchline.operators.network import pass_network
from touchline.operators.quality import score_reconciliation
from touchline.plans.models import MatchModels


def _event(number, player, kind="Pass", outcome="Successful", team=1, **more):
    return event_row(matchId=1, id=100 + number, eventId=number, teamId=team, playerId=player, minute=number, second=0,
                     type=kind, outcomeType=outcome, x=10.0, y=10.0, endX=90.0, endY=50.0, **more)


# Player 7 passes to 8, 8 back to 7, 7 dribbles and loses the ball to team 2, which scores.
EVENTS = [_event(1, 7), _event(2, 8), _event(3, 7, "TakeOn", "Unsuccessful"), _event(4, 20, team=2), _event(5, 21, "Goal", team=2)]
LISTING = (1, 1, 2, 0, 1, "2024-01-01T12:00:00", "A", "B", "X", "X", "FT", "2024-01")
CORRECTED = LISTING[:3] + (0, 2) + LISTING[5:]


@pytest.mark.parametrize("events", [EVENTS, EVENTS + EVENTS[:2]])
@pytest.mark.parametrize("matches", [(), (LISTING,), (LISTING, CORRECTED)])
def test_an_event_counts_once(spark, events, matches):
    models = MatchModels(feed(spark, events, matches=matches))
    grid = spark.createDataFrame([("Z1_1", 0.1), ("Z6_3", 0.5)], "zone_id string, xt double")
    gained = {(r["team_id"], r["passes"]): r["xt_gained"] for r in threat.chain_threat(models.possession_chains, grid).collect()}
    assert gained == {(1, 2): pytest.approx(0.8), (2, 1): pytest.approx(0.4)}
    network = {tuple(r) for r in pass_network(models.possession_chains).collect()}
    assert network == {(1, 1, 7, 8, 1), (1, 1, 8, 7, 1), (1, 2, 20, 21, 1)}


def test_scores_are_compared_with_goals(spark):
    unplayed = (2,) + LISTING[1:]
    models = MatchModels(feed(spark, EVENTS + EVENTS[4:], matches=(LISTING, CORRECTED, unplayed)))
    rows = {(r["match_id"], r["away_score"]): (r["event_home_goals"], r["event_away_goals"], r["agrees"])
            for r in score_reconciliation(models.stage_events, models.match_dim).collect()}
    assert rows == {(1, 1): (0, 1, True), (1, 2): (0, 1, False), (2, 1): (None, None, None)}
