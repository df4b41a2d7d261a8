"""Playing time and game states against results worked out by hand (made-up rows)."""

from feeds import event_row, feed
from touchline.operators.game_state import game_state_summary
from touchline.operators.playing_time import player_minutes, player_season_per90
from touchline.plans.models import MatchModels


def _event(number, minute, team, kind, player=None, **more):
    return event_row(matchId=1, id=number, eventId=number, minute=minute, second=0, teamId=team, type=kind,
                     outcomeType="Successful", period="FirstHalf", playerId=player, **more)


def test_minutes_and_rates(spark):
    """Of team 5, 11 is replaced by 13 after an hour, 12 sees red, and 14 stays on the bench."""
    events = [_event(1, 0, 5, "FormationSet"), _event(2, 60, 5, "SubstitutionOff", 11),
              _event(3, 60, 5, "SubstitutionOn", 13), _event(4, 45, 5, "Card", 12, cardType="Red"),
              _event(5, 30, 5, "Card", 11, cardType="Yellow"), _event(6, 90, 6, "End"),
              _event(7, 70, 5, "Goal", 13), _event(3, 60, 5, "SubstitutionOn", 13)]
    lists = [(1, 1, 5, 1, "InvolvedPlayers", "11, 12, 13, 14"), (1, 1, 5, 1, "TeamPlayerFormation", "1, 2, 0, 0")]
    m = MatchModels(feed(spark, events, lists))
    minutes = player_minutes(m.stage_events, m.sources.event_qualifiers)
    assert {tuple(row)[2:] for row in minutes.collect()} == {
        (11, True, 0, 60, 60), (12, True, 0, 45, 45), (13, False, 60, 90, 30)}
    rates = player_season_per90(minutes, m.player_match_summary, m.match_dim).where("metric = 'goals'").collect()
    assert {tuple(row)[2:] for row in rates} == {
        (11, "goals", 60, 0, 0.0, 0.0), (12, "goals", 45, 0, 0.0, 0.0), (13, "goals", 30, 1, 3.0, 1.0)}


def test_goals_count_once_and_after_their_copies(spark):
    events = [_event(1, 1, 5, "Pass", 11), _event(2, 2, 5, "Goal", 11), _event(2, 2, 5, "Goal", 11),
              _event(3, 3, 6, "Pass", 21), _event(4, 4, 6, "Goal", 21), _event(5, 5, 5, "Pass", 11)]
    rows = game_state_summary(MatchModels(feed(spark, events)).event_facts).collect()
    assert {(row["team_id"], row["game_state"], row["events"], row["goals"]) for row in rows} == {
        (5, "level", 4, 2), (6, "trailing", 2, 1)}
