"""A ten-event match worked out by hand under the current rules.

The match, teams, players and tags are made up for the test.  Home team 10
meets away team 20; every event is in minute 0 and its event id equals its row id.
"""

import pytest

from feeds import event_row, feed
from touchline.plans.models import MatchModels

# id, second, team, player, type, outcome, touch, x, y, endX, endY, qualifiers, statistic ids
EVENTS = [
    (1, 1, 10, 101, "Pass", "Successful", True, 50, 50, 75, 10, ["Zone"], "{0}"),
    (2, 4, 20, 201, "Challenge", "Unsuccessful", False, 25, 90, None, None, ["Zone"], None),
    (3, 6, 10, 102, "Pass", "Successful", True, 75, 10, 83, 40, ["Zone"], "{0}"),
    (4, 9, 10, 101, "SavedShot", "Successful", True, 88, 45, None, None, ["Zone"], "{0}"),
    (5, 10, 20, 200, "Save", "Successful", True, 2, 50, None, None, ["Hands", "KeeperSaveInTheBox"], "{0}"),
    (6, 20, 20, 200, "Pass", "Unsuccessful", True, 5, 50, 40, 80, ["KeeperThrow"], "{0}"),
    (7, 24, 20, 201, "BallTouch", "Unsuccessful", True, 40, 80, None, None, [], "{0}"),
    (8, 26, 10, 102, "Pass", "Successful", True, 60, 20, 90, 50, [], "{0}"),
    (9, 29, 10, 101, "Goal", "Successful", True, 101, 50, None, None, ["Zone"], "{0}"),
    (10, None, 20, None, "Card", "Successful", False, None, None, None, None, [], None),
]

# id -> possessing team, chain, true flags besides touch, start zone, end zone, team third
EXPECTED = {
    1: (10, 1, {"is_pass"}, "Z4_3", "Z5_1", "midfield"),
    2: (10, 1, {"is_tackle"}, "Z2_5", None, "attack"),
    3: (10, 1, {"is_pass"}, "Z5_1", "Z5_3", "attack"),
    4: (10, 1, {"is_shot"}, "Z6_3", None, "attack"),
    5: (20, 2, {"is_save"}, "Z1_3", None, "attack"),
    6: (20, 2, set(), "Z1_3", "Z3_5", "attack"),
    7: (20, 3, {"is_loss_possession"}, "Z3_5", None, "midfield"),
    8: (10, 4, set(), "Z4_2", "Z6_3", "midfield"),
    9: (10, 4, {"is_shot"}, "Z6_3", None, "attack"),
    10: (20, 5, set(), "Z1_1", None, "attack"),
}

TEAM_EXPECTED = {
    "possessions_total": (2, 3), "avg_chain_length": (3.0, 4 / 3), "touches": (5, 3),
    "field_tilt": (0.8, 0.0), "final_third_entries": (1, 0), "box_entries": (1, 0),
    "passes_attempted": (2, 0), "passes_completed": (2, 0), "pass_accuracy": (1.0, None),
    "progressive_passes": (1, 0), "switches": (1, 0), "shots_total": (2, 0), "goals": (1, 0),
    "shots_on_target": (1, 1), "tackles": (0, 1), "saves": (0, 1), "turnovers": (0, 1),
}


@pytest.fixture(scope="module")
def golden(spark):
    events, quals, lists = [], [], []
    for (i, sec, team, player, typ, outcome, touch, x, y, ex, ey, qs, ids) in EVENTS:
        events.append(event_row(matchId=1, id=i, eventId=i, minute=0, second=sec, teamId=team,
                                playerId=player, x=None if x is None else float(x),
                                y=None if y is None else float(y),
                                endX=None if ex is None else float(ex),
                                endY=None if ey is None else float(ey), period="FirstHalf",
                                type=typ, outcomeType=outcome, isTouch=touch,
                                playerName=None if player is None else f"Player {player}"))
        quals += [(1, i, team, i, q, "") for q in qs]
        if ids is not None:
            lists.append((1, i, team, i, ids))
    matches = [(1, 10, 20, 2, 0, "2024-01-01T15:00:00Z", "Home", "Away", "aa", "bb", "FT", "2024-01")]
    return MatchModels(feed(spark, events, quals, lists, matches=matches,
                            bridge=[(1, 7)], seasons=[(7, "/aa/league/", "2023-2024")]))


def test_chains_and_flags(golden):
    flags = [c for c in golden.event_facts.columns if c.startswith("is_") and c != "is_touch"]
    rows = {r["id"]: r for r in golden.event_facts.collect()}
    assert sorted(rows) == list(range(1, 11))
    for i, (owner, chain, true_flags, *_rest) in EXPECTED.items():
        r = rows[i]
        assert (r["possessing_team_id"], r["possession_chain"]) == (owner, chain), i
        assert {f for f in flags if r[f]} == true_flags, i


def test_zones(golden):
    rows = {(r["event_id"]): r for r in golden.event_zones.collect()}
    for i, (_o, _c, _f, start, end, third) in EXPECTED.items():
        r = rows[i]
        assert (r["start_zone_id"], r["end_zone_id"], r["team_third"]) == (start, end, third), i


def test_team_summary(golden):
    rows = {r["team_id"]: r.asDict() for r in golden.team_match_summary.collect()}
    assert set(rows) == {10, 20}
    listed = set(TEAM_EXPECTED)
    for metric, (home, away) in TEAM_EXPECTED.items():
        for team, value in ((10, home), (20, away)):
            got = rows[team][metric]
            assert got == pytest.approx(value) if value is not None else got is None, (metric, team)
    for metric, value in rows[10].items():
        if metric not in listed and metric not in ("match_id", "team_id"):
            assert value == 0 and rows[20][metric] == 0, metric


def test_player_counts_sum_to_team_counts(golden):
    teams = {r["team_id"]: r for r in golden.team_match_summary.collect()}
    players = golden.player_match_summary.collect()
    for metric in ("touches", "passes_attempted", "shots_total", "goals", "tackles", "turnovers"):
        for team in teams:
            assert sum(p[metric] for p in players if p["team_id"] == team) == teams[team][metric]


def test_untagged_pass_counts_only_under_prototype_rules(spark, golden):
    from touchline.operators import legacy
    s = golden.sources
    flags = legacy.event_flags_legacy(legacy.legacy_tag_lists(
        s.event_main, s.event_qualifiers, s.satisfied_event_types, s.event_types))
    legacy_passes = {r["eventId"] for r in flags.where("is_pass").collect()}
    current_passes = {r["event_id"] for r in golden.event_facts.where("is_pass").collect()}
    assert 8 in legacy_passes and 8 not in current_passes
