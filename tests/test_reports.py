"""Match reports counted by hand on a made-up match of teams 1 and 2."""

import pytest

from feeds import event_row, feed
from touchline.operators import legacy, reports

# team, type, outcome, end x, qualifiers, statistic ids (0: touches, 2: turnover)
EVENTS = [
    (1, "SavedShot", "Successful", None, [], "{0}"),
    (1, "GOAL", "Successful", None, [], "{0}"),
    (2, "MissedShots", "Successful", None, [], None),
    (2, "TakeOn", "Unsuccessful", None, [], "{0,2}"),
    (1, "Tackle", "Successful", None, [], None),
    (2, "Challenge", "Unsuccessful", None, [], None),
    (1, "Interception", "Successful", None, [], None),
    (2, "OffsideGiven", "Successful", None, [], None),
    (1, "Claim", "Successful", None, [], None),
    (1, "Punch", "Successful", 30.0, [], None),
    (2, "Punch", "Successful", None, [], None),
    (2, "Clearance", "Successful", 40.0, [], None),
    (2, "Clearance", "Successful", None, [], None),
    (1, "Error", "Successful", None, [], None),
    (1, "Foul", "Unsuccessful", None, [], None),
    (2, "Foul", "Successful", None, ["AerialFoul"], None),
    (2, "Aerial", "Successful", None, [], None),
    (1, "Aerial", "Unsuccessful", None, [], None),
    (1, "Save", "Successful", None, ["KeeperSaveInTheBox"], None),
    (2, "Save", "Successful", None, ["ParriedSafe"], None),
    (1, "Dispossessed", "Successful", None, [], None),
    (1, "Pass", "Successful", 50.0, ["Cross", "ThrowIn"], None),
    (1, "Pass", "Unsuccessful", 50.0, ["Longball"], None),
    (2, "Pass", "Successful", 50.0, [], None),
]

BY_TYPE = {
    "shots": {1: 2, 2: 1}, "dribbles": {2: 1}, "tackles": {1: 1, 2: 1}, "interceptions": {1: 1}, "offsides": {2: 1},
    "claims": {1: 1}, "punches": {1: 1, 2: 1}, "clearances": {1: 1, 2: 1}, "errors": {1: 1},
}

# A clearance without an end point, and a save without a keeper's tag, are blocks.
BY_FLAG = {
    "fouls": {1: 1}, "aerials": {2: 2}, "blocks": {2: 2}, "saves": {1: 1}, "touches": {1: 2, 2: 1},
    "possession_loss": {1: 1, 2: 1},
}


@pytest.fixture(scope="module")
def match(spark):
    """The events as match 1, and all of them again as match 2."""
    events, tags, lists = [], [], []
    for game in (1, 2):
        for number, (team, kind, outcome, end_x, qualifiers, ids) in enumerate(EVENTS, 1):
            row = game * 100 + number
            events.append(event_row(matchId=game, id=row, eventId=number, teamId=team, type=kind, outcomeType=outcome,
                                    minute=number, second=0, endX=end_x, period="FirstHalf"))
            tags += [(game, number, team, row, tag, "") for tag in qualifiers]
            lists += [(game, number, team, row, ids)] if ids else []
    return feed(spark, events, tags, lists)


def _counts(report):
    return {r["team_id"]: r["n"] for r in report.collect()}


def test_every_report_is_covered():
    assert set(BY_TYPE) == set(reports.EVENT_REPORT_TESTS)
    assert set(BY_FLAG) == set(reports.FLAG_REPORTS)


def test_reports_by_event_type(match):
    assert {name: _counts(reports.event_report(match.event_main, 1, name)) for name in BY_TYPE} == BY_TYPE


def test_reports_by_flag(match):
    flags = legacy.event_flags_legacy(legacy.legacy_tag_lists(
        match.event_main, match.event_qualifiers, match.satisfied_event_types, match.event_types)).cache()
    assert {name: _counts(reports.flag_report(flags, 1, name)) for name in BY_FLAG} == BY_FLAG
    flags.unpersist()


def test_passes_with_two_excluding_tags_count_twice_gross(match):
    rows = reports.report_passes(match.event_main, match.event_qualifiers, 1).collect()
    assert {r["team_id"]: (r["gross"], r["net"]) for r in rows} == {1: (3, 1), 2: (1, 1)}
