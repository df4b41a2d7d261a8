"""Standings and quality checks against results worked out by hand (made-up rows)."""

import pytest

from feeds import event_row, feed
from touchline.operators import quality, threat
from touchline.plans.models import MatchModels

LISTED = "competition_name string, season_name string, home_team_id long, away_team_id long, home_score int, away_score int"


def _models(spark):
    """Match 1 is listed with teams 5 and 6; match 2 and team 7 are not, and two rows lack a key."""
    def event(match, number, team):
        return event_row(matchId=match, id=number, eventId=number, minute=0, second=number, teamId=team,
                         type="Pass", outcomeType="Successful", period="FirstHalf", playerId=team, playerName="Name")
    keys = [(1, 1, 5), (1, 2, 6), (1, 3, 7), (2, 4, 5), (2, 5, 7), (None, 6, 5), (1, 7, None)]
    match = (1, 5, 6, 2, 0, "2024-05-01T15:00:00", "Reds", "Blues", "gb", "gb", "FT", "2024-05")
    return MatchModels(feed(spark, [event(*key) for key in keys],
                            [(m, e, t, e, "Zone", "1") for m, e, t in keys], [(m, e, t, e, "{0}") for m, e, t in keys],
                            matches=[match], bridge=[(1, 9)], seasons=[(9, "/gb/cup/", "2024")]))


def test_fact_rows_without_a_match_or_team(spark):
    m = _models(spark)
    found = quality.fact_relationship_violations(m.event_facts, m.match_dim, m.team_dim).collect()
    assert sorted((r["check_name"], r["event_id"]) for r in found) == [
        ("match_id", 4), ("match_id", 5), ("team_id", 3), ("team_id", 5)]


def test_quality_report_counts(spark):
    report = quality.quality_report(_models(spark)).collect()
    failures = {(r["table_name"], r["column_name"], r["check_name"]): r["failures"] for r in report}
    assert len(report) == 30
    assert failures["event_facts", "match_id", "relationships"] == 2
    assert failures["event_facts", "team_id", "relationships"] == 2
    assert failures["stage_events", "match_id", "not_null"] == 1
    assert failures["stage_events", "team_id", "not_null"] == 1
    assert failures["stage_events", "minute", "not_null"] == 0
    assert failures["match_dim", "match_id", "unique"] == 0


def test_events_without_a_team_count_once_per_joined_row(spark):
    """Match 1 is listed with two scores, so its event without a team is two rows of the star join."""
    event = event_row(matchId=1, id=1, eventId=1, minute=0, second=1, type="Pass", period="FirstHalf")
    match = (1, 5, 6, 2, 0, None, "Reds", "Blues", "gb", "gb", "FT", "2024-05")
    models = MatchModels(feed(spark, [event], matches=[match, match[:3] + (3,) + match[4:]]))
    failures = {(r["table_name"], r["column_name"]): r["failures"]
                for r in quality.quality_report(models).where("check_name = 'not_null'").collect()}
    assert failures["event_facts", "team_id"] == 1
    assert failures["enriched_events", "team_id"] == 2
    assert failures["enriched_events", "match_id"] == 0


FILED = "match_id long, competition_name string, season_name string"


def test_match_dimension_keeps_differing_listings_and_seasons(spark):
    def listing(match, home_score, away=6, month="2024-05"):
        return (match, 5, away, home_score, 0, "2024-05-01T15:00:00Z", "Reds", "Blues", "gb", "gb", "FT", month)
    matches = [listing(1, 2), listing(1, 2, month="2024-06"), listing(1, 3), listing(2, 1), listing(3, 1, away=None)]
    models = MatchModels(feed(spark, matches=matches, bridge=[(1, 8), (1, 9), (2, 10)],
                              seasons=[(8, "/gb/cup/", "2023"), (9, "/gb/cup/", "2024")]))
    found = [(r["match_id"], r["home_score"], r["competition_name"], r["season_name"]) for r in models.match_dim.collect()]
    assert sorted(found, key=str) == [(1, 2, "gbcup", "2023"), (1, 2, "gbcup", "2024"), (1, 3, "gbcup", "2023"),
                                      (1, 3, "gbcup", "2024"), (2, 1, None, None)]


def test_expected_threat_solves_its_equations(spark):
    """Half the shots near goal score; a pass gets there half the time; further back the ball may stay in its zone."""
    rows = [("Z6_3", None, "Goal", "Successful"), ("Z6_3", None, "MissedShots", "Successful"),
            ("Z5_3", "Z6_3", "Pass", "Successful"), ("Z5_3", "Z6_3", "Pass", "Unsuccessful"),
            ("Z5_3", None, "SavedShot", "Successful"),
            ("Z4_3", "Z4_3", "Pass", "Successful"), ("Z4_3", "Z5_3", "Pass", "Successful")]
    zones = spark.createDataFrame(rows, "start_zone_id string, end_zone_id string, main_type string, outcome_type string")
    grid = {r["zone_id"]: r for r in threat.expected_threat_grid(spark, zones).collect()}
    assert len(grid) == 30
    assert {zone: (r["shots"], r["moves"]) for zone, r in grid.items() if r["shots"] + r["moves"]} == {
        "Z6_3": (2, 0), "Z5_3": (1, 2), "Z4_3": (0, 2)}
    # 1/2; then 2/3 * 1/2 * 1/2; then x = x/2 + 1/12
    assert [grid[zone]["xt"] for zone in ("Z6_3", "Z5_3", "Z4_3", "Z1_1")] == pytest.approx([1 / 2, 1 / 6, 1 / 6, 0])
