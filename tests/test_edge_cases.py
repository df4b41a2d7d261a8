"""Edge cases of the tag joins, chain smoothing, zones and empty feeds (made-up rows)."""

from feeds import event_row, feed
from touchline.operators import legacy
from touchline.plans.models import MatchModels, TABLE_MODELS, VIEW_MODELS
from touchline.sources.tables import empty_sources


def _event(i, team, typ="Pass", second=None, event_id=None, **kw):
    return event_row(matchId=1, id=i, eventId=event_id if event_id is not None else i, minute=0,
                     second=second if second is not None else i, teamId=team, type=typ,
                     outcomeType="Successful", period="FirstHalf", **kw)


def test_smoothing_is_a_single_pass(spark):
    teams = ["A", "B", "A", "B", "A"]
    ids = {"A": 1, "B": 2}
    m = MatchModels(feed(spark, [_event(i + 1, ids[t]) for i, t in enumerate(teams)]))
    rows = sorted(m.possession_chains.collect(), key=lambda r: r["id"])
    assert [r["possessing_team_id"] for r in rows] == [1, 1, 2, 1, 1]
    assert [r["possession_chain"] for r in rows] == [1, 1, 2, 3, 3]


def test_shared_three_part_key_multiplies_fact_rows(spark):
    events = [_event(1, 5, event_id=7), _event(2, 5, event_id=7, second=1)]
    quals = [(1, 7, 5, 1, "Zone", "1"), (1, 7, 5, 2, "Zone", "2")]
    lists = [(1, 7, 5, 1, "{0}"), (1, 7, 5, 2, "{0}")]
    m = MatchModels(feed(spark, events, quals, lists))
    assert m.event_facts.count() == 8


def test_orphan_qualifier_keeps_null_id(spark):
    m = MatchModels(feed(spark, [_event(1, 5)], [(1, 1, 5, 1, "Zone", ""), (1, 1, 5, 99, "Cross", "")]))
    rows = {r["id"]: r["qualifier_type"] for r in m.qualifier_tags.collect()}
    assert rows == {1: ["Zone"], None: ["Cross"]}


def test_id_lists_empty_null_and_unknown(spark):
    events = [_event(1, 5), _event(2, 5), _event(3, 5), _event(4, 5)]
    lists = [(1, 1, 5, 1, "{}"), (1, 2, 5, 2, None), (1, 3, 5, 3, "{77,78}"), (1, 4, 5, 4, "{2,0,2}")]
    rows = {r["id"]: r["satisfied_types"] for r in MatchModels(feed(spark, events, id_lists=lists)).satisfied_tags.collect()}
    assert rows == {3: None, 4: ["touches", "turnover", "turnover"]}


def test_comma_in_a_tag_splits_after_sorting(spark):
    quals = [(1, 1, 5, 1, "B,A", ""), (1, 1, 5, 1, "AA", "")]
    rows = MatchModels(feed(spark, [_event(1, 5)], quals)).qualifier_tags.collect()
    assert rows[0]["qualifier_type"] == ["AA", "B", "A"]


def test_blocked_cross_pass_only_under_prototype_rules(spark):
    src = feed(spark, [_event(1, 5)], [(1, 1, 5, 1, "BlockedCross", "")], [(1, 1, 5, 1, "{0}")])
    m = MatchModels(src)
    assert m.event_facts.first()["is_pass"] is False
    flags = legacy.event_flags_legacy(legacy.legacy_tag_lists(
        src.event_main, src.event_qualifiers, src.satisfied_event_types, src.event_types))
    assert flags.first()["is_pass"] is True


def test_parried_save_is_a_block_and_a_current_save(spark):
    ev = _event(1, 5, typ="Save")
    src = feed(spark, [ev], [(1, 1, 5, 1, "ParriedDanger", "")], [(1, 1, 5, 1, "{0}")])
    m = MatchModels(src)
    fact = m.event_facts.first()
    draft = m.event_facts_draft.first()
    assert fact["is_block"] and fact["is_save"]
    assert draft["is_block"] and not draft["is_save"]


def test_turnover_forced_is_a_loss_only_under_draft_rules(spark):
    types = ((0, "touches"), (2, "turnover"), (215, "turnoverForced"))
    src = feed(spark, [_event(1, 5, typ="BallRecovery")], id_lists=[(1, 1, 5, 1, "{215}")], types=types)
    m = MatchModels(src)
    assert m.event_facts.first()["is_loss_possession"] is False
    assert m.event_facts_draft.first()["is_loss_possession"] is True


def test_clearance_with_end_x_only(spark):
    ev = _event(1, 5, typ="Clearance", x=10.0, y=10.0, endX=40.0)
    m = MatchModels(feed(spark, [ev]))
    fact = m.event_facts.first()
    assert fact["is_clearance"] and not fact["is_block"]
    zone = m.event_zones.first()
    assert zone["end_bin_x"] == 3 and zone["end_zone_id"] is None and zone["end_bin_y"] is None


def test_match_missing_from_listings_mirrors_both_teams(spark):
    m = MatchModels(feed(spark, [_event(1, 5, x=10.0, y=50.0), _event(2, 6, x=10.0, y=50.0)]))
    assert {r["team_third"] for r in m.event_zones.collect()} == {"attack"}


def test_player_spelt_two_ways_doubles_enriched_rows(spark):
    events = [_event(1, 5, playerId=9, playerName="Ana"), _event(2, 5, playerId=9, playerName="ANA")]
    m = MatchModels(feed(spark, events))
    assert m.player_dim.count() == 2
    assert m.enriched_events.count() == 4


def test_empty_sources_give_empty_models_with_full_schema(spark):
    m = MatchModels(empty_sources(spark))
    for name in VIEW_MODELS + TABLE_MODELS:
        df = m.model(name)
        assert df.count() == 0 and len(df.columns) > 0, name
    assert len(m.event_facts.columns) == 34 and len(m.enriched_events.columns) == 45
