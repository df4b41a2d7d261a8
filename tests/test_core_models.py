"""The core models against their reference SQL on the small and medium feeds."""

import pytest

from sql_check import assert_matches_sql
from touchline.operators import (dimensions_sql, facts_sql, metrics_sql, possession_sql,
                                 staging_sql, tags_sql, zones_sql)
from touchline.plans import jobs

CASES = [
    ("stage_events", jobs.stage_events, staging_sql.STAGE_EVENTS_SQL),
    ("stage_matches", jobs.stage_matches, staging_sql.STAGE_MATCHES_SQL),
    ("qualifier_tags", jobs.qualifier_tags, tags_sql.QUALIFIER_TAGS_SQL),
    ("satisfied_tags", jobs.satisfied_tags, tags_sql.SATISFIED_TAGS_SQL),
    ("possession_chains", jobs.possession_chains, possession_sql.POSSESSION_CHAINS_SQL),
    ("event_facts", jobs.event_facts, facts_sql.EVENT_FACTS_SQL),
    ("event_facts_draft", jobs.event_facts_draft, facts_sql.EVENT_FACTS_DRAFT_SQL),
    ("flags_on_ball", jobs.flags_on_ball, facts_sql.FLAGS_ON_BALL_SQL),
    ("flags_defensive", jobs.flags_defensive, facts_sql.FLAGS_DEFENSIVE_SQL),
    ("rule_set_differences", jobs.rule_set_differences, facts_sql.RULE_SET_DIFFERENCES_SQL),
    ("chain_sizes", jobs.chain_sizes, metrics_sql.CHAIN_SIZES_SQL),
    ("possession_summary", jobs.possession_summary, metrics_sql.POSSESSION_SUMMARY_SQL),
    ("chain_outcomes", jobs.chain_outcomes, metrics_sql.CHAIN_OUTCOMES_SQL),
    ("team_match_summary", jobs.team_match_summary, metrics_sql.TEAM_MATCH_SUMMARY_SQL),
    ("player_match_summary", jobs.player_match_summary, metrics_sql.PLAYER_MATCH_SUMMARY_SQL),
    ("match_dim", jobs.match_dim, dimensions_sql.MATCH_DIM_SQL),
    ("team_dim", jobs.team_dim, dimensions_sql.TEAM_DIM_SQL),
    ("player_dim", jobs.player_dim, dimensions_sql.PLAYER_DIM_SQL),
    ("event_zones", jobs.event_zones, zones_sql.EVENT_ZONES_SQL),
    ("enriched_events", jobs.enriched_events, zones_sql.ENRICHED_EVENTS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_model_matches_reference_sql(spark, small_dir, name, job, sql):
    rows = assert_matches_sql(job(spark, small_dir), sql, small_dir)
    assert rows > 0


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_model_on_odd_rows(spark, odd_dir, name, job, sql):
    assert_matches_sql(job(spark, odd_dir), sql, odd_dir)
