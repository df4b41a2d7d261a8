"""Quality checks, diagnostics, prototype reports, season and zone analyses against reference SQL."""

import pytest

from sql_check import assert_matches_sql
from touchline.operators import (impact_sql, legacy_sql, playing_time_sql, quality_sql, reports_sql, seasons_sql, spatial_sql,
                                 threat_sql)
from touchline.plans import build, build_sql, jobs

CASES = [
    ("quality_report", jobs.quality_report, quality_sql.QUALITY_REPORT_SQL),
    ("null_key_events", jobs.null_key_events, quality_sql.NULL_KEY_EVENTS_SQL),
    ("unique_violations", jobs.unique_violations, quality_sql.UNIQUE_VIOLATIONS_SQL),
    ("fact_relationship_violations", jobs.fact_relationship_violations,
     quality_sql.FACT_RELATIONSHIP_VIOLATIONS_SQL),
    ("duplicate_event_keys", jobs.duplicate_event_keys, quality_sql.DUPLICATE_EVENT_KEYS_SQL),
    ("orphan_qualifiers", jobs.orphan_qualifiers, quality_sql.ORPHAN_QUALIFIERS_SQL),
    ("unknown_type_ids", jobs.unknown_type_ids, quality_sql.UNKNOWN_TYPE_IDS_SQL),
    ("events_without_match", jobs.events_without_match, quality_sql.EVENTS_WITHOUT_MATCH_SQL),
    ("player_name_conflicts", jobs.player_name_conflicts, quality_sql.PLAYER_NAME_CONFLICTS_SQL),
    ("match_feed_conflicts", jobs.match_feed_conflicts, quality_sql.MATCH_FEED_CONFLICTS_SQL),
    ("legacy_tag_lists", jobs.legacy_tag_lists, legacy_sql.LEGACY_TAG_LISTS_SQL),
    ("event_flags_legacy", jobs.event_flags_legacy, legacy_sql.EVENT_FLAGS_LEGACY_SQL),
    ("event_flag_sums", jobs.event_flag_sums, legacy_sql.EVENT_FLAG_SUMS_SQL),
    ("match_flag_totals", jobs.match_flag_totals, legacy_sql.MATCH_FLAG_TOTALS_SQL),
    ("legacy_flag_totals", jobs.legacy_flag_totals, legacy_sql.MATCH_FLAG_TOTALS_SQL),
    ("flagged_events", jobs.flagged_events, legacy_sql.FLAGGED_EVENTS_SQL),
    ("minute_timeline", jobs.minute_timeline, legacy_sql.MINUTE_TIMELINE_SQL),
    ("match_events", jobs.match_events, reports_sql.MATCH_EVENTS_SQL),
    ("excluded_pass_tags", jobs.excluded_pass_tags, reports_sql.EXCLUDED_PASS_TAGS_SQL),
    ("report_passes", jobs.report_passes, reports_sql.REPORT_PASSES_SQL),
    ("report_shots", jobs.report_shots, reports_sql.REPORT_SHOTS_SQL),
    ("report_dribbles", jobs.report_dribbles, reports_sql.REPORT_DRIBBLES_SQL),
    ("report_tackles", jobs.report_tackles, reports_sql.REPORT_TACKLES_SQL),
    ("report_interceptions", jobs.report_interceptions, reports_sql.REPORT_INTERCEPTIONS_SQL),
    ("report_offsides", jobs.report_offsides, reports_sql.REPORT_OFFSIDES_SQL),
    ("report_claims", jobs.report_claims, reports_sql.REPORT_CLAIMS_SQL),
    ("report_punches", jobs.report_punches, reports_sql.REPORT_PUNCHES_SQL),
    ("report_clearances", jobs.report_clearances, reports_sql.REPORT_CLEARANCES_SQL),
    ("report_errors", jobs.report_errors, reports_sql.REPORT_ERRORS_SQL),
    ("report_fouls", jobs.report_fouls, legacy_sql.REPORT_FOULS_SQL),
    ("report_aerials", jobs.report_aerials, legacy_sql.REPORT_AERIALS_SQL),
    ("report_blocks", jobs.report_blocks, legacy_sql.REPORT_BLOCKS_SQL),
    ("report_saves", jobs.report_saves, legacy_sql.REPORT_SAVES_SQL),
    ("report_touches", jobs.report_touches, legacy_sql.REPORT_TOUCHES_SQL),
    ("report_possession_loss", jobs.report_possession_loss, legacy_sql.REPORT_POSSESSION_LOSS_SQL),
    ("season_team_totals", jobs.season_team_totals, seasons_sql.SEASON_TEAM_TOTALS_SQL),
    ("season_player_totals", jobs.season_player_totals, seasons_sql.SEASON_PLAYER_TOTALS_SQL),
    ("league_table", jobs.league_table, seasons_sql.LEAGUE_TABLE_SQL),
    ("zone_heatmap", jobs.zone_heatmap, spatial_sql.ZONE_HEATMAP_SQL),
    ("zone_transition_counts", jobs.zone_transition_counts, spatial_sql.ZONE_TRANSITION_COUNTS_SQL),
    ("team_third_shares", jobs.team_third_shares, spatial_sql.TEAM_THIRD_SHARES_SQL),
    ("expected_threat_grid", jobs.expected_threat_grid, threat_sql.EXPECTED_THREAT_GRID_SQL),
    ("event_threat_values", jobs.event_threat_values, threat_sql.EVENT_THREAT_VALUES_SQL),
    ("player_minutes", jobs.player_minutes, playing_time_sql.PLAYER_MINUTES_SQL),
    ("game_state_summary", jobs.game_state_summary, playing_time_sql.GAME_STATE_SUMMARY_SQL),
    ("on_pitch_impact", jobs.on_pitch_impact, impact_sql.ON_PITCH_IMPACT_SQL),
    ("fast_breaks", jobs.fast_breaks, impact_sql.FAST_BREAKS_SQL),
    ("build_all_models", build.build_all_models, build_sql.BUILD_ALL_MODELS_SQL),
]

UNORDERED_LISTS = {"legacy_tag_lists", "event_flags_legacy", "flagged_events", "minute_timeline"}


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_reference_sql(spark, small_dir, name, job, sql):
    assert_matches_sql(job(spark, small_dir), sql, small_dir, unordered_lists=name in UNORDERED_LISTS)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_query_on_odd_rows(spark, odd_dir, name, job, sql):
    assert_matches_sql(job(spark, odd_dir), sql, odd_dir, unordered_lists=name in UNORDERED_LISTS)


def test_rebuild_twice_gives_the_same_tables(spark, small_dir):
    first = sorted(map(tuple, build.build_all_models(spark, small_dir).collect()))
    second = sorted(map(tuple, build.build_all_models(spark, small_dir).collect()))
    assert first == second and len(first) == 13
