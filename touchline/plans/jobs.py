"""Jobs over a feed folder: each takes ``(spark, source_dir)`` and returns a DataFrame.

``source_dir`` holds the seven source tables as ``<name>.parquet``.  Jobs
whose model is a table write it (replacing the previous contents) below the
session's warehouse folder, or ``table_root`` when given, and return the
written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.config import scratch_folder
from touchline.operators import facts as fact_ops
from touchline.operators import (attacks, forecast, game_state, impact, legacy, metrics, network, outlook,
                                 playing_time, possession_value, quality, ratings, reports, seasons, similarity, spatial, styles, threat, xg)
from touchline.plans.models import MatchModels
from touchline.sources.sinks import materialise, write_table
from touchline.sources.tables import read_sources


def models(spark: SparkSession, source_dir: str) -> MatchModels:
    return MatchModels(read_sources(spark, source_dir))


# --- staging and tags -------------------------------------------------------

def stage_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw events under snake_case names, every row kept."""
    return models(spark, source_dir).stage_events


def stage_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """The monthly match feed, unchanged."""
    return models(spark, source_dir).stage_matches


def qualifier_tags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sorted qualifier list per four-part event key."""
    return models(spark, source_dir).qualifier_tags


def satisfied_tags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sorted statistic-type names per event."""
    return models(spark, source_dir).satisfied_tags


# --- possession and the fact ------------------------------------------------

def possession_chains(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged events with possessing team, chain starts and chain numbers."""
    return models(spark, source_dir).possession_chains


def event_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The event fact under the current rules."""
    return models(spark, source_dir).event_facts


def event_facts_draft(spark: SparkSession, source_dir: str) -> DataFrame:
    """The event fact under the draft rules."""
    return models(spark, source_dir).event_facts_draft


def flags_on_ball(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ball-play flags of each fact row."""
    return fact_ops.flags_on_ball(models(spark, source_dir).event_facts)


def flags_defensive(spark: SparkSession, source_dir: str) -> DataFrame:
    """Defending and goalkeeping flags of each fact row."""
    return fact_ops.flags_defensive(models(spark, source_dir).event_facts)


def rule_set_differences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per flag, fact rows flagged by only one of the current and draft rules."""
    return fact_ops.rule_set_differences(models(spark, source_dir).tagged_rows)


# --- chains and summaries ---------------------------------------------------

def chain_sizes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows per possession chain."""
    return metrics.chain_sizes(models(spark, source_dir).event_facts)


def possession_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Possessions and mean chain length per team and match."""
    return models(spark, source_dir).team_match_summary.select(
        "match_id", "team_id", "possessions_total", "avg_chain_length")


def chain_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Size, own passes, shots, goals and start minute of each chain."""
    return metrics.chain_outcomes(models(spark, source_dir).event_facts)


def team_match_summary(spark: SparkSession, source_dir: str, table_root: str | None = None) -> DataFrame:
    """Twenty-seven metrics per team and match, written as a table."""
    return write_table(models(spark, source_dir).team_match_summary, "team_match_summary", table_root)


def player_match_summary(spark: SparkSession, source_dir: str, table_root: str | None = None) -> DataFrame:
    """Twenty metrics per player, team and match, written as a table."""
    return write_table(models(spark, source_dir).player_match_summary, "player_match_summary", table_root)


# --- dimensions, zones and the star join ------------------------------------

def match_dim(spark: SparkSession, source_dir: str, table_root: str | None = None) -> DataFrame:
    """Match dimension, written as a table."""
    return write_table(models(spark, source_dir).match_dim, "match_dim", table_root)


def team_dim(spark: SparkSession, source_dir: str, table_root: str | None = None) -> DataFrame:
    """Team dimension, written as a table."""
    return write_table(models(spark, source_dir).team_dim, "team_dim", table_root)


def player_dim(spark: SparkSession, source_dir: str, table_root: str | None = None) -> DataFrame:
    """Player dimension, written as a table."""
    return write_table(models(spark, source_dir).player_dim, "player_dim", table_root)


def event_zones(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pitch zones and thirds per fact row."""
    return models(spark, source_dir).event_zones


def enriched_events(spark: SparkSession, source_dir: str, table_root: str | None = None) -> DataFrame:
    """The fact joined to its match, player and team dimensions, written as a table."""
    return write_table(models(spark, source_dir).enriched_events, "enriched_events", table_root)


# --- quality checks and diagnostics -----------------------------------------

def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """All thirty declared checks with their failure counts.

    The two tag lists and the fact each feed several checks (and the tag
    lists feed the fact), so each is written once as a table in the checkpoint
    folder, of which every check reads only its columns.
    """
    m = models(spark, source_dir)
    folder = scratch_folder(spark, "quality")
    tags = {name: write_table(m.model(name), name, folder) for name in ("qualifier_tags", "satisfied_tags")}
    fact = write_table(MatchModels(m.sources, overrides=tags).event_facts, "event_facts", folder)
    return quality.quality_report(MatchModels(m.sources, event_facts=fact, overrides=tags))


def null_key_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged event rows failing a not-null check of the event feed."""
    return quality.null_key_events(models(spark, source_dir).stage_events)


def unique_violations(spark: SparkSession, source_dir: str, model: str = "match_dim",
                      column: str = "match_id") -> DataFrame:
    """Repeated values of a model's key column (default: the match dimension's match_id)."""
    return quality.unique_violations(models(spark, source_dir).model(model), column)


def fact_relationship_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows whose match or acting team is missing from its dimension."""
    m = models(spark, source_dir)
    return quality.fact_relationship_violations(m.event_facts, m.match_dim, m.team_dim)


def duplicate_event_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Three-part event keys shared by several event rows."""
    m = models(spark, source_dir)
    return quality.duplicate_event_keys(m.stage_events, m.event_facts)


def orphan_qualifiers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Qualifier rows whose event is missing from the event feed."""
    m = models(spark, source_dir)
    return quality.orphan_qualifiers(m.sources.event_qualifiers, m.sources.event_main)


def unknown_type_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Statistic type ids that the type lookup does not name."""
    m = models(spark, source_dir)
    return quality.unknown_type_ids(m.sources.satisfied_event_types, m.sources.event_types)


def events_without_match(spark: SparkSession, source_dir: str) -> DataFrame:
    """Matches with events but no match dimension row."""
    m = models(spark, source_dir)
    return quality.events_without_match(m.stage_events, m.match_dim)


def player_name_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Player ids spelt more than one way."""
    return quality.player_name_conflicts(models(spark, source_dir).player_dim)


def match_feed_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Matches with several match dimension rows."""
    return quality.match_feed_conflicts(models(spark, source_dir).match_dim)


# --- prototype classification and single-match reports ----------------------

def _legacy_lists(m: MatchModels, match_id: int | None = None) -> DataFrame:
    """Prototype rows of every match, or only of ``match_id``.

    Every prototype join is keyed on the match id, so restricting the three
    event-side inputs to one match gives exactly that match's rows while the
    filter reaches each Parquet scan.
    """
    s = m.sources
    events, quals, lists = s.event_main, s.event_qualifiers, s.satisfied_event_types
    if match_id is not None:
        only = F.col("matchId") == F.lit(match_id)
        events, quals, lists = events.where(only), quals.where(only), lists.where(only)
    return legacy.legacy_tag_lists(events, quals, lists, s.event_types)


def _match_or_first(m: MatchModels, match_id: int | None) -> int | None:
    return reports.first_match_id(m.sources.event_main) if match_id is None else match_id


def legacy_tag_lists(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw events with the prototype's unordered tag lists."""
    return _legacy_lists(models(spark, source_dir))


def event_flags_legacy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Prototype rows with the sixteen prototype flags."""
    return legacy.event_flags_legacy(_legacy_lists(models(spark, source_dir)))


def event_flag_sums(spark: SparkSession, source_dir: str, match_id: int | None = None) -> DataFrame:
    """Per event key of one match (default: the first), rows carrying each flag."""
    m = models(spark, source_dir)
    mid = _match_or_first(m, match_id)
    return legacy.event_flag_sums(legacy.event_flags_legacy(_legacy_lists(m, mid)), mid)


def match_flag_totals(spark: SparkSession, source_dir: str, match_id: int | None = None) -> DataFrame:
    """The sixteen prototype flag totals of one match (default: the first)."""
    m = models(spark, source_dir)
    mid = _match_or_first(m, match_id)
    return legacy.match_flag_totals(legacy.event_flags_legacy(_legacy_lists(m, mid)), mid)


def legacy_flag_totals(spark: SparkSession, source_dir: str, match_id: int | None = None,
                       table_root: str | None = None) -> DataFrame:
    """Classify every match, total one match's flags, and replace table ``main_query``.

    The classification of all matches is kept as table ``event_flags_legacy``.
    """
    m = models(spark, source_dir)
    flags = write_table(legacy.event_flags_legacy(_legacy_lists(m)), "event_flags_legacy", table_root)
    totals = legacy.match_flag_totals(flags, _match_or_first(m, match_id))
    return write_table(totals, "main_query", table_root)


def match_events(spark: SparkSession, source_dir: str, match_id: int | None = None) -> DataFrame:
    """All raw events of one match (default: the first)."""
    m = models(spark, source_dir)
    return reports.match_events(m.sources.event_main, _match_or_first(m, match_id))


def flagged_events(spark: SparkSession, source_dir: str, match_id: int | None = None,
                   flag: str = "is_pass") -> DataFrame:
    """Prototype rows of one match carrying one flag (default: passes of the first match)."""
    m = models(spark, source_dir)
    mid = _match_or_first(m, match_id)
    return legacy.flagged_events(legacy.event_flags_legacy(_legacy_lists(m, mid)), mid, flag)


def excluded_pass_tags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct keeper-throw, cross and throw-in qualifier rows."""
    return reports.excluded_pass_tags(models(spark, source_dir).sources.event_qualifiers)


def minute_timeline(spark: SparkSession, source_dir: str, match_id: int | None = None,
                    minute: int | None = None) -> DataFrame:
    """One minute of one match in clock order (default: the first minute of the first match)."""
    m = models(spark, source_dir)
    mid = _match_or_first(m, match_id)
    t = reports.first_minute(m.sources.event_main, mid) if minute is None else minute
    return legacy.minute_timeline(_legacy_lists(m, mid), mid, t)


def report_passes(spark: SparkSession, source_dir: str, match_id: int | None = None) -> DataFrame:
    """Gross and net passes per team of one match (default: the first)."""
    m = models(spark, source_dir)
    return reports.report_passes(m.sources.event_main, m.sources.event_qualifiers,
                                 _match_or_first(m, match_id))


def _event_report(statistic: str):
    def job(spark: SparkSession, source_dir: str, match_id: int | None = None) -> DataFrame:
        m = models(spark, source_dir)
        return reports.event_report(m.sources.event_main, _match_or_first(m, match_id), statistic)
    job.__name__ = f"report_{statistic}"
    job.__doc__ = f"Per team of one match (default: the first), the {statistic} count."
    return job


def _flag_report(statistic: str):
    def job(spark: SparkSession, source_dir: str, match_id: int | None = None) -> DataFrame:
        m = models(spark, source_dir)
        mid = _match_or_first(m, match_id)
        return reports.flag_report(legacy.event_flags_legacy(_legacy_lists(m, mid)), mid, statistic)
    job.__name__ = f"report_{statistic}"
    job.__doc__ = f"Per team of one match (default: the first), prototype {statistic} rows."
    return job


report_shots = _event_report("shots")
report_dribbles = _event_report("dribbles")
report_tackles = _event_report("tackles")
report_interceptions = _event_report("interceptions")
report_offsides = _event_report("offsides")
report_claims = _event_report("claims")
report_punches = _event_report("punches")
report_clearances = _event_report("clearances")
report_errors = _event_report("errors")
report_fouls = _flag_report("fouls")
report_aerials = _flag_report("aerials")
report_blocks = _flag_report("blocks")
report_saves = _flag_report("saves")
report_touches = _flag_report("touches")
report_possession_loss = _flag_report("possession_loss")


# --- seasons, zones, threat and expected goals ------------------------------

def season_team_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Season totals per competition and team."""
    m = models(spark, source_dir)
    return seasons.season_team_totals(m.team_match_summary, m.match_dim)


def season_player_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Season totals per competition and player."""
    m = models(spark, source_dir)
    return seasons.season_player_totals(m.player_match_summary, m.match_dim)


def league_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Standings per competition season from final scores."""
    return seasons.league_table(models(spark, source_dir).match_dim)


def zone_heatmap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events per start zone for each team in each match."""
    return spatial.zone_heatmap(models(spark, source_dir).event_zones)


def zone_transition_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Completed passes between zones per team."""
    return spatial.zone_transition_counts(models(spark, source_dir).event_zones)


def team_third_shares(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events in each team-relative third per team and match."""
    return spatial.team_third_shares(models(spark, source_dir).event_zones)


def expected_threat_grid(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected threat of the 30 zones."""
    return threat.expected_threat_grid(spark, models(spark, source_dir).event_zones)


def event_threat_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Threat added by each completed pass."""
    z = materialise(models(spark, source_dir).event_zones)
    return threat.event_threat_values(z, threat.expected_threat_grid(spark, z))


def score_shot_xg(spark: SparkSession, source_dir: str, table_root: str | None = None) -> DataFrame:
    """Train the shot model on all shots, score each, and persist the scores."""
    features = materialise(xg.shot_features(models(spark, source_dir).event_facts))
    scored = xg.score_shots(features, xg.fit_xg_model(features))
    return write_table(scored, "score_shot_xg", table_root)


def team_match_xg(spark: SparkSession, source_dir: str, table_root: str | None = None) -> DataFrame:
    """Expected goals per team and match next to shots and goals, persisted."""
    shots = score_shot_xg(spark, source_dir, table_root)
    return write_table(xg.team_match_xg(shots), "team_match_xg", table_root)


def chain_threat(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected threat gained by each possession chain through its completed passes."""
    m = models(spark, source_dir)
    return threat.chain_threat(m.possession_chains, threat.expected_threat_grid(spark, m.event_zones))


def pass_network(spark: SparkSession, source_dir: str) -> DataFrame:
    """Completed passes from each player to each team-mate, per match."""
    return network.pass_network(models(spark, source_dir).possession_chains)


def player_season_xg(spark: SparkSession, source_dir: str, table_root: str | None = None) -> DataFrame:
    """Expected and actual goals per competition season and player."""
    return seasons.player_season_xg(score_shot_xg(spark, source_dir, table_root), models(spark, source_dir).match_dim)


def score_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listed final scores next to the goals of the event feed."""
    m = models(spark, source_dir)
    return quality.score_reconciliation(m.stage_events, m.match_dim)


def player_minutes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Minutes played per player and match, from line-ups, substitutions and dismissals."""
    m = models(spark, source_dir)
    return playing_time.player_minutes(m.stage_events, m.sources.event_qualifiers)


def player_season_per90(spark: SparkSession, source_dir: str) -> DataFrame:
    """Season rates per 90 minutes played, with each player's percentile."""
    m = models(spark, source_dir)
    minutes = playing_time.player_minutes(m.stage_events, m.sources.event_qualifiers)
    return playing_time.player_season_per90(minutes, m.player_match_summary, m.match_dim)


def game_state_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Team metrics per match while leading, level and trailing."""
    return game_state.game_state_summary(models(spark, source_dir).event_facts)


def on_pitch_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Goals and expected threat for and against each player's team while the player is on the pitch."""
    m = models(spark, source_dir)
    minutes = playing_time.player_minutes(m.stage_events, m.sources.event_qualifiers)
    return impact.on_pitch_impact(m.stage_events, minutes, threat.expected_threat_grid(spark, m.event_zones))


# --- forecasts, scouting and patterns of play -------------------------------

def match_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean goals and chances of every listed match, from team strengths fitted to all results."""
    return forecast.match_forecast(materialise(models(spark, source_dir).match_dim))


def season_outlook(spark: SparkSession, source_dir: str) -> DataFrame:
    """The chance of every final position for each team of a competition season."""
    return outlook.season_outlook(materialise(models(spark, source_dir).match_dim))


def player_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Goals each player adds per 90 minutes, allowing for team-mates and opponents."""
    m = models(spark, source_dir)
    return ratings.player_ratings(m.stage_events, playing_time.player_minutes(m.stage_events, m.sources.event_qualifiers))


def similar_players(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten players most similar in playing style to each player."""
    profiles = materialise(similarity.style_profiles(models(spark, source_dir).player_match_summary))
    return similarity.nearest_profiles(profiles, 10)


def score_possession_value(spark: SparkSession, source_dir: str, table_root: str | None = None) -> DataFrame:
    """Train the possession model on all events in possession, score each, and persist the scores."""
    features = materialise(possession_value.possession_features(models(spark, source_dir).event_facts))
    scored = possession_value.score_possession_value(features, possession_value.fit_possession_value(features))
    return write_table(scored, "score_possession_value", table_root)


def fast_breaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shots within 15 seconds of winning the ball."""
    return impact.fast_breaks(models(spark, source_dir).stage_events)


def attack_patterns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Zone sequences that recur in a team's possession chains before a shot."""
    return attacks.attack_patterns(materialise(attacks.attack_sequences(models(spark, source_dir).possession_chains)))


def network_centrality(spark: SparkSession, source_dir: str) -> DataFrame:
    """The weight of each player in the passing network of each match."""
    return network.network_centrality(pass_network(spark, source_dir))


def playing_styles(spark: SparkSession, source_dir: str) -> DataFrame:
    """The teams of all seasons in six groups by where on the pitch they have the ball."""
    m = models(spark, source_dir)
    return styles.playing_styles(styles.touch_profiles(m.stage_events, m.match_dim))
