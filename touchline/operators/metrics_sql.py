"""Reference SQL (DuckDB dialect) for chain and match metrics."""

from touchline.operators.facts_sql import FACTS_PRELUDE

OK = "lower(outcome_type) = 'successful'"
DONE = f"(is_pass AND {OK})"

CHAIN_SIZES_CTE = """
chain_sizes AS (
  SELECT match_id, possessing_team_id AS team_id, possession_chain, count(*) AS events_in_chain
  FROM event_facts GROUP BY match_id, possessing_team_id, possession_chain
),
chain_means AS (
  SELECT match_id, team_id, avg(events_in_chain) AS avg_chain_length
  FROM chain_sizes GROUP BY match_id, team_id
)"""

CHAIN_SIZES_SQL = FACTS_PRELUDE + "," + CHAIN_SIZES_CTE + "\nSELECT * FROM chain_sizes"

POSSESSION_SUMMARY_SQL = FACTS_PRELUDE + "," + CHAIN_SIZES_CTE + """
SELECT t.match_id, t.team_id, t.possessions_total, m.avg_chain_length
FROM (SELECT match_id, team_id,
             count(DISTINCT CASE WHEN possessing_team_id = team_id THEN possession_chain END)
               AS possessions_total
      FROM event_facts GROUP BY match_id, team_id) t
LEFT JOIN chain_means m ON m.match_id = t.match_id AND m.team_id = t.team_id"""

CHAIN_OUTCOMES_SQL = FACTS_PRELUDE + """
SELECT match_id, possessing_team_id AS team_id, possession_chain,
       count(*) AS events,
       count(*) FILTER (WHERE team_id = possessing_team_id) AS own_events,
       count(*) FILTER (WHERE team_id = possessing_team_id AND is_pass) AS passes,
       count(*) FILTER (WHERE team_id = possessing_team_id AND is_shot) AS shots,
       count(*) FILTER (WHERE team_id = possessing_team_id AND lower(main_type) = 'goal') AS goals,
       min(minute) AS start_minute,
       count(*) FILTER (WHERE team_id = possessing_team_id AND is_shot) > 0 AS ended_in_shot
FROM event_facts GROUP BY match_id, possessing_team_id, possession_chain"""

TEAM_COUNTS_CTE = f"""
team_counts AS (
  SELECT match_id, team_id,
         count(DISTINCT CASE WHEN possessing_team_id = team_id THEN possession_chain END)
           AS possessions_total,
         count(*) FILTER (WHERE is_touch) AS touches,
         count(*) FILTER (WHERE is_touch AND x > 50) AS touches_high,
         count(*) FILTER (WHERE {DONE} AND x < 66 AND end_x >= 66) AS final_third_entries,
         count(*) FILTER (WHERE {OK} AND (contains(lower(main_type), 'takeon') OR is_pass)
                          AND x < 83 AND end_x >= 83) AS box_entries,
         count(*) FILTER (WHERE is_pass) AS passes_attempted,
         count(*) FILTER (WHERE {DONE}) AS passes_completed,
         count(*) FILTER (WHERE {DONE} AND end_x - x >= 25) AS progressive_passes,
         count(*) FILTER (WHERE {DONE} AND abs(end_y - y) >= 40) AS switches,
         count(*) FILTER (WHERE is_shot) AS shots_total,
         count(*) FILTER (WHERE lower(main_type) = 'goal') AS goals,
         count(*) FILTER (WHERE is_offside) AS offsides,
         count(*) FILTER (WHERE is_tackle) AS tackles,
         count(*) FILTER (WHERE is_interception) AS interceptions,
         count(*) FILTER (WHERE is_block) AS blocks,
         count(*) FILTER (WHERE is_clearance) AS clearances,
         count(*) FILTER (WHERE is_aerial AND {OK}) AS aerials_won,
         count(*) FILTER (WHERE is_aerial) AS aerials_attempted,
         count(*) FILTER (WHERE is_save) AS saves,
         count(*) FILTER (WHERE is_claim) AS claims,
         count(*) FILTER (WHERE is_punch) AS punches,
         count(*) FILTER (WHERE is_foul) AS fouls_committed,
         count(*) FILTER (WHERE is_loss_possession) AS turnovers,
         count(*) FILTER (WHERE is_error) AS errors
  FROM event_facts GROUP BY match_id, team_id
),
team_match_summary AS (
  SELECT t.match_id, t.team_id, t.possessions_total, m.avg_chain_length, t.touches,
         CASE WHEN t.touches = 0 THEN NULL ELSE t.touches_high / t.touches END AS field_tilt,
         t.final_third_entries, t.box_entries, t.passes_attempted, t.passes_completed,
         CASE WHEN t.passes_attempted = 0 THEN NULL
              ELSE t.passes_completed / t.passes_attempted END AS pass_accuracy,
         t.progressive_passes, t.switches, t.shots_total, t.goals,
         t.saves + t.goals AS shots_on_target, t.offsides, t.tackles, t.interceptions,
         t.blocks, t.clearances, t.aerials_won, t.aerials_attempted, t.saves, t.claims,
         t.punches, t.fouls_committed, t.turnovers, t.errors
  FROM team_counts t
  LEFT JOIN chain_means m ON m.match_id = t.match_id AND m.team_id = t.team_id
)"""

TEAM_MATCH_SUMMARY_SQL = (FACTS_PRELUDE + "," + CHAIN_SIZES_CTE + "," + TEAM_COUNTS_CTE
                          + "\nSELECT * FROM team_match_summary")

PLAYER_SUMMARY_CTE = f"""
player_counts AS (
  SELECT match_id, team_id, player_id,
         count(*) FILTER (WHERE is_touch) AS touches,
         count(*) FILTER (WHERE is_pass) AS passes_attempted,
         count(*) FILTER (WHERE {DONE}) AS passes_completed,
         count(*) FILTER (WHERE {DONE} AND end_x - x >= 25) AS progressive_passes,
         count(*) FILTER (WHERE is_dribble) AS dribbles_attempted,
         count(*) FILTER (WHERE is_dribble AND {OK}) AS dribbles_completed,
         count(*) FILTER (WHERE is_shot) AS shots_total,
         count(*) FILTER (WHERE lower(main_type) = 'goal') AS goals,
         count(*) FILTER (WHERE is_save) AS saves,
         count(*) FILTER (WHERE is_touch AND x >= 83) AS box_touches,
         count(*) FILTER (WHERE is_tackle) AS tackles,
         count(*) FILTER (WHERE is_interception) AS interceptions,
         count(*) FILTER (WHERE is_block) AS blocks,
         count(*) FILTER (WHERE is_clearance) AS clearances,
         count(*) FILTER (WHERE is_aerial) AS aerials_attempted,
         count(*) FILTER (WHERE is_aerial AND {OK}) AS aerials_won,
         count(*) FILTER (WHERE is_foul) AS fouls_committed,
         count(*) FILTER (WHERE is_loss_possession) AS turnovers,
         count(*) FILTER (WHERE is_error) AS errors
  FROM event_facts GROUP BY match_id, team_id, player_id
),
player_match_summary AS (
  SELECT match_id, team_id, player_id, touches, passes_attempted, passes_completed,
         CASE WHEN passes_attempted = 0 THEN NULL ELSE passes_completed / passes_attempted END
           AS pass_accuracy,
         progressive_passes, dribbles_attempted, dribbles_completed, shots_total, goals,
         saves + goals AS shots_on_target, box_touches, tackles, interceptions, blocks,
         clearances, aerials_attempted, aerials_won, fouls_committed, turnovers, errors
  FROM player_counts
)"""

PLAYER_MATCH_SUMMARY_SQL = (FACTS_PRELUDE + "," + PLAYER_SUMMARY_CTE
                            + "\nSELECT * FROM player_match_summary")
