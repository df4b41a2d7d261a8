"""Reference SQL (DuckDB dialect) for possession chains."""

from touchline.operators.staging_sql import STAGE_EVENTS_CTE

_ORDER = ("PARTITION BY match_id ORDER BY minute ASC NULLS LAST, second ASC NULLS LAST, "
          "event_id ASC NULLS LAST, id ASC NULLS LAST")

_STAGED = ("match_id, id, event_id, minute, second, team_id, player_id, x, y, expanded_minute, "
           "period, type, outcome_type, is_touch, end_x, end_y, goal_mouth_z, goal_mouth_y, "
           "related_event_id, related_player_id, is_own_goal, card_type, blocked_x, blocked_y, "
           "player_name")

POSSESSION_CHAINS_CTE = f"""
pc_context AS (
  SELECT *, lag(team_id) OVER w AS prev_team_id, lead(team_id) OVER w AS next_team_id,
         lag(type) OVER w AS previous_event_type, lag(outcome_type) OVER w AS previous_outcome_type
  FROM stage_events WINDOW w AS ({_ORDER})
),
pc_owner AS (
  SELECT *, CASE WHEN prev_team_id IS NOT NULL AND next_team_id IS NOT NULL
                      AND prev_team_id = next_team_id AND team_id <> prev_team_id
                 THEN prev_team_id ELSE team_id END AS possessing_team_id
  FROM pc_context
),
pc_prev_owner AS (
  SELECT *, lag(possessing_team_id) OVER w AS previous_possessing_team
  FROM pc_owner WINDOW w AS ({_ORDER})
),
pc_starts AS (
  SELECT *, CASE WHEN previous_possessing_team IS NULL
                      OR previous_possessing_team <> possessing_team_id
                      OR contains(lower(previous_event_type), 'foul')
                      OR (lower(previous_event_type) = 'pass'
                          AND lower(previous_outcome_type) = 'unsuccessful')
                 THEN 1 ELSE 0 END AS is_chain_start
  FROM pc_prev_owner
),
possession_chains AS (
  SELECT {_STAGED}, prev_team_id, next_team_id, possessing_team_id, previous_possessing_team,
         previous_event_type, previous_outcome_type, is_chain_start,
         CAST(sum(is_chain_start) OVER ({_ORDER}
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
           AS possession_chain
  FROM pc_starts
)"""

POSSESSION_CHAINS_SQL = ("WITH " + STAGE_EVENTS_CTE + "," + POSSESSION_CHAINS_CTE
                         + "\nSELECT * FROM possession_chains")
