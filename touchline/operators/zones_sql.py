"""Reference SQL (DuckDB dialect) for pitch zones and the star join."""

from touchline.operators.dimensions_sql import MATCH_DIM_CTE, PLAYER_DIM_CTE, TEAM_DIM_CTE
from touchline.operators.facts_sql import FACTS_PRELUDE


def _clamp(c: str) -> str:
    return f"least(greatest(coalesce({c}, 0.0), 0.0), 100.0)"


def _bin(c: str, n: int) -> str:
    return f"CAST(least(floor({_clamp(c)} / (100.0 / {n})) + 1, {n}) AS INTEGER)"


def _third(expr: str) -> str:
    return (f"CASE WHEN {expr} < 100.0 / 3 THEN 'defense' "
            f"WHEN {expr} < 200.0 / 3 THEN 'midfield' ELSE 'attack' END")


_HOME = "coalesce(f.team_id = d.home_team_id, false)"

EVENT_ZONES_CTE = f"""
event_zones AS (
  SELECT f.match_id, f.event_id, f.team_id, f.player_id, f.minute, f.second, f.main_type,
         f.outcome_type, f.possessing_team_id, f.possession_chain, f.x, f.y, f.end_x, f.end_y,
         {_bin('f.x', 6)} AS start_bin_x, {_bin('f.y', 5)} AS start_bin_y,
         'Z' || {_bin('f.x', 6)} || '_' || {_bin('f.y', 5)} AS start_zone_id,
         CASE WHEN f.end_x IS NOT NULL THEN {_bin('f.end_x', 6)} END AS end_bin_x,
         CASE WHEN f.end_y IS NOT NULL THEN {_bin('f.end_y', 5)} END AS end_bin_y,
         CASE WHEN f.end_x IS NOT NULL AND f.end_y IS NOT NULL
              THEN 'Z' || {_bin('f.end_x', 6)} || '_' || {_bin('f.end_y', 5)} END AS end_zone_id,
         {_third(_clamp('f.x'))} AS global_third,
         {_third(f"CASE WHEN {_HOME} THEN {_clamp('f.x')} ELSE 100.0 - {_clamp('f.x')} END")}
           AS team_third,
         CASE WHEN f.end_x IS NOT NULL THEN
           {_third(f"CASE WHEN {_HOME} THEN {_clamp('f.end_x')} ELSE 100.0 - {_clamp('f.end_x')} END")}
         END AS team_end_third
  FROM event_facts f LEFT JOIN match_dim d ON d.match_id = f.match_id
)"""

ZONES_PRELUDE = FACTS_PRELUDE + "," + MATCH_DIM_CTE + "," + EVENT_ZONES_CTE

EVENT_ZONES_SQL = ZONES_PRELUDE + "\nSELECT * FROM event_zones"

ENRICHED_EVENTS_CTE = """
enriched_events AS (
  SELECT f.*, d.match_date, d.competition_name, d.season_name, d.home_team_id,
         d.away_team_id, d.home_score, d.away_score, p.primary_position, p.preferred_foot,
         t.team_name, t.team_country
  FROM event_facts f
  LEFT JOIN match_dim d ON d.match_id = f.match_id
  LEFT JOIN player_dim p ON p.player_id = f.player_id
  LEFT JOIN team_dim t ON t.team_id = f.team_id
)"""

ENRICHED_PRELUDE = (FACTS_PRELUDE + "," + MATCH_DIM_CTE + "," + PLAYER_DIM_CTE + ","
                    + TEAM_DIM_CTE + "," + ENRICHED_EVENTS_CTE)

ENRICHED_EVENTS_SQL = ENRICHED_PRELUDE + "\nSELECT * FROM enriched_events"
