"""Reference SQL (DuckDB dialect) for the zone analyses."""

from touchline.operators.zones_sql import ZONES_PRELUDE

ZONE_HEATMAP_SQL = ZONES_PRELUDE + """
SELECT match_id, team_id, start_zone_id, count(*) AS events,
       count(*) FILTER (WHERE lower(outcome_type) = 'successful') AS successful
FROM event_zones GROUP BY match_id, team_id, start_zone_id"""

ZONE_TRANSITION_COUNTS_SQL = ZONES_PRELUDE + """
SELECT team_id, start_zone_id, end_zone_id, count(*) AS passes
FROM event_zones
WHERE lower(main_type) = 'pass' AND lower(outcome_type) = 'successful' AND end_zone_id IS NOT NULL
GROUP BY team_id, start_zone_id, end_zone_id"""

TEAM_THIRD_SHARES_SQL = ZONES_PRELUDE + """
SELECT match_id, team_id,
       count(*) FILTER (WHERE team_third = 'defense') AS defense,
       count(*) FILTER (WHERE team_third = 'midfield') AS midfield,
       count(*) FILTER (WHERE team_third = 'attack') AS attack,
       count(*) FILTER (WHERE team_third = 'attack') / count(*) AS attack_share
FROM event_zones GROUP BY match_id, team_id"""
