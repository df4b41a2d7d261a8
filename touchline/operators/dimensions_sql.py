"""Reference SQL (DuckDB dialect) for the match, team and player dimensions."""

from touchline.operators.staging_sql import STAGE_EVENTS_CTE

MATCH_DIM_CTE = """
match_listings AS (
  SELECT DISTINCT id AS match_id, hometeamid AS home_team_id, awayteamid AS away_team_id,
         homescore AS home_score, awayscore AS away_score,
         TRY_CAST(starttimeutc AS TIMESTAMP) AS match_date
  FROM monthly_matches
  WHERE id IS NOT NULL AND hometeamid IS NOT NULL AND awayteamid IS NOT NULL
),
match_filing AS (
  SELECT b.match_id, replace(s.tournament_prefix, '/', '') AS competition_name,
         s.season_prefix AS season_name
  FROM season_matches b JOIN seasons s ON b.season_id = s.id
),
match_dim AS (
  SELECT l.match_id, l.home_team_id, l.away_team_id, l.home_score, l.away_score, l.match_date,
         f.competition_name, f.season_name
  FROM match_listings l LEFT JOIN match_filing f ON f.match_id = l.match_id
)"""

TEAM_DIM_CTE = """
team_sides AS (
  SELECT hometeamid AS team_id, hometeamname AS team_name, hometeamcountrycode AS team_country
  FROM monthly_matches WHERE hometeamid IS NOT NULL AND hometeamname IS NOT NULL
  UNION ALL
  SELECT awayteamid, awayteamname, awayteamcountrycode
  FROM monthly_matches WHERE awayteamid IS NOT NULL AND awayteamname IS NOT NULL
),
team_dim AS (
  SELECT team_id, max(team_name) AS team_name, max(team_country) AS team_country
  FROM team_sides GROUP BY team_id
)"""

PLAYER_DIM_CTE = """
player_dim AS (
  SELECT DISTINCT player_id, player_name, 'Unknown' AS nationality,
         CAST(NULL AS DATE) AS date_of_birth, CAST(NULL AS INTEGER) AS height_cm,
         CAST(NULL AS INTEGER) AS weight_kg, 'Unknown' AS primary_position,
         'Unknown' AS preferred_foot
  FROM stage_events WHERE player_id IS NOT NULL AND player_name IS NOT NULL
)"""

MATCH_DIM_SQL = "WITH " + MATCH_DIM_CTE + "\nSELECT * FROM match_dim"

TEAM_DIM_SQL = "WITH " + TEAM_DIM_CTE + "\nSELECT * FROM team_dim"

PLAYER_DIM_SQL = "WITH " + STAGE_EVENTS_CTE + "," + PLAYER_DIM_CTE + "\nSELECT * FROM player_dim"
