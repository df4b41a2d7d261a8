"""Reference SQL (DuckDB dialect) for season totals and league standings."""

from touchline.operators.dimensions_sql import MATCH_DIM_CTE
from touchline.operators.facts_sql import FACTS_PRELUDE
from touchline.operators.metrics_sql import CHAIN_SIZES_CTE, PLAYER_SUMMARY_CTE, TEAM_COUNTS_CTE

_FILING_CTE = """
season_filing AS (SELECT DISTINCT match_id, competition_name, season_name FROM match_dim)"""

SEASON_TEAM_TOTALS_SQL = (FACTS_PRELUDE + "," + CHAIN_SIZES_CTE + "," + TEAM_COUNTS_CTE + ","
                          + MATCH_DIM_CTE + "," + _FILING_CTE + """
SELECT f.competition_name, f.season_name, s.team_id, count(*) AS matches,
       CAST(sum(s.touches) AS BIGINT) AS touches,
       CAST(sum(s.passes_attempted) AS BIGINT) AS passes_attempted,
       CAST(sum(s.passes_completed) AS BIGINT) AS passes_completed,
       CAST(sum(s.shots_total) AS BIGINT) AS shots_total,
       CAST(sum(s.goals) AS BIGINT) AS goals,
       CAST(sum(s.shots_on_target) AS BIGINT) AS shots_on_target,
       CAST(sum(s.tackles) AS BIGINT) AS tackles,
       CAST(sum(s.interceptions) AS BIGINT) AS interceptions,
       CAST(sum(s.turnovers) AS BIGINT) AS turnovers,
       CASE WHEN sum(s.passes_attempted) = 0 THEN NULL
            ELSE sum(s.passes_completed) / sum(s.passes_attempted) END AS pass_accuracy
FROM team_match_summary s LEFT JOIN season_filing f ON f.match_id = s.match_id
GROUP BY f.competition_name, f.season_name, s.team_id""")

SEASON_PLAYER_TOTALS_SQL = (FACTS_PRELUDE + "," + PLAYER_SUMMARY_CTE + "," + MATCH_DIM_CTE + ","
                            + _FILING_CTE + """
SELECT f.competition_name, f.season_name, s.player_id, count(*) AS matches,
       CAST(sum(s.touches) AS BIGINT) AS touches,
       CAST(sum(s.passes_attempted) AS BIGINT) AS passes_attempted,
       CAST(sum(s.passes_completed) AS BIGINT) AS passes_completed,
       CAST(sum(s.dribbles_completed) AS BIGINT) AS dribbles_completed,
       CAST(sum(s.shots_total) AS BIGINT) AS shots_total,
       CAST(sum(s.goals) AS BIGINT) AS goals,
       CAST(sum(s.tackles) AS BIGINT) AS tackles,
       CAST(sum(s.interceptions) AS BIGINT) AS interceptions
FROM player_match_summary s LEFT JOIN season_filing f ON f.match_id = s.match_id
GROUP BY f.competition_name, f.season_name, s.player_id""")

LEAGUE_TABLE_SQL = "WITH " + MATCH_DIM_CTE + """,
results AS (
  SELECT competition_name, season_name, home_team_id AS team_id, home_score AS gf, away_score AS ga
  FROM match_dim WHERE home_score IS NOT NULL AND away_score IS NOT NULL
  UNION ALL
  SELECT competition_name, season_name, away_team_id, away_score, home_score
  FROM match_dim WHERE home_score IS NOT NULL AND away_score IS NOT NULL
)
SELECT competition_name, season_name, team_id, count(*) AS played,
       count(*) FILTER (WHERE gf > ga) AS won, count(*) FILTER (WHERE gf = ga) AS drawn,
       count(*) FILTER (WHERE gf < ga) AS lost, CAST(sum(gf) AS BIGINT) AS goals_for,
       CAST(sum(ga) AS BIGINT) AS goals_against,
       3 * count(*) FILTER (WHERE gf > ga) + count(*) FILTER (WHERE gf = ga) AS points
FROM results GROUP BY competition_name, season_name, team_id"""
