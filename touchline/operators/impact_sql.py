"""Reference SQL for players' impact on the pitch and for fast breaks."""

from touchline.operators.playing_time_sql import PLAYER_MINUTES_SQL
from touchline.operators.threat_sql import THREAT_PRELUDE


def _zone(x: str, y: str) -> str:
    place = lambda value, bins: f"least(floor(least(greatest(coalesce({value}, 0), 0), 100) / (100.0 / {bins})) + 1, {bins})::INT"
    return f"'Z' || {place(x, 6)} || '_' || {place(y, 5)}"


ON_PITCH_IMPACT_SQL = THREAT_PRELUDE + f""",
player_times AS ({PLAYER_MINUTES_SQL}),
last_minutes AS (SELECT matchId, max(minute) AS last_minute FROM event_main GROUP BY matchId),
counted AS (
  SELECT DISTINCT e.id, e.matchId, e.teamId, e.minute, lower(e.type) = 'goal' AS goal,
         CASE WHEN lower(e.type) = 'pass' AND lower(e.outcomeType) = 'successful' AND endX IS NOT NULL AND endY IS NOT NULL
              THEN t.xt - f.xt END AS threat
  FROM event_main e
  LEFT JOIN expected_threat_grid f ON f.zone_id = {_zone('x', 'y')}
  LEFT JOIN expected_threat_grid t ON t.zone_id = {_zone('endX', 'endY')}
  WHERE matchId IS NOT NULL AND teamId IS NOT NULL AND minute IS NOT NULL)
SELECT p.match_id, p.team_id, p.player_id, p.minutes,
       count(*) FILTER (c.goal AND c.teamId = p.team_id) AS goals_for,
       count(*) FILTER (c.goal AND c.teamId <> p.team_id) AS goals_against,
       coalesce(sum(c.threat) FILTER (c.teamId = p.team_id), 0) AS threat_for,
       coalesce(sum(c.threat) FILTER (c.teamId <> p.team_id), 0) AS threat_against
FROM player_times p LEFT JOIN last_minutes l ON l.matchId = p.match_id
LEFT JOIN counted c ON c.matchId = p.match_id AND c.minute >= p.on_minute
     AND (c.minute < p.off_minute OR c.minute = p.off_minute AND p.off_minute = l.last_minute)
GROUP BY ALL
"""

FAST_BREAKS_SQL = """
WITH events AS (
  SELECT DISTINCT id, matchId, teamId, period, lower(type) AS type, lower(outcomeType) = 'successful' AS ok,
         minute * 60 + second AS clock, ROW(minute, second, eventId, id) AS place
  FROM event_main WHERE matchId IS NOT NULL AND teamId IS NOT NULL AND minute IS NOT NULL AND second IS NOT NULL),
won AS (
  SELECT s.id, max(w.place) AS place
  FROM events s JOIN events w ON w.matchId = s.matchId AND w.period = s.period AND w.place < s.place
  WHERE (contains(s.type, 'shot') OR s.type = 'goal') AND w.ok AND w.type IN ('ballrecovery', 'interception', 'tackle')
  GROUP BY s.id)
SELECT s.matchId AS match_id, s.teamId AS team_id, w.id AS win_id, s.id AS shot_id, s.clock - w.clock AS seconds,
       (SELECT count(*) FROM events p WHERE p.matchId = s.matchId AND p.period = s.period AND p.teamId = s.teamId
          AND p.type = 'pass' AND p.ok AND p.place > w.place AND p.place < s.place) AS passes,
       s.type = 'goal' AS is_goal
FROM events s JOIN won ON won.id = s.id
JOIN events w ON w.place = won.place AND w.matchId = s.matchId AND w.teamId = s.teamId
WHERE s.clock - w.clock <= 15
"""
