"""Reference SQL for minutes played and for metrics by game state."""

from touchline.operators.facts_sql import EVENT_FACTS_SQL

PLAYER_MINUTES_SQL = """
WITH lists AS (
    SELECT DISTINCT q.matchId, q.teamId, q.eventId, q.id, q.type,
           string_split(replace(q.value, ' ', ''), ',') AS items
    FROM event_qualifiers q
    JOIN event_main e ON e.matchId = q.matchId AND e.teamId = q.teamId AND e.eventId = q.eventId AND e.id = q.id
    WHERE lower(e.type) = 'formationset'),
listed AS (
    SELECT p.matchId, p.teamId, unnest(p.items) AS player, unnest(f.items) AS place
    FROM lists p JOIN lists f USING (matchId, teamId, eventId, id)
    WHERE p.type = 'InvolvedPlayers' AND f.type = 'TeamPlayerFormation'),
started AS (
    SELECT DISTINCT matchId, teamId, TRY_CAST(player AS BIGINT) AS playerId
    FROM listed WHERE TRY_CAST(place AS BIGINT) <> 0 AND TRY_CAST(player AS BIGINT) IS NOT NULL),
came_on AS (
    SELECT matchId, teamId, playerId, min(minute) AS minute FROM event_main
    WHERE lower(type) = 'substitutionon' AND minute IS NOT NULL
      AND matchId IS NOT NULL AND teamId IS NOT NULL AND playerId IS NOT NULL
    GROUP BY ALL),
spells AS (
    SELECT matchId, teamId, playerId, TRUE AS started, 0 AS on_minute FROM started
    UNION ALL
    SELECT matchId, teamId, playerId, FALSE, minute FROM came_on ANTI JOIN started USING (matchId, teamId, playerId)),
timed AS (
    SELECT s.*, coalesce(
        (SELECT min(e.minute) FROM event_main e
         WHERE e.matchId = s.matchId AND e.teamId = s.teamId AND e.playerId = s.playerId AND e.minute >= s.on_minute
           AND (lower(e.type) = 'substitutionoff'
                OR lower(e.type) = 'card' AND e.cardType IN ('Red', 'SecondYellow'))),
        (SELECT max(e.minute) FROM event_main e WHERE e.matchId = s.matchId)) AS off_minute
    FROM spells s)
SELECT matchId AS match_id, teamId AS team_id, playerId AS player_id, started, on_minute, off_minute,
       off_minute - on_minute AS minutes
FROM timed
"""

GAME_STATE_SUMMARY_SQL = f"""
WITH facts AS ({EVENT_FACTS_SQL}),
goals AS (
    SELECT DISTINCT id, matchId, teamId, coalesce(minute, 1000000) AS m, coalesce(second, 1000000) AS s, eventId AS e
    FROM event_main WHERE lower(type) = 'goal' AND teamId IS NOT NULL),
scores AS (
    SELECT k.id, k.match_id, k.team_id, count(g.id) FILTER (g.teamId = k.team_id) AS own,
           count(g.id) FILTER (g.teamId <> k.team_id) AS other
    FROM (SELECT DISTINCT id, match_id, team_id, coalesce(minute, 1000000) AS m, coalesce(second, 1000000) AS s,
                 event_id AS e FROM facts) k
    LEFT JOIN goals g ON g.matchId IS NOT DISTINCT FROM k.match_id
         AND (g.m < k.m OR g.m = k.m AND (g.s < k.s OR g.s = k.s AND (g.e < k.e OR g.e = k.e AND g.id < k.id)))
    GROUP BY ALL)
SELECT f.match_id, f.team_id,
       CASE WHEN f.team_id IS NULL THEN NULL WHEN own > other THEN 'leading' WHEN own < other THEN 'trailing'
            ELSE 'level' END AS game_state,
       count(*) AS events, count(*) FILTER (is_touch) AS touches, count(*) FILTER (is_pass) AS passes_attempted,
       count(*) FILTER (is_pass AND lower(outcome_type) = 'successful') AS passes_completed,
       count(*) FILTER (is_shot) AS shots_total, count(*) FILTER (lower(main_type) = 'goal') AS goals,
       count(*) FILTER (is_tackle) AS tackles, count(*) FILTER (is_interception) AS interceptions,
       count(*) FILTER (is_loss_possession) AS turnovers
FROM facts f JOIN scores k ON k.id = f.id AND k.match_id IS NOT DISTINCT FROM f.match_id
     AND k.team_id IS NOT DISTINCT FROM f.team_id
GROUP BY ALL
"""
