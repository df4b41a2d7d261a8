"""Reference SQL (DuckDB dialect) for the staging models.

The statements read the raw tables as views named ``event_main``,
``monthly_matches`` and so on, and serve as an independent statement of what
the Spark operators return.  ``*_CTE`` constants are building blocks that the
other reference statements reuse.
"""

STAGE_EVENTS_CTE = """
stage_events AS (
  SELECT matchId AS match_id, id, eventId AS event_id, minute, second, teamId AS team_id,
         playerId AS player_id, x, y, expandedMinute AS expanded_minute, period, type,
         outcomeType AS outcome_type, isTouch AS is_touch, endX AS end_x, endY AS end_y,
         goalMouthZ AS goal_mouth_z, goalMouthY AS goal_mouth_y,
         relatedEventId AS related_event_id, relatedPlayerId AS related_player_id,
         isOwnGoal AS is_own_goal, cardType AS card_type, blockedX AS blocked_x,
         blockedY AS blocked_y, playerName AS player_name
  FROM event_main
)"""

STAGE_EVENTS_SQL = "WITH " + STAGE_EVENTS_CTE + "\nSELECT * FROM stage_events"

STAGE_MATCHES_SQL = """
SELECT id, hometeamid, awayteamid, homescore, awayscore, starttimeutc, hometeamname,
       awayteamname, hometeamcountrycode, awayteamcountrycode, status, feedmonth
FROM monthly_matches
"""
