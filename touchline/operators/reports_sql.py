"""Reference SQL (DuckDB dialect) for the raw-event single-match reports.

Single-match statements use the smallest match id of the feed.
"""

FIRST_MATCH = "(SELECT min(matchId) FROM event_main)"
T = "lower(type)"

MATCH_EVENTS_SQL = f"SELECT * FROM event_main WHERE matchId = {FIRST_MATCH}"

EXCLUDED_PASS_TAGS_SQL = """
SELECT DISTINCT matchId, eventId, teamId, type, value
FROM event_qualifiers WHERE type IN ('KeeperThrow', 'Cross', 'ThrowIn')"""

REPORT_PASSES_SQL = f"""
WITH ex AS ({EXCLUDED_PASS_TAGS_SQL})
SELECT p.teamId AS team_id, count(*) AS gross, count(*) FILTER (WHERE x.matchId IS NULL) AS net
FROM event_main p
LEFT JOIN ex x ON x.matchId = p.matchId AND x.eventId = p.eventId AND x.teamId = p.teamId
WHERE p.matchId = {FIRST_MATCH} AND lower(p.type) = 'pass'
GROUP BY p.teamId"""


def _event_report(test: str) -> str:
    return f"""
SELECT teamId AS team_id, count(*) AS n
FROM event_main WHERE matchId = {FIRST_MATCH} AND ({test})
GROUP BY teamId ORDER BY team_id ASC NULLS LAST"""


REPORT_SHOTS_SQL = _event_report(f"contains({T}, 'shot') OR {T} = 'goal'")
REPORT_DRIBBLES_SQL = _event_report(f"contains({T}, 'takeon')")
REPORT_TACKLES_SQL = _event_report(f"contains({T}, 'tackle') OR contains({T}, 'challenge')")
REPORT_INTERCEPTIONS_SQL = _event_report(f"contains({T}, 'interception')")
REPORT_OFFSIDES_SQL = _event_report(f"contains({T}, 'offsidegiven')")
REPORT_CLAIMS_SQL = _event_report(f"contains({T}, 'claim')")
REPORT_PUNCHES_SQL = _event_report(f"contains({T}, 'punch')")
REPORT_CLEARANCES_SQL = _event_report(
    f"(contains({T}, 'clearance') OR contains({T}, 'punch')) AND (endX IS NOT NULL OR endY IS NOT NULL)")
REPORT_ERRORS_SQL = _event_report(f"contains({T}, 'error')")
