"""Reference SQL (DuckDB dialect) for the prototype classification and its reports.

Single-match statements use the smallest match id of the feed.
"""

FIRST_MATCH = "(SELECT min(matchId) FROM event_main)"

LEGACY_LISTS_CTE = """
legacy_q AS (
  SELECT q.matchId, q.eventId, q.teamId, list(q.type) AS qualifier_type
  FROM event_qualifiers q
  LEFT JOIN event_main e ON e.matchId = q.matchId AND e.eventId = q.eventId AND e.teamId = q.teamId
  GROUP BY q.matchId, q.eventId, q.teamId
),
legacy_s_items AS (
  SELECT e.matchId, e.eventId, e.teamId, e.type,
         unnest(list_filter(string_split(trim(s.satisfiedEventsTypes, '{}[]'), ','),
                            lambda i: i <> '')) AS item
  FROM event_main e
  JOIN satisfied_event_types s
    ON s.matchId = e.matchId AND s.eventId = e.eventId AND s.teamId = e.teamId
),
legacy_s AS (
  SELECT i.matchId, i.eventId, i.teamId, i.type, list(t.event_type) AS satisfied_types
  FROM legacy_s_items i LEFT JOIN event_types t ON t.event_type_id = TRY_CAST(i.item AS BIGINT)
  GROUP BY i.matchId, i.eventId, i.teamId, i.type
),
legacy_tag_lists AS (
  SELECT e.matchId, e.eventId, e.teamId, e.type AS main_type, e.outcomeType, e.playerName,
         e.minute, e.second, e.x, e.y, e.endX, e.endY, lq.qualifier_type, ls.satisfied_types
  FROM event_main e
  LEFT JOIN legacy_q lq ON lq.matchId = e.matchId AND lq.eventId = e.eventId AND lq.teamId = e.teamId
  LEFT JOIN legacy_s ls ON ls.matchId = e.matchId AND ls.eventId = e.eventId AND ls.teamId = e.teamId
)"""


def _member(lst: str, tag: str) -> str:
    """Exact membership: FALSE on a NULL list, NULL on a miss in a list holding NULL."""
    return (f"(CASE WHEN {lst} IS NULL THEN false WHEN list_contains({lst}, '{tag}') THEN true "
            f"WHEN list_count({lst}) < len({lst}) THEN NULL ELSE false END)")


def _q(tag: str) -> str:
    return _member("qualifier_type", tag)


def _s(tag: str) -> str:
    return _member("satisfied_types", tag)


T = "lower(main_type)"
OK = "(lower(outcomeType) = 'successful')"
FAIL = "(lower(outcomeType) = 'unsuccessful')"

LEGACY_FLAG_EXPRS = {
    "is_shot": f"contains({T}, 'shot') OR {T} = 'goal'",
    "is_pass": f"{T} = 'pass' AND NOT ({_q('KeeperThrow')} OR {_q('Cross')} OR {_q('ThrowIn')})",
    "is_dribble": f"contains({T}, 'takeon')",
    "is_tackle": f"contains({T}, 'tackle') OR contains({T}, 'challenge')",
    "is_interception": f"contains({T}, 'interception')",
    "is_clearance": f"(contains({T}, 'clearance') OR contains({T}, 'punch')) "
                    f"AND (endX IS NOT NULL OR endY IS NOT NULL)",
    "is_block": (f"(contains({T}, 'block') OR {T} = 'save' OR {T} = 'clearance') AND endX IS NULL "
                 f"AND endY IS NULL AND NOT ({T} = 'save' AND ({_q('KeeperSaveInTheBox')} "
                 f"OR {_s('KeeperSaveInTheBox')} OR {_q('KeeperSaveObox')} "
                 f"OR {_s('KeeperSaveObox')} OR {_q('Hands')}))"),
    "is_offside": f"contains({T}, 'offsidegiven')",
    "is_foul": f"contains({T}, 'foul') AND {FAIL}",
    "is_aerial": f"{OK} AND (contains({T}, 'aerial') OR (contains({T}, 'foul') AND {_q('AerialFoul')}))",
    "is_touch": _s("touches"),
    "is_loss_possession": f"contains({T}, 'dispossessed') OR {_s('turnover')}",
    "is_error": f"contains({T}, 'error')",
    "is_save": (f"{T} = 'save' AND ({_q('KeeperSaveInTheBox')} OR {_q('KeeperSaveObox')} "
                f"OR ({_q('ParriedSafe')} AND {_q('Hands')}))"),
    "is_claim": f"contains({T}, 'claim')",
    "is_punch": f"contains({T}, 'punch')",
}
LEGACY_FLAG_ORDER = list(LEGACY_FLAG_EXPRS)

EVENT_FLAGS_LEGACY_CTE = """
event_flags_legacy AS (
  SELECT *, """ + ",\n         ".join(
    f"coalesce(({e}), false) AS {n}" for n, e in LEGACY_FLAG_EXPRS.items()) + """
  FROM legacy_tag_lists
)"""

LEGACY_PRELUDE = "WITH " + LEGACY_LISTS_CTE + "," + EVENT_FLAGS_LEGACY_CTE

LEGACY_TAG_LISTS_SQL = "WITH " + LEGACY_LISTS_CTE + "\nSELECT * FROM legacy_tag_lists"

EVENT_FLAGS_LEGACY_SQL = LEGACY_PRELUDE + "\nSELECT * FROM event_flags_legacy"

_COMPLETE_FIRST = (f"matchId = {FIRST_MATCH} AND teamId IS NOT NULL AND eventId IS NOT NULL")

EVENT_FLAG_SUMS_SQL = LEGACY_PRELUDE + f"""
SELECT teamId, matchId, eventId, """ + ", ".join(
    f"count(*) FILTER (WHERE {n}) AS {n}" for n in LEGACY_FLAG_ORDER) + f"""
FROM event_flags_legacy WHERE {_COMPLETE_FIRST}
GROUP BY teamId, matchId, eventId"""

MATCH_FLAG_TOTALS_SQL = LEGACY_PRELUDE + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{n}' AS flag, count(*) FILTER (WHERE {n}) AS total FROM event_flags_legacy "
    f"WHERE {_COMPLETE_FIRST}" for n in LEGACY_FLAG_ORDER)

FLAGGED_EVENTS_SQL = LEGACY_PRELUDE + f"""
SELECT * FROM event_flags_legacy WHERE matchId = {FIRST_MATCH} AND is_pass"""

MINUTE_TIMELINE_SQL = "WITH " + LEGACY_LISTS_CTE + f"""
SELECT * FROM legacy_tag_lists
WHERE matchId = {FIRST_MATCH}
  AND minute = (SELECT min(minute) FROM event_main WHERE matchId = {FIRST_MATCH})
ORDER BY minute ASC, second ASC NULLS LAST"""


def _flag_report(flag: str) -> str:
    return LEGACY_PRELUDE + f"""
SELECT matchId AS match_id, teamId AS team_id, count(*) AS n
FROM event_flags_legacy WHERE matchId = {FIRST_MATCH} AND {flag}
GROUP BY matchId, teamId"""


REPORT_FOULS_SQL = _flag_report("is_foul")
REPORT_AERIALS_SQL = _flag_report("is_aerial")
REPORT_BLOCKS_SQL = _flag_report("is_block")
REPORT_SAVES_SQL = _flag_report("is_save")
REPORT_TOUCHES_SQL = _flag_report("is_touch")
REPORT_POSSESSION_LOSS_SQL = _flag_report("is_loss_possession")
