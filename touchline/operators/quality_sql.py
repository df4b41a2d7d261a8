"""Reference SQL (DuckDB dialect) for the quality checks and diagnostics."""

from touchline.operators.dimensions_sql import MATCH_DIM_CTE, PLAYER_DIM_CTE, TEAM_DIM_CTE
from touchline.operators.facts_sql import FACTS_PRELUDE
from touchline.operators.staging_sql import STAGE_EVENTS_CTE
from touchline.operators.zones_sql import ENRICHED_PRELUDE

_NOT_NULL = [
    ("stage_events", ["match_id", "event_id", "team_id", "type", "minute"]),
    ("qualifier_tags", ["match_id", "event_id", "team_id", "id"]),
    ("satisfied_tags", ["match_id", "event_id", "team_id", "id"]),
    ("event_facts", ["match_id", "possession_chain", "event_id", "team_id"]),
    ("match_dim", ["match_id", "home_team_id", "away_team_id"]),
    ("team_dim", ["team_id"]),
    ("player_dim", ["player_id"]),
    ("enriched_events", ["match_id", "event_id", "team_id"]),
]
_UNIQUE = [("match_dim", "match_id"), ("team_dim", "team_id"), ("player_dim", "player_id")]
_RELATIONSHIPS = [("event_facts", "match_id", "match_dim", "match_id"),
                  ("event_facts", "team_id", "team_dim", "team_id")]


def _checks() -> str:
    parts = []
    for table, cols in _NOT_NULL:
        for c in cols:
            parts.append(f"SELECT '{table}' AS table_name, '{c}' AS column_name, "
                         f"'not_null' AS check_name, count(*) FILTER (WHERE {c} IS NULL) AS failures "
                         f"FROM {table}")
    for table, c in _UNIQUE:
        parts.append(f"SELECT '{table}', '{c}', 'unique', count(*) FROM "
                     f"(SELECT {c} FROM {table} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1)")
    for table, c, parent, pc in _RELATIONSHIPS:
        parts.append(f"SELECT '{table}', '{c}', 'relationships', count(*) FROM {table} t "
                     f"WHERE t.{c} IS NOT NULL AND NOT EXISTS "
                     f"(SELECT 1 FROM {parent} p WHERE p.{pc} = t.{c})")
    return "\nUNION ALL\n".join(parts)


QUALITY_REPORT_SQL = ENRICHED_PRELUDE + "\n" + _checks()

NULL_KEY_EVENTS_SQL = "WITH " + STAGE_EVENTS_CTE + """
SELECT * FROM stage_events
WHERE match_id IS NULL OR event_id IS NULL OR team_id IS NULL OR type IS NULL OR minute IS NULL"""

UNIQUE_VIOLATIONS_SQL = "WITH " + MATCH_DIM_CTE + """
SELECT CAST(match_id AS VARCHAR) AS value, count(*) AS n
FROM match_dim WHERE match_id IS NOT NULL GROUP BY match_id HAVING count(*) > 1"""

FACT_RELATIONSHIP_VIOLATIONS_SQL = FACTS_PRELUDE + "," + MATCH_DIM_CTE + "," + TEAM_DIM_CTE + """
SELECT 'match_id' AS check_name, f.* FROM event_facts f
WHERE f.match_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM match_dim d WHERE d.match_id = f.match_id)
UNION ALL
SELECT 'team_id', f.* FROM event_facts f
WHERE f.team_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM team_dim d WHERE d.team_id = f.team_id)"""

DUPLICATE_EVENT_KEYS_SQL = FACTS_PRELUDE + """
SELECT k.match_id, k.event_id, k.team_id, k.event_rows, k.distinct_ids,
       (SELECT count(*) FROM event_facts f WHERE f.match_id = k.match_id
          AND f.event_id = k.event_id AND f.team_id = k.team_id) AS fact_rows
FROM (SELECT match_id, event_id, team_id, count(*) AS event_rows, count(DISTINCT id) AS distinct_ids
      FROM stage_events
      WHERE match_id IS NOT NULL AND event_id IS NOT NULL AND team_id IS NOT NULL
      GROUP BY match_id, event_id, team_id HAVING count(*) > 1) k"""

ORPHAN_QUALIFIERS_SQL = """
SELECT q.matchId AS match_id, q.eventId AS event_id, q.teamId AS team_id, q.id, count(*) AS rows
FROM event_qualifiers q
WHERE NOT EXISTS (SELECT 1 FROM event_main e WHERE e.matchId = q.matchId AND e.eventId = q.eventId
                  AND e.teamId = q.teamId AND e.id = q.id)
GROUP BY q.matchId, q.eventId, q.teamId, q.id"""

UNKNOWN_TYPE_IDS_SQL = """
WITH lists AS (
  SELECT row_number() OVER () AS rid,
         list_filter(list_transform(
           list_filter(string_split(trim(satisfiedEventsTypes, '{}'), ','), lambda i: i <> ''),
           lambda i: TRY_CAST(i AS BIGINT)), lambda v: v IS NOT NULL) AS ids
  FROM satisfied_event_types
),
items AS (SELECT rid, unnest(ids) AS event_type_id FROM lists)
SELECT event_type_id, count(*) AS occurrences, count(DISTINCT rid) AS lists
FROM items
WHERE event_type_id NOT IN (SELECT event_type_id FROM event_types WHERE event_type_id IS NOT NULL)
GROUP BY event_type_id"""

EVENTS_WITHOUT_MATCH_SQL = "WITH " + STAGE_EVENTS_CTE + "," + MATCH_DIM_CTE + """
SELECT match_id, count(*) AS events, count(DISTINCT team_id) AS teams
FROM stage_events
WHERE match_id IS NOT NULL AND match_id NOT IN (SELECT match_id FROM match_dim)
GROUP BY match_id"""

PLAYER_NAME_CONFLICTS_SQL = "WITH " + STAGE_EVENTS_CTE + "," + PLAYER_DIM_CTE + """
SELECT player_id, list(player_name ORDER BY player_name) AS names, count(*) AS spellings
FROM player_dim GROUP BY player_id HAVING count(*) > 1"""

MATCH_FEED_CONFLICTS_SQL = "WITH " + MATCH_DIM_CTE + """
SELECT match_id, count(*) AS dim_rows,
       count(DISTINCT {'h': home_score, 'a': away_score}) AS score_pairs,
       count(DISTINCT {'c': competition_name, 's': season_name}) AS season_pairs
FROM match_dim GROUP BY match_id HAVING count(*) > 1"""
