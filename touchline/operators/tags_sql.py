"""Reference SQL (DuckDB dialect) for the two per-event tag lists."""

from touchline.operators.staging_sql import STAGE_EVENTS_CTE

QUALIFIER_TAGS_CTE = """
qualifier_tags AS (
  SELECT q.matchId AS match_id, q.eventId AS event_id, q.teamId AS team_id, e.id AS id,
         CASE WHEN count(q.type) = 0 THEN NULL
              ELSE flatten(list_transform(
                     list(q.type ORDER BY q.type) FILTER (WHERE q.type IS NOT NULL),
                     lambda s: string_split(s, ',')))
         END AS qualifier_type
  FROM event_qualifiers q
  LEFT JOIN stage_events e
    ON e.match_id = q.matchId AND e.event_id = q.eventId AND e.team_id = q.teamId AND e.id = q.id
  GROUP BY q.matchId, q.eventId, q.teamId, e.id
)"""

SATISFIED_TAGS_CTE = """
satisfied_items AS (
  SELECT e.match_id, e.event_id, e.team_id, e.id, e.type,
         unnest(list_filter(string_split(trim(s.satisfiedEventsTypes, '{}'), ','),
                            lambda i: i <> '')) AS item
  FROM stage_events e
  JOIN satisfied_event_types s
    ON e.match_id = s.matchId AND e.event_id = s.eventId AND e.team_id = s.teamId AND e.id = s.id
),
satisfied_tags AS (
  SELECT i.event_id, i.team_id, i.match_id, i.id, i.type AS main_type,
         list(t.event_type ORDER BY t.event_type) FILTER (WHERE t.event_type IS NOT NULL)
           AS satisfied_types
  FROM satisfied_items i
  LEFT JOIN event_types t ON t.event_type_id = TRY_CAST(i.item AS BIGINT)
  GROUP BY i.match_id, i.event_id, i.team_id, i.id, i.type
)"""

QUALIFIER_TAGS_SQL = "WITH " + STAGE_EVENTS_CTE + "," + QUALIFIER_TAGS_CTE + "\nSELECT * FROM qualifier_tags"

SATISFIED_TAGS_SQL = "WITH " + STAGE_EVENTS_CTE + "," + SATISFIED_TAGS_CTE + "\nSELECT * FROM satisfied_tags"
