"""Reference SQL (DuckDB dialect) for expected threat, iterated by a recursive CTE."""

from touchline.operators.zones_sql import ZONES_PRELUDE

_THREAT_CTES = """
xt_grid AS (
  SELECT 'Z' || i || '_' || j AS zone_id, CAST(i AS INTEGER) AS bin_x, CAST(j AS INTEGER) AS bin_y
  FROM range(1, 7) r1(i), range(1, 6) r2(j)
),
xt_counts AS (
  SELECT g.zone_id, g.bin_x, g.bin_y,
         count(z.start_zone_id) FILTER (WHERE contains(lower(z.main_type), 'shot')
                                        OR lower(z.main_type) = 'goal') AS shots,
         count(z.start_zone_id) FILTER (WHERE lower(z.main_type) = 'goal') AS goals,
         count(z.start_zone_id) FILTER (WHERE lower(z.main_type) = 'pass') AS moves
  FROM xt_grid g LEFT JOIN event_zones z ON z.start_zone_id = g.zone_id
  GROUP BY g.zone_id, g.bin_x, g.bin_y
),
xt_rates AS (
  SELECT zone_id, bin_x, bin_y, shots, moves,
         CASE WHEN shots + moves = 0 THEN 0.0 ELSE shots / (shots + moves) END
           * CASE WHEN shots = 0 THEN 0.0 ELSE goals / shots END AS sg,
         CASE WHEN shots + moves = 0 THEN 0.0 ELSE moves / (shots + moves) END AS m
  FROM xt_counts
),
xt_moves AS (
  SELECT z.start_zone_id AS src, z.end_zone_id AS dst, count(*) / any_value(c.moves) AS p
  FROM event_zones z JOIN xt_counts c ON c.zone_id = z.start_zone_id
  WHERE lower(z.main_type) = 'pass' AND lower(z.outcome_type) = 'successful'
    AND z.end_zone_id IS NOT NULL
  GROUP BY z.start_zone_id, z.end_zone_id
),
xt_iter(n, zone_id, xt, delta) AS (
  SELECT 0, zone_id, 0.0::DOUBLE, 1.0::DOUBLE FROM xt_rates
  UNION ALL
  SELECT n + 1, zone_id, xt_new, max(abs(xt_new - xt_old)) OVER () FROM (
    SELECT r.zone_id, max(cur.n) AS n,
           max(CASE WHEN cur.zone_id = r.zone_id THEN cur.xt END) AS xt_old,
           any_value(r.sg) + any_value(r.m) * coalesce(sum(t.p * cur.xt), 0) AS xt_new
    FROM xt_rates r JOIN xt_iter cur ON cur.delta > 1e-12
    LEFT JOIN xt_moves t ON t.src = r.zone_id AND t.dst = cur.zone_id
    GROUP BY r.zone_id) q
),
expected_threat_grid AS (
  SELECT r.zone_id, r.bin_x, r.bin_y, r.shots, r.moves, i.xt
  FROM xt_rates r
  JOIN xt_iter i ON i.zone_id = r.zone_id AND i.n = (SELECT max(n) FROM xt_iter)
)"""

THREAT_PRELUDE = ZONES_PRELUDE.replace("WITH ", "WITH RECURSIVE ", 1) + "," + _THREAT_CTES

EXPECTED_THREAT_GRID_SQL = THREAT_PRELUDE + "\nSELECT * FROM expected_threat_grid"

EVENT_THREAT_VALUES_SQL = THREAT_PRELUDE + """
SELECT z.match_id, z.event_id, z.team_id, z.player_id, z.start_zone_id, z.end_zone_id,
       e.xt - s.xt AS xt_added
FROM event_zones z
JOIN expected_threat_grid s ON s.zone_id = z.start_zone_id
JOIN expected_threat_grid e ON e.zone_id = z.end_zone_id
WHERE lower(z.main_type) = 'pass' AND lower(z.outcome_type) = 'successful'
  AND z.end_zone_id IS NOT NULL"""
