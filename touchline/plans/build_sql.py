"""Reference SQL (DuckDB dialect) for the row counts of a full rebuild."""

from touchline.operators.dimensions_sql import MATCH_DIM_CTE, PLAYER_DIM_CTE, TEAM_DIM_CTE
from touchline.operators.facts_sql import FACTS_PRELUDE
from touchline.operators.metrics_sql import CHAIN_SIZES_CTE, PLAYER_SUMMARY_CTE, TEAM_COUNTS_CTE
from touchline.operators.zones_sql import ENRICHED_EVENTS_CTE, EVENT_ZONES_CTE

_MODELS = [("stage_events", "view"), ("stage_matches", "view"), ("qualifier_tags", "view"),
           ("satisfied_tags", "view"), ("possession_chains", "view"), ("event_facts", "view"),
           ("event_zones", "view"), ("match_dim", "table"), ("team_dim", "table"),
           ("player_dim", "table"), ("enriched_events", "table"), ("team_match_summary", "table"),
           ("player_match_summary", "table")]

BUILD_ALL_MODELS_SQL = (
    FACTS_PRELUDE + "," + MATCH_DIM_CTE + "," + PLAYER_DIM_CTE + "," + TEAM_DIM_CTE + ","
    + EVENT_ZONES_CTE + "," + ENRICHED_EVENTS_CTE + "," + CHAIN_SIZES_CTE + "," + TEAM_COUNTS_CTE
    + "," + PLAYER_SUMMARY_CTE + ",\nstage_matches AS (SELECT * FROM monthly_matches)\n"
    + "\nUNION ALL\n".join(f"SELECT '{m}' AS model, '{k}' AS kind, count(*) AS rows FROM {m}"
                           for m, k in _MODELS))
