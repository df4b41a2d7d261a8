"""Reference SQL (DuckDB dialect) for the event fact and its rule sets."""

from touchline.operators.possession_sql import POSSESSION_CHAINS_CTE
from touchline.operators.staging_sql import STAGE_EVENTS_CTE
from touchline.operators.tags_sql import QUALIFIER_TAGS_CTE, SATISFIED_TAGS_CTE


def q_has(tag: str) -> str:
    """Some qualifier element contains ``tag``; NULL on a NULL list."""
    return f"(len(list_filter(qualifier_type, lambda e: contains(e, '{tag}'))) > 0)"


def s_has(tag: str) -> str:
    """Some statistic-type element contains ``tag``; NULL on a NULL list."""
    return f"(len(list_filter(satisfied_types, lambda e: contains(e, '{tag}'))) > 0)"


T = "lower(main_type)"
OK = "(lower(outcome_type) = 'successful')"
FAIL = "(lower(outcome_type) = 'unsuccessful')"
TURNOVER = "list_contains(satisfied_types, 'turnover')"

CURRENT_FLAG_EXPRS = {
    "is_save": f"{T} = 'save' AND ({q_has('KeeperSaveInTheBox')} OR {q_has('KeeperSaveObox')} "
               f"OR {q_has('ParriedSafe')} OR {q_has('ParriedDanger')})",
    "is_error": f"contains({T}, 'error')",
    "is_claim": f"contains({T}, 'claim')",
    "is_punch": f"contains({T}, 'punch')",
    "is_loss_possession": (
        f"contains({T}, 'dispossessed') OR {TURNOVER} OR (feed_is_touch AND {FAIL} "
        f"AND NOT {TURNOVER} AND NOT ({T} = 'pass' OR {T} = 'goal') "
        f"AND NOT (contains({T}, 'takeon') OR contains({T}, 'shot') OR contains({T}, 'aerial') "
        f"OR contains({T}, 'foul') OR contains({T}, 'tackle') OR contains({T}, 'interception')))"),
    "is_touch": None,
    "is_aerial": f"{OK} AND (contains({T}, 'aerial') OR (contains({T}, 'foul') AND {q_has('AerialFoul')}))",
    "is_foul": f"contains({T}, 'foul') AND {FAIL}",
    "is_offside": f"contains({T}, 'offsidegiven')",
    "is_block": (
        f"(contains({T}, 'block') OR {T} = 'save' OR {T} = 'clearance') AND end_x IS NULL "
        f"AND end_y IS NULL AND NOT ({T} = 'save' AND ({q_has('KeeperSaveInTheBox')} "
        f"OR {s_has('KeeperSaveInTheBox')} OR {q_has('KeeperSaveObox')} "
        f"OR {s_has('KeeperSaveObox')} OR {q_has('Hands')}))"),
    "is_clearance": f"(contains({T}, 'clearance') OR contains({T}, 'punch')) "
                    f"AND (end_x IS NOT NULL OR end_y IS NOT NULL)",
    "is_interception": f"contains({T}, 'interception')",
    "is_tackle": f"contains({T}, 'tackle') OR contains({T}, 'challenge')",
    "is_dribble": f"contains({T}, 'takeon')",
    "is_shot": f"contains({T}, 'shot') OR {T} = 'goal'",
    "is_pass": f"{T} = 'pass' AND NOT ({q_has('KeeperThrow')} OR {q_has('Cross')} OR {q_has('ThrowIn')})",
}

DRAFT_FLAG_EXPRS = dict(CURRENT_FLAG_EXPRS)
DRAFT_FLAG_EXPRS.update({
    "is_save": f"{T} = 'save' AND ({q_has('KeeperSaveInTheBox')} OR {q_has('KeeperSaveObox')} "
               f"OR ({q_has('ParriedSafe')} AND {q_has('Hands')}))",
    "is_loss_possession": f"contains({T}, 'dispossessed') OR {s_has('turnover')}",
    "is_touch": s_has("touches"),
})

FLAG_ORDER = list(CURRENT_FLAG_EXPRS)

BASE = ("match_id, possession_chain, possessing_team_id, event_id, team_id, player_id, id, "
        "main_type, outcome_type, player_name, minute, second, x, y, end_x, end_y, "
        "qualifier_type, satisfied_types")


def _flag_select(exprs: dict) -> str:
    parts = []
    for name in FLAG_ORDER:
        expr = exprs[name]
        if expr is None:
            parts.append(f"feed_is_touch AS {name}")
        else:
            parts.append(f"coalesce(({expr}), false) AS {name}")
    return ",\n         ".join(parts)


FACT_ROWS_CTE = """
fact_rows AS (
  SELECT c.match_id, c.possession_chain, c.possessing_team_id, c.event_id, c.team_id,
         c.player_id, c.id, c.type AS main_type, c.outcome_type, c.player_name, c.minute,
         c.second, c.x, c.y, c.end_x, c.end_y, qt.qualifier_type, st.satisfied_types,
         c.is_touch AS feed_is_touch
  FROM possession_chains c
  LEFT JOIN qualifier_tags qt
    ON qt.match_id = c.match_id AND qt.event_id = c.event_id AND qt.team_id = c.team_id
  LEFT JOIN satisfied_tags st
    ON st.match_id = c.match_id AND st.event_id = c.event_id AND st.team_id = c.team_id
)"""

EVENT_FACTS_CTE = f"""
event_facts AS (
  SELECT {BASE},
         {_flag_select(CURRENT_FLAG_EXPRS)}
  FROM fact_rows
)"""

EVENT_FACTS_DRAFT_CTE = f"""
event_facts_draft AS (
  SELECT {BASE},
         {_flag_select(DRAFT_FLAG_EXPRS)}
  FROM fact_rows
)"""

# Every CTE up to and including the current-rule fact.
FACTS_PRELUDE = ("WITH " + STAGE_EVENTS_CTE + "," + QUALIFIER_TAGS_CTE + "," + SATISFIED_TAGS_CTE
                 + "," + POSSESSION_CHAINS_CTE + "," + FACT_ROWS_CTE + "," + EVENT_FACTS_CTE)

EVENT_FACTS_SQL = FACTS_PRELUDE + "\nSELECT * FROM event_facts"

EVENT_FACTS_DRAFT_SQL = (FACTS_PRELUDE + "," + EVENT_FACTS_DRAFT_CTE
                         + "\nSELECT * FROM event_facts_draft")

FLAGS_ON_BALL_SQL = FACTS_PRELUDE + """
SELECT match_id, event_id, team_id, id, is_pass, is_shot, is_dribble, is_touch, is_aerial,
       is_foul, is_offside, is_loss_possession
FROM event_facts"""

FLAGS_DEFENSIVE_SQL = FACTS_PRELUDE + """
SELECT match_id, event_id, team_id, id, is_save, is_error, is_claim, is_punch, is_block,
       is_clearance, is_interception, is_tackle
FROM event_facts"""


def _differences() -> str:
    rows = []
    for name in FLAG_ORDER:
        cur = "feed_is_touch" if CURRENT_FLAG_EXPRS[name] is None else f"({CURRENT_FLAG_EXPRS[name]})"
        dft = "feed_is_touch" if DRAFT_FLAG_EXPRS[name] is None else f"({DRAFT_FLAG_EXPRS[name]})"
        rows.append(
            f"SELECT '{name}' AS flag, "
            f"count(*) FILTER (WHERE coalesce({cur}, false) AND NOT coalesce({dft}, false)) AS only_current, "
            f"count(*) FILTER (WHERE coalesce({dft}, false) AND NOT coalesce({cur}, false)) AS only_draft "
            f"FROM fact_rows")
    return "\nUNION ALL\n".join(rows)


RULE_SET_DIFFERENCES_SQL = (
    "WITH " + STAGE_EVENTS_CTE + "," + QUALIFIER_TAGS_CTE + "," + SATISFIED_TAGS_CTE + ","
    + POSSESSION_CHAINS_CTE + "," + FACT_ROWS_CTE + "\n" + _differences())
