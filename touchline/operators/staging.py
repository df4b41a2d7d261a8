"""Staging: the raw feed under stable snake_case names, rows untouched."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Feed column -> staged name, in staged column order.
EVENT_COLUMNS = [
    ("matchId", "match_id"),
    ("id", "id"),
    ("eventId", "event_id"),
    ("minute", "minute"),
    ("second", "second"),
    ("teamId", "team_id"),
    ("playerId", "player_id"),
    ("x", "x"),
    ("y", "y"),
    ("expandedMinute", "expanded_minute"),
    ("period", "period"),
    ("type", "type"),
    ("outcomeType", "outcome_type"),
    ("isTouch", "is_touch"),
    ("endX", "end_x"),
    ("endY", "end_y"),
    ("goalMouthZ", "goal_mouth_z"),
    ("goalMouthY", "goal_mouth_y"),
    ("relatedEventId", "related_event_id"),
    ("relatedPlayerId", "related_player_id"),
    ("isOwnGoal", "is_own_goal"),
    ("cardType", "card_type"),
    ("blockedX", "blocked_x"),
    ("blockedY", "blocked_y"),
    ("playerName", "player_name"),
]

STAGED_EVENT_COLUMNS = [staged for _, staged in EVENT_COLUMNS]


def stage_events(event_main: DataFrame) -> DataFrame:
    """Rename the 25 feed columns; no filter, cast, trim or dedup."""
    return event_main.select([F.col(raw).alias(staged) for raw, staged in EVENT_COLUMNS])


def stage_matches(monthly_matches: DataFrame) -> DataFrame:
    """Pass the monthly match feed through unchanged."""
    return monthly_matches.select("*")
