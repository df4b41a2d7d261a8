"""Explicit schemas of the seven raw source tables.

Every field is nullable so that malformed rows reach the quality checks
instead of failing the read.  Column names are the feed's own camelCase names.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _schema(fields: list[tuple[str, object]]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


EVENT_MAIN = _schema([
    ("matchId", LongType()),
    ("id", LongType()),
    ("eventId", LongType()),
    ("minute", IntegerType()),
    ("second", IntegerType()),
    ("teamId", LongType()),
    ("playerId", LongType()),
    ("x", DoubleType()),
    ("y", DoubleType()),
    ("expandedMinute", IntegerType()),
    ("period", StringType()),
    ("type", StringType()),
    ("outcomeType", StringType()),
    ("isTouch", BooleanType()),
    ("endX", DoubleType()),
    ("endY", DoubleType()),
    ("goalMouthZ", DoubleType()),
    ("goalMouthY", DoubleType()),
    ("relatedEventId", LongType()),
    ("relatedPlayerId", LongType()),
    ("isOwnGoal", BooleanType()),
    ("cardType", StringType()),
    ("blockedX", DoubleType()),
    ("blockedY", DoubleType()),
    ("playerName", StringType()),
])

EVENT_QUALIFIERS = _schema([
    ("matchId", LongType()),
    ("eventId", LongType()),
    ("teamId", LongType()),
    ("id", LongType()),
    ("type", StringType()),
    ("value", StringType()),
])

SATISFIED_EVENT_TYPES = _schema([
    ("matchId", LongType()),
    ("eventId", LongType()),
    ("teamId", LongType()),
    ("id", LongType()),
    ("satisfiedEventsTypes", StringType()),
])

EVENT_TYPES = _schema([
    ("event_type_id", LongType()),
    ("event_type", StringType()),
])

MONTHLY_MATCHES = _schema([
    ("id", LongType()),
    ("hometeamid", LongType()),
    ("awayteamid", LongType()),
    ("homescore", IntegerType()),
    ("awayscore", IntegerType()),
    ("starttimeutc", StringType()),
    ("hometeamname", StringType()),
    ("awayteamname", StringType()),
    ("hometeamcountrycode", StringType()),
    ("awayteamcountrycode", StringType()),
    ("status", StringType()),
    ("feedmonth", StringType()),
])

SEASON_MATCHES = _schema([
    ("match_id", LongType()),
    ("season_id", LongType()),
])

SEASONS = _schema([
    ("id", LongType()),
    ("tournament_prefix", StringType()),
    ("season_prefix", StringType()),
])

SOURCE_SCHEMAS: dict[str, StructType] = {
    "event_main": EVENT_MAIN,
    "event_qualifiers": EVENT_QUALIFIERS,
    "satisfied_event_types": SATISFIED_EVENT_TYPES,
    "event_types": EVENT_TYPES,
    "monthly_matches": MONTHLY_MATCHES,
    "season_matches": SEASON_MATCHES,
    "seasons": SEASONS,
}

# The three event-side sources share the feed's event key.
EVENT_SIDE_SOURCES = ("event_main", "event_qualifiers", "satisfied_event_types")
