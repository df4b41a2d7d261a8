"""Per-event tag lists: qualifier tags and named statistic types.

A repeated event row (or id-list row) repeats its tags in the list.  Rather
than joining every copy, both sides are first reduced to distinct keys with a
copy count (a map-side pre-aggregation), the join pairs each tag row with one
key, and the count is applied when the list is built.  So a key with a great
many copies costs one row in each shuffle, not one per copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.tags import parse_id_list
from touchline.operators.joins import broadcast_if_small


def event_copies(staged_events: DataFrame, *extra: str) -> DataFrame:
    """Distinct four-part event keys (plus ``extra`` columns) with their row count."""
    return (staged_events.groupBy("match_id", "event_id", "team_id", "id", *extra)
                         .agg(F.count(F.lit(1)).alias("copies")))


def weighted_sorted_tags(values: Column, weights: Column, split_commas: bool) -> Column:
    """Aggregate: the group's non-NULL texts sorted in binary order, each repeated by its weight.

    With ``split_commas`` a text holding a comma becomes several elements,
    split in place after the sort.  A group of only NULLs gives NULL.
    """
    pairs = F.collect_list(F.when(values.isNotNull(), F.struct(values.alias("v"), weights.cast("int").alias("w"))))
    ordered = F.array_sort(pairs)
    repeated = F.flatten(F.transform(ordered, lambda p: F.array_repeat(p.getField("v"), p.getField("w"))))
    out = F.flatten(F.transform(repeated, lambda t: F.split(t, ","))) if split_commas else repeated
    return F.when(F.size(pairs) > 0, out)


def qualifier_tags(event_qualifiers: DataFrame, staged_events: DataFrame) -> DataFrame:
    """Sorted qualifier list per four-part event key.

    Qualifier rows are left-joined to staged events on (match, event, team,
    id); a repeated event row repeats the tags, and qualifier rows whose event
    is missing keep a NULL id, so the orphans of one three-part key merge into
    one row.
    """
    q = event_qualifiers.select("matchId", "eventId", "teamId", "id", "type")
    e = event_copies(staged_events).select(
        F.col("match_id").alias("e_match_id"), F.col("event_id").alias("e_event_id"),
        F.col("team_id").alias("e_team_id"), F.col("id").alias("e_id"), "copies")
    cond = ((q["matchId"] == e["e_match_id"]) & (q["eventId"] == e["e_event_id"])
            & (q["teamId"] == e["e_team_id"]) & (q["id"] == e["e_id"]))
    paired = q.join(e, cond, "left")
    return (paired
            .groupBy(F.col("matchId").alias("match_id"), F.col("eventId").alias("event_id"),
                     F.col("teamId").alias("team_id"), F.col("e_id").alias("id"))
            .agg(weighted_sorted_tags(F.col("type"), F.coalesce(F.col("copies"), F.lit(1)), True)
                 .alias("qualifier_type")))


def satisfied_tags(staged_events: DataFrame, satisfied_event_types: DataFrame,
                   event_types: DataFrame) -> DataFrame:
    """Named statistic types per event, sorted.

    Each event pairs with its id-list rows on the four-part key; every id of
    every pair gives one element named from the lookup.  Events without ids
    get no row; events whose ids are all unknown get a NULL list.
    """
    e = event_copies(staged_events, "type")
    s = (satisfied_event_types
         .groupBy(F.col("matchId").alias("s_match_id"), F.col("eventId").alias("s_event_id"),
                  F.col("teamId").alias("s_team_id"), F.col("id").alias("s_id"),
                  F.col("satisfiedEventsTypes").alias("id_list"))
         .agg(F.count(F.lit(1)).alias("list_copies")))
    cond = ((e["match_id"] == s["s_match_id"]) & (e["event_id"] == s["s_event_id"])
            & (e["team_id"] == s["s_team_id"]) & (e["id"] == s["s_id"]))
    items = (e.join(s, cond, "inner")
              .select("match_id", "event_id", "team_id", "id", "type",
                      (F.col("copies") * F.col("list_copies")).alias("pairs"),
                      F.explode(parse_id_list(F.col("id_list"))).alias("type_id")))
    lookup = broadcast_if_small(event_types.select("event_type_id", "event_type"))
    named = items.join(lookup, items["type_id"] == lookup["event_type_id"], "left")
    # Each id yields one element per (event copy, list copy) pair.
    return (named
            .groupBy("match_id", "event_id", "team_id", "id", F.col("type").alias("main_type"))
            .agg(weighted_sorted_tags(F.col("event_type"), F.col("pairs"), False).alias("satisfied_types"))
            .select("event_id", "team_id", "match_id", "id", "main_type", "satisfied_types"))
