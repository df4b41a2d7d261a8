"""The prototype classification: raw events with unordered tag lists, no chains.

The prototype keys everything by the three-part key (match, event, team),
keeps NULL elements in its lists (an unknown statistic id becomes a NULL
name) and tests tags by exact membership, with a missing list testing FALSE.
Its per-match reports and totals are built on these rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.tags import parse_id_list, weighted_tags_with_nulls
from touchline.operators.joins import broadcast_if_small
from touchline.operators.rules import LEGACY_COLUMNS, LEGACY_FLAGS, flag_columns, legacy_rules

LEGACY_LIST_COLUMNS = ["matchId", "eventId", "teamId", "main_type", "outcomeType", "playerName",
                       "minute", "second", "x", "y", "endX", "endY", "qualifier_type",
                       "satisfied_types"]

# Largest lookup that is searched as a map: a map is read from its start for every id.
MAPPED_TYPES = 500


def _key_cond(a: DataFrame, b: DataFrame, prefix: str):
    return ((a["matchId"] == b[f"{prefix}matchId"]) & (a["eventId"] == b[f"{prefix}eventId"])
            & (a["teamId"] == b[f"{prefix}teamId"]))


def _prefixed_key(df: DataFrame, prefix: str, *extra: str) -> DataFrame:
    return df.select(*[F.col(c).alias(prefix + c) for c in ("matchId", "eventId", "teamId")], *extra)


def _key_rows(df: DataFrame, prefix: str, *extra: str) -> DataFrame:
    """Distinct three-part keys (plus ``extra``) with their row count, keys prefixed."""
    counted = df.groupBy("matchId", "eventId", "teamId", *extra).agg(F.count(F.lit(1)).alias(prefix + "rows"))
    return _prefixed_key(counted, prefix, *extra, prefix + "rows")


def legacy_qualifier_lists(event_qualifiers: DataFrame, event_main: DataFrame) -> DataFrame:
    """Qualifier types per three-part key; each qualifier repeats once per event row.

    Event rows are counted per key first, so the join pairs each qualifier
    with one key row and the count repeats the type in the list.
    """
    e = _key_rows(event_main, "e_")
    q = event_qualifiers.select("matchId", "eventId", "teamId", "type")
    paired = q.join(e, _key_cond(q, e, "e_"), "left")
    return (paired.groupBy("matchId", "eventId", "teamId")
                  .agg(weighted_tags_with_nulls(F.col("type"), F.coalesce(F.col("e_rows"), F.lit(1)))
                       .alias("qualifier_type")))


def legacy_satisfied_lists(event_main: DataFrame, satisfied_event_types: DataFrame,
                           event_types: DataFrame) -> DataFrame:
    """Statistic names per (three-part key, event type); unknown ids give NULL names."""
    e = (event_main.groupBy("matchId", "eventId", "teamId", "type")
                   .agg(F.count(F.lit(1)).alias("event_rows")))
    s = _key_rows(satisfied_event_types, "s_", "satisfiedEventsTypes")
    items = (e.join(s, _key_cond(e, s, "s_"), "inner")
              .select("matchId", "eventId", "teamId", "type",
                      (F.col("event_rows") * F.col("s_rows")).alias("pairs"),
                      F.explode(parse_id_list(F.col("satisfiedEventsTypes"), "{}[]")).alias("type_id")))
    lookup = broadcast_if_small(event_types.select("event_type_id", "event_type"))
    named = items.join(lookup, items["type_id"] == lookup["event_type_id"], "left")
    return (named.groupBy("matchId", "eventId", "teamId", "type")
                 .agg(weighted_tags_with_nulls(F.col("event_type"), F.col("pairs")).alias("satisfied_types")))


def legacy_tag_lists(event_main: DataFrame, event_qualifiers: DataFrame,
                     satisfied_event_types: DataFrame, event_types: DataFrame) -> DataFrame:
    """Every raw event with its prototype tag lists (k x j rows on shared keys)."""
    qd = _prefixed_key(legacy_qualifier_lists(event_qualifiers, event_main), "q_", "qualifier_type")
    sd = _prefixed_key(legacy_satisfied_lists(event_main, satisfied_event_types, event_types),
                       "s_", "satisfied_types")
    e = event_main.select("matchId", "eventId", "teamId", F.col("type").alias("main_type"),
                          "outcomeType", "playerName", "minute", "second", "x", "y", "endX", "endY")
    with_q = e.join(qd, _key_cond(e, qd, "q_"), "left")
    with_s = with_q.join(sd, _key_cond(with_q, sd, "s_"), "left")
    return with_s.select(*LEGACY_LIST_COLUMNS)


def event_flags_legacy(tag_lists: DataFrame) -> DataFrame:
    """Prototype rows plus the sixteen prototype flags, never NULL."""
    return tag_lists.select(*LEGACY_LIST_COLUMNS,
                            *flag_columns(legacy_rules(LEGACY_COLUMNS), LEGACY_FLAGS))


def event_flag_sums(flags: DataFrame, match_id: int) -> DataFrame:
    """Per complete event key of one match, the number of rows carrying each flag."""
    rows = flags.where((F.col("matchId") == F.lit(match_id)) & F.col("teamId").isNotNull()
                       & F.col("eventId").isNotNull())
    return (rows.groupBy("teamId", "matchId", "eventId")
                .agg(*[F.count_if(F.col(f)).alias(f) for f in LEGACY_FLAGS]))


def match_flag_totals(flags: DataFrame, match_id: int) -> DataFrame:
    """The sixteen flag totals of one match as (flag, total) rows; 0 when absent."""
    rows = flags.where((F.col("matchId") == F.lit(match_id)) & F.col("teamId").isNotNull()
                       & F.col("eventId").isNotNull())
    totals = rows.agg(*[F.count_if(F.col(f)).alias(f) for f in LEGACY_FLAGS])
    pairs = ", ".join(f"'{f}', `{f}`" for f in LEGACY_FLAGS)
    return totals.selectExpr(f"stack({len(LEGACY_FLAGS)}, {pairs}) as (flag, total)")


def flagged_events(flags: DataFrame, match_id: int, flag: str) -> DataFrame:
    """Prototype rows of one match carrying ``flag``."""
    if flag not in LEGACY_FLAGS:
        raise ValueError(f"unknown flag {flag!r}; expected one of {LEGACY_FLAGS}")
    return flags.where((F.col("matchId") == F.lit(match_id)) & F.col(flag))


def minute_timeline(tag_lists: DataFrame, match_id: int, minute: int) -> DataFrame:
    """Prototype rows of one minute of one match in clock order."""
    return (tag_lists.where((F.col("matchId") == F.lit(match_id)) & (F.col("minute") == F.lit(minute)))
                     .orderBy(F.col("minute").asc(), F.col("second").asc_nulls_last()))


def named_id_lists(rows: DataFrame, text: str, event_types: DataFrame, mapped_types: int = MAPPED_TYPES) -> DataFrame:
    """``rows`` with the ``type_ids`` of a JSON list in column ``text`` and their ``type_names``, in order.

    An id that the lookup does not hold has a NULL name; a NULL text gives two NULLs.
    A lookup of up to ``mapped_types`` rows goes to the rows as one map, so that they are not shuffled.
    With a larger one, each distinct text is read and named once, however many rows carry it.
    """
    names = (event_types.where("event_type_id IS NOT NULL")
             .groupBy(F.col("event_type_id").alias("type_id")).agg(F.min("event_type").alias("type_name")))
    ids = parse_id_list(F.col(text), "[]")
    if event_types.count() <= mapped_types:
        lookup = names.agg(F.map_from_entries(F.collect_list(F.struct("type_id", "type_name")))).scalar()
        return (rows.withColumn("type_ids", ids).withColumn("_lookup", lookup)
                .withColumn("type_names", F.transform("type_ids", lambda item: F.try_element_at("_lookup", item)))
                .drop("_lookup"))
    items = rows.select(text).distinct().select(F.col(text).alias("listed"), F.posexplode(ids).alias("place", "type_id"))
    named = (items.join(names, "type_id", "left").groupBy("listed")
             .agg(F.sort_array(F.collect_list(F.struct("place", "type_name"))).getField("type_name").alias("found")))
    return (rows.join(named, F.col(text) == F.col("listed"), "left")
            .withColumn("type_ids", ids)
            .withColumn("type_names", F.when(F.size("type_ids") == 0, F.array().cast("array<string>"))
                        .otherwise(F.col("found")))
            .drop("listed", "found"))
