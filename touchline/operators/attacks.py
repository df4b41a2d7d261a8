"""How teams build their attacks: zone sequences that recur before a shot."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.pitch import GRID_X, GRID_Y, clamp, pitch_bin, zone_label
from touchline.functions.text import is_true, text_has, text_is
from touchline.sources.sinks import materialise

#: A pattern must occur in this many of a team's attacks and in this share of them.
LEAST_ATTACKS, LEAST_PERCENT = 5, 1


def attack_sequences(chains: DataFrame) -> DataFrame:
    """`team_id` and `zones` of each attack: a possession chain in which its team shoots.

    ``chains`` are ``possession_chains`` rows.  ``zones`` are the start zones of the team's touches up to its
    first shot in match order; a zone repeated in direct succession counts once.  Rows with equal ``id`` are
    one event, in the first of their chains.
    """
    own = chains.where("match_id IS NOT NULL AND is_touch AND team_id = possessing_team_id")
    # Sorting puts NULL clock times last, as the match order does.
    clock = [part for name in ("minute", "second", "event_id") for part in (F.col(name).isNull().alias(f"no_{name}"), F.col(name))]
    zone = zone_label(pitch_bin(clamp("x"), GRID_X), pitch_bin(clamp("y"), GRID_Y))
    shot = is_true(text_has("type", "shot") | text_is("type", "goal"))
    event = F.struct("possession_chain", "team_id", *clock, "id", zone.alias("zone"), shot.alias("shot"))
    events = own.groupBy("match_id", "id").agg(F.min(event).alias("event")).select("match_id", "event")
    attacks = (events.groupBy("match_id", "event.possession_chain", "event.team_id")
               .agg(F.array_sort(F.collect_list("event")).alias("events"), F.max("event.shot").alias("shoots")).where("shoots"))
    first_shot = F.array_position(F.transform("events", lambda own_: own_["shot"]), True)
    visited = attacks.select("team_id", F.transform(F.slice("events", F.lit(1), first_shot.cast("int")), lambda own_: own_["zone"]).alias("visited"))
    moved = lambda zone_, place: (place == 0) | (zone_ != F.get("visited", place - 1))
    return visited.select("team_id", F.filter("visited", moved).alias("zones"))


def _grown(rest: str) -> Column:
    """For each different zone in `rest`, the zone and what follows its first place."""
    after = lambda zone: F.struct(zone.alias("zone"), F.expr(f"{rest}").alias("whole"), F.array_position(rest, zone).cast("int").alias("place"))
    return F.explode(F.transform(F.array_distinct(rest), after))


def attack_patterns(attacks: DataFrame) -> DataFrame:
    """Zone patterns held by at least five of a team's attacks and 1% of them, with `attacks` and `share`.

    An attack holds a pattern if its sequence has the pattern's zones in this order, gaps allowed.  Patterns grow
    by one zone at a time: only attacks that hold a recurring pattern are searched for longer ones, behind
    the earliest place where they complete it.
    """
    totals = attacks.groupBy("team_id").agg(F.count(F.lit(1)).alias("all_attacks"))
    held = attacks.join(totals, "team_id").select("team_id", "all_attacks", F.lit("").alias("pattern"), F.col("zones").alias("rest"))
    found = []
    while True:
        longer = (held.select("team_id", "all_attacks", "pattern", _grown("rest").alias("next"))
                  .select("team_id", "all_attacks", F.ltrim(F.concat_ws(" ", "pattern", "next.zone")).alias("pattern"),
                          F.expr("slice(next.whole, next.place + 1, size(next.whole))").alias("rest")))
        longer = materialise(longer)
        recurring = materialise(
            longer.groupBy("team_id", "pattern", "all_attacks").agg(F.count(F.lit(1)).alias("attacks"))
            .where((F.col("attacks") >= LEAST_ATTACKS) & (F.col("attacks") * 100 >= F.col("all_attacks") * LEAST_PERCENT)))
        found.append(recurring.select("team_id", "pattern", "attacks", (F.col("attacks") / F.col("all_attacks")).alias("share")))
        if recurring.isEmpty():
            return reduce(DataFrame.union, found)
        held = longer.where(F.size("rest") > 0).join(recurring.select("team_id", "pattern"), ["team_id", "pattern"])
