"""Minutes that players spend on the pitch, and their rates for each 90 of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.text import text_is
from touchline.operators.seasons import match_filing

DISMISSALS = ["Red", "SecondYellow"]

RATED_METRICS = ["touches", "passes_completed", "progressive_passes", "dribbles_completed", "shots_total",
                 "goals", "tackles", "interceptions"]


def _numbers(value: str) -> Column:
    """The numbers of a comma-separated list, spaces ignored; other items are NULL."""
    return F.transform(F.split(F.replace(F.col(value), F.lit(" "), F.lit("")), ","),
                       lambda item: item.try_cast("bigint"))


def starters(staged_events: DataFrame, event_qualifiers: DataFrame) -> DataFrame:
    """`match_id`, `team_id` and `player_id` of each player that a line-up gives a position other than 0."""
    line_ups = (staged_events.where(text_is("type", "FormationSet") & F.col("match_id").isNotNull()
                                    & F.col("team_id").isNotNull())
                .select("match_id", "event_id", "team_id", "id").distinct())
    lists = event_qualifiers.select(F.col("matchId").alias("match_id"), F.col("eventId").alias("event_id"),
                                    F.col("teamId").alias("team_id"), "id", "type", "value")
    key = ["match_id", "event_id", "team_id", "id"]
    players = lists.where("type = 'InvolvedPlayers'").select(*key, _numbers("value").alias("player_id"))
    places = lists.where("type = 'TeamPlayerFormation'").select(*key, _numbers("value").alias("place"))
    return (line_ups.join(players.distinct(), key).join(places.distinct(), key)
            .select("match_id", "team_id", F.explode(F.arrays_zip("player_id", "place")).alias("listed"))
            .where("listed.place <> 0 AND listed.player_id IS NOT NULL")
            .select("match_id", "team_id", "listed.player_id").distinct())


def player_minutes(staged_events: DataFrame, event_qualifiers: DataFrame) -> DataFrame:
    """When each player came on and went off, per match and team.

    A starter comes on in minute 0, a substitute in the first minute of coming on.  A
    player goes off with the next substitution or dismissal, else with the last event
    of the match.
    """
    key = ["match_id", "team_id", "player_id"]
    leaves = text_is("type", "SubstitutionOff") | (text_is("type", "Card") & F.col("card_type").isin(DISMISSALS))
    changes = (staged_events.dropna(subset=key)
               .select(*key, F.lit(False).alias("started"),
                       F.when(text_is("type", "SubstitutionOn"), F.col("minute")).alias("on"),
                       F.when(leaves, F.col("minute")).alias("off"))
               .where("on IS NOT NULL OR off IS NOT NULL"))
    listed = starters(staged_events, event_qualifiers).select(
        *key, F.lit(True).alias("started"), F.lit(0).alias("on"), F.lit(None).cast("int").alias("off"))
    spells = (listed.union(changes).groupBy(*key)
              .agg(F.max("started").alias("started"), F.min("on").alias("on"), F.collect_set("off").alias("offs"))
              .where("on IS NOT NULL")
              .withColumn("on_minute", F.when(F.col("started"), 0).otherwise(F.col("on"))))
    ends = (staged_events.where("match_id IS NOT NULL").groupBy(F.col("match_id").alias("ended_match"))
            .agg(F.max("minute").alias("last_minute")))
    gone = F.array_min(F.filter("offs", lambda minute: minute >= F.col("on_minute")))
    return (spells.join(ends, F.col("match_id") == F.col("ended_match"), "left")
            .withColumn("off_minute", F.coalesce(gone, "last_minute"))
            .select(*key, "started", "on_minute", "off_minute",
                    (F.col("off_minute") - F.col("on_minute")).alias("minutes")))


def player_season_per90(minutes: DataFrame, player_summary: DataFrame, match_dim: DataFrame) -> DataFrame:
    """Each player's season rates per 90 minutes, and the share of other players with a lower rate.

    `minutes` are `player_minutes` rows.  A match filed under several seasons counts in
    each, an unlisted match under a NULL competition and season.  Only matches in which the
    player has minutes count.  The only player of a season has no percentile.
    """
    season = ["competition_name", "season_name"]
    filing = match_filing(match_dim)
    played = (minutes.join(player_summary.select("match_id", "team_id", "player_id", *RATED_METRICS),
                           ["match_id", "team_id", "player_id"], "left")
              .join(filing, F.col("match_id") == F.col("f_match_id"), "left"))
    totals = (played.groupBy(*season, "player_id")
              .agg(F.sum("minutes").alias("minutes"),
                   *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in RATED_METRICS])
              .where("minutes > 0"))
    rates = (totals.unpivot([*season, "player_id", "minutes"], RATED_METRICS, "metric", "total")
             .withColumn("per90", F.col("total") * 90 / F.col("minutes")))
    peers = Window.partitionBy(*season, "metric")
    percentile = F.when(F.count(F.lit(1)).over(peers) > 1, F.percent_rank().over(peers.orderBy("per90")))
    return rates.select(*season, "player_id", "metric", "minutes", "total", "per90", percentile.alias("percentile"))
