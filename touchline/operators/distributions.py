"""How each player metric is distributed over the match performances of a season.

A match is summarised by how many of its performances had each value of each metric.  These
counts add up over matches, so a season's percentiles are exact, and a changed match only
replaces its own counts.  Metrics are small counts and ratios of them, so a season has few
different values however many matches it holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.metrics import PLAYER_SUMMARY_COLUMNS
from touchline.operators.seasons import match_filing

PLAYER_METRICS = [name for name in PLAYER_SUMMARY_COLUMNS if name not in ("match_id", "team_id", "player_id")]
VALUE_COUNT_COLUMNS = ["match_id", "metric", "value", "performances"]
PERCENTILES = [10, 25, 50, 75, 90]


def metric_value_counts(player_summary: DataFrame) -> DataFrame:
    """Per match, metric and value, the number of players' performances; NULL values are left out."""
    values = player_summary.where("player_id IS NOT NULL").select(
        "match_id", *[F.col(name).cast("double").alias(name) for name in PLAYER_METRICS])
    return (values.unpivot("match_id", PLAYER_METRICS, "metric", "value").where("value IS NOT NULL")
            .groupBy("match_id", "metric", "value").agg(F.count(F.lit(1)).alias("performances")))


def metric_distributions(value_counts: DataFrame, match_dim: DataFrame) -> DataFrame:
    """Percentiles of each metric per competition season: the least value that so many performances don't exceed.

    A match filed under several seasons counts in each, an unlisted match under a NULL competition and season.
    """
    season = ["competition_name", "season_name", "metric"]
    counts = (value_counts.join(match_filing(match_dim), F.col("match_id") == F.col("f_match_id"), "left")
              .groupBy(*season, "value").agg(F.sum("performances").alias("equal")))
    group = Window.partitionBy(*season)
    ranked = (counts.withColumn("performances", F.sum("equal").over(group))
              .withColumn("up_to", F.sum("equal").over(group.orderBy("value"))))
    reached = F.filter(F.array(*map(F.lit, PERCENTILES)), lambda percentile: (
        (percentile * F.col("performances") > 100 * (F.col("up_to") - F.col("equal")))
        & (percentile * F.col("performances") <= 100 * F.col("up_to"))))
    return ranked.select(*season, F.explode(reached).alias("percentile"), "performances", "value")
