"""Train expected goals and expected threat on earlier matches, save the parameters, and score new matches from them.

Layout below one ``root`` folder: ``shot_weights`` (weight per model input, empty without training shots),
``threat_grid`` (the value of each pitch zone), and the scores ``shot_xg`` and ``pass_xt``.  Scoring
reads the saved parameters only, so a new match never changes another one's values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.config import scratch_folder
from touchline.functions.pitch import GRID_X, GRID_Y, clamp, pitch_bin, zone_label
from touchline.functions.text import is_true, succeeded, text_has, text_is
from touchline.operators import threat, xg
from touchline.plans.models import MatchModels
from touchline.sources.schemas import EVENT_SIDE_SOURCES
from touchline.sources.sinks import read_table, write_table
from touchline.sources.tables import read_sources

#: Matches that kick off before this day are for training, later ones are new.
CUTOFF = "2024-07-01"
INTERCEPT = "intercept"


def matches_by_date(match_dim: DataFrame, cutoff: str) -> tuple[DataFrame, DataFrame]:
    """Ids of the matches first listed for a day before ``cutoff``, and of the others; undated ones are in neither."""
    dated = match_dim.groupBy("match_id").agg(F.min("match_date").alias("first_date"))
    early = F.col("first_date") < F.lit(cutoff).cast("timestamp_ntz")
    return dated.where(early).select("match_id"), dated.where(~early).select("match_id")


def shots(events: DataFrame, event_qualifiers: DataFrame) -> DataFrame:
    """Model inputs of each shot; event rows with equal ``id`` are one shot."""
    taken = events.where(text_has("type", "shot") | text_is("type", "goal")).dropDuplicates(["match_id", "id"])
    situations = (event_qualifiers.where(F.col("type").isin(xg.PRE_SHOT_QUALIFIERS))
                  .groupBy(F.col("matchId").alias("match_id"), "id").agg(F.collect_set("type").alias("qualifier_type")))
    return xg.shot_features(taken.join(situations, ["match_id", "id"], "left")
                            .withColumn("is_shot", F.lit(True)).withColumnRenamed("type", "main_type"))


def train_parameters(models: MatchModels, training: DataFrame, root: str) -> None:
    """Fit both models on the ``training`` matches and save their parameters below ``root``."""
    spark = training.sparkSession
    only = {name: getattr(models.sources, name).join(training, F.col("matchId") == F.col("match_id"), "left_semi")
            for name in EVENT_SIDE_SOURCES}
    earlier = MatchModels(models.sources.with_tables(**only), overrides={"match_dim": models.match_dim})
    write_table(threat.expected_threat_grid(spark, earlier.event_zones), "threat_grid", root)
    features = write_table(shots(earlier.stage_events, earlier.sources.event_qualifiers), "training_shots", root)
    fitted = xg.fit_xg_model(features)
    weights = []
    if fitted is not None:
        regression = fitted.stages[-1]
        weights = [(INTERCEPT, float(regression.intercept)), *zip(xg.FEATURES, regression.coefficients.toArray().tolist())]
    write_table(spark.createDataFrame(weights, "input string, weight double").coalesce(1), "shot_weights", root)


def goal_chance(weights: dict[str, float]) -> Column:
    """Chance of a goal by the saved weights; NULL if there are none."""
    if not weights:
        return F.lit(None).cast("double")
    evidence = F.lit(weights[INTERCEPT])
    for name in xg.FEATURES:
        evidence = evidence + F.lit(weights[name]) * F.col(name)
    return 1 / (1 + F.exp(-evidence))


def pass_threat(events: DataFrame, grid: DataFrame) -> DataFrame:
    """Threat added by each completed pass with an end point; event rows with equal ``id`` are one pass."""
    zone = lambda x, y: zone_label(pitch_bin(clamp(x), GRID_X), pitch_bin(clamp(y), GRID_Y))
    completed = text_is("type", "pass") & succeeded("outcome_type") & F.col("end_x").isNotNull() & F.col("end_y").isNotNull()
    passes = (events.where(completed).dropDuplicates(["match_id", "id"])
              .select("match_id", "event_id", "team_id", "player_id", "id", zone("x", "y").alias("from_zone"), zone("end_x", "end_y").alias("to_zone")))
    # The grid has thirty rows.
    start = F.broadcast(grid.select(F.col("zone_id").alias("from_zone"), F.col("xt").alias("from_xt")))
    end = F.broadcast(grid.select(F.col("zone_id").alias("to_zone"), F.col("xt").alias("to_xt")))
    return (passes.join(start, "from_zone").join(end, "to_zone")
            .select("match_id", "event_id", "team_id", "player_id", "id", (F.col("to_xt") - F.col("from_xt")).alias("xt")))


def score_matches(models: MatchModels, matches: DataFrame, root: str) -> DataFrame:
    """Score ``matches`` with the parameters saved below ``root``; persist the values, return totals per team."""
    spark = matches.sparkSession
    events = models.stage_events.join(matches, "match_id", "left_semi")
    weights = {row["input"]: row["weight"] for row in read_table(spark, "shot_weights", root).collect()}
    scored_shots = write_table(shots(events, models.sources.event_qualifiers).select(
        *xg.SHOT_KEY, "is_goal", goal_chance(weights).alias("xg")), "shot_xg", root)
    scored_passes = write_table(pass_threat(events, read_table(spark, "threat_grid", root)), "pass_xt", root)
    team = ["match_id", "team_id"]
    rows = (events.select(*team).distinct()
            .unionByName(scored_shots.select(*team, F.lit(1).alias("shot"), is_true(F.col("is_goal")).cast("int").alias("goal"), "xg"),
                         allowMissingColumns=True)
            .unionByName(scored_passes.select(*team, F.lit(1).alias("pass"), "xt"), allowMissingColumns=True))
    total = lambda name: F.coalesce(F.sum(name), F.lit(0))
    return rows.groupBy(*team).agg(
        total("shot").alias("shots"), total("goal").alias("goals"), total("pass").alias("passes"),
        (total("xg") if weights else F.lit(None)).cast("double").alias("xg_total"), total("xt").cast("double").alias("xt_total"))


def inference_run(spark: SparkSession, source_dir: str, root: str | None = None, cutoff: str = CUTOFF) -> DataFrame:
    """Train on the matches before ``cutoff``, then score the later ones from the saved parameters.

    Everything is saved below ``root``, by default a new folder in the checkpoint folder.
    """
    root = root or scratch_folder(spark, "inference")
    models = MatchModels(read_sources(spark, source_dir))
    training, new = matches_by_date(models.match_dim, cutoff)
    train_parameters(models, training, root)
    return score_matches(models, new, root)
