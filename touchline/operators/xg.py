"""Expected goals: a goal probability for every shot.

The model is a logistic regression fitted with Spark MLlib on all shots of
the fact (``is_shot``), labelled by whether the shot is a goal.  It sees only
what is known when the ball is struck:

* the shot position, as distance to the goal centre and the angle the goal
  mouth subtends (pitch taken as 105 x 68 m on the feed's 0-100 scale), with
  an indicator for a missing position;
* the shot-situation qualifiers listed in ``PRE_SHOT_QUALIFIERS``.

The event type (``Goal``, ``SavedShot`` ...), the statistic types and the
goal-mouth qualifiers describe the outcome and are never used.  An
unregularised logistic fit with an intercept makes the mean predicted
probability equal the goal share of the training shots.  Fitting and
scoring both run on the executors; the driver only holds the coefficients.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.tags import tag_member_or_false
from touchline.functions.text import text_is

# Qualifiers describing how a shot is taken, all known before it is struck.
PRE_SHOT_QUALIFIERS = ["Head", "LeftFoot", "RightFoot", "OtherBodyPart", "RegularPlay",
                       "SetPiece", "FromCorner", "DirectFreekick", "Penalty", "FastBreak",
                       "BigChance", "IndividualPlay"]

PITCH_LENGTH_M = 105.0
PITCH_WIDTH_M = 68.0
GOAL_WIDTH_M = 7.32

SHOT_KEY = ["match_id", "event_id", "team_id", "player_id", "id"]


def shot_features(facts: DataFrame) -> DataFrame:
    """One row per shot fact row: key, label and model inputs."""
    shots = facts.where(F.col("is_shot"))
    dx = (F.lit(100.0) - F.col("x")) * F.lit(PITCH_LENGTH_M / 100.0)
    dy = (F.lit(50.0) - F.col("y")) * F.lit(PITCH_WIDTH_M / 100.0)
    missing = F.col("x").isNull() | F.col("y").isNull()
    distance = F.sqrt(dx * dx + dy * dy)
    half = GOAL_WIDTH_M / 2.0
    angle = F.atan2(F.lit(GOAL_WIDTH_M) * F.abs(dx), dx * dx + dy * dy - F.lit(half * half))
    cols = [*SHOT_KEY,
            text_is("main_type", "goal").alias("is_goal"),
            F.when(missing, F.lit(0.0)).otherwise(distance).alias("f_distance"),
            F.when(missing, F.lit(0.0)).otherwise(angle).alias("f_angle"),
            F.when(missing, F.lit(1.0)).otherwise(F.lit(0.0)).alias("f_missing_position")]
    cols += [F.coalesce(tag_member_or_false("qualifier_type", q), F.lit(False)).cast("double")
             .alias(f"f_{q}") for q in PRE_SHOT_QUALIFIERS]
    return shots.select(*cols)


FEATURES = ["f_distance", "f_angle", "f_missing_position"] + [f"f_{q}" for q in PRE_SHOT_QUALIFIERS]


def fit_xg_model(features: DataFrame):
    """Fit the logistic model on all shots; returns a fitted pipeline, or None without shots."""
    if features.isEmpty():
        return None
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.0,
                            elasticNetParam=0.0, maxIter=500, tol=1e-10, standardization=True)
    train = features.withColumn("label", F.col("is_goal").cast("double"))
    return Pipeline(stages=[assembler, lr]).fit(train)


def score_shots(features: DataFrame, model) -> DataFrame:
    """Apply a fitted model: (shot key, is_goal, xg).  Without a model there are no shots to score."""
    if model is None:
        return features.select(*SHOT_KEY, "is_goal", F.lit(0.0).alias("xg"))
    scored = model.transform(features)
    xg = vector_to_array(F.col("probability")).getItem(1)
    return scored.select(*SHOT_KEY, "is_goal", F.least(F.greatest(xg, F.lit(0.0)), F.lit(1.0)).alias("xg"))


def score_shot_xg(facts: DataFrame) -> DataFrame:
    """Train on every shot of ``facts`` and score each of them."""
    features = shot_features(facts)
    return score_shots(features, fit_xg_model(features))


def team_match_xg(shot_xg: DataFrame) -> DataFrame:
    """Shots, goals and summed xg per (match, team)."""
    return (shot_xg.groupBy("match_id", "team_id")
                   .agg(F.count(F.lit(1)).alias("shots"),
                        F.count_if(F.col("is_goal")).alias("goals"),
                        F.sum("xg").alias("xg_total")))
