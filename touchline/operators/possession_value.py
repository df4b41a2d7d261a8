"""Possession value: the chance that a possession chain still leads to a shot.

Every event of the team in possession is scored by a logistic model (Spark MLlib) trained on
all of them.  The label looks at later events of the chain; the inputs never do.  They are
the event itself, the qualifiers that say how it was played, and how long and from where its
team has been on the ball.  Qualifiers that name what a pass led to, such as assists, are
left out, and so is the chain number, which depends on the next event.

An unregularised logistic fit with an intercept makes the mean chance equal the share of
events that were followed by a shot.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.pitch import clamp
from touchline.functions.tags import tag_member_or_false
from touchline.functions.text import failed, is_true, succeeded, text_has, text_is
from touchline.operators.possession import match_order
from touchline.operators.xg import PITCH_LENGTH_M, PITCH_WIDTH_M

EVENT_TYPES = ["Pass", "TakeOn", "BallRecovery", "Tackle", "Interception", "Aerial", "BallTouch", "Clearance", "Foul",
               "CornerAwarded", "Dispossessed"]
EVENT_QUALIFIERS = ["Cross", "Longball", "Chipped", "HeadPass", "LayOff", "FreekickTaken", "CornerTaken", "ThrowIn", "GoalKick"]
#: A team's spell on the ball counts up to this many seconds.
LONGEST_SPELL = 60

VALUE_KEY = ["match_id", "possession_chain", "event_id", "team_id", "player_id", "id"]
_PLACES = ["f_distance", "f_near", "f_angle", "f_forward", "f_spell", "f_failed", "f_failed_pass", "f_failed_distance"]
FEATURES = _PLACES + [f"f_type_{name}" for name in EVENT_TYPES] + [f"f_tag_{name}" for name in EVENT_QUALIFIERS]


def _clock_key() -> Column:
    """The place of a row in its match as `match_order` defines it, with NULLs last; equal for copies of an event."""
    names = ("minute", "second", "event_id", "id")
    return F.struct(*[part for name in names for part in (F.col(name).isNull().alias(f"no_{name}"), F.col(name))])


def possession_features(facts: DataFrame) -> DataFrame:
    """Key, label `ends_in_shot` and model inputs of each fact row of the team in possession that is no shot.

    A row without a match counts to one common match.
    """
    shot = is_true(text_has("main_type", "shot") | text_is("main_type", "goal"))
    own_chain = Window.partitionBy("match_id", "possession_chain", "team_id")
    last_shot = F.max(F.when(F.col("shot"), F.col("place"))).over(own_chain)
    # Where and when the acting team's current run of events began; only earlier rows are seen.
    order = match_order()
    clock = F.col("minute") * 60 + F.col("second")
    begins = ~F.lag("team_id").over(order).eqNullSafe(F.col("team_id"))
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = (facts.withColumn("begins", F.when(begins, F.struct(clock.alias("clock"), clamp("x").alias("x"))))
            .withColumn("begun", F.last("begins", ignorenulls=True).over(so_far))
            .withColumn("shot", shot).withColumn("place", _clock_key()).withColumn("last_shot", last_shot)
            .where(F.col("team_id") == F.col("possessing_team_id")).where(~is_true(F.col("is_shot"))))
    lost, passed = is_true(failed("outcome_type")), is_true(text_is("main_type", "pass"))
    moved = is_true(succeeded("outcome_type")) & passed & F.col("end_x").isNotNull() & F.col("end_y").isNotNull()
    ball_x, ball_y = F.when(moved, clamp("end_x")).otherwise(clamp("x")), F.when(moved, clamp("end_y")).otherwise(clamp("y"))
    away = (100 - ball_x) * (PITCH_LENGTH_M / 100)
    aside = F.abs(50 - ball_y) * (PITCH_WIDTH_M / 100)
    distance = F.sqrt(away * away + aside * aside)
    number = lambda test: test.cast("double")
    spell = F.least(F.greatest(F.coalesce(clock - F.col("begun.clock"), F.lit(0)), F.lit(0)), F.lit(LONGEST_SPELL))
    places = [distance, 1 / (1 + distance / 10), F.atan2(aside, away + 1), F.coalesce(ball_x - F.col("begun.x"), F.lit(0.0)),
              spell.cast("double"), number(lost), number(lost & passed), F.when(lost, distance).otherwise(0.0)]
    return rows.select(
        *VALUE_KEY, F.coalesce(F.col("last_shot") > F.col("place"), F.lit(False)).alias("ends_in_shot"),
        *[value.alias(name) for value, name in zip(places, _PLACES)],
        *[number(is_true(text_is("main_type", name))).alias(f"f_type_{name}") for name in EVENT_TYPES],
        *[number(is_true(tag_member_or_false("qualifier_type", name))).alias(f"f_tag_{name}") for name in EVENT_QUALIFIERS])


def fit_possession_value(features: DataFrame):
    """The model fitted on all rows, or None without rows."""
    if features.isEmpty():
        return None
    logistic = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.0, maxIter=200, tol=1e-8)
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), logistic]).fit(
        features.withColumn("label", F.col("ends_in_shot").cast("double")))


def score_possession_value(features: DataFrame, model) -> DataFrame:
    """`shot_chance` of each row, next to its key and label."""
    if model is None:
        return features.select(*VALUE_KEY, "ends_in_shot", F.lit(0.0).alias("shot_chance"))
    chance = vector_to_array("probability").getItem(1)
    return model.transform(features).select(*VALUE_KEY, "ends_in_shot", chance.alias("shot_chance"))
