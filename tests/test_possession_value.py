"""The possession model: labels by hand, calibration, and no look ahead."""

from pyspark.sql import functions as F

from feeds import event_row, feed
from touchline.operators.possession_value import (FEATURES, fit_possession_value, possession_features,
                                                  score_possession_value)
from touchline.plans import jobs
from touchline.plans.models import MatchModels


def _event(number, team, kind, outcome="Successful", **more):
    return event_row(matchId=1, id=number, eventId=number, minute=number, second=0, teamId=team, type=kind, outcomeType=outcome,
                     period="FirstHalf", x=50.0, y=50.0, **more)


def test_labels_by_hand(spark):
    """Made-up match: 5 shoots from its first chain (one event comes twice), 6 loses the ball, 5 never shoots again."""
    events = [_event(1, 5, "Pass"), _event(2, 5, "Pass"), _event(2, 5, "Pass"), _event(3, 5, "SavedShot"), _event(4, 5, "Pass"),
              _event(5, 6, "Pass"), _event(6, 6, "Pass", "Unsuccessful"), _event(7, 5, "Pass"), _event(8, 5, "Pass")]
    rows = possession_features(MatchModels(feed(spark, events)).event_facts).collect()
    assert sorted((row["id"], row["ends_in_shot"]) for row in rows) == [
        (1, True), (2, True), (2, True), (4, False), (5, False), (6, False), (7, False), (8, False)]


def test_later_events_change_no_score(spark, small_dir):
    facts = jobs.event_facts(spark, small_dir).cache()
    features = possession_features(facts).cache()
    model = fit_possession_value(features)
    cut = facts.agg(F.percentile_approx("minute", 0.5)).first()[0]
    later = F.col("minute") > cut
    changed = facts.withColumns({name: F.when(later, F.lit(value)).otherwise(F.col(name)) for name, value in {
        "x": 99.0, "main_type": "Goal", "outcome_type": "Unsuccessful", "is_shot": False}.items()})
    before = facts.where(~later & F.col("match_id").isNotNull()).select("match_id", "id").distinct()
    scores = [sorted((row["id"], row["shot_chance"]) for row in
                     score_possession_value(own, model).join(before, ["match_id", "id"]).collect())
              for own in (features, possession_features(changed))]
    assert scores[0] == scores[1] and len(scores[0]) > 100
    assert not any(name in FEATURES for name in ("possession_chain", "ends_in_shot", "f_tag_KeyPass"))


def test_laws(spark, medium_dir):
    scored = jobs.score_possession_value(spark, medium_dir)
    facts = jobs.event_facts(spark, medium_dir).where("team_id = possessing_team_id AND NOT is_shot")
    assert scored.count() == facts.count()
    row = scored.agg(F.min("shot_chance"), F.max("shot_chance"), F.avg("shot_chance"), F.avg(F.col("ends_in_shot").cast("double"))).first()
    assert 0 <= row[0] <= row[1] <= 1 and abs(row[2] - row[3]) <= 0.01
    # Events followed by a shot get higher chances than others.
    means = dict(scored.groupBy("ends_in_shot").agg(F.avg("shot_chance")).collect())
    assert means[True] > means[False]
