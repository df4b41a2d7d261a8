"""New matches are scored from saved parameters, each on its own."""

import tempfile

import pytest
from pyspark.sql import functions as F

from touchline.plans.inference import goal_chance, matches_by_date, score_matches, train_parameters
from touchline.plans.models import MatchModels
from touchline.sources.sinks import read_table
from touchline.sources.tables import read_sources


def _zone(x, y):
    place = lambda value, bins: min(int(min(max(value or 0.0, 0.0), 100.0) / (100 / bins)) + 1, bins)
    return f"Z{place(x, 6)}_{place(y, 5)}"


def test_totals_come_from_saved_parameters(spark, odd_dir):
    models = MatchModels(read_sources(spark, odd_dir))
    kick_offs = (models.match_dim.where("match_date IS NOT NULL").join(models.stage_events, "match_id", "left_semi")
                 .groupBy("match_id").agg(F.min("match_date").alias("first_date")))
    # The later half of the dated matches is new.
    middle = sorted(row["first_date"] for row in kick_offs.collect())[kick_offs.count() // 2]
    training, new = matches_by_date(models.match_dim, str(middle))
    root = tempfile.mkdtemp(prefix="inference-test-")
    train_parameters(models, training, root)
    found = {tuple(row[:2]): tuple(row[2:]) for row in score_matches(models, new, root).collect()}

    ids = {row[0] for row in new.collect()}
    events = {row["id"]: row for row in models.stage_events.collect() if row["match_id"] in ids}.values()
    grid = {row["zone_id"]: row["xt"] for row in read_table(spark, "threat_grid", root).collect()}
    chances = {row["id"]: row["xg"] for row in read_table(spark, "shot_xg", root).collect()}
    assert events and all(0 <= chance <= 1 for chance in chances.values())
    expected = {}
    for event in events:
        sums, kind = expected.setdefault((event["match_id"], event["team_id"]), [0, 0, 0, 0.0, 0.0]), (event["type"] or "").lower()
        if "shot" in kind or kind == "goal":
            sums[0] += 1
            sums[1] += kind == "goal"
            sums[3] += chances[event["id"]]
        if kind == "pass" and (event["outcome_type"] or "").lower() == "successful" and None not in (event["end_x"], event["end_y"]):
            sums[2] += 1
            sums[4] += grid[_zone(event["end_x"], event["end_y"])] - grid[_zone(event["x"], event["y"])]
    assert found.keys() == expected.keys()
    for team, sums in expected.items():
        assert found[team] == pytest.approx(tuple(sums), abs=1e-9)

    # The mean chance of the training shots is their share of goals, and scoring one match alone changes nothing.
    weights = {row["input"]: row["weight"] for row in read_table(spark, "shot_weights", root).collect()}
    share = read_table(spark, "training_shots", root).agg(F.avg(goal_chance(weights)), F.avg(F.col("is_goal").cast("int"))).first()
    assert share[0] == pytest.approx(share[1], abs=0.01)
    alone = score_matches(models, new.where(F.col("match_id") == min(ids & {team[0] for team in found})), root).collect()
    assert alone and all(found[tuple(row[:2])] == pytest.approx(tuple(row[2:]), abs=1e-9) for row in alone)


def test_without_training_matches(spark, small_dir):
    models = MatchModels(read_sources(spark, small_dir))
    training, new = matches_by_date(models.match_dim, "1900-01-01")
    root = tempfile.mkdtemp(prefix="inference-test-")
    train_parameters(models, training, root)
    rows = score_matches(models, new, root).collect()
    assert rows and all(row["xg_total"] is None and row["xt_total"] == 0 for row in rows)
