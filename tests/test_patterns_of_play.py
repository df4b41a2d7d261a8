"""Attack patterns, passing networks and playing styles against direct computations."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from feeds import event_row, feed
from touchline.operators.attacks import attack_patterns, attack_sequences
from touchline.operators.network import network_centrality
from touchline.operators.styles import playing_styles, touch_profiles
from touchline.plans import jobs
from touchline.plans.models import MatchModels


def test_patterns_equal_a_count_of_all_subsequences(spark):
    draw = random.Random(2)
    attacks = [(draw.choice([1, 1, 1, 2]), [draw.choice("abcd") for _ in range(draw.randrange(1, 7))]) for _ in range(120)]
    attacks += [(3, ["a", "b"])] * 4 + [(4, ["a", "b"])] * 5 + [(4, ["c"])] * 496
    found = {(row["team_id"], row["pattern"]): (row["attacks"], row["share"]) for row in attack_patterns(
        spark.createDataFrame(attacks, "team_id long, zones array<string>")).collect()}
    counts, totals = Counter(), Counter(team for team, _ in attacks)
    for team, zones in attacks:
        counts.update({(team, " ".join(own)) for size in range(1, len(zones) + 1) for own in combinations(zones, size)})
    assert found == {key: (n, n / totals[key[0]]) for key, n in counts.items() if n >= 5 and 100 * n >= totals[key[0]]}
    assert not attack_patterns(spark.createDataFrame([], "team_id long, zones array<string>")).count()


def test_sequences_end_with_the_first_shot(spark):
    """A made-up match: 5 attacks through three zones and shoots twice, 6 has the ball without a shot."""
    def touch(number, team, kind, x, **more):
        return event_row(matchId=1, id=number, eventId=number, minute=number, second=0, teamId=team, type=kind, x=x, y=50.0,
                         outcomeType="Successful", isTouch=True, **more)
    events = [touch(1, 5, "Pass", 10.0), touch(2, 5, "Pass", 12.0), touch(3, 5, "Pass", 60.0), touch(3, 5, "Pass", 60.0),
              touch(4, 5, "SavedShot", 95.0), touch(5, 5, "Goal", 99.0), touch(6, 6, "Pass", 50.0), touch(7, 6, "Pass", 50.0)]
    rows = attack_sequences(MatchModels(feed(spark, events)).possession_chains).collect()
    assert [tuple(row) for row in rows] == [(5, ["Z1_3", "Z4_3", "Z6_3"])]


def test_centrality_solves_its_equations(spark, small_dir):
    passes = jobs.pass_network(spark, small_dir)
    loose = spark.createDataFrame([(-1, 1, 10, 11, 3), (-1, 1, 12, 13, 1), (-1, 2, 10, 11, 1)],
                                  "match_id long, team_id long, passer_id long, receiver_id long, passes long")
    networks, weights = {}, {}
    for match, team, passer, receiver, number in passes.union(loose).collect():
        networks.setdefault((match, team), {})[passer, receiver] = number
    for match, team, player, weight in network_centrality(passes.union(loose)).collect():
        weights.setdefault((match, team), {})[player] = weight
    assert weights.keys() == networks.keys()
    for key, sent in networks.items():
        own, made = weights[key], Counter()
        for (passer, _), number in sent.items():
            made[passer] += number
        idle = sum(weight for player, weight in own.items() if not made[player])
        assert sum(own.values()) == pytest.approx(1)
        for player, weight in own.items():
            received = sum(own[passer] * number / made[passer] for (passer, receiver), number in sent.items() if receiver == player)
            assert weight == pytest.approx(0.15 / len(own) + 0.85 * (received + idle / len(own)), abs=1e-12)


def test_planted_styles_are_found(spark):
    draw = np.random.default_rng(8)
    centres = draw.uniform(0, 1, (6, 5)).round(1)
    rows = [(number, (centres[number % 6] + draw.uniform(-0.002, 0.002, 5)).tolist()) for number in range(90)]
    found = playing_styles(spark.createDataFrame(rows, "team_id long, profile array<double>")).collect()
    assert len({(row["team_id"] % 6, row["style"]) for row in found}) == len({row["style"] for row in found}) == 6
    few = playing_styles(spark.createDataFrame([(1, [0.5]), (2, [0.7]), (3, [0.7])], "team_id long, profile array<double>")).collect()
    assert len({row["style"] for row in few}) == 2 and {row["distance"] for row in few} == {0}


def test_no_other_style_is_nearer(spark, medium_dir):
    m = MatchModels(jobs.read_sources(spark, medium_dir))
    profiles = touch_profiles(m.stage_events, m.match_dim).cache()
    key = lambda row: (row["competition_name"], row["season_name"], row["team_id"])
    profile = {key(row): row["profile"] for row in profiles.collect()}
    first, again = (sorted(map(tuple, playing_styles(profiles).collect()), key=repr) for _ in range(2))
    assert first == again and len(first) == len(profile)
    styles = {own[:3]: own[4] for own in first}
    means = {style: np.mean([profile[own] for own in styles if styles[own] == style], axis=0) for style in set(styles.values())}
    assert len(means) == 6
    for own in first:
        away = {style: math.dist(profile[own[:3]], mean) for style, mean in means.items()}
        assert own[5] == pytest.approx(away[own[4]], abs=1e-9) and away[own[4]] <= min(away.values()) + 1e-9
