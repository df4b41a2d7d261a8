"""Season percentiles against sorted lists of the same performances."""

import math
from collections import defaultdict

from touchline.operators.distributions import PERCENTILES, PLAYER_METRICS, metric_distributions
from touchline.plans.models import MatchModels
from touchline.sources.tables import read_sources


def test_percentiles_equal_sorted_lists(spark, odd_dir):
    models = MatchModels(read_sources(spark, odd_dir))
    seasons, values = defaultdict(set), defaultdict(list)
    for row in models.match_dim.collect():
        seasons[row["match_id"]].add((row["competition_name"], row["season_name"]))
    for row in models.player_match_summary.where("player_id IS NOT NULL").collect():
        for season in seasons.get(row["match_id"], {(None, None)}):
            for metric in PLAYER_METRICS:
                if row[metric] is not None:
                    values[*season, metric].append(float(row[metric]))
    expected = {(*group, percentile): (len(found), sorted(found)[math.ceil(percentile * len(found) / 100) - 1])
                for group, found in values.items() for percentile in PERCENTILES}
    rows = metric_distributions(models.metric_value_counts, models.match_dim).collect()
    assert len(rows) == len(expected) > 0
    assert {tuple(row[:4]): tuple(row[4:]) for row in rows} == expected
