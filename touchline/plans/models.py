"""The model graph: every derived relation, built lazily from the sources.

``MatchModels`` composes the operators into one lazy Spark plan per model.
Nothing runs until an action; each property is built once per instance, so
models that share inputs share the same DataFrame objects and Spark can reuse
their shuffles within one query.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.config import share_match_partitioning
from touchline.operators import dimensions, distributions, facts, metrics, possession, staging, tags, zones
from touchline.sources.schemas import EVENT_SIDE_SOURCES
from touchline.sources.tables import Sources

# Event-side rows of one partition: few enough to be sorted in a task's share of the memory.
ROWS_PER_PARTITION = 500_000

# The seven models published as views and the six written as tables.
VIEW_MODELS = ["stage_events", "stage_matches", "qualifier_tags", "satisfied_tags",
               "possession_chains", "event_facts", "event_zones"]
TABLE_MODELS = ["match_dim", "team_dim", "player_dim", "enriched_events",
                "team_match_summary", "player_match_summary"]


def event_side_rows(sources: Sources) -> int:
    """Rows of the three event-side tables together."""
    return reduce(DataFrame.unionAll, [getattr(sources, name).select(F.lit(1)) for name in EVENT_SIDE_SOURCES]).count()


class MatchModels:
    """All models of one feed.

    ``event_facts`` reuses a materialised fact; ``overrides`` replaces any
    other model (for example dimensions built from a wider feed than the
    event rows given here).
    """

    def __init__(self, sources: Sources, event_facts: DataFrame | None = None,
                 overrides: dict[str, DataFrame] | None = None):
        self.sources = sources
        share_match_partitioning(sources.event_main.sparkSession)
        if event_facts is not None:
            self.__dict__["event_facts"] = event_facts
        for name, df in (overrides or {}).items():
            self.__dict__[name] = df

    @cached_property
    def stage_events(self) -> DataFrame:
        return staging.stage_events(self.sources.event_main)

    @cached_property
    def stage_matches(self) -> DataFrame:
        return staging.stage_matches(self.sources.monthly_matches)

    @cached_property
    def match_partitions(self) -> int | None:
        """Partitions for the event-side rows by match, or None for a feed that the session's own number suits.

        The session's number is fixed, and Spark merges partitions by their compressed size, a small
        part of what their rows take while they are sorted; so the number follows the rows instead.
        """
        needed = -(-event_side_rows(self.sources) // ROWS_PER_PARTITION)
        return needed if needed > self.sources.event_main.sparkSession.sparkContext.defaultParallelism else None

    def _by_match(self, df: DataFrame, match_id: str) -> DataFrame:
        return df.repartition(*filter(None, [self.match_partitions]), match_id)

    # The event-side inputs hashed once on the match id.  Every join, window
    # and aggregate of the fact pipeline has the match id among its keys, so
    # with ``share_match_partitioning`` these three shuffles are the only ones
    # the fact and the match summaries need.
    @cached_property
    def events_by_match(self) -> DataFrame:
        return self._by_match(self.stage_events, "match_id")

    @cached_property
    def qualifiers_by_match(self) -> DataFrame:
        return self._by_match(self.sources.event_qualifiers, "matchId")

    @cached_property
    def id_lists_by_match(self) -> DataFrame:
        return self._by_match(self.sources.satisfied_event_types, "matchId")

    @cached_property
    def qualifier_tags(self) -> DataFrame:
        return tags.qualifier_tags(self.qualifiers_by_match, self.events_by_match)

    @cached_property
    def satisfied_tags(self) -> DataFrame:
        return tags.satisfied_tags(self.events_by_match, self.id_lists_by_match,
                                   self.sources.event_types)

    @cached_property
    def possession_chains(self) -> DataFrame:
        return possession.possession_chains(self.events_by_match)

    @cached_property
    def tagged_rows(self) -> DataFrame:
        return facts.tagged_chain_rows(self.possession_chains, self.qualifier_tags,
                                       self.satisfied_tags)

    @cached_property
    def event_facts(self) -> DataFrame:
        return facts.classify(self.tagged_rows, "current")

    @cached_property
    def event_facts_draft(self) -> DataFrame:
        return facts.classify(self.tagged_rows, "draft")

    @cached_property
    def match_dim(self) -> DataFrame:
        return dimensions.match_dim(self.stage_matches, self.sources.season_matches,
                                    self.sources.seasons)

    @cached_property
    def team_dim(self) -> DataFrame:
        return dimensions.team_dim(self.stage_matches)

    @cached_property
    def player_dim(self) -> DataFrame:
        return dimensions.player_dim(self.stage_events)

    @cached_property
    def event_zones(self) -> DataFrame:
        return zones.event_zones(self.event_facts, self.match_dim)

    @cached_property
    def enriched_events(self) -> DataFrame:
        return zones.enriched_events(self.event_facts, self.match_dim, self.player_dim,
                                     self.team_dim)

    @cached_property
    def team_match_summary(self) -> DataFrame:
        return metrics.team_match_summary(self.event_facts)

    @cached_property
    def player_match_summary(self) -> DataFrame:
        return metrics.player_match_summary(self.event_facts)

    @cached_property
    def metric_value_counts(self) -> DataFrame:
        return distributions.metric_value_counts(self.player_match_summary)

    def model(self, name: str) -> DataFrame:
        return getattr(self, name)
