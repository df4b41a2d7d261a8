"""Data-quality checks and the diagnostics that explain their failures.

Three kinds of check are declared on the models:

* ``not_null``      - rows where the column is NULL;
* ``unique``        - distinct non-NULL values held by more than one row;
* ``relationships`` - rows whose non-NULL value has no parent row.

``quality_report`` runs all thirty and reports each, passing or failing.
Per table, every not-null count comes from one aggregate pass.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.text import text_is
from touchline.functions.tags import parse_id_list
from touchline.operators.facts import FACT_COLUMNS_ORDER
from touchline.operators.joins import broadcast_if_small
from touchline.operators.staging import STAGED_EVENT_COLUMNS

NOT_NULL_CHECKS = [
    ("stage_events", ["match_id", "event_id", "team_id", "type", "minute"]),
    ("qualifier_tags", ["match_id", "event_id", "team_id", "id"]),
    ("satisfied_tags", ["match_id", "event_id", "team_id", "id"]),
    ("event_facts", ["match_id", "possession_chain", "event_id", "team_id"]),
    ("match_dim", ["match_id", "home_team_id", "away_team_id"]),
    ("team_dim", ["team_id"]),
    ("player_dim", ["player_id"]),
    ("enriched_events", ["match_id", "event_id", "team_id"]),
]
UNIQUE_CHECKS = [("match_dim", "match_id"), ("team_dim", "team_id"), ("player_dim", "player_id")]
RELATIONSHIP_CHECKS = [
    ("event_facts", "match_id", "match_dim", "match_id"),
    ("event_facts", "team_id", "team_dim", "team_id"),
]

def not_null_failures(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """One row per column: how many rows hold NULL there (single pass).

    Rows without a NULL are dropped first. Spark does so below the joins of `df`, so that only the others are joined.
    """
    missing = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])
    counts = df.where(missing).agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    return counts.selectExpr(
        f"'{table}' as table_name",
        f"stack({len(columns)}, {pairs}) as (column_name, failures)",
    ).selectExpr("table_name", "column_name", "'not_null' as check_name", "failures")


def repeated_values(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` held by two or more rows, with their row count."""
    return (df.where(F.col(column).isNotNull())
              .groupBy(column).agg(F.count(F.lit(1)).alias("n"))
              .where(F.col("n") > 1))


def unique_failures(df: DataFrame, table: str, column: str) -> DataFrame:
    return (repeated_values(df, column)
            .agg(F.count(F.lit(1)).alias("failures"))
            .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                    F.lit("unique").alias("check_name"), "failures"))


def orphan_rows(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` matches no parent row."""
    keys = parent.select(F.col(parent_column).alias("_parent_key")).distinct()
    return (child.where(F.col(column).isNotNull())
                 .join(keys, F.col(column) == F.col("_parent_key"), "left_anti"))


def relationship_failures(child: DataFrame, table: str, column: str, parent: DataFrame,
                          parent_column: str) -> DataFrame:
    """Number of orphan rows; rows are counted per key first, so a key of many rows joins as one."""
    keys = child.groupBy(column).agg(F.count(F.lit(1)).alias("child_rows"))
    return (orphan_rows(keys, column, parent, parent_column)
            .agg(F.coalesce(F.sum("child_rows"), F.lit(0)).alias("failures"))
            .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                    F.lit("relationships").alias("check_name"), "failures"))


def quality_report(models) -> DataFrame:
    """All thirty declared checks over ``models`` (anything with model attributes)."""
    parts = [not_null_failures(models.model(t), t, cols) for t, cols in NOT_NULL_CHECKS]
    parts += [unique_failures(models.model(t), t, c) for t, c in UNIQUE_CHECKS]
    parts += [relationship_failures(models.model(t), t, c, models.model(p), pc)
              for t, c, p, pc in RELATIONSHIP_CHECKS]
    return reduce(DataFrame.unionByName, parts)


# --- diagnostics ------------------------------------------------------------

def null_key_events(staged_events: DataFrame) -> DataFrame:
    """Staged rows failing any declared not-null check of the event feed."""
    cols = ["match_id", "event_id", "team_id", "type", "minute"]
    cond = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])
    return staged_events.where(cond).select(*STAGED_EVENT_COLUMNS)


def unique_violations(df: DataFrame, column: str) -> DataFrame:
    """Values of ``column`` occurring more than once (as text), with their count."""
    return (repeated_values(df, column)
            .select(F.col(column).cast("string").alias("value"), "n"))


def fact_relationship_violations(facts: DataFrame, match_dim: DataFrame,
                                 team_dim: DataFrame) -> DataFrame:
    """Fact rows whose match or acting team is missing from its dimension.

    Both checks are made in one pass over the fact; a row that fails both is returned for each.
    """
    matches = match_dim.select(F.col("match_id").alias("_known_match")).distinct()
    teams = broadcast_if_small(team_dim.select(F.col("team_id").alias("_known_team")).distinct())
    marked = (facts.join(matches, F.col("match_id") == F.col("_known_match"), "left")
                   .join(teams, F.col("team_id") == F.col("_known_team"), "left"))
    failed = F.array_compact(F.array(
        F.when(F.col("match_id").isNotNull() & F.col("_known_match").isNull(), F.lit("match_id")),
        F.when(F.col("team_id").isNotNull() & F.col("_known_team").isNull(), F.lit("team_id"))))
    return marked.select(F.explode(failed).alias("check_name"), *FACT_COLUMNS_ORDER)


def duplicate_event_keys(staged_events: DataFrame, facts: DataFrame) -> DataFrame:
    """Three-part event keys held by several event rows, and the fact rows they yield."""
    key = ["match_id", "event_id", "team_id"]
    complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in key])
    shared = (staged_events.where(complete).groupBy(*key)
              .agg(F.count(F.lit(1)).alias("event_rows"),
                   F.count_distinct("id").alias("distinct_ids"))
              .where(F.col("event_rows") > 1))
    fact_counts = (facts.where(complete).groupBy(*key)
                   .agg(F.count(F.lit(1)).alias("fact_rows")))
    return (shared.join(fact_counts, key, "left")
                  .select(*key, "event_rows", "distinct_ids",
                          F.coalesce("fact_rows", F.lit(0)).alias("fact_rows")))


def orphan_qualifiers(event_qualifiers: DataFrame, event_main: DataFrame) -> DataFrame:
    """Qualifier rows whose four-part event key matches no event row."""
    events = event_main.select(
        F.col("matchId").alias("e_match"), F.col("eventId").alias("e_event"),
        F.col("teamId").alias("e_team"), F.col("id").alias("e_id")).distinct()
    q = event_qualifiers.select("matchId", "eventId", "teamId", "id")
    cond = ((q["matchId"] == events["e_match"]) & (q["eventId"] == events["e_event"])
            & (q["teamId"] == events["e_team"]) & (q["id"] == events["e_id"]))
    orphans = q.join(events, cond, "left_anti")
    return (orphans.groupBy(F.col("matchId").alias("match_id"), F.col("eventId").alias("event_id"),
                            F.col("teamId").alias("team_id"), "id")
                   .agg(F.count(F.lit(1)).alias("rows")))


def unknown_type_ids(satisfied_event_types: DataFrame, event_types: DataFrame) -> DataFrame:
    """Statistic ids used in the id lists that the type lookup does not name."""
    parsed = parse_id_list(F.col("satisfiedEventsTypes"))
    ids = satisfied_event_types.select(F.filter(parsed, lambda i: i.isNotNull()).alias("ids"))
    per_row = ids.select(F.explode("ids").alias("event_type_id"),
                         F.lit(1).alias("occurrence"))
    holders = ids.select(F.explode(F.array_distinct("ids")).alias("event_type_id"),
                         F.lit(1).alias("holder"))
    known = broadcast_if_small(event_types.select(F.col("event_type_id").alias("known_id")))
    occurrences = (per_row.join(known, per_row["event_type_id"] == known["known_id"], "left_anti")
                   .groupBy("event_type_id").agg(F.count(F.lit(1)).alias("occurrences")))
    lists = (holders.join(known, holders["event_type_id"] == known["known_id"], "left_anti")
             .groupBy("event_type_id").agg(F.count(F.lit(1)).alias("lists")))
    return occurrences.join(lists, "event_type_id", "inner").select(
        "event_type_id", "occurrences", "lists")


def events_without_match(staged_events: DataFrame, match_dim: DataFrame) -> DataFrame:
    """Matches that have events but no row in the match dimension."""
    per_match = (staged_events.where(F.col("match_id").isNotNull()).groupBy("match_id")
                 .agg(F.count(F.lit(1)).alias("events"),
                      F.count_distinct("team_id").alias("teams")))
    return orphan_rows(per_match, "match_id", match_dim, "match_id").select(
        "match_id", "events", "teams")


def player_name_conflicts(player_dim: DataFrame) -> DataFrame:
    """Player ids with two or more spellings in the player dimension."""
    return (player_dim.groupBy("player_id")
            .agg(F.array_sort(F.collect_set("player_name")).alias("names"),
                 F.count(F.lit(1)).alias("spellings"))
            .where(F.col("spellings") > 1)
            .select("player_id", "names", F.size("names").cast("bigint").alias("spellings")))


def match_feed_conflicts(match_dim: DataFrame) -> DataFrame:
    """Matches whose dimension has several rows, by differing listings or seasons."""
    return (match_dim.groupBy("match_id")
            .agg(F.count(F.lit(1)).alias("dim_rows"),
                 F.count_distinct(F.struct("home_score", "away_score")).alias("score_pairs"),
                 F.count_distinct(F.struct("competition_name", "season_name")).alias("season_pairs"))
            .where(F.col("dim_rows") > 1))


def score_reconciliation(events: DataFrame, match_dim: DataFrame) -> DataFrame:
    """Each listed final score next to the goals of the event feed.

    ``events`` are staged events; rows with equal ``id`` are copies of one event, and an own goal
    counts for the acting team.  Goals are NULL for a match without events.
    """
    scores = (match_dim.where("home_score IS NOT NULL AND away_score IS NOT NULL")
              .select("match_id", "home_team_id", "away_team_id", "home_score", "away_score").distinct())
    goal = F.when(text_is("type", "goal"), F.col("id"))
    scored = (events.where("match_id IS NOT NULL").groupBy("match_id", "team_id").agg(F.count_distinct(goal).alias("goals"))
              .groupBy("match_id").agg(F.collect_list(F.struct("team_id", "goals")).alias("teams"))
              .withColumnRenamed("match_id", "_match_id"))

    def goals_of(team: str):
        own = F.filter("teams", lambda t: t["team_id"] == F.col(team))
        return F.when(F.col("teams").isNotNull(), F.coalesce(F.get(own, F.lit(0))["goals"], F.lit(0)))

    return (scores.join(scored, F.col("match_id") == F.col("_match_id"), "left")
                  .withColumn("event_home_goals", goals_of("home_team_id")).withColumn("event_away_goals", goals_of("away_team_id"))
                  .withColumn("agrees", (F.col("event_home_goals") == F.col("home_score"))
                              & (F.col("event_away_goals") == F.col("away_score")))
                  .drop("teams", "_match_id"))
