"""What each filter of a chain removes, in every order in which the filters can be applied.

The filters that have been applied form a set; the sets form a lattice, and applying one
more filter is an edge of it.  Documents are counted once by the set of filters that they
fail.  From these counts follows what each edge removes.  Counting the orders that reach
an edge from the empty set, and those that lead on from it to the full set, weights the
edge for the filter's Shapley value; each step of each order is read off the same edges.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.config import join_path
from touchline.llm.words import WORD_PATTERN
from touchline.sources.sinks import materialise

#: Limits of the text filters.
LEAST_WORDS, LEAST_DISTINCT_PERCENT, MOST_CAPITALS_PERCENT = 50, 65, 5
SYMBOLS = "[#$%&*|]"
#: Counts of documents: all, those labelled good and those labelled toxic.
_COUNTS = ["documents", "good", "toxic"]


def edge_weights(filters: int) -> list[int]:
    """For each set of applied filters and each next one, the number of orders that pass there.

    Sets are bit masks, and the edge from `applied` by filter `number` stands at
    `applied * filters + number`; it is 0 where the filter is applied already.
    """
    full = (1 << filters) - 1
    reaching, leaving = [1] + [0] * full, [0] * full + [1]
    for applied in range(1, full + 1):
        reaching[applied] = sum(reaching[applied ^ 1 << number] for number in range(filters) if applied >> number & 1)
    for applied in reversed(range(full)):
        leaving[applied] = sum(leaving[applied | 1 << number] for number in range(filters) if not applied >> number & 1)
    return [0 if applied >> number & 1 else reaching[applied] * leaving[applied | 1 << number]
            for applied in range(full + 1) for number in range(filters)]


def audit_filters(counts: DataFrame, filters: str, orders: Iterable[str] | None = None) -> DataFrame:
    """What each step of each order keeps and removes, per `part`.

    `filters` names each filter by one letter.  `counts` has `part`, `fails` (a bit mask of the
    filters that the documents fail, the first filter being bit 0), and `documents`, `good` and
    `toxic`; several rows of one mask add up.  By default all orders are listed, whose
    number grows with the factorial of that of the filters; `orders` chooses some.

    Returns `part`, `filter_order`, `step` (from 1), and for its filter the documents `kept` and
    `removed`, `redundant` ones (removed before), `unique_fails` (failing no other filter),
    `good_lost`, `toxic_lost` and `shapley`: what it removes over all orders that there are.
    Without documents there are no rows.
    """
    spark, size = counts.sparkSession, len(filters)
    applied, number = F.floor(F.col("edge") / size).cast("int"), (F.col("edge") % size).cast("int")
    fails = F.getbit("fails", F.col("number")) == 1
    reached = F.col("fails").bitwiseAND(F.col("applied")) == 0
    states = counts.groupBy("part", F.col("fails").cast("int").alias("fails")).agg(*[F.sum(name).alias(name) for name in _COUNTS])
    at_edges = (states.withColumn("edge", F.explode(F.sequence(F.lit(0), F.lit(size * 2 ** size - 1))))
                .withColumn("applied", applied).withColumn("number", number).where(F.getbit("applied", F.col("number")) == 0))

    def total(rows: Column, name: str = "documents") -> Column:
        return F.sum(F.when(rows, F.col(name)).otherwise(0)).cast("long")

    edges = at_edges.groupBy("part", "edge", "number").agg(
        total(reached & ~fails).alias("kept"), total(reached & fails).alias("removed"),
        total(~reached & fails).alias("redundant"),
        total(F.expr("fails = shiftleft(1, number)")).alias("unique_fails"),
        total(reached & fails, "good").alias("good_lost"), total(reached & fails, "toxic").alias("toxic_lost"))
    weights = F.array(*map(F.lit, edge_weights(size)))
    shapley = F.sum(F.col("removed") * F.element_at(weights, F.col("edge") + 1)).over(Window.partitionBy("part", "number"))
    steps = []
    for order in orders if orders is not None else map("".join, permutations(filters)):
        done = 0
        for step, name in enumerate(order, 1):
            steps.append((order, step, done * size + filters.index(name)))
            done |= 1 << filters.index(name)
    listed = F.broadcast(spark.createDataFrame(steps, "filter_order string, step int, edge int"))
    return (edges.withColumn("shapley", shapley.cast("long")).join(listed, "edge")
            .select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"))


def failed_text_filters(text: Column) -> Column:
    """A bit mask of the filters that a text fails: short, repetitive, many capitals, symbols."""
    words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), F.lit(0))
    failing = [F.size(words) < LEAST_WORDS,
               100 * F.size(F.array_distinct(words)) < LEAST_DISTINCT_PERCENT * F.size(words),
               100 * F.regexp_count(text, F.lit("[A-Z]")) > MOST_CAPITALS_PERCENT * F.length(text),
               F.regexp_like(text, F.lit(SYMBOLS))]
    mask = F.lit(0)
    for number, test in enumerate(failing):
        mask = mask + F.when(test, 1 << number).otherwise(0)
    return mask


def count_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents by source and by the filters they fail, as `audit_filters` takes them.

    `docs` has `doc_id`, `text` and `source`, `labels` has `doc_id`, `quality` and `toxic`.  The filters are those of
    `failed_text_filters`, and a last one that removes repeats: of equal texts, all rows but that of
    the smallest `doc_id` fail it, whatever their sources.  A null text is empty, a null source an empty
    string, and of several labels of a document the largest count.
    """
    known = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.coalesce(F.max("quality") == 1, F.lit(False)).alias("good"), F.coalesce(F.max("toxic") == 1, F.lit(False)).alias("toxic"))
    text = F.coalesce("text", F.lit(""))
    kind = ["part", "fails", "good", "toxic"]
    judged = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), failed_text_filters(text).alias("fails"),
                         F.sha2(text, 256).alias("digest"))
    alike = (judged.join(known, "doc_id", "left").na.fill(False, ["good", "toxic"])
             .groupBy("digest", *kind).agg(F.count("*").alias("documents"), F.min(F.struct(F.col("doc_id").isNull(), "doc_id")).alias("first")))
    alike = materialise(alike)
    # All are counted as repeats; then the first of each text is taken off and counted without.
    repeat = F.lit(1 << 4)
    first = alike.groupBy("digest").agg(F.min(F.struct("first", *kind)).alias("first")).select("first.*")
    counted = (alike.select("part", (F.col("fails") + repeat).alias("fails"), "good", "toxic", "documents")
               .union(first.select("part", (F.col("fails") + repeat).alias("fails"), "good", "toxic", F.lit(-1)))
               .union(first.select(*kind, F.lit(1))))
    return counted.groupBy("part", "fails").agg(
        F.sum("documents").alias("documents"), F.sum(F.when(F.col("good"), F.col("documents")).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("toxic"), F.col("documents")).otherwise(0)).alias("toxic"))


def document_filter_audit(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """The audit of the `documents` table: short (A), repetitive (B), capitals (C), symbols (D) and repeats (E)."""
    docs, labels = (spark.read.parquet(join_path(corpus_dir, f"{name}.parquet")) for name in ("documents", "labels"))
    return audit_filters(count_failures(docs, labels), "ABCDE")
