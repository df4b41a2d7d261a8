"""Groups of near-identical documents: MinHash with tensored banding.

Two small collections of hash groups are computed for a document.  A table key is
a pair with one group of each collection, so `2 * groups` hash groups serve
`groups ** 2` tables, and the number of minhashes grows with the square root of
the number of tables.  Documents that share a key are only candidates: a link is
confirmed on the full shingle sets.

Within one key, members are first compared with two of their number, not with
each other: with the member whose keys most documents share, which lies in the
middle of its near copies, and with a member picked by a hash of the key.  That
joins nearly every group of copies at a cost linear in its size.  Members that
still lie in different groups are then compared with each other, so every
candidate pair is either compared or already in one group.

Before the full sets are fetched, a bound on their difference rules out most
candidates: of each bit of `parity`, a document says whether an odd number of its
shingles fall on it.  Shared shingles cancel out, so two sets differ by at least as
many shingles as their bits differ.  The bound never rules out a link; beyond about
3,000 shingles it rules out little.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from hashlib import blake2b
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.config import join_path
from touchline.llm.components import connected_components
from touchline.llm.words import mix, shingle_set
from touchline.sources.sinks import materialise

#: Members of one key that a task compares with all others of the key.
BLOCK_MEMBERS = 1000

#: 64-bit numbers that hold the parity bits of a document.
PARITY_LONGS = 16


@dataclass(frozen=True)
class NearDuplicateSettings:
    """Linked: `100 * intersection >= percent * union` of sets of `shingle_words` words.

    With 9 groups of 3 minhashes in each collection, two sets of similarity 0.85 meet
    in at least one of the 81 tables with probability 0.9996.
    """

    percent: int = 80
    shingle_words: int = 5
    groups: int = 9
    group_hashes: int = 3


def _seeds(settings: NearDuplicateSettings) -> np.ndarray:
    count = 2 * settings.groups * settings.group_hashes
    return np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, count, dtype=np.uint64)


def _hash_groups(shingles: np.ndarray, settings: NearDuplicateSettings) -> np.ndarray:
    """One hash for each group of minhashes, the first collection's before the second's."""
    least = np.array([mix(shingles ^ seed).min() for seed in _seeds(settings)])
    groups = least.reshape(-1, settings.group_hashes)
    key = np.arange(len(groups), dtype=np.uint64)
    for column in groups.T:
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + column)
    return key.view(np.int64)


def _parity(shingles: np.ndarray) -> np.ndarray:
    """For each of the bits, whether an odd number of shingles fall on it."""
    bits = 64 * PARITY_LONGS
    counts = np.bincount((shingles % np.uint64(bits)).astype(np.int64), minlength=bits)
    return np.packbits((counts % 2).astype(np.uint8)).view(np.int64)


def sketch_documents(docs: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    """`doc_id`, `n_shingles`, `same` (equal for equal sets), `hash_groups` and `parity` of each text."""

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                shingles = shingle_set(text, settings.shingle_words)
                if len(shingles):
                    rows.append((doc_id, len(shingles), blake2b(shingles.tobytes(), digest_size=16).digest(),
                                 _hash_groups(shingles, settings), _parity(shingles)))
                else:
                    rows.append((doc_id, 0, None, None, None))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "same", "hash_groups", "parity"])

    return docs.where("doc_id IS NOT NULL").select("doc_id", "text").mapInPandas(
        sketch, "doc_id long, n_shingles long, same binary, hash_groups array<long>, parity array<long>")


def table_entries(sketches: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    """`doc_id`, `n_shingles`, `key` and its number of `members`, for each table key that several documents share."""
    n = settings.groups
    keys = F.expr(f"""flatten(transform(sequence(0, {n - 1}), i -> transform(sequence({n}, {2 * n - 1}),
                      j -> xxhash64(hash_groups[i], hash_groups[j]))))""")
    entries = sketches.select("doc_id", "n_shingles", F.explode(keys).alias("key"))
    shared = entries.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    return materialise(entries.join(shared, "key"))


def _sizes_allow(left: str, right: str, settings: NearDuplicateSettings) -> Column:
    """Whether sets of these two sizes can be similar enough."""
    return F.least(left, right) * 100 >= F.greatest(left, right) * settings.percent


def _difference_allows(left: str, right: str, settings: NearDuplicateSettings) -> Column:
    """Whether the sets of `left` and `right` can be similar enough, by their sizes and parity bits."""
    differing = reduce(add, (F.bit_count(F.col(f"{left}.parity")[at].bitwiseXOR(F.col(f"{right}.parity")[at]))
                             for at in range(PARITY_LONGS)))
    return (differing * (100 + settings.percent)
            <= (F.col(f"{left}.n_shingles") + F.col(f"{right}.n_shingles")) * (100 - settings.percent))


def pairs_with_hubs(entries: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    """Pairs `a < b` of each key's members with two of them."""
    central = entries.groupBy("doc_id").agg(F.sum("members").alias("shared_by"))
    member = F.struct("doc_id", "n_shingles")
    hubs = entries.join(central, "doc_id").groupBy("key").agg(
        F.max_by(member, F.struct("shared_by", -F.col("doc_id"))).alias("centre"),
        F.min_by(member, F.xxhash64("key", "doc_id")).alias("any"))
    hubs = hubs.select("key", F.explode(F.array_distinct(F.array("centre", "any"))).alias("hub"))
    return (entries.join(hubs, "key")
            .where((F.col("doc_id") != F.col("hub.doc_id")) & _sizes_allow("n_shingles", "hub.n_shingles", settings))
            .select(F.least("doc_id", "hub.doc_id").alias("a"), F.greatest("doc_id", "hub.doc_id").alias("b"))
            .distinct())


def possible_links(pairs: DataFrame, sketches: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    """The pairs that the sizes and parity bits in `sketches` do not rule out."""
    bits = sketches.select("doc_id", "n_shingles", "parity")
    return (pairs.join(bits.alias("l"), F.col("a") == F.col("l.doc_id"))
            .join(bits.alias("r"), (F.col("b") == F.col("r.doc_id")) & _difference_allows("l", "r", settings))
            .select("a", "b"))


def pairs_between_groups(entries: DataFrame, groups: DataFrame, sketches: DataFrame,
                         settings: NearDuplicateSettings) -> DataFrame:
    """Pairs `a < b` that share a key but not a group and can be links.

    `groups` has `doc_id` and `group`, `sketches` has `doc_id` and `parity`.

    The members of a key are dealt over blocks, so a key of many members is
    compared in many tasks.
    """
    placed = entries.join(groups, "doc_id")
    split = (placed.groupBy("key").agg(F.min("group").alias("least"), F.max("group").alias("most"))
             .where("least < most").select("key"))
    placed = materialise(placed.join(split, "key").join(sketches.select("doc_id", "parity"), "doc_id")
                         .withColumn("blocks", F.ceil(F.col("members") / BLOCK_MEMBERS)))
    left = placed.withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks")).alias("l")
    right = placed.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).alias("r")
    return (left.join(right, ["key", "block"])
            .where((F.col("l.group") < F.col("r.group")) & _sizes_allow("l.n_shingles", "r.n_shingles", settings)
                   & _difference_allows("l", "r", settings))
            .select(F.least("l.doc_id", "r.doc_id").alias("a"), F.greatest("l.doc_id", "r.doc_id").alias("b"))
            .distinct())


def confirm_links(docs: DataFrame, pairs: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""

    def shingle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "shingles": [
                shingle_set(text, settings.shingle_words).tobytes() for text in batch["text"]]})

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            linked = []
            for left, right in zip(batch["left"], batch["right"]):
                left, right = np.frombuffer(left, np.uint64), np.frombuffer(right, np.uint64)
                both = len(np.intersect1d(left, right, assume_unique=True))
                linked.append(100 * both >= settings.percent * (len(left) + len(right) - both))
            yield batch.loc[linked, ["a", "b"]]

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = materialise(docs.select("doc_id", "text").join(wanted, "doc_id")
                       .mapInPandas(shingle, "doc_id long, shingles binary"))
    sides = (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("left")), "a")
             .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("right")), "b"))
    return sides.mapInPandas(compare, "a long, b long")


def _relabel(groups: DataFrame, components: DataFrame) -> DataFrame:
    """`groups` with each `group` replaced by the component that it belongs to, if any."""
    return (groups.join(components, groups["group"] == components["node"], "left")
            .select("same", "doc_id", F.coalesce("component", "group").alias("group")))


def near_duplicates(docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()) -> DataFrame:
    """`doc_id`, `n_shingles`, `component_id` and `kept` of each document.

    `docs` has `doc_id` and `text`; other columns are ignored.  Documents
    are linked when their sets of word shingles are similar enough; `component_id`
    is the smallest `doc_id` reachable through links, and that document is the one
    `kept`.  A text with fewer words than a shingle is one shingle.  A null or
    blank text has no shingles and is linked with nothing.  A repeated row is
    returned as often as given; a row without `doc_id` is left out.
    """
    sketches = materialise(sketch_documents(docs, settings))
    classes = sketches.where("same IS NOT NULL").groupBy("same").agg(
        F.min_by(F.struct("doc_id", "n_shingles", "hash_groups", "parity"), "doc_id").alias("first"))
    classes = materialise(classes.select("same", "first.*"))
    entries = table_entries(classes, settings)
    met = materialise(pairs_with_hubs(entries, settings))
    groups = materialise(_relabel(classes.select("same", "doc_id", F.col("doc_id").alias("group")),
                                  connected_components(confirm_links(
                                      docs, materialise(possible_links(met, classes, settings)), settings))))
    unmet = materialise(pairs_between_groups(entries, groups.select("doc_id", "group"), classes, settings)
                        .join(met, ["a", "b"], "left_anti"))
    group_of = groups.select("doc_id", "group")
    bridges = (confirm_links(docs, unmet, settings)
               .join(group_of.toDF("a", "group_a"), "a").join(group_of.toDF("b", "group_b"), "b")
               .select(F.col("group_a").alias("a"), F.col("group_b").alias("b")))
    labels = (_relabel(groups, connected_components(bridges))
              .select("same", F.col("group").alias("component_id")))
    return (sketches.select("doc_id", "n_shingles", "same").join(labels, "same", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def document_components(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole `documents` table at a similarity of 0.85."""
    docs = spark.read.parquet(join_path(corpus_dir, "documents.parquet"))
    return near_duplicates(docs, NearDuplicateSettings(percent=85))
