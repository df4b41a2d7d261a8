"""Exact top-k search by inner product over a pivot-distance index.

Each vector is keyed by its nearest pivot and its distance to it; the vectors of a
pivot, sorted by that distance, form rings.  For a query whose k-th best result so
far lies at distance r, the triangle inequality rules out every ring farther than r
from the query's own distance to that pivot.  The search starts at the rings around
the query and then expands to all rings that are not ruled out.

Vectors hold whole numbers.  One more component gives all vectors the same length,
so that the nearest vectors are exactly those with the highest inner product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.config import join_path
from touchline.sources.sinks import materialise


@dataclass(frozen=True)
class IndexSettings:
    """`pivots` and ring borders are fitted on about `sample_vectors` vectors.

    Vectors and queries travel in blocks of at most about `block_vectors` and
    `block_queries`.
    """

    pivots: int = 32
    rings: int = 8
    sample_vectors: int = 4000
    block_vectors: int = 2000
    block_queries: int = 250


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """`vec_id` and `vector` with floor(scale * x) for each component x of `embedding`.

    Vectors that are null or empty, or hold a null or non-finite component, are left out,
    as are rows without `vec_id`.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0)).where(finite)
            .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector")))


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors).astype(np.float64)


def _whole(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors).astype(np.int64)


def _products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products of whole vectors: in floating point, which is faster, where no sum can be rounded."""
    largest = float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0)) * left.shape[1]
    if largest < 2 ** 53:
        return (left.astype(np.float64) @ right.T.astype(np.float64)).astype(np.int64)
    return left @ right.T


def _levelled(vectors: np.ndarray, longest: float) -> np.ndarray:
    """The vectors with the component that gives each the squared length `longest`."""
    return np.column_stack([vectors, np.sqrt(np.maximum(longest - (vectors ** 2).sum(1), 0))])


def _distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    squares = (left ** 2).sum(1)[:, None] + (right ** 2).sum(1)[None] - 2 * left @ right.T
    return np.sqrt(np.maximum(squares, 0))


def nearest_by_product(vectors: DataFrame, queries: DataFrame, k: int,
                       settings: IndexSettings = IndexSettings()) -> DataFrame:
    """`query_id`, `rank` (from 1), `vec_id` and `score` of each query's `k` best vectors.

    Both tables have `vec_id` and `vector` of one length, as whole numbers.  A vector is no result
    of the query with its own id; equal scores go to the smaller `vec_id`.  A query
    with fewer candidates returns them all.  Scores must fit 64 bits.  Without vectors there are no rows.
    """
    empty = vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    # Equal vectors are searched once, with as many of their smallest ids as a result can hold.
    smallest = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    distinct = materialise(vectors.select("vec_id", "vector").distinct().withColumn("place", smallest).where(F.col("place") <= k + 1)
                           .groupBy("vector").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")))
    total, longest, width = distinct.agg(F.count("*"), F.max(
        F.aggregate("vector", F.lit(0.0), lambda sum_, x: sum_ + x.cast("double") * x)), F.max(F.size("vector"))).first()
    if not total:
        return empty
    # Distances between vectors of this length are off by less than this.
    slack = 8 * np.sqrt(longest * width * np.finfo(float).eps)
    part = F.pmod(F.xxhash64("vector"), F.lit(1_000_000))
    sample = distinct.where(part <= settings.sample_vectors * 1_000_000 / total).orderBy("vector").select("vector").toPandas()
    if sample.empty:
        sample = distinct.select("vector").limit(1).toPandas()
    sample = _levelled(_matrix(sample["vector"]), longest)
    pivots = sample[np.random.Generator(np.random.PCG64(5)).permutation(len(sample))[:settings.pivots]]
    away = _distances(sample, pivots)
    nearest = away.argmin(1)
    borders = np.stack([np.quantile(away[nearest == pivot, pivot], np.arange(1, settings.rings) / settings.rings)
                        if (nearest == pivot).any() else np.arange(1.0, settings.rings) for pivot in range(len(pivots))])

    def place(vectors: pd.Series) -> pd.DataFrame:
        away = _distances(_levelled(_matrix(vectors), longest), pivots)
        pivot = away.argmin(1)
        own = away[np.arange(len(away)), pivot]
        return pd.DataFrame({"pivot": pivot.astype(np.int32), "away": own,
                             "ring": (borders[pivot] <= own[:, None]).sum(1).astype(np.int32)})

    placed = distinct.withColumn("at", F.pandas_udf(place, "pivot int, away double, ring int")("vector"))
    placed = materialise(placed.select("vector", "ids", "at.*"))
    rings = placed.groupBy("pivot", "ring").agg(F.count("*").alias("n"), F.min("away").alias("low"), F.max("away").alias("high"))
    sizes = rings.toPandas()  # at most pivots * rings rows

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"pivot": rows["pivot"].iloc[:1], "ring": rows["ring"].iloc[:1],
                             "vectors": [_whole(rows["vector"]).tobytes()],
                             "ids": [[list(own) for own in rows["ids"]]]})

    spread = F.pmod(F.xxhash64("vector", F.lit(2)), F.ceil(F.col("n") / settings.block_vectors))
    blocks = materialise(placed.join(F.broadcast(rings.select("pivot", "ring", "n")), ["pivot", "ring"])
                         .withColumn("block", spread).groupBy("pivot", "ring", "block")
                         .applyInPandas(pack, "pivot int, ring int, vectors binary, ids array<array<long>>"))

    def visit(radius: np.ndarray | None, found: pd.DataFrame) -> list[np.ndarray]:
        """For each ring, the queries that must look into it: the nearest rings, then all within reach."""
        away = _distances(np.column_stack([_matrix(found["vector"]), np.zeros(len(found))]), pivots)
        near = away[:, sizes["pivot"]]
        gap = np.maximum(np.maximum(sizes["low"].to_numpy() - near, near - sizes["high"].to_numpy()), 0)
        if radius is None:
            first = np.zeros(gap.shape, dtype=bool)
            np.put_along_axis(first, np.argsort(gap + near * 1e-3, axis=1, kind="stable")[:, :settings.rings], True, axis=1)
            return list(first.T)
        return list((gap <= radius[:, None] + slack).T)

    def send(expanding: bool):
        """Rows of (ring, queries in a block) from blocks of queries."""
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for start in range(0, len(batch), settings.block_queries):
                    found = batch.iloc[start:start + settings.block_queries]
                    chosen = visit(None, found)
                    if expanding:
                        squares = longest + (_matrix(found["vector"]) ** 2).sum(1)
                        reach = np.sqrt(np.maximum(squares - 2 * found["least"].to_numpy(dtype=float), 0))
                        reach = np.where(found["least"].isna(), np.inf, reach)
                        chosen = [all_ & ~done for all_, done in zip(visit(reach, found), chosen)]
                    for place_, own in enumerate(chosen):
                        if own.any():
                            yield pd.DataFrame({"pivot": [sizes["pivot"][place_]], "ring": [sizes["ring"][place_]],
                                                "query_ids": [found["vec_id"][own].to_numpy()],
                                                "queries": [_whole(found["vector"][own]).tobytes()]})
        return run

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The k best of each block of vectors for each query."""
        for batch in batches:
            for row in batch.itertuples(index=False):
                repeats = [len(own) for own in row.ids]
                vec_ids = np.concatenate([np.asarray(own, dtype=np.int64) for own in row.ids])
                members = np.frombuffer(row.vectors, np.int64).reshape(len(row.ids), -1)
                wanted = np.frombuffer(row.queries, np.int64).reshape(len(row.query_ids), -1)
                scores = _products(wanted, members)
                found = []
                for query_id, own in zip(row.query_ids, scores):
                    own = np.repeat(own, repeats)
                    usable = vec_ids != query_id
                    if usable.sum() > k:
                        usable &= own >= np.partition(own[usable], -k)[-k]
                    best = np.flatnonzero(usable)
                    best = best[np.lexsort((vec_ids[best], -own[best]))][:k]
                    found.append((np.full(len(best), query_id), vec_ids[best], own[best]))
                yield pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)))))

    def search(asked: DataFrame, expanding: bool) -> DataFrame:
        sent = asked.mapInPandas(send(expanding), "pivot int, ring int, query_ids array<long>, queries binary")
        found = (sent.join(blocks, ["pivot", "ring"]).select("query_ids", "queries", "vectors", "ids")
                 .mapInPandas(compare, "query_id long, vec_id long, score long"))
        return found

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = lambda found: found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    asked = queries.dropDuplicates(["vec_id"])
    first = materialise(ranked(search(asked, False)).drop("rank"))
    least = first.groupBy("query_id").agg(F.when(F.count("*") == k, F.min("score")).alias("least"))
    known = asked.join(least, asked["vec_id"] == least["query_id"], "left").select("vec_id", "vector", "least")
    return ranked(first.union(search(known, True))).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """The 5 best vectors of the `embeddings` table for each one whose id is divisible by 50."""
    vectors = whole_vectors(spark.read.parquet(join_path(corpus_dir, "embeddings.parquet")), 256)
    return nearest_by_product(vectors, vectors.where("vec_id % 50 = 0"), 5)
