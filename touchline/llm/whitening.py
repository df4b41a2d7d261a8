"""Whitening of embeddings with distributed block matrices.

Centred vectors are numbered and cut into blocks of a `BlockMatrix`.  Multiplied with its
transpose it gives the scatter, whose eigenvectors (a matrix of the vectors' width) are
found locally.  A second multiplication projects all rows on the leading eigenvectors,
scaled to unit variance.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.config import join_path
from touchline.llm.vector_search import whole_vectors
from touchline.sources.sinks import materialise

#: Rows and columns of a block.
_BLOCK_ROWS, _BLOCK_COLUMNS = 1024, 1024
#: Blocks of rows that one task multiplies and adds up.
_BLOCKS_PER_TASK = 16

_RESULT = ("vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")


def _numbered(rows: DataFrame) -> DataFrame:
    """`rows` with `index`, which counts them from 0 without gaps."""
    rows = materialise(rows.withColumn("_at", F.monotonically_increasing_id()))
    part = F.shiftright("_at", 33)  # the partition; the lower 33 bits count its rows
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy(part.alias("_part")).agg(F.count("*").alias("_rows"))
              .select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start")))
    return (rows.join(F.broadcast(starts), part == F.col("_part"))
            .withColumn("index", F.col("_start") + F.col("_at").bitwiseAND(F.lit((1 << 33) - 1)))
            .drop("_at", "_part", "_start"))


def _blocks(numbered: DataFrame, mean: np.ndarray) -> BlockMatrix:
    """The centred vectors as a matrix with a row for each `index`."""
    centred = F.zip_with("vector", F.lit(mean.tolist()), lambda x, middle: x - middle)
    rows = numbered.select("index", array_to_vector(centred).alias("vector"))
    return IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(rows, "vector")).toBlockMatrix(_BLOCK_ROWS, _BLOCK_COLUMNS)


def _scatter(matrix: BlockMatrix, rows: int) -> np.ndarray:
    """The matrix's transpose times the matrix, added up in several tasks."""
    splits = max(1, -(-rows // (_BLOCK_ROWS * _BLOCKS_PER_TASK)))
    # `BlockMatrix.multiply` of PySpark has no argument for the splits; without them one task would get all rows.
    product = matrix.transpose()._java_matrix_wrapper.call("multiply", matrix._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def _deviation(n: int, sums: list[int]):
    """The exact sum of (n * x - sum) ** 2 over a vector's components; null beyond 64 bits."""
    @F.pandas_udf("long")
    def deviation(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for vectors in batches:
            rows = np.stack(vectors) if len(vectors) else np.empty((0, len(sums)), dtype=np.int64)
            largest = n * max(abs(int(rows.max(initial=0))), abs(int(rows.min(initial=0)))) + max(map(abs, sums))
            if largest ** 2 * len(sums) < 2 ** 63:
                yield pd.Series(((n * rows - np.array(sums)) ** 2).sum(1))
            else:
                exact = [sum((n * int(x) - total) ** 2 for x, total in zip(row, sums)) for row in rows]
                yield pd.Series([value if value < 2 ** 63 else None for value in exact], dtype="Int64")
    return deviation


def whiten(vectors: DataFrame, components: int) -> DataFrame:
    """Each row's vector on the leading components of all different vectors, scaled to variance 1.

    `vectors` has `vec_id` and `vector`, whole numbers of one length; of several lengths the most frequent
    takes part (the longest of equally frequent ones).  Mean and covariance are those of the `n` different vectors, so copies
    don't weigh in them, but every row is projected.  Components are numbered from 1 by falling variance, of which they hold the share `explained`.
    `deviation` is the exact squared distance from the mean, times n squared; it is null beyond 64 bits.
    `identity_error` is how far the covariance of `whitened` is from the identity.  Along a component on which the vectors
    don't differ `whitened` is null.  Without vectors there are no rows.
    """
    spark = vectors.sparkSession
    lengths = Counter({row["size"]: row["count"] for row in
                       vectors.groupBy(F.size("vector").alias("size")).count().collect() if row["size"] > 0})
    if not lengths:
        return spark.createDataFrame([], _RESULT)
    width = max(lengths, key=lambda size: (lengths[size], size))
    vectors = vectors.where(F.size("vector") == width).select("vec_id", "vector")
    fitted = _numbered(vectors.select("vector").distinct())
    n = fitted.count()
    found = (fitted.select(F.posexplode("vector").alias("place", "x")).groupBy("place")
             .agg(F.sum(F.col("x").cast("decimal(19,0)")).alias("sum")).collect())
    sums = [int(row["sum"]) for row in sorted(found)]
    mean = np.array([total / n for total in sums])

    matrix = _blocks(fitted, mean)
    variances, directions = np.linalg.eigh(_scatter(matrix, n) / n)
    whole = max(float(variances.sum()), 0.0)
    leading = np.argsort(-variances, kind="stable")[:components]
    variances, directions = variances[leading], directions[:, leading]
    varies = variances > whole * width * np.finfo(float).eps
    scale = np.where(varies, 1 / np.sqrt(np.where(varies, variances, 1)), 0)
    parts = [((number, 0), Matrices.dense(len(part), len(leading), part.ravel(order="F")))
             for number, part in enumerate(np.split(directions * scale, range(_BLOCK_COLUMNS, width, _BLOCK_COLUMNS)))]
    weights = BlockMatrix(spark.sparkContext.parallelize(parts, len(parts)), _BLOCK_COLUMNS, len(leading), width, len(leading))

    covariance = _scatter(matrix.multiply(weights), n) / n
    error = float(np.abs(covariance - np.eye(len(leading)))[np.ix_(varies, varies)].max()) if varies.any() else None
    numbered = _numbered(vectors)
    projected = (_blocks(numbered, mean).multiply(weights).toIndexedRowMatrix().rows
                 .map(lambda row: (row.index, row.vector.toArray().tolist())).toDF("index long, values array<double>"))
    explained = [float(value / whole) if whole else None for value in variances]
    rows = (numbered.select("vec_id", "index", _deviation(n, sums)("vector").alias("deviation")).join(projected, "index")
            .select("vec_id", "deviation", F.posexplode("values").alias("place", "value")))
    return rows.select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
        F.when(F.get(F.lit(varies.tolist()), "place"), F.col("value")).alias("whitened"),
        F.get(F.array(*map(F.lit, explained)), "place").cast("double").alias("explained"),
        F.lit(error).cast("double").alias("identity_error"))


def whitened_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """The `embeddings` table on its four leading components."""
    return whiten(whole_vectors(spark.read.parquet(join_path(corpus_dir, "embeddings.parquet")), 256), 4)
