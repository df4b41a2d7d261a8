"""Publishing models as SQL views and writing them as Parquet tables."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from touchline.config import checkpoint_root, join_path, scratch_folder, warehouse_root


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` to SQL under ``name`` (session-scoped temporary view)."""
    df.createOrReplaceTempView(name)
    return df


def table_path(spark: SparkSession, name: str, root: str | None = None) -> str:
    """Location of table ``name``: below ``root``, else the session warehouse."""
    return join_path(root or warehouse_root(spark), name)


def write_table(df: DataFrame, name: str, root: str | None = None,
                partition_by: list[str] | None = None) -> DataFrame:
    """Replace table ``name`` in full with the rows of ``df`` and read it back.

    The write is an overwrite of the whole table, so a rerun after a failed
    or interrupted attempt leaves exactly the rows of the latest run.
    """
    spark = df.sparkSession
    path = table_path(spark, name, root)
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return spark.read.parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Overwrite only the partitions of ``path`` that ``df`` holds rows for.

    Partitions absent from ``df`` are left untouched, which makes this the
    merge step of a per-partition upsert.  Writing the same rows again gives
    the same table.
    """
    (df.write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by)
       .format("parquet")
       .save(path))


def read_table(spark: SparkSession, name: str, root: str | None = None) -> DataFrame:
    return spark.read.parquet(table_path(spark, name, root))


def materialise(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    Used where one job reads the same intermediate several times.  The copy
    is a reliable checkpoint, so it survives the loss of an executor.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored_copy(df: DataFrame) -> DataFrame:
    """Like ``materialise``, but as a Parquet table: for large or wide rows, a small part of a checkpoint's size."""
    spark = df.sparkSession
    path = scratch_folder(spark, "copy")
    with shuffles_freed(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def shuffles_freed(spark: SparkSession) -> AbstractContextManager[None]:
    """Let each finished query remove its shuffle files: for queries whose results are in a folder by then."""
    return _setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")


def partitions_written_at_once(spark: SparkSession, most: int) -> AbstractContextManager[None]:
    """Let a task write up to ``most`` partitions side by side, instead of sorting all its rows by partition first."""
    return _setting(spark, "spark.sql.maxConcurrentOutputFileWriters", str(most))


@contextmanager
def _setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)
