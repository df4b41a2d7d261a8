"""Reading the seven raw tables by logical name."""

from __future__ import annotations

from dataclasses import dataclass, fields, replace

from pyspark.sql import DataFrame, SparkSession

from touchline.config import join_path
from touchline.sources.schemas import SOURCE_SCHEMAS


@dataclass(frozen=True)
class Sources:
    """The seven raw tables of one feed, as DataFrames with explicit schemas."""

    event_main: DataFrame
    event_qualifiers: DataFrame
    satisfied_event_types: DataFrame
    event_types: DataFrame
    monthly_matches: DataFrame
    season_matches: DataFrame
    seasons: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self)}

    def with_tables(self, **tables: DataFrame) -> "Sources":
        return replace(self, **tables)


def source_path(source_dir: str, name: str) -> str:
    """Location of source ``name`` below ``source_dir`` (``<name>.parquet``)."""
    return join_path(source_dir, f"{name}.parquet")


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one source table with its declared schema."""
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(source_path(source_dir, name))


def read_sources(spark: SparkSession, source_dir: str) -> Sources:
    """Read all seven source tables from ``source_dir``."""
    return Sources(**{name: read_source(spark, source_dir, name) for name in SOURCE_SCHEMAS})


def empty_sources(spark: SparkSession) -> Sources:
    """Seven empty tables with the full source schemas."""
    return Sources(**{name: spark.createDataFrame([], schema)
                      for name, schema in SOURCE_SCHEMAS.items()})
