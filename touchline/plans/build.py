"""Full rebuild: read the seven sources, publish seven views, rewrite six tables.

The fact feeds five of the other models, so it is computed once (into a
Parquet copy in the shared checkpoint folder) and every downstream model
reads that copy.  Tables are replaced in full, so a run stopped part
way and started again - or run twice - leaves the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.plans.models import TABLE_MODELS, VIEW_MODELS, MatchModels
from touchline.sources.sinks import publish_view, stored_copy, write_table
from touchline.sources.tables import Sources, read_sources

REPORT_SCHEMA = "model string, kind string, rows bigint"


def build_models(spark: SparkSession, sources: Sources, table_root: str | None = None) -> DataFrame:
    """Publish the views and write the tables of ``sources``; rows per model."""
    first = MatchModels(sources)
    models = MatchModels(sources, event_facts=stored_copy(first.event_facts))
    counts = []
    for name in VIEW_MODELS:
        view = publish_view(models.model(name), name)
        counts.append((name, "view", view.count()))
    for name in TABLE_MODELS:
        table = write_table(models.model(name), name, table_root)
        counts.append((name, "table", table.count()))
    return spark.createDataFrame(counts, REPORT_SCHEMA)


def build_all_models(spark: SparkSession, source_dir: str, table_root: str | None = None) -> DataFrame:
    """Rebuild every model from the seven source tables in ``source_dir``."""
    return build_models(spark, read_sources(spark, source_dir), table_root)
