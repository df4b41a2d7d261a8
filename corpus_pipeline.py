"""From raw documents to a training mix: filter, deduplicate, decontaminate and mix.

Each stage takes `(spark, docs, corpus_dir)` and decides about every document that the
stage before kept.  All stages but the last return the columns of `documents`; the
last adds what the mix takes of each document.

Documents without a `doc_id` can't be told apart in a mix: `run` leaves them out from the start.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.config import join_path, scratch_folder
from touchline.llm.decontamination import without_benchmark_text
from touchline.llm.language import fit_profiles, identify_languages
from touchline.llm.mixing import mix_sources
from touchline.llm.near_duplicates import near_duplicates
from touchline.llm.toxicity import fit_toxicity, score_toxicity

#: How far a text may be from the nearest language; texts in a known language stay well below, others are near 1.
MOST_LANGUAGE_DISTANCE = 0.75


def packed(docs: DataFrame, *names: str) -> DataFrame:
    """The named columns, next to whole rows in `_row`, so that an operator's columns replace none of `docs`."""
    return docs.select(F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("_row"), *names)


def one_row_per_id(docs: DataFrame) -> DataFrame:
    """One row of each `doc_id`, and every row without one."""
    nameless = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id())
    return docs.withColumn("_nameless", nameless).dropDuplicates(["doc_id", "_nameless"]).drop("_nameless")


def drop_toxic(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Drop documents that are likelier toxic than not, learning from the `labels` table."""
    labels = spark.read.parquet(join_path(corpus_dir, "labels.parquet")).select("doc_id", "toxic")
    weights = fit_toxicity(docs.select("doc_id", "text").join(labels, "doc_id"))
    return score_toxicity(packed(docs, "text"), weights).where("toxicity < 0.5").select("_row.*")


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Drop documents far from every known language: in another one, without letters, or null.

    Languages are learnt from the column `lang`.  If it names none, all texts with letters stay.
    """
    found = identify_languages(packed(docs, "text"), fit_profiles(docs))
    return found.where(F.coalesce("distance", F.lit(0.0)) <= MOST_LANGUAGE_DISTANCE).select("_row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, and repeated rows once."""
    copies = near_duplicates(docs).where("NOT kept").select("doc_id")
    return one_row_per_id(docs.join(copies, "doc_id", "left_anti").select(docs.columns))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Drop documents that repeat an item of the `benchmark` table."""
    items = spark.read.parquet(join_path(corpus_dir, "benchmark.parquet"))
    return without_benchmark_text(docs, items).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """The documents of the mix, with the words `taken` from each and the `first_slot` with them.

    A repeated document is one row, with the words taken from all its copies.  Documents without an id take no
    part, and columns of `docs` with these two names are replaced.
    """
    docs = docs.where("doc_id IS NOT NULL").drop("taken", "first_slot")
    shares = (mix_sources(docs).where("taken > 0").groupBy("doc_id")
              .agg(F.sum("taken").alias("taken"), F.min("first_slot").alias("first_slot")))
    return one_row_per_id(docs).join(shares, "doc_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_languages),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_text),
    ("mixing", mix),
]


def run(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table, writing each result before the next stage reads it."""
    folder = scratch_folder(spark, "corpus")
    docs = spark.read.parquet(join_path(corpus_dir, "documents.parquet")).where("doc_id IS NOT NULL")
    for number, (_, stage) in enumerate(STAGES):
        path = join_path(folder, str(number))
        stage(spark, docs, corpus_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
