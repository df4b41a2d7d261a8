"""Toxic documents by weak supervision.

A few labelled documents suggest word lists: whole words and parts of words that
occur in toxic documents far more often than elsewhere.  The lists are dealt to
many voters.  A label model estimates the voters' accuracies and how they depend
on each other, and its posterior labels train a linear classifier on the lists'
entries, which scores every text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.config import join_path
from touchline.llm.label_model import fit_label_model
from touchline.llm.words import shingle_set
from touchline.sources.sinks import materialise


@dataclass(frozen=True)
class ToxicitySettings:
    """About `sample_documents` labelled documents are used for fitting.

    An entry needs `least_evidence` (twice a log-likelihood ratio); of the entries, the
    `entries` with the most evidence are kept.  Parts of words are their first and
    last `part_lengths` characters.
    """

    sample_documents: int = 12_000
    least_evidence: float = 20.0
    entries: int = 4000
    part_lengths: tuple[int, ...] = (4, 5, 6)
    part_levels: tuple[int, ...] = (2, 3, 5)
    voters_per_kind: int = 3


_STRIPPED = ".,;:!?\"'()[]{}<>|*#%&$-_=+/\\"


def text_entries(text: str | None, settings: ToxicitySettings) -> set[str]:
    """The distinct words of a text and parts of them: `=word`, `<first`, `>last`.

    A part that several different words share is also an entry with their number
    before it, from each of `part_levels` on: `2<first`.
    """
    found, parts = set(), Counter()
    for word in {raw.strip(_STRIPPED) for raw in set((text or "").lower().split())}:
        if 2 < len(word) <= 40:
            found.add("=" + word)
            for length in settings.part_lengths:
                if length < len(word):
                    parts["<" + word[:length]] += 1
                    parts[">" + word[-length:]] += 1
    found.update(parts)
    for part, words in parts.items():
        if words > 1:
            found.update(f"{level}{part}" for level in settings.part_levels if words >= level)
    return found


def _evidence(toxic: pd.Series, clean: pd.Series, toxic_all: int, clean_all: int) -> pd.Series:
    """Twice the log-likelihood ratio of an entry that is commoner in toxic documents."""
    total, share = toxic + clean, toxic_all / (toxic_all + clean_all)
    found = 2 * (toxic * np.log(np.maximum(toxic / total / share, 1e-12))
                 + clean * np.log(np.maximum(clean / total / (1 - share), 1e-12)))
    return found.where(toxic / total > 3 * share, 0.0)


def _fit_sample(labelled: DataFrame, settings: ToxicitySettings) -> DataFrame:
    """A bounded sample by a hash of the text, with one document of each group of near copies.

    Near copies share their least shingle, and would lend weight to chance words.
    """
    known = labelled.where("toxic IS NOT NULL AND text IS NOT NULL")
    share = settings.sample_documents / max(known.count(), 1)
    sample = known.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000)

    def least(texts: pd.Series) -> pd.Series:
        return pd.Series([int(found[0] >> np.uint64(1)) if len(found := shingle_set(text, 5)) else 0 for text in texts],
                         dtype="int64")

    sample = sample.select("text", F.col("toxic").cast("int").alias("toxic"), F.pandas_udf(least, "long")("text").alias("group"))
    return materialise(sample.groupBy("group", "toxic").agg(F.min("text").alias("text")))


def suggest_entries(sample: DataFrame, settings: ToxicitySettings) -> pd.DataFrame:
    """`entry` and `evidence` of the entries that mark toxic documents in the sample."""
    totals = {row["toxic"]: row["count"] for row in sample.groupBy("toxic").count().collect()}
    if not totals.get(1) or not totals.get(0):
        return pd.DataFrame({"entry": [], "evidence": []})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            toxic, clean = Counter(), Counter()
            for text, label in zip(batch["text"], batch["toxic"]):
                (toxic if label else clean).update(text_entries(text, settings))
            names = list(toxic.keys() | clean.keys())
            yield pd.DataFrame({"entry": names, "toxic": [toxic[name] for name in names],
                                "clean": [clean[name] for name in names]})

    counted = (sample.mapInPandas(count, "entry string, toxic long, clean long")
               .groupBy("entry").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
               .where("toxic >= 3 AND toxic > clean").toPandas())
    counted["evidence"] = _evidence(counted["toxic"], counted["clean"], totals[1], totals[0])
    strong = counted[counted["evidence"] >= settings.least_evidence]
    return strong.sort_values(["evidence", "entry"], ascending=[False, True]).head(settings.entries)[["entry", "evidence"]]


def _train(hits: list[list[int]], labels: np.ndarray, width: int) -> np.ndarray:
    """Weights of a logistic regression on presence; the last one is the constant."""
    rows = np.repeat(np.arange(len(hits)), [len(found) for found in hits])
    columns = np.concatenate([np.asarray(found, dtype=int) for found in hits]) if len(rows) else np.empty(0, dtype=int)
    weights, moment = np.zeros(width + 1), np.full(width + 1, 1e-6)
    for _ in range(400):
        sums = np.bincount(rows, weights[columns], minlength=len(hits)) + weights[-1]
        error = labels - 1 / (1 + np.exp(-np.clip(sums, -30, 30)))
        slope = np.append(np.bincount(columns, error[rows], minlength=width), error.sum()) - 0.02 * weights
        moment += slope ** 2
        weights += 0.5 * slope / np.sqrt(moment)
    return weights


def fit_toxicity(labelled: DataFrame, settings: ToxicitySettings = ToxicitySettings()) -> dict[str, float]:
    """Weights by entry, and the constant under the empty string.

    `labelled` has `text` and `toxic` (0 or 1); rows where either is null are not used.
    With no toxic or no clean document, or no telling entry, every score is low.
    """
    sample = _fit_sample(labelled, settings)
    entries = suggest_entries(sample, settings)["entry"].tolist()
    if not entries:
        return {"": -5.0}
    number = {entry: place for place, entry in enumerate(entries)}
    find = F.pandas_udf(lambda texts: pd.Series([sorted(number[entry] for entry in text_entries(text, settings)
                                                        if entry in number) for text in texts]), "array<int>")
    hits = [list(row["hits"]) for row in sample.select(find("text").alias("hits")).collect()]
    kinds = {"=": 0, "<": 1, ">": 2}
    voter = np.array([kinds.get(entry[0], 3) * settings.voters_per_kind + place % settings.voters_per_kind
                      for place, entry in enumerate(entries)])
    votes = np.zeros((len(hits), 4 * settings.voters_per_kind), dtype=int)
    for row, found in enumerate(hits):
        votes[row, voter[found]] = 1
    patterns, place, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    model = fit_label_model(patterns, counts.astype(float), correlated=True)
    weights = _train(hits, model.posterior(patterns)[place.ravel()], len(entries))
    return dict(zip(entries, weights.tolist())) | {"": float(weights[-1])}


def score_toxicity(docs: DataFrame, weights: dict[str, float],
                   settings: ToxicitySettings = ToxicitySettings()) -> DataFrame:
    """`docs` with `toxicity` from 0 to 1, replacing such a column; null texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def score(texts: pd.Series) -> pd.Series:
        known = shared.value
        sums = np.array([known[""] + sum(known.get(entry, 0.0) for entry in text_entries(text, settings))
                         for text in texts], dtype=float)
        return pd.Series(1 / (1 + np.exp(-np.clip(sums, -30, 30))))

    return docs.withColumn("toxicity", F.pandas_udf(score, "double")("text"))


def document_toxicity(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Toxicity of every text of the `documents` table, with a fifth of the labels held out."""
    docs = (spark.read.parquet(join_path(corpus_dir, "documents.parquet")).select("doc_id", "text")
            .withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 5 == 0))
    labels = spark.read.parquet(join_path(corpus_dir, "labels.parquet")).select("doc_id", "toxic")
    weights = fit_toxicity(docs.where("NOT held_out").join(labels, "doc_id"))
    return (score_toxicity(docs, weights)
            .select("doc_id", "held_out", F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted")))
