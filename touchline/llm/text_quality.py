"""Text quality without labels: heuristic labellers, a label model and a hashed scorer.

Simple labellers judge the form of a text and may abstain.  A label model learns
from all documents how far each can be trusted, and its posterior labels train a
linear scorer on hashed character trigrams, which then scores every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.config import join_path
from touchline.llm.label_model import ABSTAIN, fit_label_model

#: What each labeller measures, up to where a text is poor or good; between them it abstains.
LABELLERS = {
    "symbol_share": (0.10, 0.05),
    "capital_share": (0.30, 0.12),
    "short_word_share": (0.08, 0.15),
    "distinct_word_share": (0.20, 0.40),
    "repeated_line_share": (0.30, 0.10),
    "sentence_line_share": (0.50, 0.80),
    "words": (5, 30),
}


@dataclass(frozen=True)
class ScorerSettings:
    """The scorer is trained on about `sample_documents` different texts, in `parts` parallel
    parts whose weights are averaged."""

    sample_documents: int = 8000
    parts: int = 6
    epochs: int = 8
    rate: float = 2.0
    hash_bits: int = 16


#: Words of each stretch in which different words are counted.
_STRETCH_WORDS = 200


def distinct_share(words: list[str]) -> float:
    """The share of different words in stretches of equal length over the whole text, so that long texts compare with short ones."""
    stretches = range(0, len(words), _STRETCH_WORDS)
    return sum(len(set(words[start:start + _STRETCH_WORDS])) for start in stretches) / len(words)


def measures(text: str) -> list[float]:
    """The labellers' measures of a text that is not blank, in the order of `LABELLERS`."""
    words, lines = text.split(), [line.strip() for line in text.split("\n") if line.strip()]
    letters = [len(part) for part in ("".join(filter(str.isupper, text)), "".join(filter(str.isalpha, text)))]
    marks = len(text) - sum(map(str.isspace, text)) - sum(map(str.isalnum, text))
    return [marks / len(text), letters[0] / max(letters[1], 1), sum(len(word) <= 3 for word in words) / len(words),
            distinct_share(words), 1 - len(set(lines)) / len(lines),
            sum(line[-1] in ".!?:;\"'" for line in lines) / len(lines), len(words)]


def votes(text: str | None) -> list[int]:
    """1 for a good text, 0 for a poor one or `ABSTAIN`, of each labeller."""
    if not (text or "").strip():
        return [0] * len(LABELLERS)
    found = []
    for value, (poor, good) in zip(measures(text), LABELLERS.values()):
        sign = 1 if good > poor else -1
        found.append(1 if sign * value >= sign * good else 0 if sign * value <= sign * poor else ABSTAIN)
    return found


def trigrams(text: str | None, hash_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashed character trigrams of a text and their weights, of length 1 together."""
    codes = np.frombuffer(f" {text or ''} ".encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64)
    if len(codes) < 3:
        return np.empty(0, dtype=np.int64), np.empty(0)
    keys = (codes[:-2] * np.uint64(0x100000001B3) + codes[1:-1]) * np.uint64(0x100000001B3) + codes[2:]
    counts = np.bincount(((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - hash_bits)).astype(np.int64))
    used = np.flatnonzero(counts)
    weights = np.sqrt(counts[used])
    return used, weights / np.linalg.norm(weights)


def train_scorer(labelled: DataFrame, settings: ScorerSettings) -> np.ndarray:
    """Weights (the last one is the constant) from rows of `text` and `label` from 0 to 1."""
    width = 1 << settings.hash_bits

    def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = [(*trigrams(text, settings.hash_bits), label)
                for batch in batches for text, label in zip(batch["text"], batch["label"])]
        weights, order = np.zeros(width + 1), np.random.Generator(np.random.PCG64(3))
        for epoch in range(settings.epochs):
            for row in order.permutation(len(rows)):
                used, values, label = rows[row]
                error = label - 1 / (1 + np.exp(-np.clip(weights[used] @ values + weights[-1], -30, 30)))
                weights[used] += settings.rate / (1 + epoch) * error * values
                weights[-1] += settings.rate / (1 + epoch) * error * 0.1
        used = np.flatnonzero(weights)
        yield pd.DataFrame({"place": np.append(used, -1), "total": np.append(weights[used] * len(rows), len(rows))})

    # One row for each weight comes to the driver, however many parts there are.
    sums = (labelled.select("text", "label").repartition(settings.parts, F.xxhash64("text"))
            .mapInPandas(train, "place long, total double").groupBy("place").agg(F.sum("total").alias("total"))
            .toPandas().set_index("place")["total"])
    weights, used = np.zeros(width + 1), sums.index[sums.index >= 0]
    weights[used] = sums[used] / max(sums.get(-1, 0), 1)
    return weights


def score_quality(docs: DataFrame, settings: ScorerSettings = ScorerSettings()) -> DataFrame:
    """`docs` with `quality` (0 to 1) and `good` (from 0.5 on), replacing such columns.

    `docs` has `text`.  The label model learns from the votes on all rows, the scorer
    from a sample of the different texts.  A null or blank text has quality 0.
    """
    vote = F.pandas_udf(lambda texts: pd.Series([votes(text) for text in texts]), "array<int>")
    # Equal texts have equal votes, so the different texts of all patterns add up.
    counted = (docs.select("text", vote("text").alias("votes")).groupBy("votes")
               .agg(F.count("*").alias("n"), F.approx_count_distinct("text").alias("different")).toPandas())
    if counted.empty:
        patterns, weights = np.zeros((1, len(LABELLERS)), dtype=int), np.zeros(1)
    else:
        patterns, weights = np.stack(counted["votes"]).astype(int), counted["n"].to_numpy(dtype=float)
    model = fit_label_model(patterns, weights)
    label = F.pandas_udf(lambda texts: pd.Series(model.posterior(np.array([votes(text) for text in texts], dtype=int)
                                                                 .reshape(-1, len(LABELLERS)))), "double")
    share = settings.sample_documents / max(counted["different"].sum(), 1)
    sample = (docs.select("text").where(F.col("text").rlike(r"(?U)\S"))
              .where(F.pmod(F.xxhash64("text"), F.lit(1_000_000_000)) < share * 1_000_000_000).distinct())
    shared = docs.sparkSession.sparkContext.broadcast(
        train_scorer(sample.select("text", label("text").alias("label")), settings))

    def score(text: str | None) -> float:
        if not (text or "").strip():
            return 0.0
        used, values = trigrams(text, settings.hash_bits)
        return float(1 / (1 + np.exp(-np.clip(shared.value[used] @ values + shared.value[-1], -30, 30))))

    scored = F.pandas_udf(lambda texts: pd.Series([score(text) for text in texts], dtype=float), "double")
    return docs.withColumn("quality", scored("text")).withColumn("good", F.col("quality") >= 0.5)


def document_quality(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Quality of every text of the `documents` table."""
    docs = spark.read.parquet(join_path(corpus_dir, "documents.parquet"))
    return score_quality(docs.select("doc_id", "text")).select("doc_id", "quality", "good")
