"""Language identification by rank-order profiles of character n-grams.

Each language has a profile: its most frequent n-grams in order.  A document's own
most frequent n-grams are compared with every profile, and each n-gram counts the
number of places it is out of order.  The language with the least total wins.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.config import join_path

#: The result for a text that is null or has no letters.
UNDETERMINED = "und"


@dataclass(frozen=True)
class ProfileSettings:
    """Profiles hold `profile_size` n-grams of up to `longest` characters.

    They are fitted on about `documents_per_language` different labelled texts of each
    language, picked by a hash, so that copies don't weigh in them.  N-grams are counted by a hash of
    `hash_bits` bits.
    """

    longest: int = 4
    profile_size: int = 2000
    document_size: int = 500
    documents_per_language: int = 2000
    hash_bits: int = 16


def _kinds() -> np.ndarray:
    """For each character of all planes: 2 for a letter, 1 for a combining mark, else 0."""
    kinds = {"L": 2, "M": 1}
    return np.array([kinds.get(unicodedata.category(chr(code))[0], 0) for code in range(sys.maxunicode + 1)], dtype=np.int8)


_KINDS = _kinds()


def _in_words(codes: np.ndarray) -> np.ndarray:
    """Which characters belong to words: letters, and marks that follow a letter."""
    kinds = _KINDS[codes]
    marks = kinds == 1
    if not marks.any():
        return kinds == 2
    bases = np.maximum.accumulate(np.where(marks, 0, np.arange(len(codes))))
    return kinds[bases] == 2


def gram_counts(text: str | None, settings: ProfileSettings) -> np.ndarray | None:
    """How often each hashed n-gram occurs within words, spaces around them included."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    letter = _in_words(codes)
    if not letter.any():
        return None
    codes = np.concatenate(([32], np.where(letter, codes, 32), [32])).astype(np.uint64)
    codes = codes[np.concatenate(([True], (codes[1:] != 32) | (codes[:-1] != 32)))]
    space = codes == 32
    keys = []
    total, inside = np.zeros(len(codes), dtype=np.uint64), np.ones(len(codes), dtype=bool)
    for length in range(1, settings.longest + 1):
        end = len(codes) - length + 1
        if end <= 0:
            break
        total = total[:end] * np.uint64(0x100000001B3) + codes[length - 1:] + np.uint64(1)
        if length > 2:
            inside = inside[:end] & ~space[length - 2:-1]
        else:
            inside = inside[:end]
        used = total[inside & ~space[:end]] if length == 1 else total[inside]
        keys.append((used * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - settings.hash_bits))
    return np.bincount(np.concatenate(keys).astype(np.int64), minlength=1 << settings.hash_bits)


def fit_profiles(labelled: DataFrame, settings: ProfileSettings = ProfileSettings()) -> DataFrame:
    """`lang`, `gram` and `place` (from 0) of each language's most frequent n-grams.

    `labelled` has `text` and `lang`; rows where either is null are not used.
    """
    known = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text")
    sizes = known.groupBy("lang").agg(F.approx_count_distinct("text").alias("documents"))
    pick = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) * F.col("documents")
    sample = (known.join(F.broadcast(sizes), "lang")
              .where(pick < settings.documents_per_language * 1_000_000).select("lang", "text").distinct())

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                total = np.zeros(1 << settings.hash_bits, dtype=np.int64)
                for text in texts:
                    counts = gram_counts(text, settings)
                    if counts is not None:
                        total += counts
                grams = np.flatnonzero(total)
                yield pd.DataFrame({"lang": lang, "gram": grams, "n": total[grams]})

    counts = sample.mapInPandas(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    return (counts.withColumn("place", F.row_number().over(order) - 1)
            .where(F.col("place") < settings.profile_size).select("lang", "gram", "place"))


def identify_languages(docs: DataFrame, profiles: DataFrame,
                       settings: ProfileSettings = ProfileSettings()) -> DataFrame:
    """`docs` with `lang_pred`, `score` and `distance`, replacing columns of those names.

    `score` (0 to 1) is how much closer the best language is than the second.  `distance` (0 to 1) is
    how far the text is from the best language; 1 means that they share no n-gram.  A text
    that is null or has no letters gets `und`, 0 and 1.  When there are no profiles, a text
    with letters gets `und`, 0 and a null distance.  Equal distances go to the first language
    by name.
    """
    fitted = profiles.orderBy("lang", "place").toPandas()
    names = sorted(fitted["lang"].unique())
    places = np.full((len(names), 1 << settings.hash_bits), settings.profile_size, dtype=np.int32)
    places[fitted["lang"].map(names.index).to_numpy(dtype=int), fitted["gram"].to_numpy(dtype=int)] = fitted["place"]
    shared = docs.sparkSession.sparkContext.broadcast(places)

    def identify(text: str | None) -> tuple[str, float, float | None]:
        counts = gram_counts(text, settings)
        if counts is None:
            return UNDETERMINED, 0.0, 1.0
        if not names:
            return UNDETERMINED, 0.0, None
        grams = np.flatnonzero(counts)
        grams = grams[np.argsort(-counts[grams], kind="stable")[:settings.document_size]]
        away = np.abs(shared.value[:, grams] - np.arange(len(grams))).sum(axis=1)
        order = np.argsort(away, kind="stable")
        distance = float(away[order[0]] / (len(grams) * settings.profile_size))
        if len(names) == 1:
            return names[0], 1.0, distance
        best, second = away[order[:2]]
        return names[order[0]], float((second - best) / second) if second else 0.0, distance

    @F.pandas_udf("lang_pred string, score double, distance double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([identify(text) for text in texts], columns=["lang_pred", "score", "distance"])

    kept = [name for name in docs.columns if name not in ("lang_pred", "score", "distance", "_language")]
    return docs.withColumn("_language", predict("text")).select(*kept, "_language.*")


def document_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predicted language of the whole `documents` table, with a quarter held out of the fit."""
    docs = spark.read.parquet(join_path(corpus_dir, "documents.parquet")).select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    found = identify_languages(docs.select("doc_id", "held_out", "text"), fit_profiles(docs.where("NOT held_out")))
    return found.select("doc_id", "held_out", "lang_pred", "score")
