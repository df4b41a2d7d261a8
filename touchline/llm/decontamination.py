"""Benchmark passages in training documents, found by spaced-seed hashing.

A seed is a hash of a window of words that leaves out the positions a fixed mask
ignores, so a window still matches when a word there was replaced.  Documents are
first screened against a bitmap of the benchmark's seeds, whose size is fixed.
Windows that pass are joined with the seeds, and the words around each hit are
compared along the same alignment.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.config import join_path
from touchline.llm.words import mix, word_hashes
from touchline.sources.sinks import materialise

#: Bits of the screening bitmap: 2 MB, whatever the size of the benchmark.
BITMAP_BITS = 1 << 24
_PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


@dataclass(frozen=True)
class OverlapSettings:
    """An overlap counts from `min_words` equal words on, or `min_share` of a shorter item.

    A replaced word costs `penalty` equal words, so an overlap ends where
    replacements outweigh what follows.  Items shorter than all masks are found where all their words
    stand unchanged; those of fewer than `least_item_words` are too common to tell a copy and are not sought.
    """

    masks: tuple[str, ...] = ("11011011", "1110100011", "1100101011")
    min_words: int = 13
    min_share: float = 0.8
    penalty: float = 1.0
    context_words: int = 40
    least_item_words: int = 4

    def item_masks(self, words: int) -> tuple[str, ...]:
        """The masks for an item of so many words."""
        if words >= min(map(len, self.masks)):
            return self.masks
        return ("1" * words,) if words >= self.least_item_words else ()


def plain_words(text: str | None) -> np.ndarray:
    """Hashes of the words without case and ASCII punctuation."""
    return word_hashes((text or "").lower().encode("utf-8", "surrogatepass").translate(None, _PUNCTUATION))


def _seeds(words: np.ndarray, masks: tuple[str, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of all masked windows."""
    places, hashes = [], []
    for mask in masks:
        count = len(words) - len(mask) + 1
        if count > 0:
            total = np.full(count, int(mask, 2), dtype=np.uint64)
            for offset, used in enumerate(mask):
                if used == "1":
                    total = total * np.uint64(0xD6E8FEB86659FD93) + words[offset:offset + count]
            places.append(np.arange(count))
            hashes.append(mix(total))
    if not places:
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.uint64)
    return np.concatenate(places), np.concatenate(hashes)


def benchmark_seeds(items: DataFrame, settings: OverlapSettings) -> DataFrame:
    """`seed`, `item_id`, `item_at` and `item_words` (its length) of every masked window of the benchmark."""

    def seed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for item_id, text in zip(batch["item_id"], batch["text"]):
                words = plain_words(text)
                places, hashes = _seeds(words, settings.item_masks(len(words)))
                yield pd.DataFrame({"seed": hashes.view(np.int64), "item_id": item_id, "item_at": places, "item_words": len(words)})

    return (items.where("item_id IS NOT NULL").select("item_id", "text")
            .mapInPandas(seed, "seed long, item_id long, item_at long, item_words long"))


def _bitmap(seeds: DataFrame) -> np.ndarray:
    """The seeds' bits; at most one row for each bit comes to the driver."""
    bits = seeds.select(F.pmod("seed", F.lit(BITMAP_BITS)).cast("int").alias("bit")).distinct().toPandas()
    flags = np.zeros(BITMAP_BITS, dtype=bool)
    flags[bits["bit"].to_numpy(dtype=np.int64)] = True
    return np.packbits(flags, bitorder="little")


def _suspects(docs: DataFrame, seeds: DataFrame, settings: OverlapSettings) -> DataFrame:
    """Stretches of documents around windows that pass the bitmap, with those windows."""
    shared = docs.sparkSession.sparkContext.broadcast(_bitmap(seeds))
    widest = max(map(len, settings.masks))
    # Short items have masks of their own; documents are hashed with those that the benchmark has.
    short = seeds.where(F.col("item_words") < min(map(len, settings.masks))).select("item_words").distinct().collect()
    masks = settings.masks + tuple(mask for row in sorted(short) for mask in settings.item_masks(row["item_words"]))

    def screen(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bitmap = shared.value
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                words = plain_words(text)
                places, hashes = _seeds(words, masks)
                bits = (hashes % np.uint64(BITMAP_BITS)).astype(np.int64)
                passed = np.flatnonzero(bitmap[bits >> 3] >> (bits & 7).astype(np.uint8) & 1)
                passed = passed[np.argsort(places[passed], kind="stable")]
                at, found = places[passed], hashes[passed].view(np.int64)
                gaps = np.flatnonzero(np.diff(at) > 2 * settings.context_words) + 1
                for near, own in zip(np.split(at, gaps), np.split(found, gaps)):
                    if len(near):
                        start = max(0, near[0] - settings.context_words)
                        stretch = words[start:near[-1] + widest + settings.context_words]
                        rows.append((doc_id, start, stretch.tobytes(), near - start, own))
            yield pd.DataFrame(rows, columns=["doc_id", "start", "words", "places", "seeds"])

    return (docs.where("doc_id IS NOT NULL").select("doc_id", "text")
            .mapInPandas(screen, "doc_id long, start long, words binary, places array<long>, seeds array<long>"))


def best_run(equal: np.ndarray, penalty: float) -> tuple[int, int]:
    """Start and end of the run with the most equal words, less the penalties."""
    total = np.concatenate(([0.0], np.cumsum(np.where(equal, 1.0, -penalty))))
    lowest = np.minimum.accumulate(total)
    end = int(np.argmax(total - lowest))
    return int(np.argmin(total[:end + 1])), end


def benchmark_overlaps(docs: DataFrame, items: DataFrame,
                       settings: OverlapSettings = OverlapSettings()) -> DataFrame:
    """The longest overlap of each document with each benchmark item it repeats.

    `docs` has `doc_id` and `text`, `items` has `item_id` and `text`; other columns are
    ignored.  Returns `doc_id`, `item_id`, `doc_word` (where the overlap starts),
    `item_word`, `length` and `equal_words`.  Null and empty texts, items of
    fewer than `least_item_words` words and rows without an id overlap with nothing.
    """

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for row in batch.itertuples(index=False):
                words, item = np.frombuffer(row.words, np.uint64), np.frombuffer(row.item, np.uint64)
                low, high = max(0, -row.shift), min(len(words), len(item) - row.shift)
                equal = words[low:high] == item[low + row.shift:high + row.shift]
                first, end = best_run(equal, settings.penalty)
                same = int(equal[first:end].sum())
                if same >= min(settings.min_words, settings.min_share * len(item)):
                    rows.append((row.doc_id, row.item_id, row.start + low + first,
                                 low + first + row.shift, end - first, same))
            yield pd.DataFrame(rows, columns=["doc_id", "item_id", "doc_word", "item_word", "length", "equal_words"])

    def hash_item(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"item_id": batch["item_id"],
                                "item": [plain_words(text).tobytes() for text in batch["text"]]})

    seeds = materialise(benchmark_seeds(items, settings))
    suspects = materialise(_suspects(docs, seeds, settings))
    hits = suspects.select("doc_id", "start", F.explode(F.arrays_zip("places", "seeds")).alias("hit"))
    aligned = (hits.join(seeds, F.col("hit.seeds") == F.col("seed"))
               .select("doc_id", "start", "item_id", (F.col("item_at") - F.col("hit.places")).alias("shift"))
               .distinct())
    whole_items = (items.where("item_id IS NOT NULL").select("item_id", "text")
                   .mapInPandas(hash_item, "item_id long, item binary"))
    sides = aligned.join(suspects.select("doc_id", "start", "words"), ["doc_id", "start"]).join(whole_items, "item_id")
    overlaps = sides.mapInPandas(compare, "doc_id long, item_id long, doc_word long, item_word long, "
                                          "length long, equal_words long")
    longest = F.struct("equal_words", -F.col("length"), -F.col("doc_word"), -F.col("item_word"))
    best = F.max_by(F.struct("doc_word", "item_word", "length", "equal_words"), longest)
    return overlaps.groupBy("doc_id", "item_id").agg(best.alias("best")).select("doc_id", "item_id", "best.*")


def without_benchmark_text(docs: DataFrame, items: DataFrame,
                           settings: OverlapSettings = OverlapSettings()) -> DataFrame:
    """The documents that repeat no benchmark item, unchanged."""
    leaked = benchmark_overlaps(docs, items, settings).select("doc_id").distinct()
    return docs.join(leaked, "doc_id", "left_anti")


def benchmark_leaks(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Every overlap of the `documents` table with the `benchmark` table."""
    return benchmark_overlaps(spark.read.parquet(join_path(corpus_dir, "documents.parquet")),
                              spark.read.parquet(join_path(corpus_dir, "benchmark.parquet")))
