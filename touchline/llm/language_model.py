"""An interpolated modified Kneser-Ney word model, counted in Spark and scored from mapped files.

Words are numbered in the order of their 64-bit hashes.  Below each word stand the words that
follow it, in order, and below each such pair the words that follow the pair; so a pair or a run
of three words needs no hash of its own.  All of it is cut into ranges of words.  Tasks count runs
and send sorted counts to the run's range, each range is merged into files in a folder that all
machines mount, and scoring tasks map these files into memory.

A text is its words and one closing mark; all unknown words together are one more
word of the vocabulary.  The longest context is two words.
"""

from __future__ import annotations

import mmap
import os
import uuid
from collections import OrderedDict
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.config import join_path, scratch_folder
from touchline.llm.words import word_hashes
from touchline.sources.sinks import shuffles_freed

#: The hash of the closing mark of each text.
_END = np.uint64(1)
#: Words that a task looks up at once, and words whose runs it counts before it sends the counts on.
_CHUNK_WORDS, _HELD_WORDS = 400_000, 2_000_000
#: Characters of text for each range, which bounds what one merging task holds.
_RANGE_CHARACTERS = 16_000_000
#: Files that a worker keeps mapped at a time.
_OPEN_FILES = 256

_COUNTED = "part int, parents binary, words binary, counts binary"


def _chunks(texts: Iterator[pd.Series]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The word hashes of texts one after another, and the place of each end."""
    words, count = [], 0
    for batch in texts:
        for text in batch:
            words.append(np.append(word_hashes(text), _END))
            count += len(words[-1])
            if count >= _CHUNK_WORDS:
                yield np.concatenate(words), np.cumsum([len(own) for own in words]) - 1
                words, count = [], 0
    if words:
        yield np.concatenate(words), np.cumsum([len(own) for own in words]) - 1


def _save(folder: str, name: str, values: np.ndarray) -> None:
    """Write an array in one step, so that a repeated task does no harm."""
    part = os.path.join(folder, f".{name}-{uuid.uuid4().hex}.npy")
    np.save(part, values)
    os.replace(part, os.path.join(folder, name + ".npy"))


def _packed(values: np.ndarray) -> bytes:
    """Numbers below 2 ** 32 by their first bytes, then their second ones and so on, which Spark compresses well."""
    return values.astype(np.uint32).view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpacked(blocks: pd.Series) -> list[np.ndarray]:
    planes = (np.frombuffer(block, np.uint8).reshape(4, -1) for block in blocks)
    return [np.ascontiguousarray(own.T).view(np.uint32).ravel().astype(np.int64) for own in planes]


def _narrow(counts: np.ndarray) -> np.ndarray:
    """The counts in the smallest type that holds them."""
    return counts.astype(np.min_scalar_type(int(counts.max(initial=0))))


def _times(counts: np.ndarray) -> list[int]:
    """How many counts are 1, 2, 3 and 4, and how many are 3 or more."""
    return [int((counts == number).sum()) for number in (1, 2, 3, 4)] + [int((counts >= 3).sum())]


def discounts(times: np.ndarray) -> np.ndarray:
    """What to take off counts of 0, 1, 2 and 3 or more, from how often 1 to 4 occur."""
    one, two, three, four = (max(float(number), 1.0) for number in times[:4])
    share = one / (one + 2 * two)
    found = [1 - 2 * share * two / one, 2 - 3 * share * three / two, 3 - 4 * share * four / three]
    return np.array([0.0] + [min(max(value, 0.1), number - 0.1) for number, value in enumerate(found, 1)])


def _order(keys: np.ndarray) -> np.ndarray:
    """The places of numbers from 0 in rising order; numpy sorts numbers far faster than it sorts their places."""
    bits = len(keys).bit_length()
    if int(keys.max(initial=0)) >> (63 - bits):
        return np.argsort(keys, kind="stable")
    return np.sort(keys << bits | np.arange(len(keys))) & ((1 << bits) - 1)


def _distinct(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different ones of numbers from -1 in rising order, and where each number stands among them."""
    order = _order(numbers + 1)
    ordered = numbers[order]
    first = np.concatenate((np.ones(len(ordered[:1]), dtype=bool), ordered[1:] != ordered[:-1]))
    back = np.empty(len(numbers), dtype=np.int64)
    back[order] = np.cumsum(first) - 1
    return ordered[first], back


def _place_in(values: np.ndarray, low: np.ndarray, high: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where each wanted value stands in its own sorted stretch of `values`, or -1."""
    found = np.full(len(wanted), -1)
    asked = np.flatnonzero(low < high)
    low, high, wanted = low[asked], high[asked] - 1, wanted[asked]
    sought = np.minimum(wanted, np.iinfo(values.dtype).max).astype(values.dtype)
    places, live = low.copy(), np.arange(len(asked))
    while len(live):
        rest = np.flatnonzero(low < high)
        if len(rest) < len(live):
            places[live] = low
            live, low, high, sought = live[rest], low[rest], high[rest], sought[rest]
        middle = (low + high) >> 1
        less = values[middle] < sought
        low, high = np.where(less, middle + 1, low), np.where(less, high, middle)
    same = values[places] == wanted
    found[asked[same]] = places[same]
    return found


def _earlier(values: np.ndarray, ends: np.ndarray, first: int) -> np.ndarray:
    """The value before each one in its text, and `first` for the first of each text."""
    found = np.concatenate(([first], values[:-1]))
    found[ends[:-1] + 1] = first
    return found


def _stretches(parts: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Each of the sorted parts with its places."""
    found, begins = np.unique(parts, return_index=True)
    for part, begin, end in zip(found.tolist(), begins, [*begins[1:], len(parts)]):
        yield part, slice(begin, end)


@dataclass
class WordModel:
    """A fitted model: where its arrays lie and its totals.

    `starts`, `pair_starts` and `triple_starts` have the number of the first word, pair and run of three of each
    range.  What stands before the first word of a text has the number after the last word.
    """

    folder: str
    bits: int
    tokens: int
    starts: np.ndarray
    pair_starts: np.ndarray = field(default_factory=lambda: np.zeros(1, dtype=np.int64))
    triple_starts: np.ndarray = field(default_factory=lambda: np.zeros(1, dtype=np.int64))
    triple_discounts: np.ndarray = field(default_factory=lambda: np.zeros(4))
    pair_discounts: np.ndarray = field(default_factory=lambda: np.zeros(4))
    word_discounts: np.ndarray = field(default_factory=lambda: np.zeros(4))
    spare: float = 1.0
    _maps: OrderedDict = field(default_factory=OrderedDict)
    _layouts: dict = field(default_factory=dict)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_maps": OrderedDict(), "_layouts": {}}

    @property
    def vocabulary(self) -> int:
        return int(self.starts[-1])

    @property
    def pairs(self) -> int:
        return int(self.pair_starts[-1])

    @property
    def context_starts(self) -> np.ndarray:
        """`starts`, with the start of a text in the last range."""
        return np.append(self.starts[:-1], self.starts[-1] + 1)

    def array(self, name: str) -> np.ndarray:
        if name in self._maps:
            self._maps.move_to_end(name)
        else:
            path = os.path.join(self.folder, name + ".npy")
            if name in self._layouts:  # reading a file's header takes longer than mapping it, and so does `np.memmap`
                with open(path, "rb") as file:
                    mapped = np.ndarray(buffer=mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ), **self._layouts[name])
            else:
                mapped = np.load(path, mmap_mode="r")
                if isinstance(mapped, np.memmap):
                    self._layouts[name] = {"dtype": mapped.dtype, "offset": mapped.offset, "shape": mapped.shape}
            self._maps[name] = mapped.view(np.ndarray)
            if len(self._maps) > _OPEN_FILES:
                self._maps.popitem(last=False)
        return self._maps[name]

    def numbers(self, words: np.ndarray) -> np.ndarray:
        """The number of each word in the vocabulary, or -1."""
        wanted, back = np.unique(words, return_inverse=True)
        found = np.full(len(wanted), -1)
        for part, own in _stretches((wanted >> np.uint64(64 - self.bits)).astype(np.int64)):
            if self.starts[part] < self.starts[part + 1]:
                keys = self.array(f"word-keys-{part}")
                at = np.minimum(np.searchsorted(keys, wanted[own]), len(keys) - 1)
                found[own] = np.where(keys[at] == wanted[own], at + self.starts[part], -1)
        return found[back]

    def _followers(self, kind: str, contexts: np.ndarray, words: np.ndarray, starts: np.ndarray,
                   own_starts: np.ndarray, values: str | None = None) -> np.ndarray:
        """The number of each word below its context (or its value in the array `values`), or -1 (or 0) where it is missing.

        The contexts rise, apart from those that are -1.
        """
        found = np.full(len(contexts), 0 if values else -1)
        asked = np.flatnonzero((contexts >= 0) & (words >= 0))
        contexts, words = contexts[asked], words[asked]
        for part, own in _stretches(np.searchsorted(starts, contexts, side="right") - 1):
            if own_starts[part] == own_starts[part + 1]:
                continue
            at, ends = contexts[own] - starts[part], self.array(f"{kind}-ends-{part}")
            low = np.where(at > 0, ends[np.maximum(at - 1, 0)], 0).astype(np.int64)
            places = _place_in(self.array(f"{kind}-words-{part}"), low, ends[at].astype(np.int64), words[own])
            known = np.flatnonzero(places >= 0)
            places = places[known]
            found[asked[own][known]] = self.array(f"{values}-{part}")[places] if values else places + own_starts[part]
        return found

    def pair_numbers(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The number of each pair of words, or -1 where it or one of its words is unknown; first words rise."""
        return self._followers("pair", left, right, self.context_starts, self.pair_starts)

    def triple_counts(self, pairs: np.ndarray, words: np.ndarray) -> np.ndarray:
        """How often each word follows a pair; pairs rise, apart from unknown ones."""
        return self._followers("triple", pairs, words, self.pair_starts, self.triple_starts, "triple-counts")

    def values(self, names: list[str], numbers: np.ndarray, starts: np.ndarray, filled: np.ndarray) -> np.ndarray:
        """A row for each named array with its values at rising numbers; 0 for -1, wherever it stands, and in ranges where `filled` doesn't rise."""
        found = np.zeros((len(names), len(numbers)), dtype=np.int64)
        known = np.flatnonzero(numbers >= 0)
        numbers = numbers[known]
        for part, own in _stretches(np.searchsorted(starts, numbers, side="right") - 1):
            for row, name in enumerate(names if filled[part] < filled[part + 1] else []):
                found[row, known[own]] = self.array(f"{name}-{part}")[numbers[own] - starts[part]]
        return found

    def word_counts(self, numbers: np.ndarray) -> np.ndarray:
        """How often each word occurs; 0 for -1."""
        distinct, back = _distinct(numbers)
        return self.values(["word-counts"], distinct, self.starts, self.starts)[0][back]

    def before(self, numbers: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The word before each one; the start of a text has the number after the last word."""
        return _earlier(numbers, ends, self.vocabulary)

    def runs(self, numbers: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The different words, where each word and the one before it stand among them, and the same words' pairs.

        The start of a text is the last of the words.  The pairs are the numbers of the different pairs of neighbours, in the
        order of their words, with -1 for an unknown one, and the place of each word's pair among them.
        """
        distinct, places = _distinct(np.append(numbers, self.vocabulary))
        places, start = places[:-1], places[-1]
        before = _earlier(places, ends, start)
        neighbours, pairs = _distinct(before * len(distinct) + places)
        left, right = np.divmod(neighbours, len(distinct))
        return distinct, places, before, self.pair_numbers(distinct[left], distinct[right]), pairs

    def pairs_before(self, numbers: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The pair that ends before each word; -1 for the first word of a text."""
        *_, found, pairs = self.runs(numbers, ends)
        return _earlier(found[pairs], ends, -1)

    def log_probabilities(self, numbers: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """log10 of each word's probability after the two words before it."""
        if not self.pairs:
            return np.full(len(numbers), -np.log10(self.vocabulary + 1))
        rights = lambda kind: [f"{kind}-rights-{number}" for number in (1, 2, 3)]
        # Different words, pairs and runs of three are looked up once.
        distinct, places, before, found, pairs = self.runs(numbers, ends)
        widths = self.values(["word-lefts"], distinct[:-1], self.starts, self.starts)[0]
        alone = ((widths - self.word_discounts[np.minimum(widths, 3)]) / self.pairs + self.spare / (self.vocabulary + 1))[places]
        seen, *follow = self.values(["word-middles", *rights("word")], distinct, self.context_starts, self.pair_starts)
        seen, taken = seen[before], (self.pair_discounts[1:] @ np.stack(follow))[before]
        counts, times = self.values(["pair-widths", "pair-counts"], found, self.pair_starts, self.pair_starts)
        follow = self.values(rights("pair"), found, self.pair_starts, self.triple_starts)
        counts = counts[pairs]
        after_one = np.where(seen > 0, (counts - self.pair_discounts[np.minimum(counts, 3)] + taken * alone)
                             / np.maximum(seen, 1), alone)
        # The first word of a text has no pair before it: a place after the last pair, where nothing was seen.
        earlier = _earlier(pairs, ends, len(found))
        seen, taken = np.append(times, 0)[earlier], np.append(self.triple_discounts[1:] @ follow, 0.0)[earlier]
        triples, back = _distinct(earlier * len(distinct) + places)
        pair, word = np.divmod(triples, len(distinct))
        counts = self.triple_counts(np.append(found, -1)[pair], distinct[word])[back]
        after_two = (counts - self.triple_discounts[np.minimum(counts, 3)] + taken * after_one) / np.maximum(seen, 1)
        return np.log10(np.where(seen > 0, after_two, after_one))


def _mounted(folder: str) -> str:
    """The path of a folder that every machine mounts."""
    scheme, _, path = folder.rpartition(":")
    if scheme not in ("", "file"):
        raise ValueError("the word model needs spark.checkpoint.dir, or its folder, on a file system "
                         f"that every machine mounts; {folder} can't be mapped into memory")
    return "/" + path.lstrip("/")


def _by_range(parents: np.ndarray, words: np.ndarray, counts: np.ndarray, starts: np.ndarray) -> pd.DataFrame:
    """A row for each range that has some of the sorted parents; within it they are sent as differences."""
    rows = []
    for part, own in _stretches(np.searchsorted(starts, parents, side="right") - 1):
        steps = np.diff(parents[own] - starts[part], prepend=0)
        rows.append((part, _packed(steps), _packed(words[own]), _packed(counts[own])))
    return pd.DataFrame(rows, columns=["part", "parents", "words", "counts"])


def _merged(blocks: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different runs of a range in order: parent (counted from the range's first), word and count."""
    parents = np.concatenate([np.cumsum(steps) for steps in _unpacked(blocks["parents"])])
    keys = parents << 32 | np.concatenate(_unpacked(blocks["words"]))
    counts = np.concatenate(_unpacked(blocks["counts"]))
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate(([len(keys) > 0], keys[1:] != keys[:-1])))
    keys = keys[first]
    return keys >> 32, keys & 0xFFFFFFFF, np.add.reduceat(counts, first) if len(first) else counts


def fit_word_model(texts: DataFrame, folder: str | None = None, range_characters: int = _RANGE_CHARACTERS) -> WordModel:
    """Count the column `text` of all rows; null texts count as empty.

    The arrays go to a new folder below `folder`, else below the session's checkpoint folder.
    """
    spark = texts.sparkSession
    folder = _mounted(join_path(folder, uuid.uuid4().hex) if folder else scratch_folder(spark, "word-model"))
    os.makedirs(folder)
    texts = texts.select("text")
    size = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    bits = max(3, int(np.ceil(np.log2(max(size, 1) / range_characters))))
    with shuffles_freed(spark):
        model = _count_words(texts, folder, bits)
        if model.tokens:
            _count_pairs(texts, model)
            _count_triples(texts, model)
    return model


def _starts(sizes: pd.DataFrame, column: str, ranges: int) -> np.ndarray:
    """The number of the first entry of each range, and the number of all."""
    return np.concatenate(([0], np.cumsum(sizes.set_index("part")[column].reindex(range(ranges), fill_value=0))))


def _count_words(texts: DataFrame, folder: str, bits: int) -> WordModel:
    """Number the different words and count each."""
    half = np.uint64(0xFFFFFFFF)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for words, _ in _chunks(batch["text"] for batch in batches):
            keys, counts = np.unique(words, return_counts=True)
            parts = (keys >> np.uint64(64 - bits)).astype(np.int64)
            yield pd.DataFrame([(part, _packed(keys[own] >> np.uint64(32)), _packed(keys[own] & half), _packed(counts[own]))
                                for part, own in _stretches(parts)], columns=["part", "parents", "words", "counts"])

    def merge(blocks: pd.DataFrame) -> pd.DataFrame:
        part = blocks["part"].iloc[0]
        upper, lower, counts = (np.concatenate(_unpacked(blocks[name])) for name in ("parents", "words", "counts"))
        keys, back = np.unique(upper.astype(np.uint64) << np.uint64(32) | lower.astype(np.uint64), return_inverse=True)
        sums = np.bincount(back, weights=counts).astype(np.int64)
        _save(folder, f"word-keys-{part}", keys)
        _save(folder, f"word-counts-{part}", _narrow(sums))
        return pd.DataFrame({"part": [part], "words": [len(keys)], "tokens": [sums.sum()]})

    sizes = (texts.mapInPandas(count, _COUNTED).groupBy("part")
             .applyInPandas(merge, "part int, words long, tokens long").toPandas())
    model = WordModel(folder, bits, int(sizes["tokens"].sum()), _starts(sizes, "words", 1 << bits))
    if model.vocabulary >= 2 ** 32 - 1:
        raise ValueError("the word model numbers at most 2 ** 32 - 2 different words")
    return model


def _count_runs(texts: DataFrame, model: WordModel, kind: str, starts: np.ndarray,
                contexts: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> pd.DataFrame:
    """Count each word below its context and save each range's followers; returns a row of totals for each range."""
    folder = model.folder

    def sent(runs: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pd.DataFrame]:
        parents, words = (np.concatenate(own) for own in zip(*runs))
        runs.clear()
        for begin in range(0, int(starts[-1]), 1 << 31):  # contexts that fit 64 bits together with a word
            own = slice(None) if starts[-1] <= 1 << 31 else (parents >= begin) & (parents < begin + (1 << 31))
            keys = np.sort(parents[own] - begin << 32 | words[own])
            first = np.flatnonzero(np.concatenate(([len(keys) > 0], keys[1:] != keys[:-1])))
            yield _by_range((keys[first] >> 32) + begin, keys[first] & 0xFFFFFFFF, np.diff(first, append=len(keys)), starts)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        runs, held = [], 0
        for words, ends in _chunks(batch["text"] for batch in batches):
            numbers = model.numbers(words)
            parents = contexts(numbers, ends)
            runs.append((parents[parents >= 0], numbers[parents >= 0]))
            held += len(numbers)
            if held >= _HELD_WORDS:
                yield from sent(runs)
                held = 0
        if runs:
            yield from sent(runs)

    def merge(blocks: pd.DataFrame) -> pd.DataFrame:
        part = int(blocks["part"].iloc[0])
        parents, words, counts = _merged(blocks)
        width = int(starts[part + 1] - starts[part])
        _save(folder, f"{kind}-ends-{part}", _narrow(np.cumsum(np.bincount(parents, minlength=width))))
        _save(folder, f"{kind}-words-{part}", _narrow(words))
        _save(folder, f"{kind}-counts-{part}", _narrow(counts))
        if kind == "triple":
            for number in (1, 2, 3):
                _save(folder, f"pair-rights-{number}-{part}", _narrow(np.bincount(parents[np.minimum(counts, 3) == number], minlength=width)))
        return pd.DataFrame({"part": [part], "runs": [len(words)], "times": [_times(counts)]})

    return (texts.mapInPandas(count, _COUNTED).groupBy("part")
            .applyInPandas(merge, "part int, runs long, times array<long>").toPandas())


def _ranges(spark: SparkSession, model: WordModel) -> DataFrame:
    """A row for each range, in tasks of their own."""
    return spark.range(0, 1 << model.bits, 1, 1 << model.bits)


def _count_pairs(texts: DataFrame, model: WordModel) -> None:
    """Number the pairs of neighbours, and count the different words before each word."""
    ranges = 1 << model.bits
    model.pair_starts = _starts(_count_runs(texts, model, "pair", model.context_starts, model.before), "runs", ranges)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in (part for batch in batches for part in batch["id"]):
            if model.pair_starts[part] < model.pair_starts[part + 1]:
                words, counts = np.unique(model.array(f"pair-words-{part}"), return_counts=True)
                yield _by_range(words.astype(np.int64), words * 0, counts, model.starts)

    def merge(blocks: pd.DataFrame) -> pd.DataFrame:
        part = int(blocks["part"].iloc[0])
        _, _, lefts = _merged(blocks)  # every word of the range has one before it
        _save(model.folder, f"word-lefts-{part}", _narrow(lefts))
        return pd.DataFrame({"times": [_times(lefts)]})

    found = (_ranges(texts.sparkSession, model).mapInPandas(count, _COUNTED).groupBy("part")
             .applyInPandas(merge, "times array<long>").toPandas())
    times = np.sum(np.stack(found["times"]), axis=0)
    model.word_discounts = discounts(times)
    model.spare = float(model.word_discounts[1:] @ times[[0, 1, 4]] / model.pairs)


def _count_triples(texts: DataFrame, model: WordModel) -> None:
    """Count runs of three words, and the different words before each pair."""
    ranges = 1 << model.bits
    found = _count_runs(texts, model, "triple", model.pair_starts, model.pairs_before)
    model.triple_starts = _starts(found, "runs", ranges)
    if len(found):
        model.triple_discounts = discounts(np.sum(np.stack(found["times"]), axis=0))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """How many runs of three end in each pair, from the runs of a range; a range with pairs always sends itself a row."""
        for part in (part for batch in batches for part in batch["id"]):
            if model.pair_starts[part] < model.pair_starts[part + 1]:
                yield pd.DataFrame({"part": [part], "parents": [b""], "words": [b""], "counts": [b""]})
            if model.triple_starts[part] < model.triple_starts[part + 1]:
                followers = np.diff(model.array(f"triple-ends-{part}").astype(np.int64), prepend=0)
                middle = np.repeat(model.array(f"pair-words-{part}").astype(np.int64), followers)
                keys, counts = np.unique(middle << 32 | model.array(f"triple-words-{part}"), return_counts=True)
                pairs = model.pair_numbers(keys >> 32, keys & 0xFFFFFFFF)
                yield _by_range(pairs, pairs * 0, counts, model.pair_starts)

    def merge(blocks: pd.DataFrame) -> pd.DataFrame:
        """Save how many words come before each pair of a range, and what that gives for the pairs' first words."""
        part = int(blocks["part"].iloc[0])
        pairs, _, counts = _merged(blocks)
        widths = np.zeros(int(model.pair_starts[part + 1] - model.pair_starts[part]), dtype=np.int64)
        widths[pairs] = counts
        followers = np.diff(model.array(f"pair-ends-{part}").astype(np.int64), prepend=0)
        first = np.repeat(np.arange(len(followers)), followers)
        if part == ranges - 1:  # nothing comes before the start of a text, so its pairs keep their counts
            begins = first == len(followers) - 1
            widths[begins] = model.array(f"pair-counts-{part}")[begins]
        _save(model.folder, f"pair-widths-{part}", _narrow(widths))
        _save(model.folder, f"word-middles-{part}", _narrow(np.bincount(first, weights=widths, minlength=len(followers)).astype(np.int64)))
        for number in (1, 2, 3):
            rights = np.bincount(first[np.minimum(widths, 3) == number], minlength=len(followers))
            _save(model.folder, f"word-rights-{number}-{part}", _narrow(rights))
        return pd.DataFrame({"times": [_times(widths)]})

    found = (_ranges(texts.sparkSession, model).mapInPandas(count, _COUNTED).groupBy("part")
             .applyInPandas(merge, "times array<long>").toPandas())
    model.pair_discounts = discounts(np.sum(np.stack(found["times"]), axis=0))


def score_texts(docs: DataFrame, model: WordModel) -> DataFrame:
    """`docs` (with `text`) and `n_tokens`, `n_known`, `base_score` and `score` of each text, replacing such columns.

    `score` is the model's log10 probability of the text, and `base_score` that of
    single words with one added to each count.  A null text counts as empty: its
    closing mark alone.  With an empty model all words are unknown.
    """
    @F.pandas_udf("n_tokens long, n_known long, base_score double, score double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for words, ends in _chunks(iter([batch])):
                numbers = model.numbers(words)
                counts = model.word_counts(numbers)
                base = np.log10((counts + 1) / (model.tokens + model.vocabulary + 1))
                first = np.concatenate(([0], ends[:-1] + 1))
                rows.append(pd.DataFrame({
                    "n_tokens": ends - first + 1, "n_known": np.add.reduceat((counts > 0).astype(np.int64), first),
                    "base_score": np.add.reduceat(base, first),
                    "score": np.add.reduceat(model.log_probabilities(numbers, ends), first)}))
            yield pd.concat(rows, ignore_index=True) if rows else pd.DataFrame(
                {"n_tokens": [], "n_known": [], "base_score": [], "score": []})

    kept = [name for name in docs.columns if name.lower() not in ("n_tokens", "n_known", "base_score", "score", "_scores")]
    return docs.withColumn("_scores", score("text")).select(*kept, "_scores.*")


def document_log_probabilities(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Word-model scores of the whole `documents` table, with a seventh held out of the counts."""
    docs = (spark.read.parquet(join_path(corpus_dir, "documents.parquet")).select("doc_id", "text")
            .withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 7 == 2))
    model = fit_word_model(docs.where("NOT held_out"))
    return (score_texts(docs, model).withColumn("train_tokens", F.lit(model.tokens))
            .select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"))
