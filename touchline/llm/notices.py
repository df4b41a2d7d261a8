"""License notices in documents, found even where they are misspelt.

A notice with at most k edits holds at least one of its k + 1 parts unchanged.  All parts of
all notices are searched at once; around each hit, bounded-error matching confirms the
notice, counts its edits and gives its span.

Texts are compared as words: runs of letters and digits, with `A` to `Z` lower-cased and
every other ASCII character taken as a gap.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.config import join_path


@dataclass(frozen=True)
class Notice:
    """The words of a notice, lower-cased, and the most edits (characters added, left out or changed).

    Words of fewer than `fixed_letters` letters must stand unchanged, so that an edit doesn't make `mit` of `it`.
    """

    label: str
    text: str
    edits: int = 0
    fixed_letters: int = 5


#: Phrases that name a license, and the labels they give.
LICENSE_NAMES = (
    Notice("mit", "mit license", 1),
    Notice("apache", "apache license", 1),
    Notice("gpl", "general public license", 2),
)
#: Further notices of common licenses.
LICENSE_NOTICES = (
    Notice("apache", "apache software license", 2),
    Notice("artistic", "artistic license", 1),
    Notice("boost", "boost software license", 2),
    Notice("bsd", "bsd license", 1),
    Notice("bsd", "redistribution and use in source and binary forms", 4),
    Notice("cc", "creative commons attribution", 2),
    Notice("cc", "licensed under cc by", 1),
    Notice("eclipse", "eclipse public license", 2),
    Notice("gpl", "gnu gpl"),
    Notice("isc", "isc license", 1),
    Notice("isc", "permission to use copy modify and or distribute this software", 4),
    Notice("lgpl", "lesser general public license", 2),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy", 6),
    Notice("mpl", "mozilla public license", 2),
    Notice("reserved", "all rights reserved", 1),
    Notice("unlicense", "free and unencumbered software released into the public domain", 4),
)

#: Letters, digits and all bytes beyond ASCII stay; `A` to `Z` are lower-cased, the rest become gaps.
_AS_WORDS = bytes(byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)).lower()
_WORD = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")

FOUND = ("array<struct<notice: int, label: string, edits: int, first_word: long, words: long, begin: long, end: long>>")


def _plain(text: str) -> tuple[str, int]:
    """The words of a text between single spaces, and their number."""
    words = text.encode("utf-8", "surrogatepass").translate(_AS_WORDS).split(b" ")
    words = [word for word in words if word]
    return " " + b" ".join(words).decode("utf-8", "surrogatepass") + " ", len(words)


class NoticeSearch:
    """Finds all notices in one text at a time."""

    def __init__(self, notices: tuple[Notice, ...]):
        self.notices = notices
        self.patterns = [regex.compile(f"(?b) ({regex.escape(own.text)}){{e<={own.edits}}} ") for own in notices]
        parts: dict[str, list[tuple[int, int]]] = {}
        for number, own in enumerate(notices):
            edges = [len(own.text) * part // (own.edits + 1) for part in range(own.edits + 2)]
            for begin, end in zip(edges, edges[1:]):
                parts.setdefault(own.text[begin:end], []).append((number, end - 1))
        self.parts = ahocorasick.Automaton()
        for part, places in parts.items():
            self.parts.add_word(part, places)
        self.parts.make_automaton()
        self.verified = lru_cache(100_000)(self._verify)

    def _verify(self, number: int, window: str) -> tuple[int, int, int] | None:
        """Begin, end and edits of the notice in a window of words, or None."""
        notice = self.notices[number]
        if window[notice.edits + 1:][:len(notice.text) + 1] == notice.text + " " and window[notice.edits] == " ":
            return notice.edits + 1, notice.edits + 1 + len(notice.text), 0
        match = self.patterns[number].search(window) if notice.edits else None
        if not match:
            return None
        fixed = {word for word in notice.text.split(" ") if len(word) < notice.fixed_letters}
        if not fixed <= set(match[1].split(" ")):
            return None
        return match.start(1), match.end(1), sum(match.fuzzy_counts)

    def find(self, text: str | None) -> tuple[int, list[tuple]]:
        """The number of words, and each notice found as the fields of `FOUND`, in order of place."""
        plain, count = _plain(text or "")
        places = set()
        for last, own in self.parts.iter(plain):
            places.update((number, last - end) for number, end in own)
        spans = set()
        for number, begin in places:
            # The window has room for all edits on both sides; spaces stand for what lies before the text.
            reach = self.notices[number].edits + 1
            window = " " * max(reach - begin, 0) + plain[max(begin - reach, 0):begin + len(self.notices[number].text) + reach]
            found = self.verified(number, window)
            if found:
                spans.add((number, found[2], begin - reach + found[0], begin - reach + found[1]))
        kept: list[tuple[int, int, int, int]] = []
        for span in sorted(spans):  # an edited copy gives way to a better one that it overlaps
            if not span[1] or not any(own[0] == span[0] and own[2] < span[3] and span[2] < own[3] for own in kept):
                kept.append(span)
        if not kept:
            return count, []
        words = [match.span() for match in _WORD.finditer(text or "")]
        rows, done, word = [], 0, -1
        for number, edits, begin, end in sorted(kept, key=lambda span: (span[2], span[0])):
            word += plain.count(" ", done, begin)
            done = begin
            length = plain.count(" ", begin, end) + 1
            rows.append((number, self.notices[number].label, edits, word, length, words[word][0], words[word + length - 1][1]))
        return count, rows


def find_notices(docs: DataFrame, notices: tuple[Notice, ...]) -> DataFrame:
    """`docs` (with `text`) and `n_words` and `notices`: each notice found in the whole text.

    `notice` is its number in `notices`, `first_word` (from 0) and `words` its place in words, and `begin` and `end`
    its place in characters of the text.  A null or empty text has no words and no notices.
    Columns of `docs` with these two names are replaced.
    """
    @F.pandas_udf(f"n_words long, notices {FOUND}")
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        searcher = NoticeSearch(notices)
        names = ("notice", "label", "edits", "first_word", "words", "begin", "end")
        for texts in batches:
            found = [searcher.find(text) for text in texts]
            yield pd.DataFrame({"n_words": [count for count, _ in found],
                                "notices": [[dict(zip(names, row)) for row in rows] for _, rows in found]})

    kept = [name for name in docs.columns if name.lower() not in ("n_words", "notices", "_notices")]
    return docs.withColumn("_notices", search("text")).select(*kept, "_notices.*")


def document_licenses(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """The licenses that each text of the `documents` table names.

    `base_labels` come from unchanged names alone, `labels` from all notices; `score` says how close
    the best notice is to its wording, from 0 (none found) to 1 (unchanged).
    """
    docs = spark.read.parquet(join_path(corpus_dir, "documents.parquet")).select("doc_id", "text")
    found = find_notices(docs, LICENSE_NAMES + LICENSE_NOTICES)
    names = F.filter("notices", lambda own: (own["notice"] < len(LICENSE_NAMES)) & (own["edits"] == 0))
    starts = F.transform("names", lambda own: own["first_word"])
    listed = lambda rows: F.array_join(F.array_sort(F.array_distinct(F.transform(rows, lambda own: own["label"]))), ",")
    lengths = F.array(*[F.lit(len(own.text)) for own in LICENSE_NAMES + LICENSE_NOTICES])
    closeness = F.transform("notices", lambda own: 1 - own["edits"] / F.element_at(lengths, own["notice"] + 1))
    return found.withColumn("names", names).select(
        "doc_id", "n_words", F.size("names").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), listed("names").alias("base_labels"), listed("notices").alias("labels"),
        F.coalesce(F.array_max(closeness), F.lit(0.0)).alias("score"))
