"""Words and word shingles of whole texts, hashed with numpy a document at a time.

A word is a run of bytes other than space and the control characters 9 to 13;
`A` to `Z` are lower-cased and nothing else is changed.
"""

from __future__ import annotations

import numpy as np

#: The characters that separate words, as a SQL pattern for a single word.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_GENERATOR = np.random.Generator(np.random.PCG64(20_011))
_BYTE_VALUES = _GENERATOR.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]
_BASE = np.uint64(0x9E3779B97F4A7C15)
_NEXT_WORD = np.uint64(0xD6E8FEB86659FD93)


def _powers(count: int) -> np.ndarray:
    out = np.full(count, _BASE, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_POWERS = _powers(4096)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection, so it adds no collisions)."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def word_hashes(text: str | bytes | None) -> np.ndarray:
    """A 64-bit hash of each word, in order; empty for null or blank text."""
    if not isinstance(text, bytes):
        text = (text or "").encode("utf-8", "surrogatepass")
    data = np.frombuffer(text, dtype=np.uint8)
    inside = np.concatenate(([False], ~_SPACE[data], [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    lengths = ends - starts
    kept = data[inside[1:-1]]
    first = np.cumsum(lengths) - lengths
    place = np.arange(len(kept)) - np.repeat(first, lengths)
    longest = int(lengths.max())
    powers = _POWERS if longest <= len(_POWERS) else _powers(longest)
    return mix(np.add.reduceat(_BYTE_VALUES[kept] * powers[place], first))


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of `width` words, in order; a shorter text is one run."""
    if not len(words):
        return words
    width_here = min(width, len(words))
    count = len(words) - width_here + 1
    total = np.full(count, width_here, dtype=np.uint64)
    for offset in range(width_here):
        total = total * _NEXT_WORD + words[offset:offset + count]
    return mix(total)


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """The sorted distinct shingles of a text."""
    return np.unique(window_hashes(word_hashes(text), width))
