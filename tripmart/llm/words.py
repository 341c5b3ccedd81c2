"""Words and word shingles of text batches as 64-bit hashes, computed with numpy.

A word is a run of bytes other than ASCII white space; the letters A-Z count as a-z. Hashes
depend on the words alone, so every task and every run agrees on them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Bytes hashed at once; bounds the arrays, whatever the length of a text.
BLOCK_BYTES = 1 << 20

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_BASE = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finalizer)."""
    x = x + _GOLDEN
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_FOLDED = np.arange(256, dtype=np.uint64)
_FOLDED[65:91] += np.uint64(32)
_BYTE_HASH = mix(_FOLDED)


def word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word of ``data``, and the byte at which each starts."""
    hashes, starts = [], []
    at = 0
    while at < len(data):
        end = min(at + BLOCK_BYTES, len(data))
        while end < len(data) and not _SPACE[data[end]]:  # never cut a word
            end += 1
        block = np.frombuffer(data, np.uint8, end - at, at)
        inside = ~_SPACE[block]
        first = np.flatnonzero(inside & ~np.r_[False, inside[:-1]])
        if len(first):
            lengths = np.diff(np.r_[first, len(block)])
            place = np.arange(first[0], len(block)) - np.repeat(first, lengths)
            powers = np.cumprod(np.full(lengths.max(), _BASE, np.uint64))
            values = _BYTE_HASH[block[first[0]:]] * powers[place]
            values[~inside[first[0]:]] = 0
            hashes.append(mix(np.add.reduceat(values, first - first[0])))
            starts.append(first + at)
        at = end
    if not hashes:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    return np.concatenate(hashes), np.concatenate(starts)


def shingle_sets(texts: list[str | None], width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of ``width`` words of each text.

    A text with fewer words gives its whole word sequence as one shingle; a text without words
    (or null) gives an empty set.
    """
    group: list[bytes] = []
    size = 0
    for text in texts:
        data = (text or "").encode("utf-8", "surrogatepass")
        if group and size + len(data) > BLOCK_BYTES:
            yield from _sets(group, width)
            group, size = [], 0
        group.append(data)
        size += len(data) + 1
    yield from _sets(group, width)


def _sets(texts: list[bytes], width: int) -> Iterator[np.ndarray]:
    words, starts = word_hashes(b"\n".join(texts))
    ends = np.cumsum([len(t) + 1 for t in texts])
    bounds = np.r_[0, np.searchsorted(starts, ends)]
    chained = [words]  # chained[k][i] hashes the k + 1 words from i on
    for k in range(1, width):
        chained.append(mix(chained[-1][:-1] * _BASE + words[k:]) if len(words) > k else words[:0])
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        n = b - a
        if n >= width:
            yield np.unique(chained[width - 1][a : b - width + 1])
        else:
            yield chained[n - 1][a : a + 1] if n else words[:0]
