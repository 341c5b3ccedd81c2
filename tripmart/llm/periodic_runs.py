"""Finding stretches of text that repeat the same words over and over.

A run is a stretch of words with a smallest period q (words q apart are identical) that is at
least three periods and ``MIN_WORDS`` words long and cannot be extended. Short periods are found by
comparing all words with those a few places on. Longer ones are found at several scales: inside a
run, the smallest word-sequence hash of each window returns exactly one period later. Each pair of
equal window minima is a seed, extended both ways as far as the words agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.words import mix

#: The shortest run, in words and in periods.
MIN_WORDS, MIN_PERIODS = 24, 3
#: Periods found by direct comparison.
DIRECT_PERIODS = 8
#: Bytes of text searched together; bounds the arrays, except for a longer single text.
BLOCK_BYTES = 4 << 20

_BASE = 0x9E3779B97F4A7C15


def scales(longest: int) -> Iterator[tuple[int, int, int]]:
    """(shortest period, longest period, window) of each scale up to the period ``longest``.

    A scale hashes sequences as long as its longest period: inside a run such a sequence returns
    only after whole periods. Three of its shortest periods hold a full window of sequences twice,
    one period apart.
    """
    low = DIRECT_PERIODS + 1
    while low <= longest:
        high = low + low // 3
        yield low, high, 2 * low - high + 1
        low = high + 1


def _slide(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over each window of ``width`` neighbours."""
    out, done = values, 1
    while 2 * done <= width:
        out, done = pick(out[:-done], out[done:]), 2 * done
    return pick(out[: len(out) - width + done], out[width - done :]) if done < width else out


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The places whose value is the smallest of some window of ``width`` neighbours."""
    if len(values) < width:
        return np.empty(0, np.int64)
    least = _slide(values, width, np.minimum)
    # Of the windows around a place, the one with the highest minimum decides.
    padded = np.r_[np.zeros(width - 1, values.dtype), least, np.zeros(width - 1, values.dtype)]
    return np.flatnonzero(_slide(padded, width, np.maximum) == values)


def _agreement(words: np.ndarray, at: int, lag: int, step: int) -> int:
    """How many words from ``at`` on, going by ``step`` (1 or -1), equal those ``lag`` places later."""
    room = len(words) - lag - at if step > 0 else at + 1
    done, size = 0, 32
    while done < room:
        size = min(size, room - done)
        if step > 0:
            low = at + done
            differ = words[low : low + size] != words[low + lag : low + lag + size]
        else:
            high = at - done + 1
            differ = (words[high - size : high] != words[high - size + lag : high + lag])[::-1]
        first = int(differ.argmax())
        if differ[first]:
            return done + first
        done += size
        size *= 2
    return done


def find_runs(texts: list[np.ndarray]) -> list[list[tuple[int, int, int]]]:
    """The runs of each text, given as 64-bit word hashes: (start, length, period), sorted by start and period."""
    runs: list[dict[tuple[int, int], int]] = [{} for _ in texts]
    order = sorted((k for k, text in enumerate(texts) if len(text) >= MIN_WORDS), key=lambda k: -len(texts[k]))
    if not order:
        return [[] for _ in texts]
    # Longest texts first, so that each scale reads only the front. A value of its own ends each text.
    ends = mix(np.arange(len(order), dtype=np.uint64))
    words = np.concatenate([part for k, end in zip(order, ends, strict=True) for part in (texts[k], [end])])
    sizes = np.array([len(texts[k]) for k in order])
    starts = np.r_[0, np.cumsum(sizes + 1)]

    def keep(low: int, high: int, period: int) -> None:
        """Note the maximal stretch from ``low`` to ``high``; its smallest period counts."""
        if high - low >= max(MIN_WORDS, MIN_PERIODS * period):
            place = int(np.searchsorted(starts, low, "right")) - 1
            found, span = runs[order[place]], (low - int(starts[place]), high - low)
            found[span] = min(period, found.get(span, period))

    for period in range(1, DIRECT_PERIODS + 1):
        differ = np.r_[-1, np.flatnonzero(words[:-period] != words[period:]), len(words) - period]
        for k in np.flatnonzero(np.diff(differ) > max(MIN_WORDS, MIN_PERIODS * period) - period).tolist():
            keep(int(differ[k]) + 1, int(differ[k + 1]) + period, period)

    powers = np.cumprod(np.full(len(words), _BASE, np.uint64))
    inverse = np.cumprod(np.full(len(words), pow(_BASE, -1, 1 << 64), np.uint64))
    sums = np.r_[np.zeros(1, np.uint64), np.cumsum(words * powers)]
    for low, high, width in scales(int(sizes[0]) // MIN_PERIODS):
        size = int(starts[np.searchsorted(-sizes, -MIN_PERIODS * low, "right")])
        hashes = mix((sums[high : size + 1] - sums[: size + 1 - high]) * inverse[: size + 1 - high])
        places = window_minima(hashes, width)
        seeds = places[np.argsort(hashes[places], kind="stable")]
        lags = np.diff(seeds)
        paired = (hashes[seeds[:-1]] == hashes[seeds[1:]]) & (lags >= low) & (lags <= high)
        covered: dict[int, int] = {}
        for at, lag in sorted(zip(seeds[:-1][paired].tolist(), lags[paired].tolist(), strict=True)):
            if at < covered.get(lag, 0):
                continue
            begin = at - _agreement(words, at - 1, lag, -1) if at else at
            end = at + _agreement(words, at, lag, 1)
            covered[lag] = end
            keep(begin, end + lag, lag)
    return [sorted((start, length, period) for (start, length), period in found.items()) for found in runs]


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Reduce every run of repeated words in ``docs`` (``doc_id``, ``text``) to its first period.

    Words are separated by ASCII white space and compare exactly. A word goes if any run holds it
    behind that run's first period; the others stay, joined by one space. Returns all columns of
    ``docs`` with that ``text``, and ``runs``, an array of (start, length, period) in words, sorted
    by start and period; a column of that name is replaced. A null text stays null and an empty
    one empty, without runs. An empty table gives an empty result.
    """
    docs = docs.drop("runs", "run_start", "run_length", "run_period")
    columns = docs.columns

    def collapse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            size = batch["text"].map(lambda text: len(text or "")).cumsum() // BLOCK_BYTES
            for _, part in batch.groupby(size.to_numpy(), sort=False):
                split = [(text or "").encode("utf-8", "surrogatepass").split() for text in part["text"]]
                # Python's hashes of bytes differ between processes, but are compared only here.
                found = find_runs([np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64) for words in split])
                texts = []
                for text, words, runs in zip(part["text"], split, found, strict=True):
                    if runs:
                        kept = np.ones(len(words), bool)
                        for start, length, period in runs:
                            kept[start + period : start + length] = False
                        words = [words[k] for k in np.flatnonzero(kept).tolist()]
                    texts.append(None if text is None else b" ".join(words).decode("utf-8", "surrogatepass"))
                spans = {name: [[run[k] for run in runs] for runs in found] for k, name in enumerate(("run_start", "run_length", "run_period"))}
                yield part.assign(text=texts, **spans)

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    out = docs.mapInPandas(collapse, f"{fields}, run_start array<long>, run_length array<long>, run_period array<long>")
    runs = F.arrays_zip(F.col("run_start").alias("start"), F.col("run_length").alias("length"), F.col("run_period").alias("period"))
    return out.select(*columns, runs.cast("array<struct<start: long, length: long, period: long>>").alias("runs"))
