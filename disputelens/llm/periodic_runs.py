"""Find stretches of text that repeat the same few words over and over.

A run is a stretch of words with a smallest period q (words q apart are equal)
that is at least ``min_length`` words and ``min_periods`` periods long and can't
be extended. Inside a run every window of words recurs q words later, and so
does the word sequence with the smallest hash in it, its minimizer. Each scale
looks for periods in a narrow range, with sequences as long as the longest of
these periods, so that inside a run they recur at multiples of the period only.
Two neighbouring equal minimizers are then exactly one period apart and seed the
run, which is extended word by word. For periods too short for that, all words
are compared with those a fixed lag later.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from disputelens.llm.text import SpanHashes, Words, chunks, covered, mix, sliding_minimum

#: The longest period that lags are scanned for.
SHORT = 8


def _stretches(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First position and length of each stretch of true flags."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]])))
    return edges[::2], edges[1::2] - edges[::2]


def _agreeing(words: np.ndarray, first: np.ndarray, lag: np.ndarray, step: int, most: int) -> np.ndarray:
    """How many words from ``first`` on, in direction ``step``, equal those ``lag`` later; ``most`` are compared."""
    at = first[:, None] + step * np.arange(most)
    later = at + lag[:, None]
    inside = (at >= 0) & (later < len(words))
    equal = inside & (words[np.where(inside, at, 0)] == words[np.where(inside, later, 0)])
    return np.where(equal.all(axis=1), most, equal.argmin(axis=1))


def _short_periods(words: np.ndarray, min_length: int, min_periods: int) -> Iterator[tuple[np.ndarray, ...]]:
    for lag in range(1, SHORT + 1):
        start, same = _stretches(words[:-lag] == words[lag:])
        length = same + lag
        long = length >= max(min_length, min_periods * lag)
        yield start[long], length[long], np.full(long.sum(), lag)


def _seeded(words: np.ndarray, low: int, high: int) -> tuple[np.ndarray, ...]:
    """Start, length and period of the runs with a period from ``low`` to ``high``, if at least three periods long."""
    window = 2 * low - high + 1
    grams = SpanHashes(words).windows(high)
    _, at = sliding_minimum(grams, window)
    at = at[np.append(True, at[1:] != at[:-1])] if len(at) else at
    at = at[np.argsort(grams[at], kind="stable")]
    lag = at[1:] - at[:-1]
    seed = (grams[at[1:]] == grams[at[:-1]]) & (lag >= low) & (lag <= high)
    at, lag = at[:-1][seed], lag[seed]
    # seeds of one run overlap; they are one from here on
    order = np.lexsort([at, lag])
    at, lag = at[order], lag[order]
    new = np.append(True, (lag[1:] != lag[:-1]) | (at[1:] > at[:-1] + high))[: len(at)]
    first, last = at[new], at[np.append(new[1:], True)[: len(at)]] + high
    lag = lag[new]
    # the first and last windows of a run seed it, so little is left beyond them
    near = last - first + 2 * window >= 2 * lag
    first, last, lag = first[near], last[near], lag[near]
    start = first - _agreeing(words, first - 1, lag, -1, window)
    return start, last + _agreeing(words, last, lag, 1, window) + lag - start, lag


def find_runs(words: Words, min_length: int = 24, min_periods: int = 3) -> tuple[np.ndarray, ...]:
    """All runs of a chunk of texts: text, first word in the chunk, length and period, by start and period."""
    if min_periods < 3:
        raise ValueError("runs shorter than three periods need not have a seed")
    own = mix(np.arange(1, len(words.counts) + 1, dtype=np.uint64) ^ np.uint64(0xA5A5A5A5A5A5A5A5))
    # a word of its own after each text keeps runs inside it
    values = np.insert(words.hashes(), words.first[1:], own)
    place = np.insert(np.arange(len(words)), words.first[1:], -1)
    size = np.repeat(words.counts, words.counts + 1)
    found = []
    kept = size >= min_length
    values, place, size = values[kept], place[kept], size[kept]
    for start, length, period in _short_periods(values, min_length, min_periods):
        found.append((place[start], length, period))
    low = SHORT + 1
    while True:
        kept = size >= max(min_length, min_periods * low)
        values, place, size = values[kept], place[kept], size[kept]
        if not len(values):
            break
        high = low * 3 // 2
        start, length, period = _seeded(values, low, high)
        for s, n, q in zip(start.tolist(), length.tolist(), period.tolist(), strict=True):
            if n >= max(min_length, min_periods * q) and np.array_equal(values[s : s + n - q], values[s + q : s + n]):
                found.append((place[s : s + 1], np.array([n]), np.array([q])))
        low = high + 1
    start, length, period = (np.concatenate(x).astype(np.int64) for x in zip(*found, strict=True))
    order = np.lexsort([period, length, start])
    start, length, period = start[order], length[order], period[order]
    # a multiple of the smallest period gives the same stretch again
    new = np.append(True, (start[1:] != start[:-1]) | (length[1:] != length[:-1]))[: len(start)]
    start, length, period = start[new], length[new], period[new]
    order = np.lexsort([period, start])
    start, length, period = start[order], length[order], period[order]
    return words.text[start], start, length, period


def _join(words: Words, kept: np.ndarray) -> pa.Array:
    """The kept words of every text, joined by one space."""
    size = (words.end - words.start + 1)[kept]
    last = np.cumsum(size) - 1
    source = np.arange(size.sum()) + np.repeat(words.start[kept] - (last - size + 1), size)
    data = np.append(words.data, np.uint8(32))[source]
    data[last] = 32
    # the space after the last word of a text goes
    total = np.append(0, np.cumsum(kept))[words.first]
    filled = total[1:] > total[:-1]
    inside = np.ones(len(data), bool)
    inside[last[total[1:][filled] - 1]] = False
    offsets = np.append(0, np.cumsum(inside))[np.append(0, last + 1)[total]]
    buffers = pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[inside].tobytes())
    return pa.LargeStringArray.from_buffers(len(filled), *buffers).cast(pa.string())


def collapse_runs(docs: DataFrame, text: str = "text", min_length: int = 24, min_periods: int = 3) -> Column:
    """A struct of ``runs`` and ``collapsed`` for a text column.

    ``runs`` lists start (word number from 0), length and period of each run,
    by start and period. ``collapsed`` is the text with one period of each run
    left: its words, joined by one space. Null and empty texts have no runs and
    collapse to the empty string; texts are judged alone, so repeated rows and
    other columns make no difference.
    """

    @F.arrow_udf("runs array<struct<start: long, length: long, period: long>>, collapsed string")
    def run(texts: pa.Array) -> pa.Array:
        parts = []
        for chunk in chunks(texts):
            words = chunk.words()
            of, start, length, period = find_runs(words, min_length, min_periods)
            kept = ~covered(start + period, length - period, len(words))
            columns = [pa.array(x) for x in (start - words.first[of], length, period)]
            listed = pa.StructArray.from_arrays(columns, names=["start", "length", "period"])
            offsets = np.append(0, np.cumsum(np.bincount(of, minlength=len(chunk))))
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), listed)
            parts.append(pa.StructArray.from_arrays([lists, _join(words, kept)], names=["runs", "collapsed"]))
        if parts:
            return pa.concat_arrays(parts)
        run_type = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
        return pa.array([], pa.struct([("runs", pa.list_(run_type)), ("collapsed", pa.string())]))

    return run(docs[text])


def describe_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: number of runs, the one with most periods, and digests of all runs and the collapsed text.

    Of runs with equally many periods the first counts, then that with the
    shorter period. Its columns are null in a document without runs.
    """

    def more_periods(a: Column, b: Column) -> Column:
        more = a.length * b.period - b.length * a.period
        order = F.when(more != 0, -F.signum(more)).when(a.start != b.start, F.signum(a.start - b.start))
        return order.otherwise(F.signum(a.period - b.period)).cast("int")

    found = docs.select(F.col(key).alias("_key"), collapse_runs(docs, text).alias("found")).select("_key", "found.*")
    best = F.get(F.array_sort("runs", more_periods), F.lit(0))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return found.withColumn("best", best).select(
        F.col("_key").alias(key),
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
