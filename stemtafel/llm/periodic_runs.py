"""Passages that repeat themselves: word sequences with a period, such as looping output.

A run is a stretch of words in which words one period apart are equal, and which no
neighbouring word extends. All runs of at least ``MIN_WORDS`` words and two periods are
found, in time that grows with the text times its logarithm.

Periods too short for windows are found by comparing the words with themselves, shifted by
each such period. For longer ones there is a scale for each doubling of the period. A scale
takes the smallest word group of every window of about half its periods; in a run the same
groups are smallest again one period later. Equal window minima at a distance that fits the
scale are seeds, and each seed is extended as far as the words agree.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from .frames import with_columns_last
from .words import BLOCK, blocks, hash_words, mix, text_slices, word_bounds

MIN_WORDS = 12
#: Words in a group, and groups in a window of the smallest scale.
_GROUP, _WINDOW = 4, 8
#: A window minimum is paired with so many later ones that are equal to it. Where more lie
#: within reach, all periods of the scale are tried around it.
_PARTNERS = 8
#: Fingerprints are sums modulo these primes, weighted with powers of a base.
_PRIMES, _BASE = (2_147_483_647, 2_147_483_629), 1_000_003

RUNS = "array<struct<start: long, length: long, period: long>>"


class _Fingerprints:
    """Compares stretches of a sequence by fingerprints, in the same time at any length.

    Different stretches look equal with a chance of about 2^-60.
    """

    def __init__(self, codes: np.ndarray) -> None:
        n, self.parts = len(codes), []
        for prime in _PRIMES:
            powers, sums, done = np.ones(n + 1, dtype=np.uint32), np.zeros(n + 1, dtype=np.uint32), 1
            while done <= n:
                step = np.uint64(pow(_BASE, done, prime))
                powers[done : 2 * done] = powers[: min(done, n + 1 - done)] * step % np.uint64(prime)
                done *= 2
            for a, b in blocks(n):
                terms = codes[a:b] % np.uint64(prime) * powers[a:b] % np.uint64(prime)
                sums[a + 1 : b + 1] = (np.cumsum(terms) + sums[a]) % np.uint64(prime)
            self.parts.append((prime, powers, sums))

    def equal(self, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether the words from ``a`` and those from ``b`` (not before ``a``) agree for ``length`` words."""
        same = np.ones(len(a), dtype=bool)
        for prime, powers, sums in self.parts:
            left, right = ((sums[x + length].astype(np.int64) - sums[x]) % prime for x in (a, b))
            same &= left * powers[b - a] % prime == right
        return same

    def extend(self, at: np.ndarray, lag: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of the stretch around ``at`` whose words equal those ``lag`` later."""
        return at - self._reach(at, lag, at, -1), at + self._reach(at, lag, n - lag - at, 1)

    def _reach(self, at: np.ndarray, lag: np.ndarray, most: np.ndarray, way: int) -> np.ndarray:
        low, high = np.zeros_like(at), most.copy()
        while (low < high).any():
            middle = (low + high + 1) // 2
            begin = at - middle if way < 0 else at
            same = self.equal(begin, begin + lag, middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low


def _spread(values: np.ndarray, width: int, smallest: bool) -> np.ndarray:
    """The smallest or largest of each ``width`` neighbouring values."""
    pick, done = np.minimum if smallest else np.maximum, 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def _window_minima(groups: np.ndarray, width: int) -> np.ndarray:
    """Places whose group is the smallest of some window; equal ones all count."""
    least = _spread(groups, width, smallest=True)
    padded = np.concatenate([np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)])
    return np.flatnonzero(_spread(padded, width, smallest=False) == groups)


def _seeds(groups: np.ndarray, codes: np.ndarray, shortest: int, longest: int, width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and lags, ``shortest`` to ``longest``, where a run of that period may lie."""
    places = _window_minima(groups, width)
    places = places[np.argsort(groups[places], kind="stable")]
    values = groups[places]
    for k in range(1, _PARTNERS + 1):
        lag = places[k:] - places[:-k]
        fits = (values[k:] == values[:-k]) & (lag >= shortest) & (lag <= longest)
        yield places[:-k][fits], lag[fits]
    k = _PARTNERS + 1
    crowded = np.sort(places[:-k][(values[k:] == values[:-k]) & (places[k:] - places[:-k] <= longest)])
    if not len(crowded):
        return
    # A run of period q holds two neighbouring multiples of q, so only those are compared.
    cuts = np.flatnonzero(np.diff(crowded) > 3 * longest) + 1
    for near in np.split(crowded, cuts):
        begin, end = max(int(near[0]) - longest, 0), min(int(near[-1]) + 2 * longest, len(codes))
        step = max(BLOCK * shortest // (end - begin), 1)
        for low in range(shortest, longest + 1, step):
            lags = np.arange(low, min(low + step, longest + 1))
            first = -(-begin // lags)
            count = np.maximum((end - 1) // lags - first, 0)
            lag = np.repeat(lags, count)
            at = (np.repeat(first - np.cumsum(count) + count, count) + np.arange(len(lag))) * lag
            same = codes[at] == codes[at + lag]
            yield at[same], lag[same]


def _smallest_periods(runs: np.ndarray) -> np.ndarray:
    """Each stretch once: its larger periods are multiples of the smallest one."""
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    new = np.ones(len(runs), dtype=bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    return runs[new]


def _outside(runs: np.ndarray, shortest: int, n: int) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Tells which seeds are new, and not a multiple of the period of a run that holds them."""
    runs = runs[runs[:, 1] >= 2 * shortest]
    if not len(runs):
        return lambda at, lag: np.ones(len(at), dtype=bool)
    holder = np.full(n, -1, dtype=np.int32)
    for i, (start, length, _) in enumerate(runs):
        holder[start : start + length] = i
    ends, periods = runs[:, 0] + runs[:, 1], runs[:, 2]

    def new(at: np.ndarray, lag: np.ndarray) -> np.ndarray:
        run = holder[at]
        return (run < 0) | (at + lag >= ends[run]) | (lag % periods[run] != 0)

    return new


def _together(seeds: Iterable[tuple[np.ndarray, np.ndarray]], new: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> Iterator[np.ndarray]:
    """The new seeds in groups of about ``BLOCK``, as two rows."""
    waiting, size = [], 0
    for at, lag in seeds:
        for a, b in blocks(len(at)):
            fresh = new(at[a:b], lag[a:b])
            waiting.append(np.stack([at[a:b][fresh], lag[a:b][fresh]]))
            size += waiting[-1].shape[1]
            if size >= BLOCK:
                yield np.concatenate(waiting, axis=1)
                waiting, size = [], 0
    if size:
        yield np.concatenate(waiting, axis=1)


def find_runs(codes: np.ndarray, text: np.ndarray, longest_text: int) -> np.ndarray:
    """``start``, ``length`` and smallest ``period`` of every run, as rows by start, then period.

    ``codes`` stands for the words of one or more texts, with a code of its own after each
    text; ``text`` tells which text a code belongs to.
    """
    found = np.zeros((0, 3), dtype=np.int64)

    def with_runs(start: np.ndarray, end: np.ndarray, lag: np.ndarray | int) -> np.ndarray:
        rows = np.column_stack([start, end - start + lag, np.broadcast_to(lag, len(start))])
        return np.concatenate([found, rows[rows[:, 1] >= np.maximum(MIN_WORDS, 2 * rows[:, 2])]])

    direct = _WINDOW + _GROUP - 2
    for lag in range(1, min(direct, longest_text // 2) + 1):
        same = np.zeros(len(codes) - lag + 2, dtype=np.int8)
        same[1:-1] = codes[lag:] == codes[:-lag]
        turns = np.diff(same)
        found = with_runs(np.flatnonzero(turns == 1), np.flatnonzero(turns == -1), lag)
    found = _smallest_periods(found)
    if longest_text > 2 * direct:
        prints = _Fingerprints(codes)
        groups = np.zeros(len(codes), dtype=np.uint64)
        for k in range(_GROUP):
            groups[: len(codes) - k] = groups[: len(codes) - k] * np.uint64(0x9E3779B97F4A7C15) + codes[k:]
        # Groups of different texts are never equal.
        groups = mix(groups + mix(text.astype(np.uint64)))
        width, shortest = _WINDOW, direct + 1
        while 2 * shortest <= longest_text:
            longest = 2 * width + _GROUP - 2
            new = _outside(found, shortest, len(codes))
            for at, lag in _together(_seeds(groups, codes, shortest, longest, width), new):
                found = _smallest_periods(with_runs(*prints.extend(at, lag, len(codes)), lag))
            width, shortest = 2 * width, longest + 1
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _collapse(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, repeated: np.ndarray) -> bytes:
    """The words that are not ``repeated``, joined by single spaces."""
    parts = []
    for a, b in blocks(len(starts)):
        kept = np.flatnonzero(~repeated[a:b]) + a
        if len(kept):
            # Each word is taken with the byte after it, which becomes a space.
            begin, size = starts[kept], ends[kept] - starts[kept] + 1
            offsets = np.concatenate([[0], np.cumsum(size)])
            places = np.repeat(begin - offsets[:-1], size) + np.arange(offsets[-1])
            taken = data[np.minimum(places, len(data) - 1)]
            taken[offsets[1:] - 1] = 0x20
            parts.append(taken.tobytes())
    return b"".join(parts)[:-1]


def texts_with_runs(texts: pa.Array) -> pa.Array:
    """The runs of each text and the text without its repeats; null texts count as empty."""
    counts, runs_of_texts, kept = [np.zeros(1, np.int64)], [], []
    for _, data, offsets in text_slices(texts):
        words, firsts = hash_words(data, offsets, fold_case=False)
        starts, ends, _ = word_bounds(data, offsets)
        n = len(firsts) - 1
        # Word codes with one more code after each text, which equals no other.
        places = firsts + np.arange(n + 1)
        codes, text = np.empty(places[-1], dtype=np.uint64), np.repeat(np.arange(n), np.diff(places))
        codes[places[1:] - 1] = mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))
        codes[np.arange(len(words)) + np.repeat(np.arange(n), np.diff(firsts))] = words
        runs = find_runs(codes, text, int(np.diff(firsts).max(initial=0)))
        owner = text[runs[:, 0]]
        change = np.zeros(len(words) + 1, dtype=np.int32)
        begin = runs[:, 0] - owner
        np.add.at(change, begin + runs[:, 2], 1)
        np.add.at(change, begin + runs[:, 1], -1)
        repeated = np.cumsum(change[:-1], dtype=np.int32) > 0
        runs[:, 0] = begin - firsts[owner]
        counts.append(np.bincount(owner, minlength=n))
        runs_of_texts.append(runs)
        for a, b in zip(firsts[:-1], firsts[1:]):
            kept.append(_collapse(data, starts[a:b], ends[a:b], repeated[a:b]))
    runs = np.concatenate(runs_of_texts) if runs_of_texts else np.zeros((0, 3), np.int64)
    fields = pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(x)) for x in runs.T], ["start", "length", "period"])
    lists = pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(counts)), pa.int32()), fields)
    return pa.StructArray.from_arrays([lists, pa.array(kept, pa.binary()).cast(pa.string())], ["runs", "collapsed"])


def mark_periodic_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``runs`` and ``collapsed`` to each row of ``docs``, replacing columns so named.

    ``runs`` lists every run of words of at least ``MIN_WORDS`` words and twice its smallest
    period, by start, then period; ``start`` counts words from 0. ``collapsed`` is the text's
    words joined by single spaces, without those that only repeat: words that lie in a run
    after its first period. Words are separated by ASCII white space, and case counts.

    Null and empty texts have no runs and an empty ``collapsed``. Rows are independent of
    each other, so repeated rows get equal answers, and an empty table stays empty.
    """
    described = F.arrow_udf(texts_with_runs, f"struct<runs: {RUNS}, collapsed: string>")(F.col(f"`{text}`"))
    made = with_columns_last(docs, {"runs": described})
    return with_columns_last(made, {"runs": F.col("runs.runs"), "collapsed": F.col("runs.collapsed")})


def summarise_runs(marked: DataFrame) -> DataFrame:
    """Per document: the number of runs, the longest one, and digests of the runs and the collapsed text."""
    order = F.transform("runs", lambda r: F.struct(-r["length"], r["start"], r["period"], r["length"].alias("size")))
    best = F.array_min(order)
    listed = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    return marked.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        best["start"].alias("start"),
        best["size"].alias("length"),
        best["period"].alias("period"),
        F.floor(best["size"] * 1000 / best["period"]).cast("long").alias("exponent_milli"),
        F.sha2(F.when(F.size("runs") > 0, F.concat(listed, F.lit("\n"))).otherwise(F.lit("")), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
