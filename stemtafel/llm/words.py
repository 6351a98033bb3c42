"""Vectorised words and word shingles of Arrow text columns.

A word is a maximal run of bytes other than space and ``\\t\\n\\v\\f\\r``; ASCII capitals
count as their small letters. Words are represented by 64-bit hashes computed with NumPy
over the UTF-8 bytes of many texts at once, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are described in slices of about so many bytes; a longer text is a slice of its own.
SLICE_BYTES = 1 << 20
#: Bytes, words or shingles of a slice that are worked on at once. With it, what a task
#: holds beside the text is a few numbers per word, however long the text is.
BLOCK = 1 << 16

_PRIME = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_SPACES = [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[_SPACES] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every bit depends on every other."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _PRIME)
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[65:91] = _BYTE_VALUES[97:123]


def _powers(base: np.uint64) -> np.ndarray:
    """Powers 0 to ``BLOCK`` of the base modulo 2^64."""
    steps = np.full(BLOCK + 1, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_UP, _DOWN = _powers(_PRIME), _powers(_INVERSE)


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into slices of whole texts of about ``limit`` bytes.

    Yields the index of the slice's first text, the slice's UTF-8 bytes, and the byte
    offset at which each text starts, with the end of the last one. Nulls are empty.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    if not len(texts):
        return
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def blocks(size: int) -> Iterator[tuple[int, int]]:
    """The bounds of consecutive blocks of at most ``BLOCK`` places."""
    return ((a, min(a + BLOCK, size)) for a in range(0, size, BLOCK))


def owners(bounds: np.ndarray, a: int, b: int) -> np.ndarray:
    """Which interval between ``bounds`` holds each of the places ``a`` to ``b``."""
    lo, hi = int(np.searchsorted(bounds, a, side="right")) - 1, int(np.searchsorted(bounds, b))
    return np.repeat(np.arange(lo, hi), np.diff(np.clip(bounds[lo : hi + 1], a, b)))


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word, and the index of each text's first word."""
    starts, ends = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for a, b in blocks(len(data)):
        # The block with its neighbours on both sides; beyond the slice there is space.
        around = np.zeros(b - a + 2, dtype=bool)
        around[int(a == 0) : b - a + 1 + int(b < len(data))] = ~IS_SPACE[data[max(a - 1, 0) : b + 1]]
        inside = around[1:-1]
        begins, stops = inside & ~around[:-2], inside & ~around[2:]
        first, after = (offsets[slice(*np.searchsorted(offsets, edge))] - edge[0] for edge in ((a, b), (a + 1, b + 1)))
        begins[first], stops[after] = inside[first], inside[after]
        starts.append(np.flatnonzero(begins) + a)
        ends.append(np.flatnonzero(stops) + a + 1)
    all_starts = np.concatenate(starts)
    return all_starts, np.concatenate(ends), np.searchsorted(all_starts, offsets)


def hash_words(data: np.ndarray, offsets: np.ndarray, fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word of a slice, and the index of each text's first word."""
    starts, ends, firsts = word_bounds(data, offsets)
    return hash_spans(data, starts, ends, fold_case), firsts


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = True) -> np.ndarray:
    """A hash of the bytes of each span; the spans are in order and do not overlap."""
    values, total = _FOLDED_VALUES if fold_case else _BYTE_VALUES, np.zeros(len(starts), dtype=np.uint64)
    sums = np.zeros(BLOCK + 1, dtype=np.uint64)
    for a, b in blocks(len(data)):
        lo, hi = np.searchsorted(ends, a, side="right"), np.searchsorted(starts, b)
        if lo == hi:
            continue
        np.cumsum(values[data[a:b]] * _UP[: b - a], out=sums[1 : b - a + 1])
        start, end = np.maximum(starts[lo:hi], a) - a, np.minimum(ends[lo:hi], b) - a
        part = (sums[end] - sums[start]) * _DOWN[start]
        if starts[lo] < a:
            # The rest of a span that began in an earlier block.
            part[:1] *= np.uint64(pow(int(_PRIME), int(a - starts[lo]), 1 << 64))
        total[lo:hi] += part
    return mix(total)


def hash_shingles(words: np.ndarray, firsts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words, and the index of each text's first one.

    A text with fewer words has one shingle, its whole word sequence; a text without
    words has none.
    """
    counts = np.diff(firsts)
    bounds = np.concatenate([[0], np.cumsum(np.where(counts >= size, counts - size + 1, np.minimum(counts, 1)))])
    made = np.empty(bounds[-1], dtype=np.uint64)
    for a, b in blocks(len(made)):
        text = owners(bounds, a, b)
        at = firsts[text] + np.arange(a, b) - bounds[text]
        left = firsts[text + 1] - at
        total = np.zeros(b - a, dtype=np.uint64)
        for k in range(size):
            total = total * _PRIME + np.where(k < left, words[np.minimum(at + k, len(words) - 1)], np.uint64(0))
        made[a:b] = mix(total)
    return made, bounds
