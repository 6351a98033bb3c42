"""Benchmark items that leaked into training texts.

The items form a BM25 inverted index with the largest impact of each term in each block
of items. Every passage of every text is a query: blocks whose summed maxima stay under
the threshold are skipped, the others are scored exactly. Retrieved items count as leaked
if the passage repeats enough of both their question and their answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..session import ensure_checkpoint_dir
from ..tables import read_table
from .words import hash_shingles, hash_words, text_slices

#: Items in one index, at most; a larger benchmark is searched index by index.
INDEX_ITEMS = 50_000
BLOCK_ITEMS = 8
LEAKS = "array<struct<item_id: long, score: double, question_overlap: double, answer_overlap: double>>"


@dataclass
class ItemIndex:
    """An inverted index of benchmark items.

    Impacts are BM25 weights divided by the item's score for its own text, so that a
    passage scores 1 if it holds all of an item's words.
    """

    items: np.ndarray
    words: list[np.ndarray]
    terms: np.ndarray
    starts: np.ndarray
    posting_items: np.ndarray
    impacts: np.ndarray
    block_max: np.ndarray

    @property
    def reach(self) -> int:
        """Words in the longest item."""
        return max(map(len, self.words), default=1)


@dataclass
class TermCounts:
    """Items with words in a whole benchmark, their mean length, and how many hold each of some sorted terms."""

    items: int
    mean_length: float
    terms: np.ndarray
    holders: np.ndarray


def build_index(items: list[tuple[int, str | None]], k1: float = 1.2, b: float = 0.75, whole: TermCounts | None = None) -> ItemIndex:
    """Index (id, text) pairs. Items without words are left out; repeated items stay.

    If the pairs are a part of a benchmark, ``whole`` has the counts of all of it.
    """
    texts = pa.array([text for _, text in items], pa.string())
    words: list[np.ndarray] = []
    for _, data, offsets in text_slices(texts):
        hashes, firsts = hash_words(data, offsets)
        words += np.split(hashes, firsts[1:-1])
    kept = [i for i, w in enumerate(words) if len(w)]
    ids, words = np.array([items[i][0] for i in kept], dtype=np.int64), [words[i] for i in kept]
    n = len(words)
    if not n:
        empty = np.zeros(0)
        return ItemIndex(ids, [], np.zeros(0, np.uint64), np.zeros(1, np.int64), np.zeros(0, np.int64), empty, np.zeros((0, 0)))
    lengths = np.array([len(w) for w in words])
    counted = [np.unique(w, return_counts=True) for w in words]
    term = np.concatenate([t for t, _ in counted])
    tf = np.concatenate([c for _, c in counted]).astype(float)
    item = np.repeat(np.arange(n), [len(t) for t, _ in counted])
    terms, which, df = np.unique(term, return_inverse=True, return_counts=True)
    whole = whole or TermCounts(n, lengths.mean(), terms, df)
    holders = whole.holders[np.searchsorted(whole.terms, terms)]
    idf = np.log1p((whole.items - holders + 0.5) / (holders + 0.5))[which]
    impact = idf * tf * (k1 + 1) / (tf + k1 * (1 - b + b * lengths[item] / whole.mean_length))
    impact /= np.bincount(item, impact)[item]
    order = np.lexsort((item, which))
    block_max = np.zeros((len(terms), -(-n // BLOCK_ITEMS)))
    np.maximum.at(block_max, (which, item // BLOCK_ITEMS), impact)
    starts = np.concatenate([[0], np.cumsum(df)])
    return ItemIndex(ids, words, terms, starts, item[order], impact[order], block_max)


def _shares_covered(item: np.ndarray, passage: np.ndarray, size: int) -> tuple[float, float]:
    """The parts of an item's first and second half that lie in word runs of the passage."""
    size = min(size, len(item))
    runs = [hash_shingles(x, np.array([0, len(x)]), size)[0] for x in (item, passage)]
    covered = np.zeros(len(item), dtype=bool)
    for at in np.flatnonzero(np.isin(*runs)) if len(passage) >= size else ():
        covered[at : at + size] = True
    half = len(item) // 2
    return float(covered[:half].mean()) if half else float(covered.mean()), float(covered[half:].mean())


def _close_blocks(
    index: ItemIndex, term: np.ndarray, bound: np.ndarray, starts: np.ndarray, stops: np.ndarray, near: np.ndarray, least_score: float
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The passages of ``near`` with a block of items that may reach the score.

    Yields each with its distinct terms and a mask of those blocks.
    """
    lengths = stops[near] - starts[near]
    firsts = np.cumsum(lengths) - lengths
    at = np.repeat(starts[near] - firsts, lengths) + np.arange(lengths.sum())
    keys = (np.repeat(np.arange(len(near)), lengths) * len(index.terms) + term[at])[bound[at] > 0]
    passage, own = np.divmod(np.unique(keys), len(index.terms))
    edges = np.searchsorted(passage, np.arange(len(near) + 1))
    if len(own):
        close = np.add.reduceat(index.block_max[own], np.minimum(edges[:-1], len(own) - 1)) >= least_score
        for i in np.flatnonzero(close.any(1) & (edges[1:] > edges[:-1])):
            yield int(near[i]), own[edges[i] : edges[i + 1]], close[i]


def find_leaks(texts: pa.Array, index: ItemIndex, least_score: float, least_overlap: float, run: int) -> list[list[tuple]]:
    """For each text the leaked items: (item_id, score, question overlap, answer overlap), by id.

    A passage is twice as long as the longest item and passages overlap by half, so every
    item that a text holds lies whole in one of them. An item's best passage counts.
    """
    found: list[list[tuple]] = [[] for _ in range(len(texts))]
    if not len(index.terms):
        return found
    highest, step = index.block_max.max(1), index.reach
    for first, data, offsets in text_slices(texts):
        words, firsts = hash_words(data, offsets)
        if not len(words):
            continue
        term = np.minimum(np.searchsorted(index.terms, words), len(index.terms) - 1)
        bound = np.where(index.terms[term] == words, highest[term], 0.0)
        # Half passages, numbered through all texts; a passage is a half and its successor.
        halves = -(-np.diff(firsts) // step)
        half_firsts = np.concatenate([[0], np.cumsum(halves)])
        text = np.repeat(np.arange(len(halves)), halves)
        half_starts = firsts[:-1][text] + (np.arange(half_firsts[-1]) - half_firsts[:-1][text]) * step
        sums = np.add.reduceat(bound, half_starts)
        joined = np.append(text[1:] == text[:-1], False)
        sums[joined] += np.add.reduceat(bound, half_starts)[1:][joined[:-1]]
        best: dict[tuple[int, int], tuple] = {}
        starts = half_starts
        stops = np.minimum(starts + 2 * step, firsts[1:][text])
        for near in np.array_split(np.flatnonzero(sums >= least_score), 1 + len(sums) // 4096):
            for half, own, blocks in _close_blocks(index, term, bound, starts, stops, near, least_score):
                posts = np.concatenate([np.arange(index.starts[t], index.starts[t + 1]) for t in own])
                posts = posts[blocks[index.posting_items[posts] // BLOCK_ITEMS]]
                scores = np.bincount(index.posting_items[posts], index.impacts[posts])
                for item in np.flatnonzero(scores >= least_score):
                    question, answer = _shares_covered(index.words[item], words[starts[half] : stops[half]], run)
                    if min(question, answer) >= least_overlap:
                        key = (int(text[half]), int(item))
                        best[key] = max(best.get(key, (0.0,)), (float(min(scores[item], 1.0)), question, answer))
        for (at, item), match in sorted(best.items()):
            found[first + at].append((int(index.items[item]), *match))
    return [sorted(x) for x in found]


def _count_holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each slice of items, how many items of each part hold each term."""
    for batch in batches:
        for first, data, offsets in text_slices(batch.column(1)):
            words, firsts = hash_words(data, offsets)
            item = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
            order = np.lexsort((item, words))
            words, item = words[order], item[order]
            new = np.append(True, (words[1:] != words[:-1]) | (item[1:] != item[:-1]))[: len(words)]
            part = batch.column(0).to_numpy()[first + item[new]]
            yield pa.record_batch([pa.array(part), pa.array(words[new].astype(np.int64))], ["part", "term"])


def _count_lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, data, offsets in text_slices(batch.column(1)):
            lengths = np.diff(hash_words(data, offsets)[1])
            yield pa.record_batch([pa.array([np.count_nonzero(lengths)]), pa.array([int(lengths.sum())])], ["items", "words"])


def item_indexes(benchmark: DataFrame, index_items: int = INDEX_ITEMS) -> Iterator[ItemIndex]:
    """Indexes over all items of a benchmark, of at most about ``index_items`` items each.

    All weigh terms by the whole benchmark, so an item scores the same in any of them.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("long"), F.lit(-1)).alias("item_id"), "text").where("text IS NOT NULL")
    parts = -(-items.count() // index_items)
    items = items.withColumn("part", F.pmod(F.xxhash64("item_id", "text"), F.lit(parts or 1)).cast("long"))
    if parts > 1:
        ensure_checkpoint_dir(benchmark.sparkSession)
        texts = items.select("part", "text")
        held = texts.mapInArrow(_count_holders, "part long, term long").groupBy("part", "term").agg(F.count("*").alias("n")).checkpoint()
        holders = held.select("part", "term").join(held.groupBy("term").agg(F.sum("n").alias("n")), "term").checkpoint()
        n_items, n_words = texts.mapInArrow(_count_lengths, "items long, words long").agg(F.sum("items"), F.sum("words")).first()
    for part in range(parts):
        rows = items.where(F.col("part") == part).toArrow().to_pandas()
        whole = None
        if parts > 1:
            counts = holders.where(F.col("part") == part).toArrow().to_pandas()
            terms = counts["term"].to_numpy(dtype=np.int64).astype(np.uint64)
            order = np.argsort(terms)
            whole = TermCounts(n_items, n_words / max(n_items, 1), terms[order], counts["n"].to_numpy(dtype=np.int64)[order])
        yield build_index(sorted(zip(rows["item_id"], rows["text"])), whole=whole)


def leaks_column(index: ItemIndex, text: str = "text", least_score: float = 0.75, least_overlap: float = 0.5, run: int = 5) -> Column:
    """The items of one index that a text leaks, by item id; none for null and empty texts.

    ``least_score`` is relative to the BM25 score of an item for its own text. The halves
    of an item, its question and its answer, must each lie to at least ``least_overlap``
    in runs of ``run`` words that the passage repeats.
    """
    shared = index

    @F.pandas_udf(LEAKS)
    def search(texts: pd.Series) -> pd.Series:
        leaks = find_leaks(pa.array(texts, pa.string()), shared, least_score, least_overlap, run)
        return pd.Series([[dict(item_id=i, score=s, question_overlap=q, answer_overlap=a) for i, s, q, a in x] for x in leaks], dtype=object)

    return search(text)


def leaked_items(docs: DataFrame, benchmark: DataFrame, **limits: float) -> DataFrame:
    """A row for each document and benchmark item that it leaks, with the score and overlaps.

    ``limits`` are those of ``leaks_column``. Repeated documents and items give repeated
    rows; an empty benchmark gives none.
    """
    found = docs.sparkSession.createDataFrame([], "doc_id long, item_id long, score double, question_overlap double, answer_overlap double")
    for index in item_indexes(benchmark):
        leaks = docs.select(F.col("doc_id").cast("long"), leaks_column(index, **limits).alias("leaks"))
        found = found.unionByName(leaks.select("doc_id", F.inline("leaks")))
    return found


def drop_leaking_documents(docs: DataFrame, benchmark: DataFrame, **limits: float) -> DataFrame:
    """The rows of ``docs`` whose text leaks no benchmark item."""
    for index in item_indexes(benchmark):
        docs = docs.where(F.size(leaks_column(index, **limits)) == 0)
    return docs


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every leak of a benchmark item into the documents."""
    return leaked_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
