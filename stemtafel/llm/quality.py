"""A text quality classifier: a generalised additive model with pairwise interactions.

Each text is described by a few shares and lengths, computed over the bytes of many texts
at once. The model is a lookup table per feature, plus tables for the pairs of features
that interact most. Shallow trees, boosted in turn over the features, build the tables;
scoring a text adds one table entry per feature and pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..tables import read_table
from .frames import fold, with_columns_last
from .words import blocks, hash_shingles, hash_spans, owners, text_slices, word_bounds

#: Labelled documents that the model learns from, at most.
SAMPLE_ROWS = 50_000

FEATURES = (
    "words", "word_length", "upper", "lower", "digits", "marks", "symbols", "other_letters",
    "marked_ends", "repeated_next", "new_words", "new_triples", "line_words",
)
_UPPER, _LOWER, _DIGIT, _MARK, _SYMBOL, _SPACE, _LINE, _OTHER = range(8)

_BYTE_KINDS = np.full(256, _SYMBOL, dtype=np.uint8)
_BYTE_KINDS[65:91], _BYTE_KINDS[97:123], _BYTE_KINDS[48:58], _BYTE_KINDS[128:] = _UPPER, _LOWER, _DIGIT, _OTHER
_BYTE_KINDS[list(b".,;:'\"-?()")] = _MARK
_BYTE_KINDS[list(b" \t\v\f\r")], _BYTE_KINDS[10] = _SPACE, _LINE


def _distinct(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many different values each text has."""
    return np.array([len(np.unique(hashes[a:b])) for a, b in zip(bounds[:-1], bounds[1:])])


def _count_kinds(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many bytes of each kind each text has."""
    counts = np.zeros((len(offsets) - 1, 8), dtype=np.int64)
    for a, b in blocks(len(data)):
        text = owners(offsets, a, b)
        first, last = int(text[0]), int(text[-1]) + 1
        found = np.bincount((text - first) * 8 + _BYTE_KINDS[data[a:b]], minlength=8 * (last - first))
        counts[first:last] += found.reshape(-1, 8)
    return counts


def text_features(texts: pa.Array) -> np.ndarray:
    """A row of ``FEATURES`` for each text; a null or empty text has zeros."""
    rows = []
    for _, data, offsets in text_slices(texts):
        n = len(offsets) - 1
        counts = _count_kinds(data, offsets)
        starts, ends, firsts = word_bounds(data, offsets)
        words = hash_spans(data, starts, ends)
        # The text of each word with a property, found from the word's place.
        per_text = lambda places: np.bincount(np.searchsorted(firsts, places, side="right") - 1, minlength=n)
        same = np.flatnonzero(words[1:] == words[:-1])
        same = same[~np.isin(same + 1, firsts)]
        triples, bounds = hash_shingles(words, firsts, 3)
        n_words = np.diff(firsts)
        per_word, per_byte = np.maximum(n_words, 1), np.maximum(np.diff(offsets), 1)
        per = lambda part, whole: part / whole
        rows.append(np.column_stack([
            n_words,
            per(counts[:, [_UPPER, _LOWER, _DIGIT, _MARK, _SYMBOL, _OTHER]].sum(1), per_word),
            *(per(counts[:, k], per_byte) for k in (_UPPER, _LOWER, _DIGIT, _MARK, _SYMBOL, _OTHER)),
            per(per_text(np.flatnonzero(_BYTE_KINDS[data[ends - 1]] == _SYMBOL)), per_word),
            per(per_text(same), per_word),
            per(_distinct(words, firsts), per_word),
            per(_distinct(triples, bounds), np.maximum(np.diff(bounds), 1)),
            per(n_words, counts[:, _LINE] + 1),
        ]))
    return np.concatenate(rows) if rows else np.zeros((0, len(FEATURES)))


@dataclass
class AdditiveModel:
    """Lookup tables over binned features: one per feature, and one per interacting pair."""

    edges: list[np.ndarray]
    base: float
    tables: list[np.ndarray]
    pairs: list[tuple[int, int, np.ndarray]]

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, features[:, j], side="right") for j, e in enumerate(self.edges)])

    def score(self, features: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row."""
        bins = self.bins(features)
        total = self.base + sum(table[bins[:, j]] for j, table in enumerate(self.tables))
        for a, b, table in self.pairs:
            total = total + table[bins[:, a], bins[:, b]]
        return 1 / (1 + np.exp(-total))


def _leaf(gradient: float, weight: float) -> float:
    return gradient / (weight + 1.0)


def _split(gradients: np.ndarray, weights: np.ndarray) -> tuple[float, int]:
    """The gain and place of the best cut of a row of bins in two."""
    left, left_w = np.cumsum(gradients)[:-1], np.cumsum(weights)[:-1]
    all_g, all_w = gradients.sum(), weights.sum()
    gain = left**2 / (left_w + 1) + (all_g - left) ** 2 / (all_w - left_w + 1) - all_g**2 / (all_w + 1)
    return (float(gain.max()), int(gain.argmax()) + 1) if len(gain) else (0.0, 0)


def _tree(gradients: np.ndarray, weights: np.ndarray, depth: int = 2) -> np.ndarray:
    """Values that a shallow tree over one feature's bins gives to each bin."""
    gain, cut = _split(gradients, weights)
    if not depth or gain <= 1e-9:
        return np.full(len(gradients), _leaf(gradients.sum(), weights.sum()))
    return np.concatenate([_tree(gradients[:cut], weights[:cut], depth - 1), _tree(gradients[cut:], weights[cut:], depth - 1)])


def _pair_tree(gradients: np.ndarray, weights: np.ndarray) -> tuple[float, np.ndarray]:
    """The gain and the values of a tree that cuts one feature, then the other on each side."""
    best = (-1.0, np.zeros_like(gradients))
    for flip in (False, True):
        g, w = (gradients.T, weights.T) if flip else (gradients, weights)
        for cut in range(1, len(g)):
            values, gain = np.empty_like(g), 0.0
            for side in (slice(None, cut), slice(cut, None)):
                a, b = g[side].sum(0), w[side].sum(0)
                values[side], gain = _tree(a, b, 1), gain + max(_split(a, b)[0], 0.0)
            if gain > best[0]:
                best = (gain, values.T if flip else values)
    return best


def fit_additive_model(
    features: np.ndarray, labels: np.ndarray, bins: int = 24, rounds: int = 150, pairs: int = 4, pair_rounds: int = 12, rate: float = 0.2
) -> AdditiveModel:
    """Boost the tables on 0/1 ``labels``: the features in turn, then the strongest pairs in turn."""
    edges = [np.unique(np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1])) for x in features.T]
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    model = AdditiveModel(edges, float(np.log(share / (1 - share))), [np.zeros(len(e) + 1) for e in edges], [])
    binned, total = model.bins(features), np.full(len(labels), model.base)
    slope = lambda: (labels - (p := 1 / (1 + np.exp(-total))), p * (1 - p))
    for _ in range(rounds):
        for j, table in enumerate(model.tables):
            g, w = slope()
            step = rate * _tree(np.bincount(binned[:, j], g, len(table)), np.bincount(binned[:, j], w, len(table)))
            table += step
            total += step[binned[:, j]]

    def grid(a: int, b: int) -> tuple[float, np.ndarray]:
        shape = (len(model.tables[a]), len(model.tables[b]))
        cell, (g, w) = binned[:, a] * shape[1] + binned[:, b], slope()
        return _pair_tree(*(np.bincount(cell, x, shape[0] * shape[1]).reshape(shape) for x in (g, w)))

    every = [(a, b) for a in range(len(edges)) for b in range(a)]
    strongest = sorted(every, key=lambda p: -grid(*p)[0])[:pairs]
    model.pairs = [(a, b, np.zeros((len(model.tables[a]), len(model.tables[b])))) for a, b in strongest]
    for _ in range(pair_rounds):
        for a, b, table in model.pairs:
            step = rate * grid(a, b)[1]
            table += step
            total += step[binned[:, a], binned[:, b]]
    return model


def train_quality_model(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, held_out_fold: int | None = 0) -> AdditiveModel:
    """Learn ``labels.quality`` from the texts of at most about ``sample_rows`` labelled documents.

    The documents with the smallest hashes of their ids are taken, without those of the
    held-out fold. Labels other than 0 and 1 and labels without a document are left out;
    a document labelled twice counts twice. Without any label every text scores 0.5.
    """
    known = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").select("doc_id", "quality")
    if held_out_fold is not None:
        known = known.where(fold("doc_id") != held_out_fold)
    turn = F.xxhash64(F.col("doc_id").cast("long"))
    last = known.select(turn.alias("turn")).orderBy("turn").limit(sample_rows).agg(F.max("turn")).first()[0]
    none = AdditiveModel([np.zeros(0)] * len(FEATURES), 0.0, [np.zeros(1)] * len(FEATURES), [])
    if last is None:
        return none

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = text_features(batch.column(1)).astype(np.float64)
            lists = pa.FixedSizeListArray.from_arrays(pa.array(rows.ravel()), len(FEATURES)).cast(pa.list_(pa.float64()))
            yield pa.record_batch([batch.column(0), lists], ["doc_id", "features"])

    described = docs.where(turn <= last).select(F.col("doc_id").cast("long"), "text").mapInArrow(features, "doc_id long, features array<double>")
    rows = described.join(known.where(turn <= last), "doc_id").select("doc_id", "features", "quality").toArrow().to_pandas().sort_values(["doc_id", "quality"])
    if not len(rows):
        return none
    return fit_additive_model(np.stack(rows["features"].to_numpy()), rows["quality"].to_numpy(dtype=float))


def quality_score(model: AdditiveModel, text: str = "text") -> Column:
    """The probability that a text is good; null and empty texts get that of an empty one."""
    shared = model

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shared.score(text_features(texts)))

    return score(text)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's quality score, from a model that has not seen the held-out fold."""
    docs = read_table(spark, tables_dir, "documents")
    model = train_quality_model(docs, read_table(spark, tables_dir, "labels"))
    scored = docs.select("doc_id", (fold("doc_id") == 0).alias("held_out"), quality_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def keep_good_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``threshold``."""
    return docs.where(quality_score(train_quality_model(docs, labels)) >= threshold)
