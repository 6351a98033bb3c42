"""A hashed maximum-entropy language model, trained and scored in NumPy batches.

Exact counts of all training tokens give each word its share. On top of them the model
predicts each word from hashed features of the words before it: the last word, the last
two, and the one before the last. Words fall into slots, slots into classes; the model
gives a class, then a slot within the class, and the counts divide a slot among its words,
so that the probabilities of all words add up to one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from ..session import ensure_checkpoint_dir
from ..tables import read_table
from .arrays import sum_over_tasks
from .frames import fold
from .words import hash_words, mix, text_slices

#: The token after the last word of every text.
END = np.uint64(0)
#: Words whose counts every task holds, at most; those of rarer words are joined.
FREQUENT_WORDS = 1 << 20

CLASSES, MEMBERS = 32, 32
_SLOTS = CLASSES * MEMBERS
#: The most frequent words have slots of their own; other frequent words share the rest
#: but for the last, which all rare and unknown words share.
_OWN_SLOTS = _SLOTS - 128
_CLASS_ROWS, _MEMBER_ROWS = 4096, 512
_SHAPES = ((CLASSES,), (CLASSES, MEMBERS), (_CLASS_ROWS, CLASSES), (_MEMBER_ROWS, CLASSES, MEMBERS))
_SIZE = sum(int(np.prod(s)) for s in _SHAPES)
_BATCH = 8192


@dataclass
class Vocabulary:
    """Totals over the training tokens, and the frequent words by hash with counts and slots."""

    tokens: int
    words: int
    frequent: np.ndarray
    counts: np.ndarray
    slots: np.ndarray
    slot_shares: np.ndarray

    @property
    def mass(self) -> float:
        """What the smoothed counts of all words and one unknown word add up to."""
        return self.tokens + 0.5 * (self.words + 1)

    def look_up(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each token's count, 0 unless it is frequent, and its slot."""
        if not len(self.frequent):
            return np.zeros(len(tokens), np.int64), np.full(len(tokens), _SLOTS - 1)
        at = np.minimum(np.searchsorted(self.frequent, tokens), len(self.frequent) - 1)
        found = self.frequent[at] == tokens
        return np.where(found, self.counts[at], 0), np.where(found, self.slots[at], _SLOTS - 1)


def text_tokens(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Slices of texts as token hashes: the first text's index, the tokens, and where each text starts."""
    for first, data, offsets in text_slices(texts):
        words, firsts = hash_words(data, offsets)
        yield first, np.insert(words, firsts[1:], END), firsts + np.arange(len(firsts))


def count_tokens(docs: DataFrame) -> DataFrame:
    """``word`` and ``n``: how often each token occurs in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [tokens for _, tokens, _ in text_tokens(batch.column(0))]
            if parts:
                words, n = np.unique(np.concatenate(parts), return_counts=True)
                yield pa.record_batch([pa.array(words.astype(np.int64)), pa.array(n)], ["word", "n"])

    return docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def build_vocabulary(counts: DataFrame, frequent_words: int = FREQUENT_WORDS) -> Vocabulary:
    """Totals and frequent words of a table of counts. Equally frequent words go together."""
    sizes = counts.groupBy("n").agg(F.count("*").alias("words")).toArrow().to_pandas().sort_values("n", ascending=False)
    fits = sizes[sizes["words"].cumsum() <= frequent_words]
    tokens, words = int((sizes["n"] * sizes["words"]).sum()), int(sizes["words"].sum())
    least = int(fits["n"].min()) if len(fits) else 1 << 62
    rows = counts.where(F.col("n") >= least).toArrow().to_pandas()
    hashes, n = rows["word"].to_numpy(dtype=np.int64).astype(np.uint64), rows["n"].to_numpy(dtype=np.int64)
    slots = (_OWN_SLOTS + mix(hashes) % np.uint64(_SLOTS - 1 - _OWN_SLOTS)).astype(np.int64)
    top = np.lexsort((hashes, -n))[:_OWN_SLOTS]
    slots[top] = np.arange(len(top))
    order = np.argsort(hashes)
    shares = np.bincount(slots, n + 0.5, _SLOTS) / (tokens + 0.5 * (words + 1))
    shares[-1] = max(1 - shares.sum(), 0.0)
    return Vocabulary(tokens, words, hashes[order], n[order], slots[order], np.maximum(shares, 1e-12))


def _unpack(weights: np.ndarray) -> list[np.ndarray]:
    """Views of the biases and feature weights, of classes and of members, in one flat array."""
    ends = np.cumsum([int(np.prod(s)) for s in _SHAPES])
    return [part.reshape(shape) for part, shape in zip(np.split(weights, ends[:-1]), _SHAPES)]


def start_weights(vocabulary: Vocabulary) -> np.ndarray:
    """Weights with which the model gives each slot its share, whatever comes before."""
    weights = np.zeros(_SIZE, dtype=np.float32)
    class_bias, member_bias, _, _ = _unpack(weights)
    shares = vocabulary.slot_shares.reshape(CLASSES, MEMBERS)
    class_bias[:], member_bias[:] = np.log(shares.sum(1)), np.log(shares)
    return weights


def _context(tokens: np.ndarray, starts: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Rows of the class weights and of the member weights for the features of each token.

    Classes see the last word, the one before it and both together; members see both words apart.
    """
    back = [np.zeros_like(tokens), np.zeros_like(tokens)]
    back[0][1:], back[1][2:] = tokens[:-1], tokens[:-2]
    begins = starts[:-1][starts[:-1] < len(tokens)]
    back[0][begins] = back[1][begins] = 1
    seconds = begins + 1
    back[1][seconds[seconds < len(tokens)]] = 1
    last, skip = mix(back[0]), mix(back[1] + np.uint64(11))
    pair = mix(last + skip * np.uint64(3))
    rows = lambda x, n: (x % np.uint64(n)).astype(np.int64)
    return [rows(x, _CLASS_ROWS) for x in (last, skip, pair)], [rows(x, _MEMBER_ROWS) for x in (last, skip)]


def _predict(parts: list[np.ndarray], class_rows: list, member_rows: list, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log odds of all classes, and of all members of each token's own class; the largest is 0."""
    class_bias, member_bias, class_weights, member_weights = parts
    own = slots // MEMBERS
    classes, members = class_bias[None].repeat(len(slots), 0), member_bias.take(own, 0)
    for rows in class_rows:
        classes += class_weights.take(rows, 0)
    flat = member_weights.reshape(-1, MEMBERS)
    for rows in member_rows:
        members += flat.take(rows * CLASSES + own, 0)
    for odds in (classes, members):
        odds -= odds.max(1, keepdims=True)
    return classes, members


def _add_rows(weights: np.ndarray, rows: np.ndarray, changes: np.ndarray, rate: float) -> None:
    """Add the mean change of each row, times the root of how many tokens share it."""
    order = np.argsort(rows.astype(np.uint16), kind="stable")  # 16-bit keys sort in linear time
    kept = rows[order]
    starts = np.flatnonzero(np.append(True, kept[1:] != kept[:-1]))
    n = np.diff(np.append(starts, len(kept)))[:, None]
    weights[kept[starts]] += np.add.reduceat(changes.take(order, 0), starts, axis=0) * (rate / np.sqrt(n)).astype(np.float32)


def train_round(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, weights: np.ndarray, rate: float) -> np.ndarray | None:
    """Gradient steps over one partition; returns the change of the weights, and 1 to count it."""
    own = weights.copy()
    parts = _unpack(own)
    flat = parts[3].reshape(-1, MEMBERS)
    seen = 0
    for batch in batches:
        for _, tokens, starts in text_tokens(batch.column(0)):
            class_rows, member_rows = _context(tokens, starts)
            slots = vocabulary.look_up(tokens)[1]
            for a in range(0, len(tokens), _BATCH):
                cut = slice(a, a + _BATCH)
                slot, by_class, by_member = slots[cut], [x[cut] for x in class_rows], [x[cut] for x in member_rows]
                classes, members = _predict(parts, by_class, by_member, slot)
                at = np.arange(len(slot))
                for odds, own_place in ((classes, slot // MEMBERS), (members, slot % MEMBERS)):
                    np.exp(odds, out=odds)
                    odds /= -odds.sum(1, keepdims=True)
                    odds[at, own_place] += 1
                step = rate / np.sqrt(1 + seen / (50 * _BATCH))
                for rows in by_class:
                    _add_rows(parts[2], rows, classes, step)
                for rows in by_member:
                    _add_rows(flat, rows * CLASSES + slot // MEMBERS, members, step)
                seen += len(slot)
    return np.append(own - weights, np.float32(1)) if seen else None


def train_model(docs: DataFrame, vocabulary: Vocabulary, rounds: int = 2, rate: float = 0.1) -> np.ndarray:
    """Weights from all texts of ``docs``, each read in one of ``rounds``.

    In a round every partition takes gradient steps from the shared weights, and the mean
    of their changes makes the weights of the next round.
    """
    weights = start_weights(vocabulary)
    for turn in range(rounds):
        part = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(rounds)) == turn).select("text")
        shared = weights
        total = sum_over_tasks(part, lambda batches: train_round(batches, vocabulary, shared, rate), _SIZE + 1, np.float32)
        if total[-1]:
            weights = weights + total[:-1] / total[-1]
    return weights


def text_gains(tokens: np.ndarray, starts: np.ndarray, slots: np.ndarray, vocabulary: Vocabulary, weights: np.ndarray) -> np.ndarray:
    """For each text, by how much its log10 probability exceeds that of its words' plain shares."""
    parts, (class_rows, member_rows) = _unpack(weights), _context(tokens, starts)
    gains = -np.log(vocabulary.slot_shares)[slots]
    for a in range(0, len(tokens), _BATCH):
        cut = slice(a, a + _BATCH)
        slot = slots[cut]
        classes, members = _predict(parts, [x[cut] for x in class_rows], [x[cut] for x in member_rows], slot)
        at = np.arange(len(slot))
        for odds, own_place in ((classes, slot // MEMBERS), (members, slot % MEMBERS)):
            gains[cut] += odds[at, own_place] - np.log(np.exp(odds).sum(1))
    return np.add.reduceat(gains, starts[:-1]) / np.log(10)


def score_texts(docs: DataFrame, counts: DataFrame, vocabulary: Vocabulary, weights: np.ndarray) -> DataFrame:
    """Score each row of ``docs``: ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score``.

    ``base_score`` is the log10 probability by the smoothed counts alone, ``score`` that of
    the model. A null text is an empty one, which has only its end. Repeated rows are
    scored each.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rare_type = pa.list_(pa.int64())

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, tokens, starts in text_tokens(batch.column(2)):
                n, slots = vocabulary.look_up(tokens)
                known = n > 0
                total = np.add.reduceat(np.where(known, np.log10(n + 0.5), 0.0), starts[:-1])
                rare_starts = np.append(0, np.cumsum(~known))[starts].astype(np.int32)
                rare = pa.ListArray.from_arrays(pa.array(rare_starts), pa.array(tokens[~known].astype(np.int64)))
                size = len(starts) - 1
                columns = [np.diff(starts), np.add.reduceat(known.astype(np.int64), starts[:-1]), total, text_gains(tokens, starts, slots, vocabulary, weights)]
                yield pa.record_batch(
                    [batch.column(0).slice(first, size), batch.column(1).slice(first, size), *map(pa.array, columns), rare.cast(rare_type)],
                    ["row", "doc_id", "n_tokens", "n_frequent", "logs", "gain", "rare"],
                )

    scored = (
        docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
        .mapInArrow(score, "row long, doc_id long, n_tokens long, n_frequent long, logs double, gain double, rare array<long>").checkpoint()
    )
    rarer = (
        scored.select("row", F.explode("rare").alias("word")).join(counts, "word")
        .groupBy("row").agg(F.count("*").alias("n_rare"), F.sum(F.log10(F.col("n") + 0.5)).alias("rare_logs"))
    )
    n_known = F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))
    base = (
        F.col("logs") + F.coalesce("rare_logs", F.lit(0.0)) + (F.col("n_tokens") - n_known) * F.lit(float(np.log10(0.5)))
        - F.col("n_tokens") * F.lit(float(np.log10(vocabulary.mass)))
    )
    return scored.join(rarer, "row", "left").select(
        "doc_id", "n_tokens", n_known.alias("n_known"), base.alias("base_score"), (base + F.col("gain")).alias("score")
    )


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's log10 probability, by a model that has not seen the held-out fold."""
    ensure_checkpoint_dir(spark)
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    seen = docs.where(fold("doc_id") != 1)
    counts = count_tokens(seen).checkpoint()
    vocabulary = build_vocabulary(counts)
    scored = score_texts(docs, counts, vocabulary, train_model(seen, vocabulary))
    return scored.select(
        "doc_id", (fold("doc_id") == 1).alias("held_out"), "n_tokens", "n_known",
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"), "base_score", "score",
    )
