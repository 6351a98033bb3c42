"""Personal data in texts: e-mail and IP addresses, payment cards and phone numbers.

Patterns find the clear cases. A skip-chain conditional random field then looks at every
word with a digit or an ``@``: neighbouring words, and distant words with the same digits
or the same mail name, share potentials, and loopy message passing makes their labels
agree. So a number that is clearly a phone number in one place is found again where it
is written without its plus sign.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..tables import read_table
from .frames import with_columns_last
from .spans import count_kind, digest_of_kinds, spans_text

KINDS = ("email", "ip", "card", "phone")
#: Documents and words that the field's weights are learned from, at most.
SAMPLE_DOCS, SAMPLE_WORDS = 5_000, 50_000

_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_TOKEN = re.compile(r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D0-9@]*+[0-9@][^\x20\x09-\x0D]*+")
_TRIM = "\"'()[]{}<>,;:!?."


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(int(d) for d in digits[::-2]) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right: each ``@`` with the name before and the domain after it."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at)):
            free = domain.end()
            yield start, free
        at = text.find("@", max(at + 1, free))


def pattern_spans(text: str | None) -> list[tuple[str, int, int]]:
    """The clear cases as (kind, start, end), by kind and start."""
    if not text:
        return []
    spans = [("email", *x) for x in _emails(text)] if "@" in text else []
    spans += [("ip", *m.span()) for m in _IP.finditer(text) if all(int(p[-9:]) <= 255 and len(p.lstrip("0")) <= 3 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and passes_luhn(digits):
                spans.append(("card", *m.span()))
    if "+" in text:
        spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= sum(c.isdigit() for c in m[0]) <= 15]
    return spans


@dataclass
class TokenGraph:
    """The words of many texts that hold a digit or ``@``, and the links between them.

    ``known`` is the index in (none, *KINDS) of the pattern span around a word, or 0.
    """

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    known: np.ndarray
    features: np.ndarray
    chain: np.ndarray
    skip: np.ndarray


def _features(word: str) -> list[float]:
    digits, letters = "".join(c for c in word if "0" <= c <= "9"), any(c.isalpha() for c in word)
    n, dotted = len(digits), word.count(".") == 3
    card_size = 16 <= n <= 19
    return [
        1.0, "@" in word, dotted, letters, n == 0, n <= 4, 8 <= n <= 15 and not dotted and not letters,
        card_size and passes_luhn(digits), card_size and not passes_luhn(digits), n > 19, "-" in word, n > 0 and letters,
    ]


def _stem(word: str) -> str:
    """What distant mentions share: a mail name, or all digits of a long number."""
    if "@" in word:
        return word.split("@")[0].lower()
    digits = "".join(c for c in word if c.isdigit())
    return digits if len(digits) >= 7 else word.lower()


def token_graph(texts: list[str | None], spans: list[list[tuple[str, int, int]]]) -> TokenGraph:
    """Words, their features, and the links to the next word and to the next mention."""
    rows, features, chain, skip = [], [], [], []
    for t, (text, found) in enumerate(zip(texts, spans)):
        seen: dict[str, int] = {}
        ordered, k = sorted((s, e, KINDS.index(kind) + 1) for kind, s, e in found), 0
        for m in _TOKEN.finditer(text or ""):
            word = m[0].strip(_TRIM)
            start = m.start() + m[0].find(word)
            end, node = start + len(word), len(rows)
            while k < len(ordered) and ordered[k][1] <= start:
                k += 1
            known = ordered[k][2] if k < len(ordered) and ordered[k][0] < end else 0
            if rows and rows[-1][0] == t and start - rows[-1][2] <= 2:
                chain.append((node - 1, node))
            if (before := seen.get(stem := _stem(word))) is not None:
                skip.append((before, node))
            seen[stem] = node
            rows.append((t, start, end, known))
            features.append(_features(word))
    table = np.array(rows, dtype=np.int64).reshape(-1, 4)
    links = [np.array(x, dtype=np.int64).reshape(-1, 2) for x in (chain, skip)]
    return TokenGraph(*table.T, np.array(features, dtype=float).reshape(len(rows), -1), *links)


@dataclass
class SkipChainField:
    """Weights of the features by label, and of equal labels on each kind of link."""

    features: np.ndarray
    chain: float
    skip: float


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(1, keepdims=True))
    return x / x.sum(1, keepdims=True)


def fit_field(features: np.ndarray, chain: np.ndarray, skip: np.ndarray, labels: np.ndarray, steps: int = 3000) -> SkipChainField:
    """Maximise the pseudo-likelihood: each word's label given its features and its neighbours' labels.

    ``chain`` and ``skip`` count the neighbours of each label. Most words look like many
    others, so each distinct row is computed once, with its share of all rows.
    """
    n_labels, width = len(KINDS) + 1, features.shape[1]
    weights, links = np.zeros((width, n_labels)), np.array([0.5, 0.5])
    rows, times = np.unique(np.column_stack([features, chain, skip, labels]), axis=0, return_counts=True)
    features, chain, skip, labels = np.split(rows, [width, width + n_labels, width + 2 * n_labels], axis=1)
    truth = np.eye(n_labels)[labels[:, 0].astype(int)]
    share = times[:, None] / max(times.sum(), 1)
    # Few words have links; a link's weight follows the mean over those that do.
    linked = np.array([share[counts.any(axis=1)].sum() or 1.0 for counts in (chain, skip)])
    for step in range(steps if len(rows) else 0):
        off = share * (truth - _softmax(features @ weights + links[0] * chain + links[1] * skip))
        rate = 2.0 / (1 + step / 1000)
        weights += rate * (features.T @ off - 1e-4 * weights)
        links = np.clip(links + rate * np.array([(off * chain).sum(), (off * skip).sum()]) / linked, 0, 6)
    return SkipChainField(weights, *links)


def label_words(graph: TokenGraph, field: SkipChainField, rounds: int = 12) -> np.ndarray:
    """Each word's label probabilities after loopy belief propagation over all texts at once.

    Words inside pattern spans keep their labels.
    """
    n_labels = len(KINDS) + 1
    own = graph.features @ field.features
    own[graph.known > 0] = -30.0
    own[graph.known > 0, graph.known[graph.known > 0]] = 30.0
    links = np.concatenate([graph.chain, graph.skip])
    source, target = np.concatenate([links[:, 0], links[:, 1]]), np.concatenate([links[:, 1], links[:, 0]])
    weight = np.tile(np.repeat([field.chain, field.skip], [len(graph.chain), len(graph.skip)]), 2)[:, None]
    back = np.concatenate([np.arange(len(links)) + len(links), np.arange(len(links))])
    messages = np.zeros((len(source), n_labels))

    def beliefs() -> np.ndarray:
        return own + np.column_stack([np.bincount(target, messages[:, k], len(own)) for k in range(n_labels)])

    for _ in range(rounds if len(links) else 0):
        given = _softmax(beliefs()[source] - messages[back])
        new = np.log1p(given * np.expm1(weight))
        messages = 0.5 * messages + 0.5 * (new - new.mean(1, keepdims=True))
    return _softmax(beliefs()) if len(own) else own


def train_field(docs: DataFrame, sample_docs: int = SAMPLE_DOCS, sample_words: int = SAMPLE_WORDS) -> SkipChainField:
    """Learn the weights from the documents with the smallest hashes of their ids.

    The labels are those of the pattern spans. A word outside them that repeats one inside has
    no label, since it may be the same datum in a form that no pattern knows; it is left out,
    also as a neighbour. At most ``sample_words`` words are used, drawn
    by document and position, so that each kind of word keeps its share.
    """
    turn = F.xxhash64("doc_id")
    last = docs.select(turn.alias("turn")).orderBy("turn").limit(sample_docs).agg(F.max("turn")).first()[0]
    width, n_labels = len(_features("")), len(KINDS) + 1

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            graph = token_graph(texts, [pattern_spans(x) for x in texts])
            a, b = graph.skip.T
            settled = np.ones(len(graph.text), dtype=bool)
            settled[a[(graph.known[a] == 0) & (graph.known[b] > 0)]] = False
            settled[b[(graph.known[b] == 0) & (graph.known[a] > 0)]] = False
            counts = []
            for links in (graph.chain, graph.skip):
                links = links[settled[links].all(axis=1)]
                count = np.zeros((len(graph.text), n_labels))
                np.add.at(count, (links[:, 0], graph.known[links[:, 1]]), 1)
                np.add.at(count, (links[:, 1], graph.known[links[:, 0]]), 1)
                counts.append(count)
            rows = np.column_stack([graph.features, *counts, graph.known])[settled]
            places = [batch.column(0).take(pa.array(graph.text[settled], pa.int64())), pa.array(graph.start[settled], pa.int64())]
            yield pa.record_batch([*places, pa.array(list(rows), pa.list_(pa.float64()))], ["turn", "start", "row"])

    if last is None:
        rows = np.zeros((0, width + 2 * n_labels + 1))
    else:
        sample = docs.where(turn <= last).select(turn.alias("turn"), "text").mapInArrow(words, "turn long, start long, row array<double>")
        found = sample.orderBy(F.xxhash64("turn", "start"), "turn", "start", "row").limit(sample_words).select("row").toArrow().to_pandas()["row"]
        rows = np.array([*found], dtype=float).reshape(len(found), width + 2 * n_labels + 1)
    return fit_field(*np.split(rows[:, :-1], [width, width + n_labels], axis=1), rows[:, -1].astype(int))


def personal_spans(texts: list[str | None], field: SkipChainField, least: float = 0.9) -> list[list[tuple[str, int, int, bool]]]:
    """Pattern spans, and the words that the field labels with at least probability ``least``.

    Each is (kind, start, end, whether a pattern found it), by kind and start.
    """
    clear = [pattern_spans(x) for x in texts]
    graph = token_graph(texts, clear)
    spans = [[(*x, True) for x in found] for found in clear]
    chances = label_words(graph, field)
    added = np.flatnonzero((graph.known == 0) & (chances[:, 1:].max(1, initial=0) >= least))
    for node in added:
        kind = KINDS[int(chances[node, 1:].argmax())]
        spans[graph.text[node]].append((kind, int(graph.start[node]), int(graph.end[node]), False))
    return [sorted(x, key=lambda s: (KINDS.index(s[0]), s[1])) for x in spans]


def personal_data_spans(field: SkipChainField, text: str = "text") -> Column:
    """The spans of personal data in a text column; null and empty texts have none.

    ``clear`` says whether a pattern found the span; the field found the others.
    """
    shared = field

    @F.pandas_udf("array<struct<kind: string, start: int, end: int, clear: boolean>>")
    def scan(texts: pd.Series) -> pd.Series:
        found = personal_spans([x or "" for x in texts], shared)
        return pd.Series([[dict(kind=k, start=s, end=e, clear=c) for k, s, e, c in x] for x in found], dtype=object)

    return scan(text)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add ``spans``, the personal data in each whole ``text``, by kind and start."""
    return with_columns_last(docs, {"spans": personal_data_spans(train_field(docs))})


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how much personal data of each kind the patterns find, and every span."""
    found = find_personal_data(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    clear = F.filter("spans", lambda x: x["clear"])
    return found.select(
        "doc_id",
        *(count_kind(clear, kind).alias(f"n_{kind}") for kind in KINDS),
        digest_of_kinds(clear, KINDS).alias("base_sha256"),
        spans_text(F.col("spans")).alias("spans"),
    )
