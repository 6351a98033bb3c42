"""Documents linked by the Jaccard similarity of their word shingles.

An exact set similarity join. Each different set is indexed once, under its rarest
shingles only: two sets that are similar enough share one of them. Within an index list,
the sizes and the position of the shared shingle bound the overlap, and pairs whose bound
is too low are skipped. Answers of similar sets are derived from each other: each list
first compares all its sets with one leader, and sets that are linked already are not
compared again. After a few such rounds only pairs between different groups are left. All
of those are compared. Every comparison starts with small sketches that bound the distance
from below; whole sets are made only where the bound leaves a link possible. So a group of thousands of
copies costs no more than its size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..session import ensure_checkpoint_dir
from ..tables import read_table
from .arrays import key_filter, may_hold, sum_over_tasks
from .components import connected_components
from .frames import named, short_lived_shuffles, small_batches
from .words import hash_shingles, hash_words, mix, text_slices

#: Counters of the table that ranks shingles by frequency; it has this size for any input.
COUNTERS = 1 << 20
LEADER_ROUNDS = 3
#: Lists share their leaders, up to so many for one set in a round.
LEADERS = 16
_NEAR = 8
#: An entry of the index: the ``place`` that a shingle has in a set of ``n``, counted from the
#: rarest, and how widely the set's shingles are ``shared``, as their mean log frequency.
ENTRIES = "shingle long, set_id long, n int, place int, shared float"


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted different shingle hashes of each text; none for texts without words."""
    for _, data, offsets in text_slices(texts):
        shingles, bounds = hash_shingles(*hash_words(data, offsets), size)
        for a, b in zip(bounds[:-1], bounds[1:]):
            yield np.unique(shingles[a:b])


def _set_id(shingles: np.ndarray) -> int:
    """One number for equal sets. Different sets get the same one with a chance of 2^-64."""
    return int(mix(mix(shingles).sum(keepdims=True) + np.uint64(len(shingles))).astype(np.int64)[0])


def _sketch(shingles: np.ndarray) -> bytes:
    """For 4 to 8 cells per shingle, whether the cell holds an odd number of them."""
    cells = 1 << max(3, (4 * len(shingles) - 1).bit_length())
    return np.packbits(np.bincount((shingles & np.uint64(cells - 1)).astype(np.int64), minlength=cells) & 1, bitorder="little").tobytes()


def _least_difference(a: bytes, b: bytes) -> int:
    """A lower bound of how many shingles are in only one of two sets, from their sketches.

    Shared shingles cancel out, so each differing cell stands for at least one shingle that
    is not shared. The larger sketch is folded to the size of the smaller one.
    """
    left, right = np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)
    size = min(len(left), len(right))
    differing = np.bitwise_xor.reduce(left.reshape(-1, size)) ^ np.bitwise_xor.reduce(right.reshape(-1, size))
    return int(np.bitwise_count(differing).sum())


def _least_overlap(a: Column, b: Column, percent: int) -> Column:
    """Shared shingles that sets of sizes ``a`` and ``b`` need: o / (a + b - o) >= percent / 100."""
    return F.ceil((a + b) * percent / F.lit(100 + percent))


def _batches(rows: list[tuple], fields: list[tuple[str, pa.DataType]]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(fields)
    return pa.record_batch([pa.array(c, t) for c, (_, t) in zip(columns, fields)], [n for n, _ in fields])


def _index_entries(docs: DataFrame, counts: np.ndarray, size: int, percent: int) -> DataFrame:
    """Each different set under its rarest shingles: as many as leave too few for a link."""
    names = ["shingle", "set_id", "n", "place", "shared"]
    spread = np.log2(np.maximum(counts, 1), dtype=np.float32)

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            parts: list[tuple] = []
            for own in shingle_sets(batch.column(0), size):
                if not len(own) or (key := _set_id(own)) in seen:
                    continue
                seen.add(key)
                prefix = len(own) - -(-percent * len(own) // 100) + 1
                slots = own & np.uint64(COUNTERS - 1)
                rarest = own[np.lexsort((own, counts[slots]))[:prefix]]
                parts.append((
                    rarest.astype(np.int64), np.full(prefix, key), np.full(prefix, len(own), np.int32),
                    np.arange(prefix, dtype=np.int32), np.full(prefix, spread[slots].mean(), np.float32),
                ))
                if len(parts) == 1000:
                    yield pa.record_batch([pa.array(np.concatenate(x)) for x in zip(*parts)], names)
                    parts = []
            if parts:
                yield pa.record_batch([pa.array(np.concatenate(x)) for x in zip(*parts)], names)

    return docs.select("text").mapInArrow(entries, ENTRIES)


def _shared_entries(entries: DataFrame, percent: int) -> DataFrame:
    """The entries that may link with another one of their list.

    Each entry is compared with the next few of its list; lists that are longer, and those
    that a batch of rows cuts, stay whole.
    """

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            shingle, sets = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            new = np.append(True, (shingle[1:] != shingle[:-1]) | (sets[1:] != sets[:-1]))
            batch, shingle = batch.filter(pa.array(new)), shingle[new]
            n, place = batch.column(2).to_numpy().astype(np.int64), batch.column(3).to_numpy()
            starts = np.flatnonzero(np.append(True, shingle[1:] != shingle[:-1]))
            lengths = np.diff(np.append(starts, len(shingle)))
            whole = lengths > _NEAR + 1
            whole[[0, -1]] = True
            keep = np.repeat(whole, lengths)
            for k in range(1, min(_NEAR, len(shingle) - 1) + 1):
                left = np.minimum(n[k:] - place[k:], n[:-k] - place[:-k])
                close = (shingle[k:] == shingle[:-k]) & (left * (100 + percent) >= percent * (n[k:] + n[:-k]))
                keep[k:] |= close
                keep[:-k] |= close
            yield batch.filter(pa.array(keep))

    ordered = entries.repartition("shingle").sortWithinPartitions("shingle", "set_id")
    return ordered.mapInArrow(shared, ENTRIES)


def _may_link(percent: int) -> Column:
    """Whether entries ``x`` and ``y`` of one list, of different groups, can be similar enough.

    Jaccard distance is a metric: sets whose distances to a third set differ by more than
    the limit are themselves further apart than that. The larger distance may be a lower
    bound, the smaller one must be exact.
    """
    left = F.least(F.col("x.n") - F.col("x.place"), F.col("y.n") - F.col("y.place"))
    nearer_is_exact = F.when(F.col("x.away") < F.col("y.away"), F.col("x.exact")).otherwise(F.col("y.exact"))
    apart = (F.col("x.known") == F.col("y.known")) & (F.abs(F.col("x.away") - F.col("y.away")) > 1 - percent / 100 + 1e-9) & nearer_is_exact
    return (
        (F.col("x.component") != F.col("y.component")) & (left >= _least_overlap(F.col("x.n"), F.col("y.n"), percent))
        & ~F.coalesce(apart, F.lit(False))
    )


def _pairs(joined: DataFrame) -> DataFrame:
    a, b = F.col("x.set_id"), F.col("y.set_id")
    return joined.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct()


def _leader_pairs(entries: DataFrame, percent: int, turn: int) -> DataFrame:
    """Each list's sets with the list's leader, the set that comes first in this round's order.

    The first leaders are the sets whose shingles are shared most. In a group of edited copies
    that is the text they were made from, which is closer to all of them than they are to each
    other. Later ones are taken by hash.
    """
    by_hash = F.xxhash64("set_id", F.pmod("shingle", F.lit(LEADERS)), F.lit(turn))
    order = F.struct(-F.col("shared") if turn == 0 else F.lit(0.0), by_hash)
    leaders = entries.groupBy("shingle").agg(F.min(F.struct(order.alias("order"), "set_id", "n", "place", "component", "known", "away", "exact")).alias("y"))
    return _pairs(entries.alias("x").join(leaders.select("shingle", "y.*").alias("y"), "shingle").where(_may_link(percent)))


def _remaining_pairs(entries: DataFrame, percent: int) -> DataFrame:
    """All pairs of a list's sets that are in different groups.

    The sets outside a list's largest group are paired with all others, so that the
    members of that group never meet.
    """
    groups = entries.groupBy("shingle", "component").count()
    largest = groups.groupBy("shingle").agg(F.max(F.struct("count", "component")).alias("top"), F.count("*").alias("groups"))
    mixed = entries.join(largest.where("groups > 1").select("shingle", F.col("top.component").alias("top")), "shingle")
    outside = mixed.where("component <> top")
    once = (F.col("y.component") == F.col("y.top")) | (F.col("x.set_id") < F.col("y.set_id"))
    return _pairs(outside.alias("x").join(mixed.alias("y"), "shingle").where(_may_link(percent) & once))


def _bound(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The pairs with a lower bound ``away`` of their distance, and whether it leaves a link possible."""

    @F.pandas_udf("long")
    def least_difference(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([_least_difference(a, b) for a, b in zip(left, right)], dtype="int64")

    def side(name: str) -> DataFrame:
        return sketches.select(F.col("set_id").alias(name), *(F.col(c).alias(f"{c}_{name}") for c in ("text_key", "n", "sketch")))

    differing, total = F.col("differing"), F.col("n_a") + F.col("n_b")
    return (
        pairs.join(side("a"), "a").join(side("b"), "b").withColumn("differing", least_difference("sketch_a", "sketch_b"))
        .select("a", "b", "text_key_a", "text_key_b", (2 * differing / (total + differing)).alias("away"), (differing * (100 + percent) <= total * (100 - percent)).alias("close"))
    )


def _whole_sets(docs: DataFrame, text_keys: DataFrame, size: int) -> DataFrame:
    """The sets of the texts with these keys, and perhaps of a few others."""
    wanted = key_filter(text_keys)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0).filter(pa.array(may_hold(wanted, batch.column(1).to_numpy())))
            rows = [(_set_id(own), own.tobytes()) for own in shingle_sets(texts, size) if len(own)]
            yield _batches(rows, [("set_id", pa.int64()), ("shingles", pa.binary())])

    texts = docs.select("text", F.xxhash64("text"))
    return texts.mapInArrow(sets, "set_id long, shingles binary").dropDuplicates(["set_id"])


def _compare(pairs: DataFrame, sketches: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs with their Jaccard distance, whether it is ``exact`` or a lower bound, and whether they link."""

    @F.pandas_udf("away double, linked boolean")
    def compare(left: pd.Series, right: pd.Series) -> pd.DataFrame:
        answers = []
        for a, b in zip(left, right):
            a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
            common = len(np.intersect1d(a, b, assume_unique=True))
            union = len(a) + len(b) - common
            answers.append((1 - common / union, 100 * common >= percent * union))
        return pd.DataFrame(answers, columns=["away", "linked"])

    bounded = _bound(pairs, sketches, percent).checkpoint()
    close = bounded.where("close")
    sets = _whole_sets(docs, close.select("text_key_a").union(close.select("text_key_b")), size).checkpoint()
    compared = (
        close.select("a", "b").join(sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("left")), "a")
        .join(sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("right")), "b")
        .select("a", "b", compare("left", "right").alias("found")).select("a", "b", "found.away", F.lit(True).alias("exact"), "found.linked")
    )
    return compared.unionByName(bounded.where("NOT close").select("a", "b", "away", F.lit(False).alias("exact"), F.lit(False).alias("linked")))


def _label(entries: DataFrame, groups: DataFrame, compared: DataFrame) -> DataFrame:
    """Entries with their set's group, and its distance ``away`` from one set ``known``.

    Of the sets that a set was compared with, the first in a fixed order is taken, so that
    the members of a large group know the same one.
    """
    both = compared.select("a", "b", "away", "exact").union(compared.select("b", "a", "away", "exact")).toDF("set_id", "known", "away", "exact")
    known = both.groupBy("set_id").agg(F.min(F.struct(F.xxhash64("known").alias("order"), "known", "away", "exact")).alias("first"))
    labels = known.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").select(
        "set_id", F.coalesce("component", "set_id").alias("component"), "first.known", "first.away", "first.exact"
    )
    return entries.join(labels, "set_id", "left").select(*entries.columns, F.coalesce("component", "set_id").alias("component"), "known", "away", "exact")


def link_similar_documents(docs: DataFrame, size: int = 5, percent: int = 75) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for each row of ``docs``.

    Documents link when their sets of ``size``-word shingles have a Jaccard similarity of
    at least ``percent`` / 100; ``component_id`` is the smallest ``doc_id`` reachable by
    links. A text with fewer words has one shingle, all its words. A text without words
    has no shingle and links with nothing. Rows without a ``doc_id`` link like others; a
    component of only such rows has no id.
    """
    ensure_checkpoint_dir(docs.sparkSession)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(_set_id(x) if len(x) else None, len(x)) for x in shingle_sets(batch.column(1), size)]
            made = _batches(rows, [("set_id", pa.int64()), ("n_shingles", pa.int64())])
            yield pa.record_batch([batch.column(0), *made.columns], ["doc_id", "set_id", "n_shingles"])

    def count(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(COUNTERS, dtype=np.int64)
        for batch in batches:
            for _, data, offsets in text_slices(batch.column(0)):
                shingles, _ = hash_shingles(*hash_words(data, offsets), size)
                total += np.bincount((shingles & np.uint64(COUNTERS - 1)).astype(np.int64), minlength=COUNTERS)
        return total

    with short_lived_shuffles(docs.sparkSession), small_batches(docs.sparkSession):
        described = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(describe, "doc_id long, set_id long, n_shingles long").checkpoint()
        counts = sum_over_tasks(docs.select("text"), count, COUNTERS, np.uint32)
        entries = _shared_entries(_index_entries(docs, counts, size, percent), percent).checkpoint()
        indexed = key_filter(entries.select("set_id"))

        def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            seen: set[int] = set()
            for batch in batches:
                rows = []
                for own, text_key in zip(shingle_sets(batch.column(0), size), batch.column(1).to_pylist()):
                    if len(own) and (key := _set_id(own)) not in seen and may_hold(indexed, np.array([key]))[0]:
                        seen.add(key)
                        rows.append((key, text_key, len(own), _sketch(own)))
                yield _batches(rows, [("set_id", pa.int64()), ("text_key", pa.int64()), ("n", pa.int64()), ("sketch", pa.binary())])

        texts = docs.select("text", F.xxhash64("text").alias("text_key"))
        sketches = texts.mapInArrow(sketch, "set_id long, text_key long, n long, sketch binary").dropDuplicates(["set_id"]).checkpoint()
        labelled = entries.selectExpr("*", "set_id AS component", "CAST(NULL AS long) AS known", "CAST(NULL AS double) AS away", "CAST(NULL AS boolean) AS exact")
        compared = groups = None
        for turn in range(LEADER_ROUNDS + 1):
            pairs = _leader_pairs(labelled, percent, turn) if turn < LEADER_ROUNDS else _remaining_pairs(labelled, percent)
            if compared is not None:
                pairs = pairs.join(compared, ["a", "b"], "left_anti")
            found = _compare(pairs, sketches, docs, size, percent).checkpoint()
            links = found.where("linked").select("a", "b")
            if groups is not None:
                links = links.unionByName(groups.select(F.col("node").alias("a"), F.col("component").alias("b")))
            compared = found if compared is None else compared.unionByName(found)
            groups = connected_components(links)
            labelled = _label(entries, groups, compared)
        member = described.join(groups, F.col("set_id") == F.col("node"), "left").select(
            "doc_id", "n_shingles", F.coalesce("component", "set_id").alias("component")
        ).checkpoint()
    smallest = member.where("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return member.join(smallest, "component", "left").select(
        "doc_id", "n_shingles", F.when(F.col("component").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")
    )


def keep_one_of_each_group(docs: DataFrame, size: int = 5, percent: int = 75) -> DataFrame:
    """The row with the smallest ``doc_id`` of each group of linked documents.

    Of rows that repeat that id one stays. Rows without a ``doc_id`` all stay.
    """
    links = link_similar_documents(docs.where("doc_id IS NOT NULL"), size, percent)
    later = links.where("doc_id <> component_id").select("doc_id").distinct()
    unique = docs.where("doc_id IS NOT NULL").join(later, "doc_id", "left_anti").dropDuplicates(["doc_id"])
    return unique.select(*named(docs.columns)).unionByName(docs.where("doc_id IS NULL"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's shingle count and the smallest document it is linked with."""
    return link_similar_documents(read_table(spark, tables_dir, "documents"))
