"""Mixing sources to target weights along a curriculum that changes with time.

Each source gets a target number of words. Its weight moves linearly over the training
run from a start to an end value; the integral of that schedule says how many of its
words have been asked for by any moment, and inverting it gives each document the moment
at which its words are due. Everything runs as DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ..session import ensure_checkpoint_dir
from ..tables import read_table

#: Documents of a source are dealt over so many slices, so that no task orders a whole source.
SLICES = 4096


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most_repeats: float) -> DataFrame:
    """Words to take from each source, from a table of ``source`` and ``source_size``.

    Sources in code point order, null last, weigh ``weights`` in turn. Together they get
    ``share`` times all words, in proportion to their weights; a target stops at
    ``most_repeats`` times its source's size and the excess goes to the others by weight.

    The sources that reach their limit first are those with the least size for their
    weight. Going through them in that order, the first one whose share of what is left
    does not exceed its limit fixes the words per weight for it and all that follow.
    """
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = sizes.withColumn("rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.col("rank") % len(weights) + 1).cast("int"))
    by_limit = Window.orderBy("fill", "rank")
    filled = (
        ranked.withColumn("weight", weight)
        .withColumn("most", F.col("source_size") * float(most_repeats))
        .withColumn("fill", F.col("most") / F.col("weight"))
        .withColumn("wanted", F.sum("source_size").over(everything) * float(share))
        .withColumn("limited", F.sum("most").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)))
        .withColumn("left", F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("level", (F.col("wanted") - F.coalesce("limited", F.lit(0.0))) / F.col("left"))
        .withColumn("level", F.min(F.when(F.col("level") <= F.col("fill"), F.struct("fill", "rank", "level"))).over(everything)["level"])
    )
    return filled.select(
        "source", "source_size", "rank",
        F.least("most", F.coalesce(F.col("level") * F.col("weight"), F.col("most"))).alias("target"),
    )


def schedule_documents(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    most_repeats: int = 2,
    ramps: Sequence[tuple[float, float]] = ((1.0, 1.0), (0.5, 1.5), (1.5, 0.5)),
    slices: int = SLICES,
    with_document: bool = False,
) -> DataFrame:
    """How many words the mix takes of each document, and when in training they are due.

    ``weights``, ``share`` and ``most_repeats`` set the targets (``source_targets``). Each
    source's weight runs from the first to the second number of its pair in ``ramps``,
    taken in turn by source. Within a source, documents come in the order of a hash of
    their key and are taken in full, over again from the start when the target exceeds
    the source, until the target is reached; the last document is cut there.

    Returns a row for each row of ``docs``: ``doc_id``, ``source``, ``size`` (words),
    ``source_size``, ``target``, ``taken`` (words, repeats counted) and ``positions``: for
    each time that the document is read, the moment between 0 and 1 at which it starts.
    Rows are sorted over all partitions by their first position, documents that the mix
    leaves out last. Null and empty texts have no words and no position. Repeated rows
    are separate documents of equal rank. ``with_document`` adds the whole row of ``docs``
    as the struct ``document``.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    carried = [F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("document")] if with_document else []
    sized = (
        docs.select(
            "doc_id", "source", *carried,
            F.coalesce(F.regexp_count("text", F.lit("[^\\x20\\x09-\\x0D]++")), F.lit(0)).cast("long").alias("size"),
            F.xxhash64("doc_id").alias("turn"),
        )
        .withColumn("slice", F.pmod("turn", F.lit(slices)).cast("int"))
    )
    if not with_document:
        sized = sized.checkpoint()
    by_slice = sized.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    targets = source_targets(by_slice.groupBy("source").agg(F.sum("slice_size").alias("source_size")), weights, share, most_repeats)
    before = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slice_starts = (
        by_slice.withColumn("slice_start", F.coalesce(F.sum("slice_size").over(before), F.lit(0)))
        .alias("s")
        .join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source")))
        .select("s.source", "slice", "slice_start", "source_size", "target", "rank")
    )
    earlier = Window.partitionBy("d.source", "d.slice").orderBy("turn", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        sized.alias("d")
        .join(slice_starts.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source")) & (F.col("d.slice") == F.col("s.slice")))
        .withColumn("start", F.col("slice_start") + F.coalesce(F.sum("size").over(earlier), F.lit(0)))
    )

    # Moment t at which a source has been asked for the part x of its target: the weight
    # a + (b - a) t integrates to a t + (b - a) t^2 / 2, which is (a + b) / 2 at the end.
    ramp = F.element_at(
        F.array(*(F.struct(F.lit(float(a)).alias("a"), F.lit(float(b)).alias("b")) for a, b in ramps)),
        (F.col("rank") % len(ramps) + 1).cast("int"),
    )
    a, b = F.col("ramp.a"), F.col("ramp.b")
    starts = F.transform(F.sequence(F.lit(0), F.lit(most_repeats - 1)), lambda k: F.col("start") + k * F.col("source_size"))
    end = F.round("target").cast("long")

    def due(start):
        part = start / F.col("target")
        return 2 * part * (a + b) / 2 / (a + F.sqrt(a * a + (b - a) * (a + b) * part))

    scheduled = (
        placed.withColumn("ramp", ramp)
        .withColumn("starts", F.filter(starts, lambda x: (F.col("size") > 0) & (x < end)))
        .select(
            "doc_id", "d.source", "size", "source_size", "target",
            F.aggregate("starts", F.lit(0).cast("long"), lambda n, x: n + F.least("size", end - x)).alias("taken"),
            F.transform("starts", due).alias("positions"),
            *(["document"] if with_document else []),
        )
    )
    order = [F.get("positions", F.lit(0)).asc_nulls_last(), F.col("doc_id")]
    return scheduled.repartitionByRange(*order).sortWithinPartitions(*order)


def mix_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the mix takes words of, in training order over all partitions.

    Adds ``taken`` and ``positions`` (``schedule_documents``), which replace columns so named.
    """
    mixed = schedule_documents(docs, with_document=True).where("taken > 0")
    kept = [F.col(f"document.`{c}`") for c in docs.columns if c.lower() not in ("taken", "positions")]
    return mixed.select(*kept, "taken", "positions")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words that the training mix takes of each document, in training order."""
    return schedule_documents(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "positions"
    )
