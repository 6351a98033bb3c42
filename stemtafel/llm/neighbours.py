"""Approximate nearest neighbours by multiprobe p-stable hashing.

A table hashes each vector to a cell of a grid: its Gaussian projections, shifted and cut
into steps. A query visits the cells around its own in the order in which they are likely
to hold its neighbours; the candidates of all tables are ranked by their exact inner
products. How far a query looks is measured on a sample, so that the wanted recall is
reached on the data at hand; a query with too few vectors in that distance looks further.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ..session import ensure_checkpoint_dir
from ..tables import read_table

#: Vectors on which the search distance is set, at most.
SAMPLE_ROWS = 4_000
#: Rows of one cell, and queries, that one group compares, at most about.
GROUP_ROWS = 4_000


@dataclass
class HashTables:
    """Grids over random projections. ``tables`` x ``projections`` rows of ``directions``.

    Vectors get one more coordinate that brings them all to the longest vector's length;
    then the nearest one is the one with the largest inner product.
    """

    directions: np.ndarray
    shifts: np.ndarray
    width: float
    longest: float
    reach: float = np.inf

    def project(self, vectors: np.ndarray, as_query: bool) -> np.ndarray:
        norms = np.linalg.norm(vectors, axis=1, keepdims=True)
        extra = np.zeros_like(norms) if as_query else np.sqrt(np.maximum(self.longest**2 - norms**2, 0))
        scaled = np.hstack([vectors, extra]) / (norms if as_query else self.longest)
        return np.einsum("nd,tpd->ntp", scaled, self.directions) + self.shifts

    def cells(self, projected: np.ndarray) -> np.ndarray:
        """Grid coordinates; the outermost steps, beyond three deviations, are open-ended."""
        edge = int(np.ceil(3 / self.width))
        return np.clip(np.floor(projected / self.width), -edge, edge).astype(int)

    def every_cell(self) -> np.ndarray:
        edge = int(np.ceil(3 / self.width))
        return np.array(list(product(range(-edge, edge + 1), repeat=self.directions.shape[1])))

    def distances(self, projected: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Squared distance from each query's projections to each cell, per table.

        The smaller it is, the likelier the cell holds a near neighbour.
        """
        edge = int(np.ceil(3 / self.width))
        low = np.where(cells == -edge, -np.inf, cells * self.width)
        high = np.where(cells == edge, np.inf, (cells + 1) * self.width)
        at = projected[:, :, None, :]
        return (np.maximum(0, np.maximum(low - at, at - high)) ** 2).sum(-1)


def fit_tables(sample: np.ndarray, longest: float, k: int, recall: float, tables: int = 2, projections: int = 3, width: float = 1.5, seed: int = 17) -> HashTables:
    """Draw the hash functions, and set how far queries look to reach ``recall`` on a sample."""
    rng = np.random.default_rng(seed)
    made = HashTables(
        rng.standard_normal((tables, projections, sample.shape[1] + 1)), rng.uniform(0, width, (tables, projections)), width, longest
    )
    queries = sample[:: max(1, len(sample) // 400)]
    scores = queries @ sample.T
    nearest = np.argsort(-scores, axis=1)[:, 1 : k + 1]
    to_cells = made.cells(made.project(sample, False))
    at = made.project(queries, True)
    needed = np.full(nearest.shape, np.inf)
    for t in range(tables):
        own = made.distances(at[:, t : t + 1], to_cells[:, t])[:, 0]
        needed = np.minimum(needed, np.take_along_axis(own, nearest, axis=1))
    if needed.size:
        made.reach = float(np.quantile(needed, recall)) + 1e-9
    return made


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1)


def nearest_neighbours(vectors: DataFrame, is_query: str, k: int = 20, recall: float = 0.96) -> DataFrame:
    """The ``k`` rows with the largest inner products found for each row that ``is_query`` selects.

    ``vectors`` has ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``, the exact inner product in double precision; ties go to the
    smaller id, and a row is not its own neighbour. Each gets ``k`` rows, or all others if
    there are fewer. Vectors that are null or zero, that hold
    null or non-finite components, or that are not as long as most, take no part, nor do
    rows without an id.

    Rows with equal vectors are searched as one, which stands for its ``k + 1`` smallest ids.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    usable = vectors.where(
        "vec_id IS NOT NULL AND size(embedding) > 0 AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('inf'))"
        " AND exists(embedding, x -> x <> 0)"
    )
    rows = usable.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), F.expr(is_query).alias("is_query"))
    empty = vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    length = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if length is None:
        return empty
    rows = rows.where(F.size("embedding") == length["n"]).withColumn("same", F.xxhash64("embedding"))
    by_vector = Window.partitionBy("same", "embedding").orderBy("vec_id")
    ids = rows.select("same", "embedding", "vec_id").withColumn("place", F.dense_rank().over(by_vector)).where(F.col("place") <= k + 1)
    # One row for each different vector, known by its smallest id.
    classes = (
        ids.groupBy("same", "embedding").agg(F.array_sort(F.collect_set("vec_id")).alias("ids"))
        .select(F.element_at("ids", 1).alias("class_id"), "ids", "embedding", "same").checkpoint()
    )
    asked = rows.where("is_query").join(classes.select("class_id", "same", "embedding"), ["same", "embedding"]).select("vec_id", "class_id").checkpoint()
    queries = classes.join(asked.select("class_id").distinct(), "class_id", "left_semi")
    n_queries = asked.count()
    longest = classes.agg(F.max(F.expr("sqrt(aggregate(embedding, 0D, (s, x) -> s + x * x))"))).first()[0]
    sample = classes.orderBy(F.xxhash64("class_id"), "class_id").limit(SAMPLE_ROWS).select("embedding").toArrow().to_pandas()["embedding"]
    tables = fit_tables(np.stack(sample.to_numpy()), longest, k, recall)
    grid = tables.every_cell()
    key_of = {tuple(c): i for i, c in enumerate(grid)}
    n_tables = len(tables.directions)

    def to_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = tables.cells(tables.project(_matrix(batch.column(1)), False))
            keys = [[t * len(grid) + key_of[tuple(c)] for t, c in enumerate(row)] for row in cells]
            yield pa.record_batch([batch.column(0), pa.array(keys, pa.list_(pa.int32()))], ["class_id", "cells"])

    placed = classes.select("class_id", "embedding").mapInArrow(to_cells, "class_id long, cells array<int>")
    members = placed.select("class_id", F.explode("cells").alias("cell")).checkpoint()
    # The grid has a fixed number of cells, so their sizes fit anywhere.
    sizes = {r["cell"]: r["count"] for r in members.groupBy("cell").count().collect()}
    parts = {cell: -(-size // GROUP_ROWS) for cell, size in sizes.items()}
    held = np.array([sizes.get(cell, 0) for cell in range(n_tables * len(grid))])
    # A table holds each vector once, so this many in the cells of one table are as many neighbours, and the query itself.
    enough = min(k + 1, int(held[: len(grid)].sum()))
    blocks = -(-max(n_queries, 1) // GROUP_ROWS)

    def to_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            away = tables.distances(tables.project(_matrix(batch.column(1)), True), grid)
            probes = []
            for row in away.reshape(len(away), -1):
                near = np.argsort(row, kind="stable")
                seen = np.cumsum(held[near] * (near // len(grid) == np.arange(n_tables)[:, None]), axis=1).max(0)
                near = near[: max(np.count_nonzero(row <= tables.reach), np.searchsorted(seen, enough) + 1)]
                probes.append([(int(c), p) for c in near for p in range(parts.get(int(c), 0))])
            kind = pa.list_(pa.struct([("cell", pa.int32()), ("part", pa.int32())]))
            made = pa.array([[dict(cell=c, part=p) for c, p in x] for x in probes], kind)
            yield pa.record_batch([batch.column(0), batch.column(1), made], ["class_id", "embedding", "probes"])

    probes = (
        queries.select("class_id", "embedding")
        .mapInArrow(to_probes, "class_id long, embedding array<double>, probes array<struct<cell: int, part: int>>")
        .select("class_id", "embedding", F.inline("probes"))
        .withColumn("block", F.pmod(F.xxhash64("class_id"), F.lit(blocks)).cast("int"))
    )
    n_parts = F.element_at(F.create_map(*(F.lit(x) for pair in parts.items() for x in pair)), F.col("cell"))
    stored = (
        members.join(classes.select("class_id", "embedding", "ids"), "class_id")
        .withColumn("part", F.pmod(F.xxhash64("class_id"), n_parts).cast("int"))
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    )

    def compare(asking: pa.Table, held: pa.Table) -> pa.Table:
        """The best rows of one part of a cell for each query that visits it."""
        kept: list[tuple[np.ndarray, ...]] = []
        if len(asking) and len(held):
            there, names = _matrix(held["embedding"].combine_chunks()), held["ids"].combine_chunks()
            counts = np.diff(names.offsets.to_numpy())
            ids, owner = names.flatten().to_numpy(), np.repeat(np.arange(len(there)), counts)
            order = np.argsort(ids, kind="stable")
            ids, owner = ids[order], owner[order]
            own = asking["class_id"].to_numpy()
            for q, vector in enumerate(_matrix(asking["embedding"].combine_chunks())):
                scores = (there @ vector)[owner]
                best = np.argsort(-scores, kind="stable")[: k + 1] if len(scores) <= 4 * k else None
                if best is None:
                    least = np.partition(scores, len(scores) - k - 1)[len(scores) - k - 1]
                    close = np.flatnonzero(scores >= least)
                    best = close[np.argsort(-scores[close], kind="stable")[: k + 1]]
                kept.append((np.full(len(best), own[q]), ids[best], scores[best]))
        columns = [np.concatenate(x) for x in zip(*kept)] if kept else [np.zeros(0)] * 3
        return pa.table({"class_id": pa.array(columns[0], pa.int64()), "found": pa.array(columns[1], pa.int64()), "score": pa.array(columns[2], pa.float64())})

    group = ["cell", "part", "block"]
    found = probes.groupBy(group).cogroup(stored.groupBy(group)).applyInArrow(compare, "class_id long, found long, score double")
    by_class = Window.partitionBy("class_id").orderBy(F.desc("score"), "found")
    # Tables may find the same row; equal scores of one row stand side by side.
    best = (
        found.groupBy("class_id", "found").agg(F.max("score").alias("score"))
        .withColumn("place", F.row_number().over(by_class)).where(F.col("place") <= k + 1)
        .groupBy("class_id").agg(F.array_sort(F.collect_list(F.struct("place", "found", "score"))).alias("best"))
    )
    own = F.filter("best", lambda x: x["found"] != F.col("vec_id"))
    return (
        asked.join(best, "class_id")
        .select(F.col("vec_id").alias("query_id"), F.posexplode(F.slice(own, 1, k)).alias("rank", "hit"))
        .select("query_id", (F.col("rank") + 1).alias("rank"), F.col("hit.found").alias("vec_id"), F.col("hit.score").alias("score"))
    )


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest rows of every twentieth embedding."""
    return nearest_neighbours(read_table(spark, tables_dir, "embeddings"), "vec_id % 20 = 0")
