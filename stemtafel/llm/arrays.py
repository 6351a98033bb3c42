"""Sums of fixed-size arrays over all tasks, and sets of keys as bitmaps."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

#: Arrays travel in so many pieces, each summed by a task of its own.
PIECES = 16


def sum_over_tasks(df: DataFrame, add: Callable[[Iterator[pa.RecordBatch]], np.ndarray | None], size: int, dtype: type) -> np.ndarray:
    """Run ``add`` on each partition of ``df`` and sum the arrays of length ``size`` it returns.

    The driver gets one array of that size, whatever the number of rows or partitions.
    """
    kind, bounds = np.dtype(dtype), np.linspace(0, size, PIECES + 1).astype(int)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = add(batches)
        if total is not None:
            parts = [total[a:b].astype(kind).tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.record_batch([pa.array(range(PIECES), pa.int32()), pa.array(parts, pa.binary())], ["piece", "part"])

    def merge(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: np.ndarray | int = 0
        for batch in batches:
            for part in batch.column("part"):
                total = total + np.frombuffer(part.as_buffer(), dtype=kind)
        yield pa.record_batch([pa.array([key[0].as_py()], pa.int32()), pa.array([total.tobytes()], pa.binary())], ["piece", "part"])

    rows = df.mapInArrow(pieces, "piece int, part binary").groupBy("piece").applyInArrow(merge, "piece int, part binary").collect()
    whole = np.zeros(size, dtype=kind)
    for row in rows:
        whole[bounds[row["piece"]] : bounds[row["piece"] + 1]] = np.frombuffer(row["part"], dtype=kind)
    return whole


def key_filter(keys: DataFrame, bits: int = 24) -> np.ndarray:
    """A bitmap of fixed size that holds at least the keys of a column of longs.

    Other keys pass with a chance that grows with the number of keys; ``may_hold`` tells.
    """
    places = keys.select(F.pmod(F.col(keys.columns[0]), F.lit(1 << bits)).cast("int").alias("place"))
    rows = places.selectExpr("shiftright(place, 3) AS byte", "shiftleft(1, place & 7) AS bit")
    found = rows.groupBy("byte").agg(F.bit_or("bit").alias("bits")).toArrow().to_pandas()
    bitmap = np.zeros(1 << (bits - 3), dtype=np.uint8)
    bitmap[found["byte"].to_numpy(dtype=int)] = found["bits"].to_numpy(dtype=np.uint8)
    return bitmap


def may_hold(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which keys the bitmap may hold."""
    place = keys & (8 * len(bitmap) - 1)
    return (bitmap[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1
