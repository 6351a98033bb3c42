"""GeoPackage feature tables, read in slices on the executors.

A GeoPackage is a SQLite file, so it must sit on a path that every executor can read. The
driver opens none of them: executors find the row ranges of each file, the ranges are spread
over all tasks, and each task reads its ranges as Arrow batches. Only the columns of the
declared schema are selected.
"""

from __future__ import annotations

import sqlite3
from collections.abc import Iterator
from contextlib import closing

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

DEFAULT_ROWS_PER_SLICE = 50_000
# A batch ends after this many rows or bytes of text and geometry, whichever comes first.
BATCH_ROWS = 10_000
BATCH_BYTES = 16 * 1024 * 1024


def _quote(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _open(path: str):
    return closing(sqlite3.connect(f"file:{path}?mode=ro", uri=True))


def _slices(path: str, layer: str, rows_per_slice: int) -> Iterator[tuple[str, int, int]]:
    """Rowid ranges that cover the layer; gaps between rowids are stepped over."""
    with _open(path) as con:
        next_row = f"SELECT min(rowid) FROM {_quote(layer)} WHERE rowid >= ?"
        (start,) = con.execute(f"SELECT min(rowid) FROM {_quote(layer)}").fetchone()
        while start is not None:
            yield path, start, start + rows_per_slice - 1
            (start,) = con.execute(next_row, (start + rows_per_slice,)).fetchone()


def _batches(path: str, first: int, last: int, layer: str, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    columns = ", ".join(map(_quote, schema.names))
    as_batch = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)
    with _open(path) as con:
        rows, size = [], 0
        for row in con.execute(f"SELECT {columns} FROM {_quote(layer)} WHERE rowid BETWEEN ? AND ?", (first, last)):
            rows.append(row)
            size += sum(len(v) for v in row if isinstance(v, (bytes, str)))
            if len(rows) == BATCH_ROWS or size >= BATCH_BYTES:
                yield as_batch(rows)
                rows, size = [], 0
        if rows:
            yield as_batch(rows)


def read_geopackage(
    spark: SparkSession, paths: list[str], layer: str, schema: T.StructType, rows_per_slice: int = DEFAULT_ROWS_PER_SLICE
) -> DataFrame:
    """The columns of ``schema`` from one layer of all files; a file may have an empty layer."""
    arrow_schema = to_arrow_schema(schema)

    def find(files):
        for batch in files:
            for path in batch["path"]:
                yield pd.DataFrame(_slices(path, layer, rows_per_slice), columns=["path", "first", "last"])

    def read(slices):
        for batch in slices:
            for row in batch.to_pylist():
                yield from _batches(row["path"], row["first"], row["last"], layer, arrow_schema)

    # A stated number of partitions keeps adaptive execution from merging the small list of slices.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    files = spark.createDataFrame([(p,) for p in paths], "path string").repartition(min(tasks, max(len(paths), 1)), "path")
    slices = files.mapInPandas(find, "path string, first long, last long").repartition(tasks, "path", "first")
    return slices.mapInArrow(read, schema)


# The postcode layer and its columns that the jobs read.
POSTCODE_LAYER = "postcode6"
POSTCODE_COLUMNS = T.StructType([
    T.StructField("postcode6", T.StringType()), T.StructField("aantal_inwoners", T.IntegerType()), T.StructField("geom", T.BinaryType()),
])


def read_postcode_geopackage(
    spark: SparkSession, paths: str | list[str], layer: str = POSTCODE_LAYER, rows_per_slice: int | None = None
) -> DataFrame:
    """Postcode, population (sentinel kept) and geometry blob of a GeoPackage layer."""
    paths = [paths] if isinstance(paths, str) else paths
    rows = read_geopackage(spark, paths, layer, POSTCODE_COLUMNS, rows_per_slice or DEFAULT_ROWS_PER_SLICE)
    return rows.select(F.col("postcode6").alias("postcode"), F.col("aantal_inwoners").alias("population"), "geom")
