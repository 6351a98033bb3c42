"""Staged vote rows: one stored output per municipality.

Rows are written partitioned by ``gemeente_id`` with dynamic partition overwrite, so a
write replaces only the municipalities it carries and leaves the others untouched. The
read declares the schema, which keeps the partition value ``0070`` as text.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas

#: Spark writes a shuffle into up to so many parts row by row (its default for
#: ``spark.shuffle.sort.bypassMergeThreshold``). For more parts, each task first collects all its
#: rows in memory and spills the rest; vote rows are many times larger there than in files.
STREAMED_PARTS = 200


def gathered_by_municipality(rows: DataFrame) -> DataFrame:
    """Rows dealt out by municipality.

    Adaptive execution merges small partitions and splits large ones, so the number of files
    follows the data and a large municipality does not fall to a single task.
    """
    parts = min(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), STREAMED_PARTS)
    return rows.hint("rebalance", parts, F.col("gemeente_id"))


def write_by_municipality(rows: DataFrame, folder: str) -> None:
    """Write rows into ``folder``, one partition folder per municipality."""
    (
        gathered_by_municipality(rows)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("gemeente_id")
        .parquet(folder)
    )


def write_staged_votes(rows: DataFrame, staged_dir: str) -> None:
    """Write vote rows into ``staged_dir`` per municipality; see ``write_by_municipality``."""
    write_by_municipality(rows.select(*schemas.STAGED_VOTE_COLUMNS), staged_dir)


def clear_municipalities(spark: SparkSession, ids: list[str], schema: T.StructType, folder: str) -> None:
    """Leave these municipalities of ``folder`` without rows.

    A partitioned write replaces only the municipalities that it has rows for.
    """
    columns = T.StructType([f for f in schema if f.name != "gemeente_id"])
    for gemeente_id in ids:
        # Characters that Spark escapes in the names of partition folders.
        name = re.sub(r"""[\x01-\x1F\x7F"#%'*/:=?\\{\[\]^]""", lambda m: f"%{ord(m[0]):02X}", gemeente_id)
        spark.createDataFrame([], columns).write.mode("overwrite").parquet(f"{folder}/gemeente_id={name}")


def read_staged_votes(spark: SparkSession, staged_dir: str) -> DataFrame:
    """All municipality outputs as one table, columns in staged order."""
    return (
        spark.read.schema(schemas.STAGED_VOTE)
        .option("basePath", staged_dir)
        .parquet(staged_dir)
        .select(*schemas.STAGED_VOTE_COLUMNS)
    )


def staged_municipalities(spark: SparkSession, staged_dir: str) -> DataFrame:
    """Municipality ids with staged output in ``staged_dir`` (none if it does not exist).

    Only the partition column is read, so the scan touches file metadata, not rows.
    """
    from pyspark.errors import AnalysisException

    try:
        staged = read_staged_votes(spark, staged_dir)
    except AnalysisException:
        return spark.createDataFrame([], "gemeente_id string")
    return staged_ids(staged)


def staged_ids(staged: DataFrame) -> DataFrame:
    """Distinct municipality ids of staged rows."""
    return staged.select("gemeente_id").filter(F.col("gemeente_id").isNotNull()).distinct()
