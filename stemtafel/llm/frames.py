"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

BATCH_BYTES = 4 << 20


def fresh_name(taken: Iterable[str], name: str) -> str:
    """``name``, with underscores added until no column of ``taken`` has it."""
    lowered = {x.lower() for x in taken}
    while name.lower() in lowered:
        name += "_"
    return name


def fold(key: str, folds: int = 5) -> Column:
    """A row's fold: the CRC-32 of its key, written as text, modulo ``folds``."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % folds


def named(columns: Iterable[str]) -> list[Column]:
    """Columns by their exact names, which may hold dots."""
    return [F.col("`" + c.replace("`", "``") + "`") for c in columns]


def with_columns_last(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add columns at the end, replacing those of the same names."""
    lowered = {x.lower() for x in columns}
    kept = [df[f"`{c}`"] for c in df.columns if c.lower() not in lowered]
    return df.select(*kept, *(v.alias(k) for k, v in columns.items()))


@contextmanager
def _set_for_now(spark: SparkSession, setting: str, value: str) -> Iterator[None]:
    """Within this block, the session has this setting; its own is back after the block."""
    before = spark.conf.get(setting)
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def short_lived_shuffles(spark: SparkSession) -> AbstractContextManager[None]:
    """Within this block, a query's shuffle files go as soon as the query ends.

    For jobs that store each step: nothing reads the shuffles of a stored step again, yet
    Spark keeps them until the driver collects its garbage. If one is needed after all,
    Spark makes it anew.
    """
    return _set_for_now(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")


def small_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Within this block, Python gets rows in batches of about ``BATCH_BYTES``, however long they are.

    A batch is held several times over: by Spark, on the way, and by the worker with what it
    makes of it. For jobs that also run in this block, as results are lazy.
    """
    return _set_for_now(spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
