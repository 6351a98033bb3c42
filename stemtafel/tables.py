"""Loading the project's input tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from . import schemas


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def count_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "count_file").select(*schemas.COUNT_FILE.fieldNames())


def count_file_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The count files as a stream; files added to the table later follow as they arrive."""
    stored = count_file(spark, tables_dir)
    # A stream takes a single file only by a pattern; the table may also be a folder of files.
    return spark.readStream.schema(stored.schema).parquet(f"{tables_dir.rstrip('/')}/count_file.parquet*")


def staged_vote(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "staged_vote").select(*schemas.STAGED_VOTE_COLUMNS)


def candidate_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "candidate_list").select(
        *schemas.CANDIDATE_LIST.fieldNames()
    )


def postcode_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "postcode_area")


def cohort_member(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "cohort_member").select("full_name")
