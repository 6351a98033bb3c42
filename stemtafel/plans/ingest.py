"""The count-file ingest and its follow-ups: resume, re-deliveries and corrections.

The ingest lists count files, skips municipalities that already have staged output
(the skip key is the id inside the file), parses the rest once, quarantines what
cannot be extracted and stages the vote rows of one file per municipality.

Count files are cut into station pieces and parsed once (see ``classify_count_files``);
the parsed pieces are checkpointed in the shared checkpoint folder, so the choice of
file per municipality and the flattening read that copy instead of parsing the XML
twice, and a lost executor recomputes from durable data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import schemas
from ..operators.counts import (
    classify_count_files,
    document_gemeente_id,
    file_rows,
    flatten_counts,
    quarantine_bad_counts,
    selection_votes,
)
from ..sources.count_files import count_file_manifest
from ..sources.staged import (
    clear_municipalities,
    read_staged_votes,
    staged_ids,
    staged_municipalities,
    write_staged_votes,
)


def pending_count_files(manifest: DataFrame, staged: DataFrame) -> DataFrame:
    """Count files whose raw-text municipality id has no staged output.

    A NULL id never matches, so such files stay pending.
    """
    return manifest.join(staged_ids(staged), "gemeente_id", "left_anti").select(
        "file_id", "path", "gemeente_id"
    )


def file_status(classified: DataFrame) -> DataFrame:
    return file_rows(classified).select(
        "file_id",
        "path",
        "received_at",
        document_gemeente_id(F.col("head")).alias("doc_gemeente_id"),
        "reason",
    )


def first_path_per_municipality(status: DataFrame) -> DataFrame:
    """The good file whose path sorts first (by code point) for each municipality."""
    good = status.filter(F.col("reason").isNull())
    return good.groupBy("doc_gemeente_id").agg(F.min("path").alias("path"))


def latest_file_per_municipality(status: DataFrame) -> DataFrame:
    """The good file received last for each municipality (ties: the larger file_id)."""
    good = status.filter(F.col("reason").isNull())
    latest = F.max_by("file_id", F.struct("received_at", "file_id"))
    return good.groupBy("doc_gemeente_id").agg(latest.alias("file_id"))


@dataclass
class IngestResult:
    new_rows: DataFrame
    rejects: DataFrame
    kept: DataFrame


def ingest_count_files(
    spark: SparkSession,
    files: DataFrame,
    staged: DataFrame,
    staged_dir: str,
    quarantine_dir: str,
) -> IngestResult:
    """Ingest pending count files into ``staged_dir``.

    ``staged`` holds the rows staged so far (any source); municipalities in it or with
    a partition in ``staged_dir`` are skipped. New rows are written per municipality
    with dynamic partition overwrite, which leaves existing output untouched; a second
    run over the same input finds nothing pending and adds nothing.
    """
    already = staged_ids(staged).unionByName(staged_municipalities(spark, staged_dir)).distinct()
    manifest = count_file_manifest(files)
    pending = manifest.join(already, "gemeente_id", "left_anti").select("file_id")
    pending_files = files.join(pending, "file_id", "left_semi")

    documents = classify_count_files(pending_files)
    status = file_status(documents)

    rejects = status.filter(F.col("reason").isNotNull()).select("file_id", "path", "reason")
    rejects.write.mode("overwrite").parquet(quarantine_dir)

    # A document whose inner id is already staged is never written over.
    kept = first_path_per_municipality(status).join(
        already.withColumnRenamed("gemeente_id", "doc_gemeente_id"), "doc_gemeente_id", "left_anti"
    )
    chosen = documents.join(kept.select("path"), "path", "left_semi")
    write_staged_votes(flatten_counts(chosen), staged_dir)

    kept_ids = kept.select(F.col("doc_gemeente_id").alias("gemeente_id"))
    new_rows = staged_municipalities(spark, staged_dir).join(kept_ids, "gemeente_id", "left_semi")
    rows = read_staged_votes(spark, staged_dir).join(new_rows, "gemeente_id", "left_semi")
    return IngestResult(
        new_rows=rows.select(*schemas.STAGED_VOTE_COLUMNS),
        rejects=spark.read.parquet(quarantine_dir),
        kept=kept,
    )


def redelivered_count_files(manifest_with_time: DataFrame, staged: DataFrame) -> DataFrame:
    """Municipalities with two or more count files, and whether they are staged."""
    ids = staged_ids(staged).withColumn("staged", F.lit(True))
    per_id = (
        manifest_with_time.filter(F.col("gemeente_id").isNotNull())
        .groupBy("gemeente_id")
        .agg(
            F.count(F.lit(1)).alias("n_files"),
            F.min("path").alias("first_path"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
        .filter(F.col("n_files") >= 2)
    )
    return per_id.join(ids, "gemeente_id", "left").select(
        "gemeente_id",
        "n_files",
        "first_path",
        "first_received_at",
        "last_received_at",
        F.coalesce("staged", F.lit(False)).alias("staged"),
    )


def redelivery_vote_differences(good: DataFrame, staged: DataFrame) -> DataFrame:
    """Station totals of delivered files against staged votes of the same municipality.

    One row per good file of a staged municipality and per station that is in the file
    or staged for that municipality, where the totals differ or one side is missing.
    """
    ids = staged_ids(staged)
    files = file_rows(good).select("file_id", document_gemeente_id(F.col("head")).alias("gemeente_id")).join(
        ids, "gemeente_id", "left_semi"
    )
    in_files = good.join(files.select("file_id"), "file_id", "left_semi")
    file_sums = (
        selection_votes(in_files)
        .groupBy("file_id", "bureau_id")
        .agg(F.sum("votes").cast("bigint").alias("file_votes"))
    )
    staged_sums = staged.groupBy("bureau_id").agg(F.sum("votes").cast("bigint").alias("staged_votes"))
    staged_stations = staged.select("gemeente_id", "bureau_id").distinct()
    keys = (
        file_sums.join(files, "file_id")
        .select("file_id", "gemeente_id", "bureau_id")
        .unionByName(files.join(staged_stations, "gemeente_id").select("file_id", "gemeente_id", "bureau_id"))
        .distinct()
    )
    compared = keys.join(file_sums, ["file_id", "bureau_id"], "left").join(
        staged_sums, "bureau_id", "left"
    )
    differs = (
        F.col("file_votes").isNull()
        | F.col("staged_votes").isNull()
        | (F.col("file_votes") != F.col("staged_votes"))
    )
    return compared.filter(differs).select(
        "file_id", "gemeente_id", "bureau_id", "file_votes", "staged_votes"
    )


def refresh_corrected_municipalities(
    spark: SparkSession,
    files: DataFrame,
    staged_dir: str,
    quarantine_dir: str,
) -> DataFrame:
    """Replace each municipality that has a good delivery by its latest good file.

    ``staged_dir`` holds the staged output per municipality. Only the replaced
    municipalities are rewritten (dynamic partition overwrite), so the others keep
    their rows untouched and rerunning gives the same table. Returns the whole staged
    table as read back.
    """
    documents = classify_count_files(files)
    status = file_status(documents)
    status.filter(F.col("reason").isNotNull()).select("file_id", "path", "reason").write.mode(
        "overwrite"
    ).parquet(quarantine_dir)
    latest = latest_file_per_municipality(status)
    replaced = flatten_counts(documents.join(latest.select("file_id"), "file_id", "left_semi"))
    write_staged_votes(replaced, staged_dir)
    # A file without any candidate row leaves its municipality without votes.
    silent = latest.join(replaced, F.col("doc_gemeente_id") == F.col("gemeente_id"), "left_anti").select("doc_gemeente_id")
    clear_municipalities(spark, [r[0] for r in silent.toLocalIterator()], schemas.STAGED_VOTE, staged_dir)
    return read_staged_votes(spark, staged_dir)
