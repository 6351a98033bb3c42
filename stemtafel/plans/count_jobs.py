"""Count-file jobs over a folder of input tables (``count_file``, ``staged_vote``).

Each job takes a session and the folder holding the tables and returns a DataFrame;
jobs that stage or quarantine write into a new run folder under the shared
checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import tables
from ..operators import counts
from ..session import run_dir
from ..sources import count_files as cf
from ..sources.staged import read_staged_votes, write_staged_votes
from ..streaming.standings import DeliveryStandings
from . import ingest


def _good(spark: SparkSession, tables_dir: str) -> DataFrame:
    good, _ = counts.quarantine_bad_counts(counts.classify_count_files(tables.count_file(spark, tables_dir)))
    return good


def count_file_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count files with the municipality id found in their raw text."""
    return cf.count_file_manifest(tables.count_file(spark, tables_dir))


def pending_count_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count files whose municipality has no staged output yet."""
    manifest = cf.count_file_manifest(tables.count_file(spark, tables_dir))
    return ingest.pending_count_files(manifest, tables.staged_vote(spark, tables_dir))


def read_count_xml(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shape of each well-formed count document."""
    return counts.read_count_xml(tables.count_file(spark, tables_dir))


def quarantine_bad_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count files that cannot be extracted, with the reason."""
    classified = counts.classify_count_files(tables.count_file(spark, tables_dir))
    _, rejects = counts.quarantine_bad_counts(classified)
    return rejects


def count_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    """District and municipality of each good count document."""
    return counts.count_header(counts.good_count_documents(tables.count_file(spark, tables_dir)))


def explode_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per polling station of each good count document."""
    return counts.explode_stations(counts.good_count_documents(tables.count_file(spark, tables_dir)))


def selections_to_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidate selections with the party of the nearest header before them."""
    return counts.selection_votes(counts.good_count_documents(tables.count_file(spark, tables_dir)))


def flatten_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten-column vote rows of every good count document, with the file id."""
    return counts.flatten_counts(
        counts.good_count_documents(tables.count_file(spark, tables_dir)), "file_id"
    )


def ingest_count_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole ingest into a new staging folder; returns the newly staged rows."""
    base = run_dir(spark, "ingest")
    result = ingest.ingest_count_files(
        spark,
        tables.count_file(spark, tables_dir),
        tables.staged_vote(spark, tables_dir),
        staged_dir=f"{base}/staged",
        quarantine_dir=f"{base}/quarantine",
    )
    return result.new_rows


def staged_votes_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage the vote rows per municipality and read every output back as one table."""
    staged_dir = f"{run_dir(spark, 'staged')}/staged"
    write_staged_votes(tables.staged_vote(spark, tables_dir), staged_dir)
    return read_staged_votes(spark, staged_dir)


def redelivered_count_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Municipalities delivered more than once, with their first path and staging state."""
    files = tables.count_file(spark, tables_dir)
    manifest = cf.count_files(files).select(
        "file_id", "path", "received_at", cf.authority_id_from_text("content").alias("gemeente_id")
    )
    return ingest.redelivered_count_files(manifest, tables.staged_vote(spark, tables_dir))


def redelivery_vote_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station totals of delivered files that differ from the staged votes."""
    good = _good(spark, tables_dir)
    return ingest.redelivery_vote_differences(good, tables.staged_vote(spark, tables_dir))


def count_subtotal_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Party subtotals and municipal totals that differ from the candidate votes of their file."""
    return counts.subtotal_mismatches(_good(spark, tables_dir))


def standings_after_each_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the count files as a stream and give votes and seats per party after each of them."""
    base = run_dir(spark, "standings")
    stream = DeliveryStandings(f"{base}/state")
    stream.start(tables.count_file_stream(spark, tables_dir), f"{base}/checkpoint").awaitTermination()
    return stream.standings(spark, tables.staged_vote(spark, tables_dir))


def refresh_corrected_municipalities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage the current votes, then replace corrected municipalities by their latest file."""
    base = run_dir(spark, "refresh")
    staged_dir = f"{base}/staged"
    write_staged_votes(tables.staged_vote(spark, tables_dir), staged_dir)
    return ingest.refresh_corrected_municipalities(
        spark,
        tables.count_file(spark, tables_dir),
        staged_dir=staged_dir,
        quarantine_dir=f"{base}/quarantine",
    )


# Reference SQL over the input tables registered as views under their names.
_MANIFEST_SQL = """
SELECT file_id, path, received_at,
       NULLIF(regexp_extract(content, 'AuthorityIdentifier Id="(\\d+)"', 1), '') AS gemeente_id
FROM count_file
WHERE regexp_matches(regexp_extract(path, '([^/]*)$', 1), '.eml.xml')
"""

COUNT_FILE_MANIFEST_SQL = f"""
SELECT file_id, path, gemeente_id FROM ({_MANIFEST_SQL}) m
"""

PENDING_COUNT_FILES_SQL = f"""
SELECT file_id, path, gemeente_id FROM ({_MANIFEST_SQL}) m
WHERE gemeente_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM staged_vote s WHERE s.gemeente_id = m.gemeente_id)
"""

REDELIVERED_COUNT_FILES_SQL = f"""
SELECT gemeente_id,
       CAST(count(*) AS BIGINT) AS n_files,
       min(path) AS first_path,
       min(received_at) AS first_received_at,
       max(received_at) AS last_received_at,
       bool_or(EXISTS (SELECT 1 FROM staged_vote s WHERE s.gemeente_id = m.gemeente_id)) AS staged
FROM ({_MANIFEST_SQL}) m
WHERE gemeente_id IS NOT NULL
GROUP BY gemeente_id
HAVING count(*) >= 2
"""

STAGED_VOTES_ROUND_TRIP_SQL = """
SELECT party, party_id, candidate_nr, votes, bureau, bureau_id, gemeente, gemeente_id,
       kieskring, kieskring_id
FROM staged_vote
"""

REFERENCE_SQL = {
    "count_file_manifest": COUNT_FILE_MANIFEST_SQL,
    "pending_count_files": PENDING_COUNT_FILES_SQL,
    "redelivered_count_files": REDELIVERED_COUNT_FILES_SQL,
    "staged_votes_round_trip": STAGED_VOTES_ROUND_TRIP_SQL,
}
