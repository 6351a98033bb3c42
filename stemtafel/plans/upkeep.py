"""Upkeep of a stored star schema: late and corrected count files change only what they must.

Beside the seven tables, a store holds two small ones. ``station_party`` has one row per
station and party with their names and votes; every dimension can be made from it without
reading the votes again, so a party, district or station goes when its last vote row goes.
``delivery`` lists the count files that were applied. Votes and ``station_party`` are stored
per municipality, and only municipalities with a newer good file are rewritten.

``delivery`` is written last. A run that stops before leaves its files unlisted, so the next
run applies them again, with the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..operators import candidates as cand
from ..operators import dimensions as dims
from ..operators.counts import classify_count_files, flatten_counts
from ..operators.seats import seat_allocation
from ..session import ensure_checkpoint_dir
from ..sources.staged import clear_municipalities, write_by_municipality
from .ingest import file_status, latest_file_per_municipality
from .star import main_from_tables, read_star_schema, register_star_tables

def read_station_party(spark: SparkSession, star_dir: str) -> DataFrame:
    return spark.read.schema(schemas.STATION_PARTY).parquet(f"{star_dir}/station_party")


def read_deliveries(spark: SparkSession, star_dir: str) -> DataFrame:
    return spark.read.schema(schemas.DELIVERY).parquet(f"{star_dir}/delivery")


def _write_votes(staged: DataFrame, star_dir: str) -> None:
    write_by_municipality(dims.vote_fact(staged), f"{star_dir}/vote")
    write_by_municipality(dims.station_party_table(staged), f"{star_dir}/station_party")


def _write_dimensions(spark: SparkSession, candidate_list: DataFrame, star_dir: str) -> None:
    """Make every table that follows from the names in the votes anew."""
    ensure_checkpoint_dir(spark)
    labels = read_station_party(spark, star_dir)
    slots = cand.filled_slots(cand.normalize_candidate_list(candidate_list)).checkpoint(eager=True)
    made = {
        "party": dims.party_dimension(labels),
        "kieskring": dims.district_dimension(labels),
        "gemeente": dims.municipality_dimension(labels),
        "bureau": dims.station_dimension(labels),
        "candidate": cand.candidate_dimension(slots, dims.party_dimension(labels)),
    }
    for name, table in made.items():
        table.write.mode("overwrite").parquet(f"{star_dir}/{name}")


def store_star_tables(
    spark: SparkSession, staged: DataFrame, candidate_list: DataFrame, postcode_area: DataFrame, star_dir: str
) -> None:
    """Store the seven tables in a new folder, ready for ``apply_corrections``.

    The staged votes are read twice: once for the vote table, once for ``station_party``.
    """
    _write_votes(staged, star_dir)
    dims.postcode_dimension(postcode_area).write.mode("overwrite").parquet(f"{star_dir}/postcode")
    _write_dimensions(spark, candidate_list, star_dir)
    spark.createDataFrame([], schemas.DELIVERY).write.mode("overwrite").parquet(f"{star_dir}/delivery")


def stored_main(spark: SparkSession, star_dir: str) -> DataFrame:
    """The analysis view over a store; station totals come from ``station_party``, not from the votes."""
    return main_from_tables(read_star_schema(spark, star_dir) | {"station_party": read_station_party(spark, star_dir)})


def publish_stored_main(spark: SparkSession, star_dir: str, view_name: str = "main") -> DataFrame:
    """Register the seven tables of a store by name and define the view ``main`` over them."""
    register_star_tables(spark, star_dir)
    stored_main(spark, star_dir).createOrReplaceTempView(view_name)
    return spark.table(view_name)


def standings(spark: SparkSession, star_dir: str) -> DataFrame:
    """``party_id``, ``votes`` and ``seats`` of a store."""
    return seat_allocation(read_station_party(spark, star_dir))


def apply_corrections(
    spark: SparkSession, files: DataFrame, candidate_list: DataFrame, star_dir: str, quarantine_dir: str
) -> DataFrame:
    """Give each municipality the votes of its latest good file, and follow in the other tables.

    Returns the files that were applied: ``gemeente_id``, ``file_id``, ``received_at``. Files
    that are not newer than a municipality's last applied one change nothing, so a second run
    writes no table. Bad files are listed in ``quarantine_dir``.
    """
    documents = classify_count_files(files)
    status = file_status(documents)
    status.where("reason IS NOT NULL").select("file_id", "path", "reason").write.mode("overwrite").parquet(quarantine_dir)

    arrival = F.struct("received_at", "file_id")
    latest = latest_file_per_municipality(status).join(status.select("file_id", "received_at"), "file_id")
    applied = read_deliveries(spark, star_dir).groupBy("gemeente_id").agg(F.max(arrival).alias("applied"))
    newer = (
        latest.withColumnRenamed("doc_gemeente_id", "gemeente_id").join(applied, "gemeente_id", "left")
        .where(F.col("applied").isNull() | (arrival > F.col("applied")))
        .select(*schemas.DELIVERY.fieldNames()).checkpoint()
    )
    if newer.isEmpty():
        return newer
    rows = flatten_counts(documents.join(newer.select("file_id"), "file_id", "left_semi")).checkpoint()
    _write_votes(rows, star_dir)
    # A file without any candidate row leaves its municipality without votes.
    silent = [r["gemeente_id"] for r in newer.join(rows, "gemeente_id", "left_anti").select("gemeente_id").toLocalIterator()]
    for name, schema in (("vote", schemas.VOTE), ("station_party", schemas.STATION_PARTY)):
        clear_municipalities(spark, silent, schema, f"{star_dir}/{name}")
    _write_dimensions(spark, candidate_list, star_dir)
    newer.write.mode("append").parquet(f"{star_dir}/delivery")
    return newer


def compare_standings(before: DataFrame, after: DataFrame) -> DataFrame:
    """Votes and seats of every party found before or after, 0 where it has none."""
    joined = before.alias("b").join(after.alias("a"), "party_id", "full")
    return joined.select(
        "party_id",
        *(F.coalesce(f"{side}.{c}", F.lit(0)).cast(kind).alias(f"{c}_{when}")
          for c, kind in (("votes", "bigint"), ("seats", "int")) for side, when in (("b", "before"), ("a", "after"))),
    )
