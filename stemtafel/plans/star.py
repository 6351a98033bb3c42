"""The star schema: seven stored tables and the published analysis view.

``build_star_tables`` derives the tables lazily from staged votes, the candidate list
and the postcode layer; ``write_star_schema`` stores them (overwriting an earlier
build); ``publish_main_view`` registers the stored tables by name and defines ``main``
over them as a view, not a copy. No keys are enforced.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..operators import candidates as cand
from ..operators import dimensions as dims
from ..operators import reports
from ..operators.views import main_view
from ..session import ensure_checkpoint_dir


def build_star_tables(staged: DataFrame, candidate_list: DataFrame, postcode_area: DataFrame) -> dict[str, DataFrame]:
    """The seven tables as DataFrames, keyed by table name.

    The votes are read once for the names and sums per station and party, which are
    checkpointed (a reliable checkpoint in the shared folder) under ``station_party``, a row
    for some twenty of the votes. All dimensions and station totals come from there, so a
    query over ``main`` reads the votes just once more. The candidate table is checkpointed
    too: its size is fixed by the candidate list, and its plan of grid, fills and person ids
    would otherwise be re-run by every query.
    """
    ensure_checkpoint_dir(staged.sparkSession)
    labels = dims.station_party_table(staged).checkpoint(eager=True)
    party = dims.party_dimension(labels)
    normalized = cand.normalize_candidate_list(candidate_list)
    slots = cand.filled_slots(normalized).checkpoint(eager=True)
    candidate = cand.candidate_dimension(slots, party).checkpoint(eager=True)
    return {
        "vote": dims.vote_fact(staged),
        "party": party,
        "kieskring": dims.district_dimension(labels),
        "gemeente": dims.municipality_dimension(labels),
        "bureau": dims.station_dimension(labels),
        "postcode": dims.postcode_dimension(postcode_area),
        "candidate": candidate,
        "station_party": labels,
    }


def write_star_schema(star: dict[str, DataFrame], star_dir: str) -> None:
    """Store every table as Parquet under ``star_dir/<name>``, replacing earlier builds."""
    for name in schemas.STAR_TABLES:
        star[name].write.mode("overwrite").parquet(f"{star_dir}/{name}")


def read_star_schema(spark: SparkSession, star_dir: str) -> dict[str, DataFrame]:
    # Votes may be stored per municipality; the declared schema keeps their ids as text.
    vote = spark.read.schema(schemas.VOTE).parquet(f"{star_dir}/vote").select(*schemas.VOTE.fieldNames())
    others = [name for name in schemas.STAR_TABLES if name != "vote"]
    return {"vote": vote, **{name: spark.read.parquet(f"{star_dir}/{name}") for name in others}}


def register_star_tables(spark: SparkSession, star_dir: str) -> dict[str, DataFrame]:
    """Register the stored tables as temporary views under their names."""
    star = read_star_schema(spark, star_dir)
    for name, df in star.items():
        df.createOrReplaceTempView(name)
    return star


def main_from_tables(star: dict[str, DataFrame], deal: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """The analysis view over the seven tables, and ``station_party`` if it is among them."""
    return main_view(
        star["vote"],
        star["kieskring"],
        star["gemeente"],
        star["bureau"],
        star["party"],
        star["candidate"],
        star["postcode"],
        star.get("station_party"),
        deal,
    )


def main_for_sorting(star: dict[str, DataFrame]) -> DataFrame:
    """The analysis view, dealt out in the order of the report extract.

    The narrow rows are dealt before names are joined to them, in so many ranges that the
    rows of a range are sorted in memory, however many votes there are.
    """
    ranges = star["vote"].count() // dims.ROWS_PER_TASK + 1
    return main_from_tables(star, lambda rows: rows.repartitionByRange(ranges, *reports.extract_order()))


def publish_main_view(spark: SparkSession, star_dir: str, view_name: str = "main") -> DataFrame:
    """Register the seven tables and define the view ``main`` over them."""
    star = register_star_tables(spark, star_dir)
    main = main_from_tables(star)
    main.createOrReplaceTempView(view_name)
    return spark.table(view_name)


def table_row_counts(spark: SparkSession, named: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, row_count)`` per table, as one lazy union of counts."""
    parts = [
        df.select(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
        for name, df in named.items()
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


def describe_relation(spark: SparkSession, df: DataFrame) -> DataFrame:
    """``(position, column_name, column_type, nullable)`` of a relation's columns."""
    rows = [
        (i + 1, f.name, f.dataType.simpleString(), bool(f.nullable))
        for i, f in enumerate(df.schema.fields)
    ]
    return spark.createDataFrame(
        rows, "position int, column_name string, column_type string, nullable boolean"
    )


def write_standard_reports(spark: SparkSession, star_dir: str, reports_dir: str) -> dict[str, DataFrame]:
    """Make the standard reports from the stored tables alone; each is a table in ``reports_dir``."""
    publish_main_view(spark, star_dir)
    stored = read_star_schema(spark, star_dir)
    per_position = reports.votes_per_list_position(stored["vote"], stored["party"])
    made = {
        "ordered_extract": reports.ordered_extract(main_for_sorting(stored)),
        "votes_per_list_position": per_position,
        "position_chart_data": reports.position_chart_data(per_position),
        "votes_per_party": reports.votes_per_party(stored["vote"], stored["party"]),
    }
    for name, report in made.items():
        report.write.mode("overwrite").parquet(f"{reports_dir}/{name}")
    return {name: spark.read.parquet(f"{reports_dir}/{name}") for name in made}
