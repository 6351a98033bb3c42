"""Dimension tables and the narrow vote fact, derived from staged vote rows.

Dimensions are distinct over id *and* name, as published: an id spelled two ways gives
two rows and so doubles rows in every join through it. ``dimension_name_conflicts``
finds such ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..functions.geometry import measure_geometry
from ..functions.text import lenient_int, station_location, station_postcode

VOTE_COLUMNS = ["kieskring_id", "gemeente_id", "bureau_id", "party_id", "candidate_nr", "votes"]
# The code that marks a suppressed inhabitant count.
SUPPRESSED_POPULATION = -99997


def vote_fact(staged: DataFrame) -> DataFrame:
    """Five keys and the vote count of every staged row, repeats kept."""
    return staged.select(*VOTE_COLUMNS)


# Vote rows that one task groups or sorts where nearly every row has a key of its own.
ROWS_PER_TASK = 250_000


def dealt_by_station(vote: DataFrame) -> DataFrame:
    """Vote rows dealt by station, in parts that a task can group in memory.

    Their number follows the number of rows. Groupings and joins on the station, alone or
    with other columns, need no other shuffle.
    """
    return vote.repartition(vote.count() // ROWS_PER_TASK + 1, "bureau_id")


def station_party_table(staged: DataFrame) -> DataFrame:
    """Names and votes of each station and party; spellings apart, repeated rows summed.

    It holds all names and ids of the staged rows, so every dimension can be made from it.
    """
    labels = [c for c in schemas.STAGED_VOTE_COLUMNS if c not in ("candidate_nr", "votes")]
    return staged.groupBy(*labels).agg(F.sum("votes").cast("bigint").alias("votes"))


def party_dimension(staged: DataFrame) -> DataFrame:
    """Distinct ``(id, name)`` party pairs, ordered by id with NULL last."""
    return (
        staged.select(F.col("party_id").alias("id"), F.col("party").alias("name"))
        .distinct()
        .orderBy(F.asc_nulls_last("id"), F.asc_nulls_last("name"))
    )


def district_dimension(staged: DataFrame) -> DataFrame:
    """Distinct district pairs; the id becomes an integer and sorts numerically."""
    return (
        staged.select("kieskring_id", "kieskring")
        .distinct()
        .select(
            lenient_int("kieskring_id", signed=False, strip=False).alias("id"),
            F.col("kieskring").alias("name"),
        )
        .orderBy(F.asc_nulls_last("id"), F.asc_nulls_last("name"))
    )


def municipality_dimension(staged: DataFrame) -> DataFrame:
    """Distinct municipality pairs; the id stays text (``0070``) and sorts as text."""
    return (
        staged.select(F.col("gemeente_id").alias("id"), F.col("gemeente").alias("name"))
        .distinct()
        .orderBy(F.asc_nulls_last("id"), F.asc_nulls_last("name"))
    )


def station_dimension(staged: DataFrame) -> DataFrame:
    """Distinct station pairs with location and postcode parsed from the label."""
    return (
        staged.select("bureau_id", "bureau")
        .distinct()
        .select(
            F.col("bureau_id").alias("id"),
            station_location("bureau").alias("location"),
            station_postcode("bureau").alias("postcode"),
        )
    )


def measured_postcodes(postcode_area: DataFrame) -> DataFrame:
    """Postcode rows with the measured geometry in ``shape``."""
    return postcode_area.select(
        F.col("postcode6").alias("postcode"),
        F.col("aantal_inwoners").alias("population"),
        measure_geometry(F.col("geom")).alias("shape"),
    )


def postcode_polygons(postcode_area: DataFrame) -> DataFrame:
    """Geometry type and polygon, ring and point counts per postcode."""
    return measured_postcodes(postcode_area).select(
        "postcode",
        "population",
        "shape.geometry_type",
        "shape.n_polygons",
        "shape.n_rings",
        "shape.n_points",
    )


def postcode_area_m2(postcode_area: DataFrame) -> DataFrame:
    """Planar area per postcode, net of holes; winding does not matter."""
    return measured_postcodes(postcode_area).select("postcode", "shape.area_m2")


def postcode_dimension(postcode_area: DataFrame) -> DataFrame:
    """Population without the suppression code, area and area-weighted centroid."""
    return measured_postcodes(postcode_area).select(
        "postcode",
        F.nullif(F.col("population"), F.lit(SUPPRESSED_POPULATION)).alias("population"),
        "shape.area_m2",
        "shape.x_centroid",
        "shape.y_centroid",
    )


def dimension_name_conflicts(staged: DataFrame) -> DataFrame:
    """Ids with more than one distinct name (NULL counts as a name) per dimension."""
    pairs = {
        "party": ("party_id", "party"),
        "kieskring": ("kieskring_id", "kieskring"),
        "gemeente": ("gemeente_id", "gemeente"),
        "bureau": ("bureau_id", "bureau"),
    }
    # One pass: the four distinct (id, name) pair sets, tagged by dimension.
    tagged = staged.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(dim).alias("dimension"),
                        F.col(id_col).cast("string").alias("id"),
                        F.col(name_col).alias("name"),
                    )
                    for dim, (id_col, name_col) in pairs.items()
                ]
            )
        ).alias("p")
    ).select("p.*")
    per_id = tagged.distinct().groupBy("dimension", "id").agg(F.count(F.lit(1)).alias("n_names"))
    return per_id.filter(F.col("n_names") > 1)
