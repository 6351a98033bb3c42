"""Station totals and the 23-column analysis view ``main``.

Totals are computed on the narrow vote rows before any dimension join, so joins that
repeat rows never inflate them. The votes are summed per station and party before any
shuffle, and everything that belongs to a station (its totals, place and postcode data)
becomes one small table with a row per station. Vote rows are shuffled just once, by
station and before names widen them, to meet that table. It is hashed, so the votes are
not sorted, and it lies in so few parts that no task holds the vote rows that it deals out.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..functions.text import full_name, lenient_int
from ..sources.staged import STREAMED_PARTS
from .dimensions import VOTE_COLUMNS


def station_sums(vote: DataFrame) -> DataFrame:
    """``(station_id, votes_by_party, votes_without_party, all_votes)``, one row per station.

    ``votes_by_party`` maps each party id to its votes; a map has no NULL key, so rows
    without a party id have a column of their own. The stations lie in at most
    ``STREAMED_PARTS`` parts: a join deals vote rows into as many.
    """
    per_party = vote.groupBy("bureau_id", "party_id").agg(F.sum("votes").cast("bigint").alias("party_votes"))
    if int(vote.sparkSession.conf.get("spark.sql.shuffle.partitions")) > STREAMED_PARTS:
        per_party = per_party.repartition(STREAMED_PARTS, "bureau_id")
    has_party = F.col("party_id").isNotNull()
    return per_party.groupBy(F.col("bureau_id").alias("station_id")).agg(
        F.map_from_entries(F.collect_list(F.when(has_party, F.struct("party_id", "party_votes")))).alias("votes_by_party"),
        F.sum(F.when(~has_party, F.col("party_votes"))).alias("votes_without_party"),
        F.sum("party_votes").cast("bigint").alias("all_votes"),
    )


def _with_station(vote: DataFrame, stations: DataFrame, columns: list[str]) -> DataFrame:
    """Vote rows with ``party_votes``, ``bureau_votes`` and ``columns`` of their station."""
    of_party = F.when(F.col("party_id").isNull(), F.col("votes_without_party")).otherwise(
        F.try_element_at("votes_by_party", F.col("party_id"))
    )
    return vote.select(*VOTE_COLUMNS).join(
        stations.hint("shuffle_hash"), F.col("bureau_id") == F.col("station_id"), "left"
    ).select(*VOTE_COLUMNS, of_party.alias("party_votes"), F.col("all_votes").alias("bureau_votes"), *columns)


def station_party_totals(vote: DataFrame) -> DataFrame:
    """Each vote row with its party's total at the same station (NULL party one group)."""
    return _with_station(vote, station_sums(vote), []).drop("bureau_votes")


def station_totals(vote: DataFrame) -> DataFrame:
    """Each vote row with its party's and its station's total of candidate votes."""
    return _with_station(vote, station_sums(vote), [])


def station_sizes(vote: DataFrame) -> DataFrame:
    """``(bureau_id, bureau_votes)``: all non-NULL votes of a station."""
    return vote.groupBy("bureau_id").agg(F.sum("votes").cast("bigint").alias("bureau_votes"))


def votes_with_party(vote: DataFrame, party: DataFrame) -> DataFrame:
    """Vote rows with the party name; an id spelled two ways gives two rows."""
    v, p = vote.select(*VOTE_COLUMNS).alias("v"), party.alias("p")
    return v.join(p, F.col("v.party_id") == F.col("p.id"), "left").select(
        *[F.col(f"v.{c}") for c in VOTE_COLUMNS], F.col("p.name").alias("name")
    )


def main_view(
    vote: DataFrame,
    kieskring: DataFrame,
    gemeente: DataFrame,
    bureau: DataFrame,
    party: DataFrame,
    candidate: DataFrame,
    postcode: DataFrame,
    station_party: DataFrame | None = None,
    deal: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """The analysis view at station and candidate level, 23 columns in published order.

    Station totals come first, then six left joins: district (on the text id as an
    integer), municipality, station, party, candidate (district, party and position)
    and postcode through the station. Every match gives a row. The left joins compose, so
    totals, stations and postcodes are joined to each other first and meet the vote rows in
    one join. Districts, municipalities, parties and list positions do not grow with the
    votes; they are broadcast. ``station_party`` may hold the votes already summed per
    station and party; without it the votes are read a second time. ``deal`` may deal the
    rows out anew before names widen them.
    """
    places = bureau.join(postcode.withColumnRenamed("postcode", "postcode6"), F.col("postcode") == F.col("postcode6"), "left")
    sums = station_sums(vote if station_party is None else station_party)
    stations = sums.join(places, F.col("station_id") == F.col("id"), "left").drop("id", "postcode6")
    t = _with_station(vote, stations, ["location", "postcode", "x_centroid", "y_centroid", "population", "area_m2"])
    if deal is not None:
        t = deal(t)
    t = t.withColumn("kieskring_nr", lenient_int("kieskring_id", signed=False, strip=False))
    k = kieskring.select(F.col("id").alias("k_id"), F.col("name").alias("kieskring"))
    g = gemeente.select(F.col("id").alias("g_id"), F.col("name").alias("gemeente"))
    p = party.select(F.col("id").alias("p_id"), F.col("name").alias("party"))
    c = candidate.select(
        F.col("kieskring_id").alias("c_kieskring_id"),
        F.col("party_id").alias("c_party_id"),
        F.col("candidate_nr").alias("c_candidate_nr"),
        "candidate_id",
        "first_name",
        "infix",
        "last_name",
        "gender",
        "language",
    )
    joined = (
        t.join(F.broadcast(k), t["kieskring_nr"] == k["k_id"], "left")
        .join(F.broadcast(g), t["gemeente_id"] == g["g_id"], "left")
        .join(F.broadcast(p), t["party_id"] == p["p_id"], "left")
        .join(
            F.broadcast(c),
            (t["kieskring_nr"] == c["c_kieskring_id"])
            & (t["party_id"] == c["c_party_id"])
            & (t["candidate_nr"] == c["c_candidate_nr"]),
            "left",
        )
    )
    return joined.select(*[F.col(n).cast(tp).alias(n) for n, tp in schemas.MAIN_VIEW])


def with_cohort_flag(main: DataFrame, cohort: DataFrame) -> DataFrame:
    """Adds ``in_cohort``: the candidate's joined name is one of the cohort's names.

    The joined name skips missing parts (``Anna Visser``); matching is exact and a row
    without a match is false, never NULL. The distinct cohort names are joined by
    value, so the join adds no rows.
    """
    names = (
        cohort.select(F.col("full_name").alias("cohort_name"))
        .filter(F.col("cohort_name").isNotNull())
        .distinct()
        .withColumn("in_cohort", F.lit(True))
    )
    keyed = main.withColumn("cohort_name", full_name("first_name", "infix", "last_name"))
    return keyed.join(names, "cohort_name", "left").select(
        *main.columns, F.coalesce(F.col("in_cohort"), F.lit(False)).alias("in_cohort")
    )


COHORT_FRAME_COLUMNS = [
    "gemeente_id",
    "bureau_id",
    "party_id",
    "party",
    "candidate_nr",
    "votes",
    "bureau_votes",
    "candidate_id",
    "in_cohort",
    "gender",
    "first_name",
    "infix",
    "last_name",
]


def cohort_analysis_frame(main: DataFrame, cohort: DataFrame) -> DataFrame:
    """The model's columns of ``main`` with the cohort flag."""
    return with_cohort_flag(main, cohort).select(*COHORT_FRAME_COLUMNS)
