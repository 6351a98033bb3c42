"""Data-quality checks over staged votes, the star tables and the analysis view.

Checks report how often they fail as rows instead of stopping a build, since the
source data carries known defects (repeated stations, ids spelled two ways).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .dimensions import dealt_by_station


def vote_key_duplicates(vote: DataFrame) -> DataFrame:
    """Station, party and position keys that occur more than once (NULL a value)."""
    return (
        dealt_by_station(vote.select("bureau_id", "party_id", "candidate_nr", "votes"))
        .groupBy("bureau_id", "party_id", "candidate_nr")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.min("votes").alias("min_votes"),
            F.max("votes").alias("max_votes"),
        )
        .filter(F.col("n_rows") > 1)
    )


def _repeated_keys(table: DataFrame, *keys: str) -> DataFrame:
    """Number of key values (NULL included) held by more than one row, as one row."""
    per_key = table.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(F.count_if(F.col("n") > 1).cast("bigint").alias("failures"))


def main_view_invariants(tables: dict[str, DataFrame], main: DataFrame) -> DataFrame:
    """One row per check with its failure count and whether it passed.

    Checks: ``rows_equal`` (|rows of main - rows of vote|), ``votes_le_party_votes``,
    ``party_le_bureau_votes``, ``dimension_ids_unique`` (party, kieskring, gemeente,
    bureau and postcode ids with more than one row) and ``candidate_key_unique``.
    Each check is a small aggregate; they are combined into one result.
    """
    main_stats = main.agg(
        F.count(F.lit(1)).alias("main_rows"),
        F.count_if(F.col("votes") > F.col("party_votes")).cast("bigint").alias("votes_gt_party"),
        F.count_if(F.col("party_votes") > F.col("bureau_votes")).cast("bigint").alias("party_gt_bureau"),
    )
    vote_rows = tables["vote"].select(F.count(F.lit(1))).scalar()
    dims = [
        _repeated_keys(tables[name], key)
        for name, key in [
            ("party", "id"),
            ("kieskring", "id"),
            ("gemeente", "id"),
            ("bureau", "id"),
            ("postcode", "postcode"),
        ]
    ]
    dim_failures = (
        reduce(lambda a, b: a.unionByName(b), dims).select(F.sum("failures").cast("bigint")).scalar()
    )
    cand_failures = _repeated_keys(
        tables["candidate"], "kieskring_id", "party_id", "candidate_nr"
    ).scalar()
    # The other checks are scalar subqueries beside the one-row aggregate of main.
    one = main_stats.select(
        "*",
        vote_rows.alias("vote_rows"),
        dim_failures.alias("dim_failures"),
        cand_failures.alias("cand_failures"),
    )
    checks = F.array(
        F.struct(
            F.lit("rows_equal").alias("check"),
            F.abs(F.col("main_rows") - F.col("vote_rows")).cast("bigint").alias("failures"),
        ),
        F.struct(F.lit("votes_le_party_votes").alias("check"), F.col("votes_gt_party").alias("failures")),
        F.struct(F.lit("party_le_bureau_votes").alias("check"), F.col("party_gt_bureau").alias("failures")),
        F.struct(F.lit("dimension_ids_unique").alias("check"), F.col("dim_failures").alias("failures")),
        F.struct(F.lit("candidate_key_unique").alias("check"), F.col("cand_failures").alias("failures")),
    )
    return one.select(F.inline(checks)).withColumn("passed", F.col("failures") == 0)


def station_party_outliers(vote: DataFrame) -> DataFrame:
    """How far each station's party shares lie from those of the rest of its municipality.

    Large distances hint at counting errors; ``over_party_id`` and ``under_party_id`` are
    the parties with the largest gaps, as when two parties were swapped. Stations without
    votes, and those whose municipality has no other votes, give no row. Each station is
    one row with its votes per party, so only small party lists are joined to it.
    """
    sums = vote.where("party_id IS NOT NULL").groupBy("gemeente_id", "bureau_id", "party_id").agg(
        F.coalesce(F.sum("votes"), F.lit(0)).alias("votes")
    )
    stations = sums.groupBy("gemeente_id", "bureau_id").agg(
        F.sum("votes").alias("station_votes"), F.map_from_entries(F.collect_list(F.struct("party_id", "votes"))).alias("own")
    )
    areas = sums.groupBy("gemeente_id", "party_id").agg(F.sum("votes").alias("votes")).groupBy("gemeente_id").agg(
        F.sum("votes").alias("area_votes"), F.sort_array(F.collect_list(F.struct("party_id", "votes"))).alias("parties")
    )
    rest = F.col("area_votes") - F.col("station_votes")

    def gap(party: F.Column) -> F.Column:
        own = F.coalesce(F.try_element_at("own", party["party_id"]), F.lit(0))
        return F.struct((own / F.col("station_votes") - (party["votes"] - own) / rest).alias("gap"), party["party_id"].alias("party_id"))

    compared = stations.join(areas, "gemeente_id").where((F.col("station_votes") > 0) & (rest > 0)).withColumn("gaps", F.transform("parties", gap))
    return compared.select(
        "gemeente_id",
        "bureau_id",
        "station_votes",
        (F.aggregate("gaps", F.lit(0.0), lambda total, g: total + F.abs(g["gap"])) / 2).alias("distance"),
        F.array_min(F.transform("gaps", lambda g: F.struct((-g["gap"]).alias("gap"), g["party_id"].alias("party_id"))))["party_id"].alias("over_party_id"),
        F.array_min("gaps")["party_id"].alias("under_party_id"),
    )
