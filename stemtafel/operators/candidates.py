"""Candidate lists: normalisation, the district slot grid and the candidate table.

A slot is a district, party and list position. Nationwide lists (scope ``alle``) fill
every district's slots first; district lists fill only the slots those left open,
where open means the slot has no first name. Filled slots get the party id of the vote
files by exact name and a person id hashed from the name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import schemas
from ..functions.identity import candidate_id
from ..functions.text import full_name, hash_name, lenient_int, missing_as_null

# The scope value of a list that holds in every district.
NATIONWIDE_SCOPE = "alle"
# The districts of the slot grid.
DEFAULT_DISTRICTS = (1, 20)

_ATTRIBUTES = ["first_name", "infix", "last_name", "gender", "language"]


def normalize_candidate_list(raw: DataFrame, *extra: Column) -> DataFrame:
    """Keep and rename the eight used columns, then any ``extra`` ones; the list position becomes an integer.

    ``raw`` has the candidate list's column names. NULL and the text ``NA`` are missing;
    nothing is trimmed and case is kept.
    """
    return raw.select(
        missing_as_null("kieskring").alias("kieskring_id"),
        missing_as_null("politieke_groepering").alias("party"),
        lenient_int(missing_as_null("nr"), signed=False).alias("candidate_nr"),
        missing_as_null("roepnaam").alias("first_name"),
        missing_as_null("tussenvoegsel").alias("infix"),
        missing_as_null("achternaam").alias("last_name"),
        missing_as_null("geslacht").alias("gender"),
        missing_as_null("taal").alias("language"),
        *extra,
    )


def distinct_candidates(candidates: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Exact repeats over the eight columns (and any ``extra`` ones) removed; NULLs compare equal."""
    return candidates.select(*schemas.CANDIDATE_COLUMNS, *extra).distinct()


def split_list_scope(candidates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nationwide rows (scope exactly ``alle``) and district rows (any other scope)."""
    scope = F.col("kieskring_id")
    national = candidates.filter(scope == F.lit(NATIONWIDE_SCOPE))
    regional = candidates.filter(scope != F.lit(NATIONWIDE_SCOPE))
    return national, regional


def highest_position(candidates: DataFrame):
    """The highest list position over all lists, as a scalar subquery column."""
    return candidates.select(F.max("candidate_nr")).scalar()


def candidate_list_bounds(candidates: DataFrame) -> DataFrame:
    """Distinct non-NULL parties with the one highest position of all lists."""
    parties = candidates.select("party").filter(F.col("party").isNotNull()).distinct()
    return parties.select("party", highest_position(candidates).alias("max_nr"))


def candidate_slot_grid(candidates: DataFrame, districts: tuple[int, int] = DEFAULT_DISTRICTS) -> DataFrame:
    """Every district × party × position 1..max slot; districts are text ids.

    The grid is generated per party with ``sequence``, so no cross join is planned.
    """
    lo, hi = districts
    bounds = candidate_list_bounds(candidates)
    positions = F.when(
        F.col("max_nr") >= 1, F.sequence(F.lit(1), F.col("max_nr"))
    ).otherwise(F.array().cast("array<int>"))
    return (
        bounds.select(
            F.explode(
                F.transform(F.sequence(F.lit(lo), F.lit(hi)), lambda d: d.cast("string"))
            ).alias("kieskring_id"),
            "party",
            positions.alias("positions"),
        )
        .select("kieskring_id", "party", F.explode("positions").alias("candidate_nr"))
    )


def fill_national_lists(grid: DataFrame, national: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Grid slots left-joined with nationwide rows on party and position."""
    nat = national.drop("kieskring_id")
    return grid.join(nat, ["party", "candidate_nr"], "left").select(*schemas.CANDIDATE_COLUMNS, *extra)


def open_candidate_slots(national_fill: DataFrame) -> DataFrame:
    """National-fill rows without a first name, attributes dropped."""
    return national_fill.filter(F.col("first_name").isNull()).select(
        "kieskring_id", "party", "candidate_nr"
    )


def fill_regional_lists(open_slots: DataFrame, regional: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Open slots left-joined with district rows on district, party and position."""
    return open_slots.join(
        regional, ["kieskring_id", "party", "candidate_nr"], "left"
    ).select(*schemas.CANDIDATE_COLUMNS, *extra)


def filled_slots(
    candidates: DataFrame, districts: tuple[int, int] = DEFAULT_DISTRICTS, extra: tuple[str, ...] = ()
) -> DataFrame:
    """Slots with a candidate: nationwide winners plus district fills, repeats kept.

    ``extra`` names further columns of ``candidates`` to carry along; rows that differ only
    there fill a slot each.
    """
    distinct = distinct_candidates(candidates, extra)
    national, regional = split_list_scope(distinct)
    national_fill = fill_national_lists(candidate_slot_grid(distinct, districts), national, extra)
    regional_fill = fill_regional_lists(open_candidate_slots(national_fill), regional, extra)
    has_name = F.col("first_name").isNotNull()
    return national_fill.filter(has_name).unionByName(regional_fill.filter(has_name))


def overridden_district_candidates(
    candidates: DataFrame, districts: tuple[int, int] = DEFAULT_DISTRICTS
) -> DataFrame:
    """District rows inside the grid whose slot a named nationwide row already fills."""
    lo, hi = districts
    distinct = distinct_candidates(candidates)
    national, regional = split_list_scope(distinct)
    max_nr = highest_position(distinct)
    district_nr = lenient_int("kieskring_id", signed=False, strip=False)
    in_grid = regional.filter(
        district_nr.between(lo, hi)
        & (F.col("kieskring_id") == district_nr.cast("string"))
        & (F.col("candidate_nr") >= 1)
        & (F.col("candidate_nr") <= max_nr)
    )
    winners = (
        national.filter(F.col("first_name").isNotNull()).select("party", "candidate_nr").distinct()
    )
    return in_grid.join(winners, ["party", "candidate_nr"], "left_semi").select(
        *schemas.CANDIDATE_COLUMNS
    )


def list_parties(candidates: DataFrame) -> DataFrame:
    return candidates.select("party").filter(F.col("party").isNotNull()).distinct()


def candidate_party_lookup(candidates: DataFrame, party_dim: DataFrame) -> DataFrame:
    """Each list party with the vote files' party ids of exactly the same name."""
    ids = party_dim.select(F.col("name").alias("party"), F.col("id").alias("party_id"))
    return list_parties(candidates).join(ids, "party", "left").select("party", "party_id")


def candidate_identity(slots: DataFrame) -> DataFrame:
    """One row per distinct name: hash input, person id and the cohort name form.

    The hash runs once per distinct name, not once per slot.
    """
    names = slots.select("first_name", "infix", "last_name").distinct()
    return names.select(
        "first_name",
        "infix",
        "last_name",
        hash_name("first_name", "infix", "last_name").alias("hash_input"),
        full_name("first_name", "infix", "last_name").alias("cohort_name"),
    ).select(
        "first_name",
        "infix",
        "last_name",
        "hash_input",
        candidate_id(F.col("hash_input")).alias("candidate_id"),
        "cohort_name",
    )


def candidate_dimension(slots: DataFrame, party_dim: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """The candidate table: filled slots with party id (by exact name), person id and ``extra`` columns."""
    ids = party_dim.select(F.col("name").alias("party"), F.col("id").alias("party_id"))
    identity = candidate_identity(slots).select(
        F.col("first_name").alias("id_first"),
        F.col("infix").alias("id_infix"),
        F.col("last_name").alias("id_last"),
        "candidate_id",
    )
    name_key = (
        F.col("first_name").eqNullSafe(F.col("id_first"))
        & F.col("infix").eqNullSafe(F.col("id_infix"))
        & F.col("last_name").eqNullSafe(F.col("id_last"))
    )
    with_id = slots.join(identity, name_key, "left").select(
        "kieskring_id", "party", "candidate_nr", "candidate_id", *_ATTRIBUTES, *extra
    )
    return with_id.join(ids, "party", "left").select(
        lenient_int("kieskring_id", signed=False, strip=False).alias("kieskring_id"),
        "party_id",
        "candidate_nr",
        "candidate_id",
        *_ATTRIBUTES,
        *extra,
    )


def candidates_in_many_districts(candidate_dim: DataFrame) -> DataFrame:
    """Per person id: slots, distinct districts and positions, lowest and highest position."""
    return candidate_dim.groupBy("candidate_id").agg(
        F.count(F.lit(1)).alias("n_slots"),
        F.countDistinct("kieskring_id").alias("n_districts"),
        F.countDistinct("candidate_nr").alias("n_positions"),
        F.min("candidate_nr").alias("min_nr"),
        F.max("candidate_nr").alias("max_nr"),
    )


def list_gender_balance(candidate_dim: DataFrame) -> DataFrame:
    """Candidates per party, district and gender, with the share of the party's list."""
    counts = candidate_dim.groupBy("party_id", "kieskring_id", "gender").agg(
        F.count(F.lit(1)).alias("n_candidates")
    )
    per_list = Window.partitionBy("party_id", "kieskring_id")
    return counts.withColumn(
        "share", F.col("n_candidates") / F.sum("n_candidates").over(per_list)
    )


def cohort_names(cohort: DataFrame) -> DataFrame:
    """Distinct typed names of the studied cohort."""
    return cohort.select("full_name").filter(F.col("full_name").isNotNull()).distinct()


def cohort_name_matches(cohort: DataFrame, slots: DataFrame) -> DataFrame:
    """Per typed cohort name: filled slots whose joined name equals it, and their districts."""
    named = slots.select(
        full_name("first_name", "infix", "last_name").alias("full_name"), "kieskring_id"
    )
    matched = named.join(cohort_names(cohort), "full_name", "left_semi")
    per_name = matched.groupBy("full_name").agg(
        F.count(F.lit(1)).alias("n_slots"), F.countDistinct("kieskring_id").alias("n_districts")
    )
    return cohort_names(cohort).join(per_name, "full_name", "left").select(
        "full_name",
        F.coalesce("n_slots", F.lit(0)).alias("n_slots"),
        F.coalesce("n_districts", F.lit(0)).alias("n_districts"),
    )
