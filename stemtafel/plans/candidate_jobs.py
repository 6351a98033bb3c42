"""Candidate-list jobs over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import tables
from ..operators import candidates as cand
from ..operators import dimensions as dims


def normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cand.normalize_candidate_list(tables.candidate_list(spark, tables_dir))


def _distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cand.distinct_candidates(normalized(spark, tables_dir))


def normalize_candidate_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight candidate columns, renamed, with an integer list position."""
    return normalized(spark, tables_dir)


def distinct_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidate rows with exact repeats removed."""
    return _distinct(spark, tables_dir)


def split_list_scope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct candidate rows tagged ``national`` or ``regional``."""
    national, regional = cand.split_list_scope(_distinct(spark, tables_dir))
    return national.withColumn("scope", F.lit("national")).unionByName(
        regional.withColumn("scope", F.lit("regional"))
    )


def candidate_list_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct parties with the highest list position of all lists."""
    return cand.candidate_list_bounds(_distinct(spark, tables_dir))


def candidate_slot_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every district × party × position slot."""
    return cand.candidate_slot_grid(_distinct(spark, tables_dir))


def _national_fill(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    distinct = _distinct(spark, tables_dir)
    national, regional = cand.split_list_scope(distinct)
    return cand.fill_national_lists(cand.candidate_slot_grid(distinct), national), regional


def fill_national_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grid slots filled from the nationwide lists."""
    fill, _ = _national_fill(spark, tables_dir)
    return fill


def open_candidate_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slots the nationwide lists left without a first name."""
    fill, _ = _national_fill(spark, tables_dir)
    return cand.open_candidate_slots(fill)


def fill_regional_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open slots filled from the district lists."""
    fill, regional = _national_fill(spark, tables_dir)
    return cand.fill_regional_lists(cand.open_candidate_slots(fill), regional)


def candidate_party_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List parties with the vote files' party ids of the same name."""
    party = dims.party_dimension(tables.staged_vote(spark, tables_dir))
    return cand.candidate_party_lookup(normalized(spark, tables_dir), party)


def candidate_identity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One person id per distinct name of the filled slots."""
    return cand.candidate_identity(cand.filled_slots(normalized(spark, tables_dir)))


def candidate_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The candidate table."""
    party = dims.party_dimension(tables.staged_vote(spark, tables_dir))
    return cand.candidate_dimension(cand.filled_slots(normalized(spark, tables_dir)), party)


def overridden_district_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """District-list candidates whose slot the nationwide list fills."""
    return cand.overridden_district_candidates(normalized(spark, tables_dir))


def candidates_in_many_districts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many slots, districts and positions each person holds."""
    return cand.candidates_in_many_districts(candidate_dimension(spark, tables_dir))


def cohort_name_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many filled slots each typed cohort name matches."""
    return cand.cohort_name_matches(
        tables.cohort_member(spark, tables_dir), cand.filled_slots(normalized(spark, tables_dir))
    )


def list_gender_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gender composition of each party's list per district."""
    return cand.list_gender_balance(candidate_dimension(spark, tables_dir))


# Reference SQL over the input tables registered as views under their names.
_NORMALIZED_SQL = """
SELECT NULLIF(kieskring, 'NA') AS kieskring_id,
       NULLIF(politieke_groepering, 'NA') AS party,
       CASE WHEN regexp_matches(nr, '^\\s*[0-9]+\\s*$')
            THEN TRY_CAST(regexp_replace(nr, '^\\s+|\\s+$', '', 'g') AS INTEGER) END AS candidate_nr,
       NULLIF(roepnaam, 'NA') AS first_name,
       NULLIF(tussenvoegsel, 'NA') AS infix,
       NULLIF(achternaam, 'NA') AS last_name,
       NULLIF(geslacht, 'NA') AS gender,
       NULLIF(taal, 'NA') AS language
FROM candidate_list
"""

_SLOTS_CTE = f"""
WITH d AS (SELECT DISTINCT * FROM ({_NORMALIZED_SQL}) n),
national AS (SELECT * FROM d WHERE kieskring_id = 'alle'),
regional AS (SELECT * FROM d WHERE kieskring_id <> 'alle'),
parties AS (SELECT DISTINCT party FROM d WHERE party IS NOT NULL),
ks AS (SELECT unnest(range(1, 21)) AS k),
nrs AS (SELECT unnest(range(1, (SELECT max(candidate_nr) FROM d) + 1)) AS nr),
grid AS (
  SELECT CAST(k AS VARCHAR) AS kieskring_id, party, CAST(nr AS INTEGER) AS candidate_nr
  FROM ks, parties, nrs
),
national_fill AS (
  SELECT g.kieskring_id, g.party, g.candidate_nr, n.first_name, n.infix, n.last_name,
         n.gender, n.language
  FROM grid g LEFT JOIN national n ON g.party = n.party AND g.candidate_nr = n.candidate_nr
),
open_slots AS (
  SELECT kieskring_id, party, candidate_nr FROM national_fill WHERE first_name IS NULL
),
regional_fill AS (
  SELECT o.kieskring_id, o.party, o.candidate_nr, r.first_name, r.infix, r.last_name,
         r.gender, r.language
  FROM open_slots o LEFT JOIN regional r
    ON o.kieskring_id = r.kieskring_id AND o.party = r.party AND o.candidate_nr = r.candidate_nr
),
filled AS (
  SELECT * FROM national_fill WHERE first_name IS NOT NULL
  UNION ALL
  SELECT * FROM regional_fill WHERE first_name IS NOT NULL
)
"""

NORMALIZE_CANDIDATE_LIST_SQL = _NORMALIZED_SQL

DISTINCT_CANDIDATES_SQL = f"SELECT DISTINCT * FROM ({_NORMALIZED_SQL}) n"

SPLIT_LIST_SCOPE_SQL = f"""
{_SLOTS_CTE}
SELECT *, 'national' AS scope FROM national
UNION ALL
SELECT *, 'regional' AS scope FROM regional
"""

CANDIDATE_LIST_BOUNDS_SQL = f"""
{_SLOTS_CTE}
SELECT party, (SELECT max(candidate_nr) FROM d) AS max_nr FROM parties
"""

CANDIDATE_SLOT_GRID_SQL = f"{_SLOTS_CTE} SELECT * FROM grid"

FILL_NATIONAL_LISTS_SQL = f"{_SLOTS_CTE} SELECT * FROM national_fill"

OPEN_CANDIDATE_SLOTS_SQL = f"{_SLOTS_CTE} SELECT * FROM open_slots"

FILL_REGIONAL_LISTS_SQL = f"{_SLOTS_CTE} SELECT * FROM regional_fill"

CANDIDATE_PARTY_LOOKUP_SQL = f"""
{_SLOTS_CTE},
party_dim AS (SELECT DISTINCT party_id, party FROM staged_vote)
SELECT p.party, d.party_id FROM parties p LEFT JOIN party_dim d ON p.party = d.party
"""

OVERRIDDEN_DISTRICT_CANDIDATES_SQL = f"""
{_SLOTS_CTE}
SELECT r.* FROM regional r
WHERE r.kieskring_id IN (SELECT CAST(k AS VARCHAR) FROM ks)
  AND r.candidate_nr BETWEEN 1 AND (SELECT max(candidate_nr) FROM d)
  AND EXISTS (
    SELECT 1 FROM national n
    WHERE n.party = r.party AND n.candidate_nr = r.candidate_nr AND n.first_name IS NOT NULL
  )
"""

COHORT_NAME_MATCHES_SQL = f"""
{_SLOTS_CTE},
names AS (SELECT DISTINCT full_name FROM cohort_member WHERE full_name IS NOT NULL),
slot_names AS (SELECT concat_ws(' ', first_name, infix, last_name) AS full_name, kieskring_id FROM filled)
SELECT n.full_name,
       CAST(count(s.full_name) AS BIGINT) AS n_slots,
       CAST(count(DISTINCT s.kieskring_id) AS BIGINT) AS n_districts
FROM names n LEFT JOIN slot_names s ON n.full_name = s.full_name
GROUP BY n.full_name
"""

REFERENCE_SQL = {
    "normalize_candidate_list": NORMALIZE_CANDIDATE_LIST_SQL,
    "distinct_candidates": DISTINCT_CANDIDATES_SQL,
    "split_list_scope": SPLIT_LIST_SCOPE_SQL,
    "candidate_list_bounds": CANDIDATE_LIST_BOUNDS_SQL,
    "candidate_slot_grid": CANDIDATE_SLOT_GRID_SQL,
    "fill_national_lists": FILL_NATIONAL_LISTS_SQL,
    "open_candidate_slots": OPEN_CANDIDATE_SLOTS_SQL,
    "fill_regional_lists": FILL_REGIONAL_LISTS_SQL,
    "candidate_party_lookup": CANDIDATE_PARTY_LOOKUP_SQL,
    "overridden_district_candidates": OVERRIDDEN_DISTRICT_CANDIDATES_SQL,
    "cohort_name_matches": COHORT_NAME_MATCHES_SQL,
}
