"""Star-schema jobs over a folder of input tables.

Jobs that only read the analysis view build it lazily from the input tables; the
build and publish jobs store the seven tables in a new run folder under the shared
checkpoint folder and define ``main`` over the stored copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import schemas, tables
from ..operators import dimensions as dims
from ..operators import quality, repair, reports, views
from ..session import run_dir
from ..sources.staged import read_staged_votes, write_staged_votes
from . import ingest, star, upkeep


def staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.staged_vote(spark, tables_dir)


def star_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The seven tables, lazily, from the input tables."""
    return star.build_star_tables(
        staged(spark, tables_dir),
        tables.candidate_list(spark, tables_dir),
        tables.postcode_area(spark, tables_dir),
    )


def lazy_main(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The analysis view over the lazily derived tables (nothing is stored)."""
    return star.main_from_tables(star_tables(spark, tables_dir))


def vote_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five keys and the vote count of every staged row."""
    return dims.vote_fact(staged(spark, tables_dir))


def party_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct party id and name pairs, ordered by id."""
    return dims.party_dimension(staged(spark, tables_dir))


def district_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct district pairs with an integer id."""
    return dims.district_dimension(staged(spark, tables_dir))


def municipality_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct municipality pairs with a text id."""
    return dims.municipality_dimension(staged(spark, tables_dir))


def station_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations with location and postcode parsed from the label."""
    return dims.station_dimension(staged(spark, tables_dir))


def postcode_polygons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded postcode geometry: type and polygon, ring and point counts."""
    return dims.postcode_polygons(tables.postcode_area(spark, tables_dir))


def postcode_area_m2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Planar area of each postcode polygon, net of holes."""
    return dims.postcode_area_m2(tables.postcode_area(spark, tables_dir))


def postcode_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postcode table with population, area and centroid."""
    return dims.postcode_dimension(tables.postcode_area(spark, tables_dir))


def dimension_name_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids that carry more than one name in a dimension."""
    return dims.dimension_name_conflicts(staged(spark, tables_dir))


def vote_key_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station, party and position keys that occur more than once."""
    return quality.vote_key_duplicates(staged(spark, tables_dir))


def station_party_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vote rows with their party's station total."""
    return views.station_party_totals(staged(spark, tables_dir))


def station_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vote rows with their party's and their station's totals."""
    return views.station_totals(staged(spark, tables_dir))


def votes_with_party(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vote rows with the party name attached."""
    s = staged(spark, tables_dir)
    return views.votes_with_party(dims.vote_fact(s), dims.party_dimension(s))


def preview_votes_with_party(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Any 100 vote rows with party names."""
    return reports.preview_rows(votes_with_party(spark, tables_dir), 100)


def first_rows_ordered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 100 vote rows with party names by station, party and position."""
    return reports.first_rows_ordered(votes_with_party(spark, tables_dir), 100)


def build_star_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the seven tables and report their row counts."""
    star_dir = f"{run_dir(spark, 'star')}/tables"
    star.write_star_schema(star_tables(spark, tables_dir), star_dir)
    return star.table_row_counts(spark, star.read_star_schema(spark, star_dir))


def _published(spark: SparkSession, tables_dir: str) -> tuple[dict[str, DataFrame], DataFrame]:
    star_dir = f"{run_dir(spark, 'star')}/tables"
    star.write_star_schema(star_tables(spark, tables_dir), star_dir)
    main = star.publish_main_view(spark, star_dir)
    return star.read_star_schema(spark, star_dir), main


def publish_main_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the seven tables, register them and return the published view ``main``."""
    _, main = _published(spark, tables_dir)
    return main


def describe_main_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns of the analysis view with their types; the tables themselves are not read."""
    no_rows = lambda schema: spark.createDataFrame([], schema)
    empty = star.build_star_tables(no_rows(schemas.STAGED_VOTE), no_rows(schemas.CANDIDATE_LIST), no_rows(schemas.POSTCODE_AREA))
    return star.describe_relation(spark, star.main_from_tables(empty))


def ordered_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 14-column report extract of the analysis view, sorted."""
    return reports.ordered_extract(star.main_for_sorting(star_tables(spark, tables_dir)))


def main_view_invariants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row-count, vote-order and key-uniqueness checks of the published tables."""
    stored, main = _published(spark, tables_dir)
    return quality.main_view_invariants(stored, main)


def rebuild_vote_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest pending files, rebuild the seven tables from all staged votes, publish.

    The input ``staged_vote`` table stands for the output staged by earlier runs; new
    municipalities are staged in this run's folder, and the build reads both.
    """
    base = run_dir(spark, "rebuild")
    prior = staged(spark, tables_dir)
    result = ingest.ingest_count_files(
        spark,
        tables.count_file(spark, tables_dir),
        prior,
        staged_dir=f"{base}/staged",
        quarantine_dir=f"{base}/quarantine",
    )
    all_staged = prior.select(*schemas.STAGED_VOTE_COLUMNS).unionByName(result.new_rows)
    star_dir = f"{base}/tables"
    star.write_star_schema(
        star.build_star_tables(
            all_staged, tables.candidate_list(spark, tables_dir), tables.postcode_area(spark, tables_dir)
        ),
        star_dir,
    )
    main = star.publish_main_view(spark, star_dir)
    counted = dict(star.read_star_schema(spark, star_dir))
    counted["main"] = main
    return star.table_row_counts(spark, counted)


def repair_staged_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repair the staged votes, store them per municipality, and publish ``main`` over them."""
    base = run_dir(spark, "repair")
    write_staged_votes(repair.repair_staged_votes(staged(spark, tables_dir)), f"{base}/staged")
    repaired = read_staged_votes(spark, f"{base}/staged")
    star.write_star_schema(
        star.build_star_tables(repaired, tables.candidate_list(spark, tables_dir), tables.postcode_area(spark, tables_dir)),
        f"{base}/tables",
    )
    star.publish_main_view(spark, f"{base}/tables")
    return repaired


def apply_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the tables of the staged votes, apply the delivered files, and compare the results."""
    base = run_dir(spark, "corrections")
    candidate_list = tables.candidate_list(spark, tables_dir)
    star_dir = f"{base}/tables"
    upkeep.store_star_tables(spark, staged(spark, tables_dir), candidate_list, tables.postcode_area(spark, tables_dir), star_dir)
    before = upkeep.standings(spark, star_dir).checkpoint()
    upkeep.apply_corrections(spark, tables.count_file(spark, tables_dir), candidate_list, star_dir, f"{base}/quarantine")
    return upkeep.compare_standings(before, upkeep.standings(spark, star_dir))


# Reference SQL over the input tables registered as views under their names.
_PARTY_DIM_SQL = "SELECT DISTINCT party_id AS id, party AS name FROM staged_vote"

VOTE_FACT_SQL = """
SELECT kieskring_id, gemeente_id, bureau_id, party_id, candidate_nr, votes FROM staged_vote
"""

PARTY_DIMENSION_SQL = f"SELECT * FROM ({_PARTY_DIM_SQL}) p ORDER BY id NULLS LAST, name NULLS LAST"

DISTRICT_DIMENSION_SQL = """
SELECT CASE WHEN regexp_matches(kieskring_id, '^[0-9]+$') THEN TRY_CAST(kieskring_id AS INTEGER) END AS id,
       kieskring AS name
FROM (SELECT DISTINCT kieskring_id, kieskring FROM staged_vote) k
ORDER BY id NULLS LAST, name NULLS LAST
"""

MUNICIPALITY_DIMENSION_SQL = """
SELECT DISTINCT gemeente_id AS id, gemeente AS name FROM staged_vote
ORDER BY id NULLS LAST, name NULLS LAST
"""

_STATION_SQL = """
SELECT bureau_id AS id,
       CASE WHEN regexp_matches(bureau, 'Stembureau (.+) \\(postcode:')
            THEN regexp_extract(bureau, 'Stembureau (.+) \\(postcode:', 1) END AS location,
       replace(CASE WHEN regexp_matches(bureau, '\\(postcode: ([0-9]{4} [\\pL\\pN_]{2})\\)')
                    THEN regexp_extract(bureau, '\\(postcode: ([0-9]{4} [\\pL\\pN_]{2})\\)', 1) END,
               ' ', '') AS postcode
FROM (SELECT DISTINCT bureau_id, bureau FROM staged_vote) b
"""

STATION_DIMENSION_SQL = _STATION_SQL

DIMENSION_NAME_CONFLICTS_SQL = """
SELECT dimension, id, CAST(count(*) AS BIGINT) AS n_names FROM (
  SELECT DISTINCT 'party' AS dimension, CAST(party_id AS VARCHAR) AS id, party AS name FROM staged_vote
  UNION ALL SELECT DISTINCT 'kieskring', kieskring_id, kieskring FROM staged_vote
  UNION ALL SELECT DISTINCT 'gemeente', gemeente_id, gemeente FROM staged_vote
  UNION ALL SELECT DISTINCT 'bureau', bureau_id, bureau FROM staged_vote
) pairs
GROUP BY dimension, id
HAVING count(*) > 1
"""

VOTE_KEY_DUPLICATES_SQL = """
SELECT bureau_id, party_id, candidate_nr, CAST(count(*) AS BIGINT) AS n_rows,
       min(votes) AS min_votes, max(votes) AS max_votes
FROM staged_vote
GROUP BY bureau_id, party_id, candidate_nr
HAVING count(*) > 1
"""

STATION_PARTY_TOTALS_SQL = """
SELECT kieskring_id, gemeente_id, bureau_id, party_id, candidate_nr, votes,
       CAST(sum(votes) OVER (PARTITION BY bureau_id, party_id) AS BIGINT) AS party_votes
FROM staged_vote
"""

STATION_TOTALS_SQL = """
SELECT kieskring_id, gemeente_id, bureau_id, party_id, candidate_nr, votes,
       CAST(sum(votes) OVER (PARTITION BY bureau_id, party_id) AS BIGINT) AS party_votes,
       CAST(sum(votes) OVER (PARTITION BY bureau_id) AS BIGINT) AS bureau_votes
FROM staged_vote
"""

VOTES_WITH_PARTY_SQL = f"""
SELECT v.kieskring_id, v.gemeente_id, v.bureau_id, v.party_id, v.candidate_nr, v.votes, p.name
FROM staged_vote v LEFT JOIN ({_PARTY_DIM_SQL}) p ON v.party_id = p.id
"""



def _usual_name_sql(kind: str) -> str:
    return f"""SELECT {kind}_id AS id, first({kind} ORDER BY n DESC, {kind}) AS name FROM (
    SELECT {kind}_id, {kind}, count(*) AS n FROM staged_vote WHERE {kind} IS NOT NULL GROUP BY ALL
  ) c GROUP BY {kind}_id"""


REPAIR_STAGED_VOTES_SQL = f"""
WITH named AS (
  SELECT CASE WHEN v.party_id IS NULL THEN v.party ELSE p.name END AS party, party_id, candidate_nr, votes, b.name AS bureau,
         bureau_id, g.name AS gemeente, gemeente_id, k.name AS kieskring, kieskring_id
  FROM staged_vote v
  LEFT JOIN ({_usual_name_sql("party")}) p ON p.id = v.party_id
  LEFT JOIN ({_usual_name_sql("bureau")}) b ON b.id = v.bureau_id
  LEFT JOIN ({_usual_name_sql("gemeente")}) g ON g.id = v.gemeente_id
  LEFT JOIN ({_usual_name_sql("kieskring")}) k ON k.id = v.kieskring_id
)
SELECT party, party_id, candidate_nr, max(votes) AS votes, bureau, bureau_id, gemeente, gemeente_id, kieskring, kieskring_id
FROM named WHERE party_id IS NOT NULL AND candidate_nr IS NOT NULL
GROUP BY ALL
UNION ALL
SELECT DISTINCT * FROM named WHERE party_id IS NULL OR candidate_nr IS NULL
"""

REFERENCE_SQL = {
    "repair_staged_votes": REPAIR_STAGED_VOTES_SQL,
    "vote_fact": VOTE_FACT_SQL,
    "party_dimension": PARTY_DIMENSION_SQL,
    "district_dimension": DISTRICT_DIMENSION_SQL,
    "municipality_dimension": MUNICIPALITY_DIMENSION_SQL,
    "station_dimension": STATION_DIMENSION_SQL,
    "dimension_name_conflicts": DIMENSION_NAME_CONFLICTS_SQL,
    "vote_key_duplicates": VOTE_KEY_DUPLICATES_SQL,
    "station_party_totals": STATION_PARTY_TOTALS_SQL,
    "station_totals": STATION_TOTALS_SQL,
    "votes_with_party": VOTES_WITH_PARTY_SQL,
}
