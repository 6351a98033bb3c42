"""Vote-report jobs over a folder of input tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import tables
from ..functions.text import missing_as_null
from ..operators import candidates as cand
from ..operators import dimensions as dims
from ..operators import places, quality, reports, seats
from ..session import run_dir
from . import star
from .star_jobs import lazy_main, star_tables


def _staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.staged_vote(spark, tables_dir)


def votes_per_list_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """National votes per party and list position, with the party name."""
    s = _staged(spark, tables_dir)
    return reports.votes_per_list_position(s, dims.party_dimension(s))


def position_chart_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-party bar-panel series of votes per position on a log axis."""
    return reports.position_chart_data(votes_per_list_position(spark, tables_dir))


def votes_per_party(spark: SparkSession, tables_dir: str) -> DataFrame:
    """National votes per party, sorted by party id descending."""
    s = _staged(spark, tables_dir)
    return reports.votes_per_party(s, dims.party_dimension(s))


def station_vote_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vote row's share of its station's candidate votes."""
    return reports.station_vote_share(_staged(spark, tables_dir))


def party_votes_by_municipality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Votes and share per party in each municipality."""
    return reports.party_votes_by_municipality(_staged(spark, tables_dir))


def party_votes_by_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Votes and share per party in each district."""
    return reports.party_votes_by_district(_staged(spark, tables_dir))


def municipality_winner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The party with the most votes in each municipality."""
    return reports.municipality_winner(_staged(spark, tables_dir))


def vote_rank_vs_list_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vote rank of each position within party and district, against the position."""
    return reports.vote_rank_vs_list_position(_staged(spark, tables_dir))


def station_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of station size per municipality."""
    return reports.station_size_quantiles(_staged(spark, tables_dir))


def station_turnout_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations far below their municipality's median size, to spot incomplete counts."""
    return reports.station_turnout_gap(_staged(spark, tables_dir))


def preference_threshold_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidates elected on preference votes: a quarter of the electoral quota or more."""
    return reports.preference_threshold_candidates(
        _staged(spark, tables_dir), star_tables(spark, tables_dir)["candidate"]
    )


def station_postcode_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each station reaches postcode data through its label."""
    return reports.station_postcode_coverage(
        dims.station_dimension(_staged(spark, tables_dir)), tables.postcode_area(spark, tables_dir)
    )


def candidate_votes_national(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Votes per person across all districts and positions."""
    made = star_tables(spark, tables_dir)
    return reports.candidate_votes_national(star.main_from_tables(made | {"vote": dims.dealt_by_station(made["vote"])}))


def top_candidates_per_party(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five persons with the most votes in each party, ties kept."""
    return reports.top_candidates_per_party(lazy_main(spark, tables_dir), 5)


def gender_vote_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each party's votes per candidate gender."""
    return reports.gender_vote_share(lazy_main(spark, tables_dir))


def unmatched_vote_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vote rows that found no candidate, per district, party and position."""
    return reports.unmatched_vote_positions(lazy_main(spark, tables_dir))


def seat_allocation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Votes and seats per party, by highest averages."""
    return seats.seat_allocation(_staged(spark, tables_dir))


def elected_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who takes each seat: by preference votes first, then by list order."""
    return seats.elected_candidates(_staged(spark, tables_dir), star_tables(spark, tables_dir)["candidate"])


def station_party_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations whose party shares differ from the rest of their municipality, to spot swapped parties."""
    return quality.station_party_outliers(_staged(spark, tables_dir))


def vote_map_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Party votes and inhabitants per 10 km square."""
    return reports.vote_map_grid(_staged(spark, tables_dir), dims.postcode_dimension(tables.postcode_area(spark, tables_dir)))


def nearest_polling_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest polling station of every postcode, with the distance."""
    return places.nearest_polling_station(
        dims.station_dimension(_staged(spark, tables_dir)), dims.postcode_dimension(tables.postcode_area(spark, tables_dir))
    )


def party_votes_by_urbanity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Votes per party by how densely built the surroundings of the stations are."""
    return places.party_votes_by_urbanity(_staged(spark, tables_dir), places.postcode_places(tables.postcode_area(spark, tables_dir)))


def home_town_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether candidates win more of their party's votes where they live."""
    staged, listed = _staged(spark, tables_dir), tables.candidate_list(spark, tables_dir)
    home = missing_as_null("woonplaats").alias("home")
    slots = cand.filled_slots(cand.normalize_candidate_list(listed, home), extra=("home",))
    return reports.home_town_votes(staged, cand.candidate_dimension(slots, dims.party_dimension(staged), extra=("home",)))


def reports_from_stored_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the seven tables once, make the standard reports from them, and sum up each report."""
    base = run_dir(spark, "reports")
    star.write_star_schema(star_tables(spark, tables_dir), f"{base}/tables")
    made = star.write_standard_reports(spark, f"{base}/tables", f"{base}/reports")
    votes = F.coalesce(F.sum("votes").cast("bigint"), F.lit(0).cast("bigint"))
    return reduce(DataFrame.unionByName, [
        df.agg(F.count("*").alias("row_count"), votes.alias("votes")).select(F.lit(name).alias("report"), "row_count", "votes")
        for name, df in made.items()
    ])


# Reference SQL over the input tables registered as views under their names.
_PARTY_DIM_SQL = "SELECT DISTINCT party_id AS id, party AS name FROM staged_vote"

VOTES_PER_LIST_POSITION_SQL = f"""
WITH s AS (
  SELECT party_id, candidate_nr, CAST(coalesce(sum(votes), 0) AS BIGINT) AS votes
  FROM staged_vote GROUP BY party_id, candidate_nr
)
SELECT s.party_id, s.candidate_nr, s.votes, p.name AS party
FROM s LEFT JOIN ({_PARTY_DIM_SQL}) p ON s.party_id = p.id
ORDER BY s.party_id NULLS LAST, s.candidate_nr NULLS LAST
"""

POSITION_CHART_DATA_SQL = f"""
SELECT party_id, party, candidate_nr, votes,
       CASE WHEN votes > 0 THEN log10(votes) END AS log10_votes
FROM ({VOTES_PER_LIST_POSITION_SQL}) v
WHERE party_id < 21 AND candidate_nr < 50
"""

VOTES_PER_PARTY_SQL = f"""
SELECT v.party_id, p.name AS party, CAST(coalesce(sum(v.votes), 0) AS BIGINT) AS votes
FROM staged_vote v LEFT JOIN ({_PARTY_DIM_SQL}) p ON v.party_id = p.id
GROUP BY v.party_id, p.name
ORDER BY v.party_id DESC NULLS LAST
"""

STATION_VOTE_SHARE_SQL = """
SELECT bureau_id, party_id, candidate_nr, votes, bureau_votes,
       CASE WHEN bureau_votes <> 0 THEN CAST(votes AS DOUBLE) / bureau_votes END AS share
FROM (
  SELECT *, CAST(sum(votes) OVER (PARTITION BY bureau_id) AS BIGINT) AS bureau_votes FROM staged_vote
) v
"""


def _by_area_sql(area: str, total: str) -> str:
    return f"""
WITH s AS (
  SELECT {area}, party_id, CAST(coalesce(sum(votes), 0) AS BIGINT) AS votes
  FROM staged_vote GROUP BY {area}, party_id
)
SELECT {area}, party_id, votes,
       CAST(sum(votes) OVER (PARTITION BY {area}) AS BIGINT) AS {total},
       CASE WHEN sum(votes) OVER (PARTITION BY {area}) <> 0
            THEN CAST(votes AS DOUBLE) / sum(votes) OVER (PARTITION BY {area}) END AS share
FROM s
"""


PARTY_VOTES_BY_MUNICIPALITY_SQL = _by_area_sql("gemeente_id", "municipality_votes")
PARTY_VOTES_BY_DISTRICT_SQL = _by_area_sql("kieskring_id", "district_votes")

MUNICIPALITY_WINNER_SQL = """
WITH s AS (
  SELECT gemeente_id, party_id, CAST(coalesce(sum(votes), 0) AS BIGINT) AS votes
  FROM staged_vote GROUP BY gemeente_id, party_id
), t AS (
  SELECT *, sum(votes) OVER (PARTITION BY gemeente_id) AS all_votes,
         max(CASE WHEN party_id IS NOT NULL THEN votes END) OVER (PARTITION BY gemeente_id) AS top
  FROM s
)
SELECT gemeente_id, party_id, votes,
       CASE WHEN all_votes <> 0 THEN CAST(votes AS DOUBLE) / all_votes END AS share
FROM t WHERE party_id IS NOT NULL AND votes = top
"""

VOTE_RANK_VS_LIST_POSITION_SQL = """
WITH s AS (
  SELECT kieskring_id, party_id, candidate_nr, CAST(coalesce(sum(votes), 0) AS BIGINT) AS votes
  FROM staged_vote WHERE party_id IS NOT NULL AND candidate_nr IS NOT NULL
  GROUP BY kieskring_id, party_id, candidate_nr
)
SELECT kieskring_id, party_id, candidate_nr, votes,
       CAST(rank() OVER (PARTITION BY kieskring_id, party_id ORDER BY votes DESC) AS INTEGER) AS vote_rank,
       rank() OVER (PARTITION BY kieskring_id, party_id ORDER BY votes DESC) < candidate_nr AS outperformed
FROM s
"""

STATION_POSTCODE_COVERAGE_SQL = """
WITH stations AS (
  SELECT bureau_id,
         replace(CASE WHEN regexp_matches(bureau, '\\(postcode: ([0-9]{4} [\\pL\\pN_]{2})\\)')
                      THEN regexp_extract(bureau, '\\(postcode: ([0-9]{4} [\\pL\\pN_]{2})\\)', 1) END,
                 ' ', '') AS postcode
  FROM (SELECT DISTINCT bureau_id, bureau FROM staged_vote) b
)
SELECT bureau_id, postcode,
       CASE WHEN postcode IS NULL THEN 'no_postcode'
            WHEN EXISTS (SELECT 1 FROM postcode_area a WHERE a.postcode6 = s.postcode) THEN 'matched'
            ELSE 'unknown_postcode' END AS status
FROM stations s
"""

SEAT_ALLOCATION_SQL = """
WITH v AS (
  SELECT party_id, CAST(coalesce(sum(votes), 0) AS BIGINT) AS votes
  FROM staged_vote WHERE party_id IS NOT NULL GROUP BY party_id
), won AS (
  SELECT party_id FROM v, range(1, 151) d(k) WHERE votes > 0
  ORDER BY votes // k DESC, (votes % k) * 22500 // k DESC, votes DESC, party_id LIMIT 150
)
SELECT party_id, votes, CAST((SELECT count(*) FROM won w WHERE w.party_id = v.party_id) AS INTEGER) AS seats
FROM v
"""

STATION_PARTY_OUTLIERS_SQL = """
WITH s AS (
  SELECT gemeente_id, bureau_id, party_id, coalesce(sum(votes), 0) AS votes
  FROM staged_vote WHERE party_id IS NOT NULL GROUP BY ALL
), station AS (SELECT gemeente_id, bureau_id, sum(votes) AS n FROM s GROUP BY ALL
), party AS (SELECT gemeente_id, party_id, sum(votes) AS votes FROM s GROUP BY ALL
), area AS (SELECT gemeente_id, sum(votes) AS n FROM s GROUP BY ALL
), gaps AS (
  SELECT t.gemeente_id, t.bureau_id, t.n, p.party_id,
         CAST(coalesce(s.votes, 0) AS DOUBLE) / t.n - CAST(p.votes - coalesce(s.votes, 0) AS DOUBLE) / (a.n - t.n) AS gap
  FROM station t JOIN area a USING (gemeente_id) JOIN party p USING (gemeente_id)
  LEFT JOIN s ON s.gemeente_id = t.gemeente_id AND s.bureau_id = t.bureau_id AND s.party_id = p.party_id
  WHERE t.n > 0 AND a.n > t.n
)
SELECT gemeente_id, bureau_id, CAST(n AS BIGINT) AS station_votes, sum(abs(gap)) / 2 AS distance,
       first(party_id ORDER BY gap DESC, party_id) AS over_party_id,
       first(party_id ORDER BY gap, party_id) AS under_party_id
FROM gaps GROUP BY gemeente_id, bureau_id, n
"""

REFERENCE_SQL = {
    "seat_allocation": SEAT_ALLOCATION_SQL,
    "station_party_outliers": STATION_PARTY_OUTLIERS_SQL,
    "votes_per_list_position": VOTES_PER_LIST_POSITION_SQL,
    "position_chart_data": POSITION_CHART_DATA_SQL,
    "votes_per_party": VOTES_PER_PARTY_SQL,
    "station_vote_share": STATION_VOTE_SHARE_SQL,
    "party_votes_by_municipality": PARTY_VOTES_BY_MUNICIPALITY_SQL,
    "party_votes_by_district": PARTY_VOTES_BY_DISTRICT_SQL,
    "municipality_winner": MUNICIPALITY_WINNER_SQL,
    "vote_rank_vs_list_position": VOTE_RANK_VS_LIST_POSITION_SQL,
    "station_postcode_coverage": STATION_POSTCODE_COVERAGE_SQL,
}
