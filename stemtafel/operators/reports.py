"""Vote reports over vote rows or the analysis view.

Reports aggregate first and join names afterwards: the aggregate is combined map-side
before any shuffle, and the name join then touches one row per group instead of every
vote row. Ranks and shares use windows over these small aggregates only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.stats import share
from ..functions.text import lenient_int, station_postcode
from .views import station_sizes

# Ranges of the per-party panels of the list-position chart (both bounds strict).
CHART_PARTY_BELOW = 21
CHART_POSITION_BELOW = 50


def _votes_sum(col: str = "votes") -> F.Column:
    """Sum of non-NULL votes as bigint, 0 when there are none."""
    return F.coalesce(F.sum(col).cast("bigint"), F.lit(0).cast("bigint"))


def votes_per_list_position(vote: DataFrame, party: DataFrame) -> DataFrame:
    """National votes per party and position, then the party name; sorted by both."""
    sums = vote.groupBy("party_id", "candidate_nr").agg(_votes_sum().alias("votes"))
    s, p = sums.alias("s"), party.alias("p")
    return (
        s.join(p, F.col("s.party_id") == F.col("p.id"), "left")
        .select("s.party_id", "s.candidate_nr", "s.votes", F.col("p.name").alias("party"))
        .orderBy(F.asc_nulls_last("party_id"), F.asc_nulls_last("candidate_nr"))
    )


def position_chart_data(per_position: DataFrame) -> DataFrame:
    """The chart series: parties below 21, positions below 50, and log10 of the votes."""
    return per_position.filter(
        (F.col("party_id") < CHART_PARTY_BELOW) & (F.col("candidate_nr") < CHART_POSITION_BELOW)
    ).select(
        "party_id",
        "party",
        "candidate_nr",
        "votes",
        F.when(F.col("votes") > 0, F.log10(F.col("votes").cast("double"))).alias("log10_votes"),
    )


def votes_per_party(vote: DataFrame, party: DataFrame) -> DataFrame:
    """National votes per party id and name, sorted by party id descending.

    Summing per id before the name join gives the same groups as joining first: every
    spelling of an id pairs once with each of its rows.
    """
    sums = vote.groupBy("party_id").agg(_votes_sum().alias("votes"))
    s, p = sums.alias("s"), party.alias("p")
    joined = s.join(p, F.col("s.party_id") == F.col("p.id"), "left").select(
        "s.party_id", F.col("p.name").alias("party"), "s.votes"
    )
    return joined.orderBy(F.desc_nulls_last("party_id"), F.asc_nulls_last("party"))


def station_vote_share(vote: DataFrame) -> DataFrame:
    """Each vote row's share of all candidate votes at its station."""
    v, t = vote.alias("v"), station_sizes(vote).alias("t")
    return v.join(t, F.col("v.bureau_id") == F.col("t.bureau_id"), "left").select(
        "v.bureau_id",
        "v.party_id",
        "v.candidate_nr",
        "v.votes",
        "t.bureau_votes",
        share(F.col("v.votes"), F.col("t.bureau_votes")).alias("share"),
    )


def _party_votes_by(vote: DataFrame, area: str, total_name: str) -> DataFrame:
    sums = vote.groupBy(area, "party_id").agg(_votes_sum().alias("votes"))
    total = F.sum("votes").over(Window.partitionBy(area)).cast("bigint")
    return sums.select(
        area,
        "party_id",
        "votes",
        total.alias(total_name),
    ).withColumn("share", share(F.col("votes"), F.col(total_name)))


def party_votes_by_municipality(vote: DataFrame) -> DataFrame:
    """Votes and share per party in each municipality."""
    return _party_votes_by(vote, "gemeente_id", "municipality_votes")


def party_votes_by_district(vote: DataFrame) -> DataFrame:
    """Votes and share per party in each electoral district (text id as stored)."""
    return _party_votes_by(vote, "kieskring_id", "district_votes")


def municipality_winner(vote: DataFrame) -> DataFrame:
    """The party (or tied parties) with the most votes in each municipality."""
    sums = vote.groupBy("gemeente_id", "party_id").agg(_votes_sum().alias("votes"))
    by_area = Window.partitionBy("gemeente_id")
    ranked = sums.select(
        "gemeente_id",
        "party_id",
        "votes",
        F.sum("votes").over(by_area).alias("all_votes"),
        F.max(F.when(F.col("party_id").isNotNull(), F.col("votes"))).over(by_area).alias("top"),
    )
    return ranked.filter(F.col("party_id").isNotNull() & (F.col("votes") == F.col("top"))).select(
        "gemeente_id", "party_id", "votes", share(F.col("votes"), F.col("all_votes")).alias("share")
    )


def vote_rank_vs_list_position(vote: DataFrame) -> DataFrame:
    """Rank of each position by votes within its party and district, beside the position."""
    sums = (
        vote.filter(F.col("party_id").isNotNull() & F.col("candidate_nr").isNotNull())
        .groupBy("kieskring_id", "party_id", "candidate_nr")
        .agg(_votes_sum().alias("votes"))
    )
    rank = F.rank().over(Window.partitionBy("kieskring_id", "party_id").orderBy(F.desc("votes")))
    return sums.withColumn("vote_rank", rank.cast("int")).withColumn(
        "outperformed", F.col("vote_rank") < F.col("candidate_nr")
    )


# Relative rank error of the approximate station-size quantiles.
QUANTILE_ACCURACY = 10000


def station_size_quantiles(vote: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Stations per municipality with approximate median and 90th percentile of size.

    The quantile sketch merges partial summaries, so a municipality with a large share
    of all stations does not gather in one task.
    """
    sizes = vote.groupBy("gemeente_id", "bureau_id").agg(_votes_sum().alias("size"))
    q = F.percentile_approx("size", [0.5, 0.9], accuracy)
    per_area = sizes.groupBy("gemeente_id").agg(
        F.count(F.lit(1)).alias("n_stations"), q.alias("q")
    )
    return per_area.select(
        "gemeente_id",
        "n_stations",
        F.col("q")[0].cast("bigint").alias("median_votes"),
        F.col("q")[1].cast("bigint").alias("p90_votes"),
    )


# Stations below this fraction of their municipality's median size are reported.
TURNOUT_GAP_RATIO = 0.5


def station_turnout_gap(
    vote: DataFrame, ratio: float = TURNOUT_GAP_RATIO, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Stations whose candidate votes fall below ``ratio`` × their municipality's median.

    A station far below the usual size of its municipality often has an incomplete
    count (a missing party block or an unread page). Station size is the sum of
    non-NULL votes (0 if none); the median comes from the same mergeable sketch as
    ``station_size_quantiles``, so no municipality is gathered in one task, and the
    one-row-per-municipality medians are joined back to the stations.
    """
    sizes = vote.groupBy("gemeente_id", "bureau_id").agg(_votes_sum().alias("bureau_votes"))
    medians = sizes.groupBy(F.col("gemeente_id").alias("m_gemeente_id")).agg(
        F.percentile_approx("bureau_votes", 0.5, accuracy).cast("bigint").alias("median_votes")
    )
    joined = sizes.join(medians, F.col("gemeente_id").eqNullSafe(F.col("m_gemeente_id")), "inner")
    return joined.select(
        "gemeente_id",
        "bureau_id",
        "bureau_votes",
        "median_votes",
        share(F.col("bureau_votes"), F.col("median_votes")).alias("size_ratio"),
    ).filter(F.col("size_ratio") < ratio)


def station_postcode_coverage(stations: DataFrame, postcode_area: DataFrame) -> DataFrame:
    """Whether each station's label postcode is a known postcode area."""
    known = postcode_area.select(F.col("postcode6").alias("known")).distinct()
    s = stations.alias("s")
    joined = s.join(known, F.col("s.postcode") == F.col("known"), "left")
    status = (
        F.when(F.col("s.postcode").isNull(), F.lit("no_postcode"))
        .when(F.col("known").isNotNull(), F.lit("matched"))
        .otherwise(F.lit("unknown_postcode"))
    )
    return joined.select(F.col("s.id").alias("bureau_id"), F.col("s.postcode"), status.alias("status"))


def candidate_votes_national(main: DataFrame) -> DataFrame:
    """Votes per person id across districts and positions, with district and station counts.

    A station counts for a person in the first of its districts only. The view is dealt by
    station, so the rows per person and station are found where they are; what is left to
    shuffle is a row per person and district from each task.
    """
    per_station = (
        main.filter(F.col("candidate_id").isNotNull())
        .groupBy("bureau_id", "candidate_id", "kieskring_id").agg(_votes_sum().alias("votes"))
    )
    first = F.min("kieskring_id").over(Window.partitionBy("bureau_id", "candidate_id"))
    per_district = (
        per_station.withColumn("first_district", first).groupBy("candidate_id", "kieskring_id")
        .agg(F.sum("votes").alias("votes"), F.count_if(F.col("kieskring_id") == F.col("first_district")).alias("n_stations"))
    )
    return per_district.groupBy("candidate_id").agg(
        F.sum("votes").cast("bigint").alias("votes"),
        F.count("kieskring_id").alias("n_districts"),
        F.sum("n_stations").cast("bigint").alias("n_stations"),
    )


# Seats of the chamber, and the share of the electoral quota (all votes / seats) that
# elects a candidate on preference votes alone.
CHAMBER_SEATS = 150
PREFERENCE_SHARE = 0.25


def preference_threshold_candidates(
    vote: DataFrame, candidate: DataFrame, seats: int = CHAMBER_SEATS, share_of_quota: float = PREFERENCE_SHARE
) -> DataFrame:
    """Persons whose preference votes on one party's lists reach the preference threshold.

    The threshold is ``share_of_quota`` × (all non-NULL votes / ``seats``). A person's
    votes are summed over every district and position where the candidate table puts
    them on that party's list. Votes are aggregated per list slot before the join, so
    the join sees one row per slot, not per station; a slot's votes count once per
    distinct person filling it.
    """
    slot_key = ["k", "party_id", "candidate_nr"]
    slot_votes = vote.groupBy(
        lenient_int("kieskring_id", signed=False, strip=False).alias("k"), "party_id", "candidate_nr"
    ).agg(_votes_sum().alias("votes"))
    persons = candidate.select(
        F.col("kieskring_id").alias("k"), "party_id", "candidate_nr", "candidate_id",
        "first_name", "infix", "last_name",
    ).distinct()
    per_person = (
        slot_votes.join(persons, slot_key, "inner")
        .groupBy("party_id", "candidate_id", "first_name", "infix", "last_name")
        .agg(F.sum("votes").cast("bigint").alias("votes"))
    )
    total = vote.select(_votes_sum()).scalar()
    threshold = F.lit(float(share_of_quota)) * total / F.lit(float(seats))
    return (
        per_person.select("*", total.alias("total_votes"), threshold.alias("threshold"))
        .filter(F.col("votes") >= F.col("threshold"))
        .orderBy(F.desc("votes"), F.asc_nulls_last("party_id"), "candidate_id")
    )


def top_candidates_per_party(main: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` persons with the most votes per party; ties at the cut are kept."""
    sums = (
        main.filter(F.col("party_id").isNotNull() & F.col("candidate_id").isNotNull())
        .groupBy("party_id", "candidate_id")
        .agg(_votes_sum().alias("votes"))
    )
    rank = F.rank().over(Window.partitionBy("party_id").orderBy(F.desc("votes")))
    return sums.withColumn("rank", rank.cast("int")).filter(F.col("rank") <= k)


def gender_vote_share(main: DataFrame) -> DataFrame:
    """Share of each party's votes per candidate gender (NULL for rows without candidate)."""
    sums = main.groupBy("party_id", "gender").agg(_votes_sum().alias("votes"))
    total = F.sum("votes").over(Window.partitionBy("party_id")).cast("bigint")
    return sums.select("party_id", "gender", "votes", total.alias("party_votes")).withColumn(
        "share", share(F.col("votes"), F.col("party_votes"))
    )


def unmatched_vote_positions(main: DataFrame) -> DataFrame:
    """Rows of ``main`` without a candidate, per district, party and position."""
    return (
        main.filter(F.col("candidate_id").isNull())
        .groupBy("kieskring_id", "party_id", "candidate_nr")
        .agg(F.count(F.lit(1)).alias("n_rows"), _votes_sum().alias("votes"))
    )


def first_rows_ordered(rows: DataFrame, n: int = 100) -> DataFrame:
    """The first ``n`` rows by station, party and position, NULLs last (a top-k)."""
    return rows.orderBy(
        F.asc_nulls_last("bureau_id"), F.asc_nulls_last("party_id"), F.asc_nulls_last("candidate_nr")
    ).limit(n)


def preview_rows(rows: DataFrame, n: int = 100) -> DataFrame:
    """Any ``n`` rows, in no defined order."""
    return rows.limit(n)


ORDERED_EXTRACT_COLUMNS = [
    "bureau_id",
    "gemeente",
    "party",
    "candidate_nr",
    "candidate_id",
    "first_name",
    "infix",
    "last_name",
    "gender",
    "votes",
    "party_votes",
    "bureau_votes",
    "x_centroid",
    "y_centroid",
]


def extract_order() -> list[F.Column]:
    return [F.asc_nulls_last(c) for c in ("bureau_id", "party_id", "candidate_nr")]


def ordered_extract(main: DataFrame) -> DataFrame:
    """The report extract: 14 columns sorted by station, party id and position.

    A view that is already dealt out in ranges of ``extract_order`` is not shuffled again.
    """
    return main.orderBy(*extract_order()).select(*ORDERED_EXTRACT_COLUMNS)


def vote_map_grid(vote: DataFrame, postcode: DataFrame, cell_metres: int = 10_000) -> DataFrame:
    """Party votes and inhabitants per square of the map, for a map layer.

    A vote row lies where the postcode in its station's label has its centroid; rows
    without such a place form one cell without coordinates. A postcode listed more than
    once has its smallest centroid, so no vote counts twice. ``population`` covers all
    postcodes of the cell, also those without a station.
    """
    cell = [F.floor(F.col(f"{axis}_centroid") / cell_metres).cast("int").alias(f"cell_{axis}") for axis in "xy"]
    places = postcode.where("x_centroid IS NOT NULL AND y_centroid IS NOT NULL")
    lookup = places.groupBy("postcode").agg(F.min(F.struct("x_centroid", "y_centroid")).alias("at")).select("postcode", "at.*")
    labels = vote.groupBy("bureau", "party_id").agg(_votes_sum().alias("votes")).withColumn("postcode", station_postcode("bureau"))
    cells = labels.join(lookup.select("postcode", *cell), "postcode", "left").groupBy("cell_x", "cell_y", "party_id").agg(_votes_sum().alias("votes"))
    population = places.select(*cell, "population").groupBy("cell_x", "cell_y").agg(_votes_sum("population").alias("population"))
    total = F.sum("votes").over(Window.partitionBy("cell_x", "cell_y"))
    return cells.withColumn("cell_votes", total).join(population, ["cell_x", "cell_y"], "left").select(
        "cell_x", "cell_y", "party_id", "votes", "cell_votes", share(F.col("votes"), F.col("cell_votes")).alias("share"), "population"
    )


def home_town_votes(vote: DataFrame, slots: DataFrame) -> DataFrame:
    """Each person's votes and their party's votes in the home municipality and elsewhere.

    ``slots`` has ``kieskring_id`` (a number), ``party_id``, ``candidate_nr``, ``candidate_id``
    and ``home``, the name of the municipality where the person lives. ``home_ratio`` is the
    person's share of the party's votes at home over that elsewhere, NULL if it has no value.
    Votes are summed per municipality before the joins, so these depend on the lists and the
    number of municipalities, not on that of stations.
    """
    district = lenient_int("kieskring_id", signed=False, strip=False).alias("district")
    at_home = F.coalesce(F.col("gemeente") == F.col("home"), F.lit(False))
    split = lambda home, other: [_votes_sum(F.when(at_home, F.col("votes"))).alias(home), _votes_sum(F.when(~at_home, F.col("votes"))).alias(other)]
    slots = slots.where("party_id IS NOT NULL").select(
        F.col("kieskring_id").alias("district"), "party_id", "candidate_nr", "candidate_id", "home"
    ).distinct()
    of_slot = vote.groupBy(district, "party_id", "candidate_nr", "gemeente").agg(F.sum("votes").alias("votes"))
    of_party = of_slot.groupBy("district", "party_id", "gemeente").agg(F.sum("votes").alias("votes"))
    own = slots.join(of_slot, ["district", "party_id", "candidate_nr"], "left").groupBy(*slots.columns).agg(*split("home_votes", "other_votes"))
    party = (
        slots.select("district", "party_id", "home").distinct().join(of_party, ["district", "party_id"], "left")
        .groupBy("district", "party_id", "home").agg(*split("home_party_votes", "other_party_votes"))
    )
    o, p = own.alias("o"), party.alias("p")
    same = (F.col("o.district") == F.col("p.district")) & (F.col("o.party_id") == F.col("p.party_id")) & F.col("o.home").eqNullSafe(F.col("p.home"))
    columns = ["home_votes", "home_party_votes", "other_votes", "other_party_votes"]
    sums = o.join(p, same).groupBy("o.party_id", "o.candidate_id").agg(*[F.sum(c).alias(c) for c in columns])
    ratio = F.try_divide(share(F.col("home_votes"), F.col("home_party_votes")), share(F.col("other_votes"), F.col("other_party_votes")))
    return sums.select("party_id", "candidate_id", *columns, ratio.alias("home_ratio"))
