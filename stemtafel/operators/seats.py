"""The election result: seats per party and the persons who take them.

Votes are summed per party or per list slot before anything else, so all later steps work
on tables whose size depends on the lists, not on the number of votes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import lenient_int
from .reports import CHAMBER_SEATS, PREFERENCE_SHARE


def _votes() -> F.Column:
    return F.coalesce(F.sum("votes").cast("bigint"), F.lit(0).cast("bigint"))


def seats_of_totals(totals: DataFrame, seats: int = CHAMBER_SEATS, by: tuple[str, ...] = ()) -> DataFrame:
    """``seat_allocation`` for totals with ``party_id`` and ``votes``, one allocation for each group ``by``."""
    averages = totals.withColumn("divisor", F.explode(F.sequence(F.lit(1), F.lit(seats))))
    # Unequal fractions of two averages differ by at least 1 / seats^2, so this integer
    # orders them exactly.
    fraction = F.expr(f"(votes % divisor) * {seats * seats} div divisor")
    order = Window.partitionBy(*by).orderBy(F.expr("votes div divisor").desc(), fraction.desc(), F.desc("votes"), "party_id")
    won = (F.row_number().over(order) <= seats) & (F.col("votes") > 0)
    return averages.withColumn("won", won).groupBy(*by, "party_id", "votes").agg(F.count_if("won").cast("int").alias("seats"))


def seat_allocation(vote: DataFrame, seats: int = CHAMBER_SEATS) -> DataFrame:
    """Seats per party by highest averages, with the divisors 1, 2, 3, ...

    A tie goes to the party with more votes, then to the smaller id. Parties without votes
    get no seat. The averages of all parties, ``seats`` for each, are ranked together.
    """
    totals = vote.where("party_id IS NOT NULL").groupBy("party_id").agg(_votes().alias("votes"))
    return seats_of_totals(totals, seats)


def elected_candidates(
    vote: DataFrame, candidate: DataFrame, seats: int = CHAMBER_SEATS, share_of_quota: float = PREFERENCE_SHARE
) -> DataFrame:
    """One row per seat with the person who takes it.

    Persons whose votes reach ``share_of_quota`` of the electoral quota come first, by
    votes; the others follow in list order. Seats of a party without enough persons have
    no person. A slot's votes count once for each person on it.
    """
    slot = ["district", "party_id", "candidate_nr"]
    slot_votes = vote.groupBy(
        lenient_int("kieskring_id", signed=False, strip=False).alias("district"), "party_id", "candidate_nr"
    ).agg(_votes().alias("votes"))
    listed = candidate.where("party_id IS NOT NULL AND candidate_id IS NOT NULL").select(
        F.col("kieskring_id").alias("district"), "party_id", "candidate_nr", "candidate_id"
    ).distinct()
    persons = listed.join(slot_votes, slot, "left").groupBy("party_id", "candidate_id").agg(
        _votes().alias("votes"), F.min("candidate_nr").alias("list_nr")
    )
    threshold = F.lit(float(share_of_quota)) * vote.select(_votes()).scalar() / F.lit(float(seats))
    order = Window.partitionBy("party_id").orderBy(
        F.desc("by_preference"), F.when(F.col("by_preference"), F.col("votes")).desc(), "list_nr", F.desc("votes"), "candidate_id"
    )
    ranked = persons.withColumn("by_preference", F.col("votes") >= threshold).withColumn("seat", F.row_number().over(order))
    won = seat_allocation(vote, seats).where("seats > 0").select("party_id", F.explode(F.sequence(F.lit(1), F.col("seats"))).alias("seat"))
    return won.join(ranked, ["party_id", "seat"], "left").select("party_id", "seat", "candidate_id", "votes", "list_nr", "by_preference")
