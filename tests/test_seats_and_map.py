"""Seats, elected persons, the map layer and the stored reports, on small invented elections."""

from __future__ import annotations

import math
from collections import defaultdict
from fractions import Fraction

from stemtafel.operators import reports, seats
from stemtafel.plans import report_jobs, star_jobs

VOTE = "kieskring_id string, party_id int, candidate_nr int, votes int"
CANDIDATE = "kieskring_id int, party_id int, candidate_nr int, candidate_id string"


def test_seats_go_one_by_one_to_the_highest_average(spark):
    # Made-up votes with ties, a party without votes, unreadable votes and no party id.
    rows = [("1", 1, 1, 600), ("1", 2, 1, 300), ("1", 3, 1, 300), ("1", 4, 1, 0), ("1", 5, 1, None), ("1", None, 1, 900), ("1", 6, 1, 101)]
    got = {r["party_id"]: r["seats"] for r in seats.seat_allocation(spark.createDataFrame(rows, VOTE), 12).collect()}
    totals, expected = {1: 600, 2: 300, 3: 300, 4: 0, 5: 0, 6: 101}, defaultdict(int)
    for _ in range(12):
        expected[max(totals, key=lambda p: (Fraction(totals[p], expected[p] + 1), totals[p], -p))] += 1
    assert got == {p: expected[p] for p in totals}


def test_preference_votes_come_before_list_order(spark):
    # Made-up lists: 'c' has the votes, 'a' heads the list, party 2 has one person for two seats.
    votes = spark.createDataFrame([("1", 1, 1, 5), ("1", 1, 2, 4), ("01", 1, 3, 111), ("1", 2, 1, 60), ("1", 2, None, 60)], VOTE)
    listed = spark.createDataFrame([(1, 1, 1, "a"), (1, 1, 2, "b"), (1, 1, 3, "c"), (1, 1, 3, "c"), (1, 2, 1, "d")], CANDIDATE)
    got = sorted(tuple(r) for r in seats.elected_candidates(votes, listed, 4).collect())
    assert got == [(1, 1, "c", 111, 3, True), (1, 2, "a", 5, 1, False), (2, 1, "d", 60, 1, True), (2, 2, None, None, None, None)]


def test_map_cells_keep_all_votes(spark):
    # Made-up labels: two places in one cell, a postcode that is not on the map and none at all.
    label = "Stembureau School (postcode: {})"
    votes = spark.createDataFrame(
        [(label.format("1000 AA"), 1, 10), (label.format("1000 AB"), 1, 5), (label.format("1000 AB"), 2, 5), (label.format("9999 ZZ"), 1, 7), ("Mobiel", 1, None)],
        "bureau string, party_id int, votes int",
    )
    places = spark.createDataFrame(
        [("1000AA", 3, 15000.0, 1.0), ("1000AB", None, 19999.0, 2.0), ("1000AB", 4, 19999.0, 2.0), ("1000AC", 9, 10000.0, 0.0), ("1000AD", 1, None, None)],
        "postcode string, population int, x_centroid double, y_centroid double",
    )
    got = {tuple(r) for r in reports.vote_map_grid(votes, places).collect()}
    assert got == {(1, 0, 1, 15, 20, 0.75, 16), (1, 0, 2, 5, 20, 0.25, 16), (None, None, 1, 7, 7, 1.0, None)}


def test_stored_reports_equal_those_from_raw_votes(spark, sf0001):
    got = {r["report"]: (r["row_count"], r["votes"]) for r in report_jobs.reports_from_stored_tables(spark, sf0001).collect()}
    jobs = [star_jobs.ordered_extract, report_jobs.votes_per_list_position, report_jobs.position_chart_data, report_jobs.votes_per_party]
    for job in jobs:
        votes = [r["votes"] for r in job(spark, sf0001).select("votes").collect()]
        assert got[job.__name__] == (len(votes), math.fsum(v or 0 for v in votes))
