"""Station size reports checked against a brute-force computation."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from stemtafel import schemas
from stemtafel.operators import reports


def lower_quantile(values, q):
    """Smallest value with at least q of all values at or below it."""
    ordered = sorted(values)
    return ordered[max(math.ceil(q * len(ordered)) - 1, 0)]


def vote_rows(spark):
    # Made-up staged votes: repeated rows, NULL votes, a station with no readable vote
    # and a municipality without id.
    raw = [
        ("0001", "0001::SB1", [50, 50]),
        ("0001", "0001::SB2", [40, 45]),
        ("0001", "0001::SB2", [5]),
        ("0001", "0001::SB3", [10, None]),
        ("0001", "0001::SB4", [None]),
        ("0001", "0001::SB5", [120]),
        ("0002", "0002::SB1", [30, 30, 30]),
        ("0002", "0002::SB2", [31]),
        (None, "X::SB1", [7]),
        (None, "X::SB2", [2]),
    ]
    rows = []
    for gid, bid, votes in raw:
        for nr, v in enumerate(votes, start=1):
            rows.append(("Alfa", 1, nr, v, "Stembureau", bid, f"Gemeente {gid}", gid, "Noord", "1"))
    return spark.createDataFrame(rows, schemas.STAGED_VOTE), raw


def test_station_turnout_gap_matches_brute_force(spark):
    df, raw = vote_rows(spark)
    sizes = defaultdict(int)
    for gid, bid, votes in raw:
        sizes[(gid, bid)] += sum(v for v in votes if v is not None)
    per_area = defaultdict(list)
    for (gid, _), size in sizes.items():
        per_area[gid].append(size)
    want = set()
    for (gid, bid), size in sizes.items():
        median = lower_quantile(per_area[gid], 0.5)
        if median and size / median < reports.TURNOUT_GAP_RATIO:
            want.add((gid, bid, size, median))
    got = reports.station_turnout_gap(df).collect()
    assert {(r["gemeente_id"], r["bureau_id"], r["bureau_votes"], r["median_votes"]) for r in got} == want
    assert ("0001", "0001::SB4", 0, 90) in want and ("0001", "0001::SB3", 10, 90) in want
    for r in got:
        assert r["size_ratio"] == pytest.approx(r["bureau_votes"] / r["median_votes"])


def test_preference_threshold_candidates_matches_brute_force(spark):
    # Made-up votes and candidate table: one person on two districts' lists, a repeated
    # vote row, a district id written '01', NULL keys and votes, a slot without candidate
    # and a candidate row listed twice.
    votes = [
        ("1", "b1", 1, 1, 100), ("1", "b2", 1, 1, 50), ("1", "b2", 1, 1, 50), ("2", "b3", 1, 1, 30),
        ("1", "b1", 1, 2, 20), ("1", "b1", 2, 1, 40), ("01", "b4", 2, 1, 5),
        (None, "b1", 2, 1, 7), ("1", "b1", None, 1, 9), ("1", "b1", 1, 3, None), ("3", "b5", 1, 1, 60),
    ]
    vote = spark.createDataFrame(
        [("Alfa", p, nr, v, "Stembureau", b, "Gemeente", "0001", "Noord", k) for k, b, p, nr, v in votes],
        schemas.STAGED_VOTE,
    )
    cands = [
        (1, 1, 1, "aaaa", "Anna", None, "Visser"), (2, 1, 1, "aaaa", "Anna", None, "Visser"),
        (1, 1, 2, "bbbb", "Bram", None, "Bos"), (1, 2, 1, "cccc", "Cor", "de", "Vries"),
        (1, 2, 1, "cccc", "Cor", "de", "Vries"),
    ]
    candidate = spark.createDataFrame(
        [(*c, "M", "nl") for c in cands],
        "kieskring_id int, party_id int, candidate_nr int, candidate_id string, first_name string, "
        "infix string, last_name string, gender string, language string",
    )
    seats, share_of_quota = 4, 0.25
    total = sum(v for *_, v in votes if v is not None)
    per_person = defaultdict(int)
    for k, _, p, nr, v in votes:
        if k is None or p is None or v is None:
            continue
        persons = {(c[3], c[1]) for c in cands if (c[0], c[1], c[2]) == (int(k), p, nr)}
        for cid, party in persons:
            per_person[(party, cid)] += v
    threshold = share_of_quota * total / seats
    want = {(p, cid, v) for (p, cid), v in per_person.items() if v >= threshold}
    got = reports.preference_threshold_candidates(vote, candidate, seats=seats, share_of_quota=share_of_quota).collect()
    assert {(r["party_id"], r["candidate_id"], r["votes"]) for r in got} == want == {(1, "aaaa", 230), (2, "cccc", 45)}
    assert [r["candidate_id"] for r in got] == ["aaaa", "cccc"]
    assert all(r["total_votes"] == total == 371 and r["threshold"] == pytest.approx(threshold) for r in got)
