"""Standings after every delivered file, against a plain replay of the deliveries."""

from __future__ import annotations

import datetime as dt
import random
from fractions import Fraction

from stemtafel import schemas
from stemtafel.plans import count_jobs
from stemtafel.streaming.standings import SUMMARY, DeliveryStandings, standings_after_each_delivery

from . import fixtures as fx


def plain_seats(votes: dict[int, int], seats: int) -> dict[int, int]:
    won = dict.fromkeys(votes, 0)
    for _ in range(seats if any(votes.values()) else 0):
        won[max((p for p in votes if votes[p]), key=lambda p: (Fraction(votes[p], won[p] + 1), votes[p], -p))] += 1
    return won


def replay(deliveries, staged, seats):
    current, seen = {}, set()
    for place, party, votes in staged:
        if party is not None:
            current.setdefault(place, {}).setdefault(party, 0)
            current[place][party] += votes or 0
            seen.add(party)
    standing = lambda: {p: sum(v.get(p, 0) for v in current.values()) for p in seen}
    votes = standing()
    won, rows = plain_seats(votes, seats), set()
    for file_id, _, place, parties in sorted(deliveries, key=lambda d: (d[1], d[0])):
        current[place] = dict(parties or [])
        seen |= set(current[place])
        after = standing()
        after_seats = plain_seats(after, seats)
        rows |= {(file_id, place, p, after[p], after_seats[p], after[p] - votes.get(p, 0), after_seats[p] - won.get(p, 0)) for p in seen}
        votes, won = after, after_seats
    return rows


def test_standings_equal_a_plain_replay(spark):
    rng = random.Random(6)
    staged = [(f"000{rng.randrange(4)}", rng.choice([1, 2, 3, None]), rng.choice([None, 5, 40])) for _ in range(30)]
    # Made-up deliveries: corrections, equal times, an exact copy, new parties, and files without votes.
    deliveries = [
        (i, fx.T0 + dt.timedelta(minutes=rng.randrange(12)), f"000{rng.randrange(7)}",
         rng.choice([None, [(p, rng.randrange(60)) for p in rng.sample(range(1, 7), 3)]]))
        for i in range(20, 0, -1)
    ]
    deliveries += [(40, fx.T0 + dt.timedelta(hours=1), "0001", [(1, 50), (9, 0)]), (41, fx.T0 + dt.timedelta(hours=1), "0001", [(1, 50), (9, 0)])]
    got = standings_after_each_delivery(
        spark.createDataFrame([(*d, 0) for d in deliveries], SUMMARY),
        spark.createDataFrame(staged, "gemeente_id string, party_id int, votes int"), 7,
    ).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == replay(deliveries, staged, 7)
    assert all(r["votes_change"] == r["seats_change"] == 0 for r in got if r["file_id"] == 41)


def test_stream_goes_on_after_a_stop(spark, tmp_path):
    correction = fx.NOORDDORP.replace(">10<", ">11<")
    rows = fx.count_rows([(3, "a/herzien.eml.xml", correction), (4, "a/kapot.eml.xml", fx.ZUIDSTAD[:300])])
    landing, staged = str(tmp_path / "landing"), spark.createDataFrame([], schemas.STAGED_VOTE)
    state = DeliveryStandings(str(tmp_path / "state"))
    for part in (rows[:2], rows[2:], []):
        spark.createDataFrame(part, schemas.COUNT_FILE).write.mode("append").parquet(landing)
        state.start(spark.readStream.schema(schemas.COUNT_FILE).parquet(landing), str(tmp_path / "checkpoint")).awaitTermination()
    got = {(r["file_id"], r["party_id"]): (r["votes"], r["votes_change"]) for r in state.standings(spark, staged).collect()}
    assert got == {(1, 1): (20, 20), (1, 2): (11, 11), (2, 1): (29, 9), (2, 2): (21, 10), (3, 1): (30, 1), (3, 2): (21, 0)}
    assert [r["file_id"] for r in state.rejects(spark).collect()] == [4]


def test_last_standing_equals_the_refreshed_votes(spark, odd_dir):
    got = count_jobs.standings_after_each_delivery(spark, odd_dir).collect()
    # Every file leaves a row for the parties named so far, so the last one has them all.
    files = {r["file_id"]: 0 for r in got}
    for r in got:
        files[r["file_id"]] += 1
    refreshed = count_jobs.refresh_corrected_municipalities(spark, odd_dir).where("party_id IS NOT NULL")
    want = {r["party_id"]: r["sum(votes)"] or 0 for r in refreshed.groupBy("party_id").sum("votes").collect()}
    received = {r["file_id"]: (r["received_at"], r["file_id"]) for r in spark.read.parquet(f"{odd_dir}/count_file.parquet").collect()}
    last = max(files, key=received.get)
    votes = {r["party_id"]: r["votes"] for r in got if r["file_id"] == last}
    assert {p: v for p, v in votes.items() if v} == {p: v for p, v in want.items() if v}
