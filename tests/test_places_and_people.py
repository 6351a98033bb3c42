"""Repaired votes, places on the map, home towns and the effect between candidates, against plain versions."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from stemtafel.operators import model, places, repair, reports

STAGED = (
    "party string, party_id int, candidate_nr int, votes int, bureau string, bureau_id string, "
    "gemeente string, gemeente_id string, kieskring string, kieskring_id string"
)


def staged_row(party="Alfa", party_id=1, nr=1, votes=5, bureau="School", gemeente="Dorp"):
    return (party, party_id, nr, votes, bureau, "0001::SB1", gemeente, "0001", "Noord", "1")


def test_repaired_votes_count_once_under_one_name(spark):
    rows = [
        staged_row(), staged_row(votes=7, party="alfa"), staged_row(votes=None, party=None),  # one key, three spellings
        staged_row(nr=2, gemeente="Dorp "), staged_row(nr=3, gemeente="Dorp "), staged_row(nr=4, votes=None, gemeente="Dorp "),
        staged_row(party="Los", party_id=None), staged_row(party="Los", party_id=None), staged_row(party="Vrij", party_id=None),
        staged_row(nr=None, votes=3), staged_row(nr=None, votes=4), staged_row(nr=None, votes=4),
        staged_row(party=None, party_id=9),
    ]
    once = repair.repair_staged_votes(spark.createDataFrame(rows, STAGED))
    got = sorted(map(tuple, once.collect()), key=str)
    expected = [
        staged_row(votes=7), staged_row(nr=2), staged_row(nr=3), staged_row(nr=4, votes=None),
        staged_row(party="Los", party_id=None), staged_row(party="Vrij", party_id=None),
        staged_row(nr=None, votes=3), staged_row(nr=None, votes=4), staged_row(party=None, party_id=9),
    ]
    assert got == sorted(expected, key=str)
    assert sorted(map(tuple, repair.repair_staged_votes(once).collect()), key=str) == got
    assert repair.repair_staged_votes(spark.createDataFrame([], STAGED)).count() == 0


def test_nearest_place_equals_comparing_with_all(spark):
    rng = random.Random(4)
    # Crowded and lonely places, on both sides of the origin, and two at the same distance of (0, 0).
    spots = {(rng.gauss(150_000, 900), rng.gauss(400_000, 900)) for _ in range(150)}
    spots |= {(rng.uniform(-3e6, 3e6), rng.uniform(-3e6, 3e6)) for _ in range(30)} | {(0.0, 50.0), (50.0, 0.0)}
    labelled = [(x, y, f"s{i:03}") for i, (x, y) in enumerate(sorted(spots))]
    points = [(rng.uniform(-4e6, 4e6), rng.uniform(-4e6, 4e6)) for _ in range(60)] + [(0.0, 0.0), labelled[9][:2]]
    points += [(rng.gauss(150_000, 3000), rng.gauss(400_000, 3000)) for _ in range(150)]
    found = places.nearest_place(spark.createDataFrame(points, "x double, y double"), spark.createDataFrame(labelled, "x double, y double, label string"))
    got = {(r["x"], r["y"]): (r["label"], r["distance"]) for r in found.collect()}
    assert len(got) == len(points)
    for x, y in points:
        squared, label = min(((x - px) * (x - px) + (y - py) * (y - py), label) for px, py, label in labelled)
        assert got[x, y] == (label, math.sqrt(squared))


def test_postcodes_without_centroid_or_stations_stay(spark):
    areas = spark.createDataFrame(
        [("1000AA", 5, 1.0, 1.0), ("1000AB", None, 4.0, 5.0), ("1000AC", 3, None, None)],
        "postcode string, population int, x_centroid double, y_centroid double",
    )
    stations = spark.createDataFrame([("b", "1000AA"), ("a", "1000AA"), ("0", "1000AC"), ("1", None), ("2", "1000aa")], "id string, postcode string")
    got = {tuple(r) for r in places.nearest_polling_station(stations, areas).collect()}
    assert got == {("1000AA", 5, "a", 0.0), ("1000AB", None, "a", 5.0), ("1000AC", 3, None, None)}
    nowhere = places.nearest_polling_station(stations.where("id = '1'"), areas).collect()
    assert len(nowhere) == 3 and all(r["bureau_id"] is None and r["distance_m"] is None for r in nowhere)


def test_urbanity_equals_comparing_all_places(spark):
    rng = random.Random(8)
    areas = [(i, f"{1000 + i}AA", rng.randrange(9), rng.uniform(-3000, 3000), rng.uniform(-3000, 3000)) for i in range(60)]
    areas += [(60, "2000AA", 4, 0.0, 0.0), (61, "2001AA", 4, 1000.0, 0.0)]
    label = "Stembureau School (postcode: {} {})"
    votes = [(f"s{i}", label.format(p[:4], p[4:]), i % 3 or None, rng.choice([None, i])) for i, p, *_ in areas[::2] + areas[-1:] for _ in range(2)]
    votes += [("s0", "Stembureau Mobiel", 1, 8), ("s1", label.format("9999", "ZZ"), None, 9)]
    built = {p: sum(d for _, _, d, u, v in areas if (u - x) ** 2 + (v - y) ** 2 <= 1e6) for _, p, _, x, y in areas}
    code = lambda text: text[-8:-1].replace(" ", "") if "postcode" in text else None
    stations = {(s, code(b)) for s, b, *_ in votes if code(b) in built}
    expected = defaultdict(int)
    for _, bureau, party, n in votes:
        mine = built.get(code(bureau))
        urbanity = None if mine is None else 1 + 5 * sum(built[p] < mine for _, p in stations) // len(stations)
        expected[urbanity, party] += n or 0
    got = places.party_votes_by_urbanity(
        spark.createDataFrame(votes, "bureau_id string, bureau string, party_id int, votes int"),
        spark.createDataFrame(areas, "fid long, postcode string, dwellings int, x double, y double"),
    ).collect()
    assert {(r["urbanity"], r["party_id"]): r["votes"] for r in got} == dict(expected)
    for r in got:
        whole = sum(n for (urbanity, _), n in expected.items() if urbanity == r["urbanity"])
        assert r["group_votes"] == whole and r["share"] == (r["votes"] / whole if whole else None)


def test_home_votes_are_set_against_those_elsewhere(spark):
    votes = [("1", 1, 1, "Dorp", 30), ("1", 1, 1, "Dorp", 10), ("1", 1, 2, "Dorp", 40), ("01", 1, 1, "Stad", 5), ("1", 1, 2, "Stad", 95), ("1", 1, 1, None, None), ("2", 1, 1, "Dorp", 7)]
    slots = [(1, 1, 1, "a", "Dorp"), (1, 1, 1, "a", "Dorp"), (1, 1, 2, "b", None), (1, 1, 3, "c", "Stad"), (1, None, 1, "a", "Dorp"), (2, 1, 1, "d", "dorp")]
    got = reports.home_town_votes(
        spark.createDataFrame(votes, "kieskring_id string, party_id int, candidate_nr int, gemeente string, votes int"),
        spark.createDataFrame(slots, "kieskring_id int, party_id int, candidate_nr int, candidate_id string, home string"),
    )
    assert {tuple(r) for r in got.collect()} == {
        (1, "a", 40, 80, 5, 100, 10.0), (1, "b", 0, 0, 135, 180, None), (1, "c", 0, 100, 0, 80, None), (1, "d", 0, 0, 7, 7, None),
    }


def test_effect_between_candidates_equals_the_sandwich_over_rows(spark):
    rng = random.Random(2)
    # Made-up persons; some stand on two positions, and some rows have no known person.
    rows = []
    for _ in range(400):
        party, nr = rng.choice("ABC"), rng.randrange(1, 13)
        person = None if nr == 12 else f"{party}{nr % 9}"
        n = rng.randrange(20, 90)
        rows.append((party, nr, nr % 4 == 0, person, rng.randrange(0, n // 3), n))
    rows.append((None, 1, False, "x", 1, 5))
    frame = spark.createDataFrame(rows, "party string, candidate_nr int, in_cohort boolean, candidate_id string, votes int, bureau_votes long")
    pooled = model.pool_frame(frame, by=("candidate_id",)).checkpoint()
    knots = [r["position"] for r in model.list_position_knots(pooled).orderBy("knot").collect()]
    fit = model.fit_vote_share_model(pooled, knots)
    got = model.cohort_effect_between_candidates(pooled, fit).first()

    used = model._with_terms(frame.where(F.col("party").isNotNull()), fit.used_knots()).collect()
    x = np.array([[1.0] + [float(r["party"] == t[6:]) if t.startswith("party:") else float(r["cohort" if t == "in_cohort" else t]) for t in fit.terms] for r in used])
    y, n = np.array([r["votes"] for r in used]), np.array([r["bureau_votes"] for r in used])
    p = 1 / (1 + np.exp(-x @ np.array([fit.intercept, *fit.coefficients])))
    scores, members = defaultdict(lambda: np.zeros(x.shape[1])), defaultdict(bool)
    for r, score in zip(used, (y - n * p)[:, None] * x):
        key = r["candidate_id"] or (r["party"], r["candidate_nr"])
        scores[key] += score
        members[key] |= r["in_cohort"]
    inverse = np.linalg.inv((x * (n * p * (1 - p))[:, None]).T @ x)
    error = math.sqrt((inverse @ sum(np.outer(s, s) for s in scores.values()) @ inverse)[-1, -1])
    assert (got["n_clusters"], got["cohort_clusters"]) == (len(scores), sum(members.values()))
    assert math.isclose(got["std_error"], error, rel_tol=1e-6)
    assert math.isclose(got["lo"], math.exp(fit.cohort_coefficient() - 1.96 * error), rel_tol=1e-6)
    assert math.isclose(got["hi"], math.exp(fit.cohort_coefficient() + 1.96 * error), rel_tol=1e-6)
