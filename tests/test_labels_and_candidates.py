"""Station labels, candidate lists, the slot grid and person ids."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from stemtafel.functions.text import lenient_int, station_location, station_postcode
from stemtafel.operators import candidates as cand
from stemtafel.operators.dimensions import party_dimension
from stemtafel.sources.candidate_csv import read_candidate_csv

from . import fixtures as fx

LABELS = [
    ("Stembureau Dorpshuis (postcode: 1000 AA)", "Dorpshuis", "1000AA"),
    ("Stembureau Mobiel", None, None),
    ("Stembureau School (aula) (postcode: 2000 BB)", "School (aula)", "2000BB"),
    ("Stembureau Kerk (postcode: 3000CC)", "Kerk", None),
    ("Sporthal (postcode: 4000 dd)", None, "4000dd"),
    ("Stembureau Stembureau Hal (postcode: 5000 EE)", "Stembureau Hal", "5000EE"),
    ("Briefstembureau Gemeentehuis (postcode: 6000 FF)", None, "6000FF"),
    ("Stembureau Café (postcode: 7000 ÉÖ)", "Café", "7000ÉÖ"),
]


def test_station_labels(spark):
    df = spark.createDataFrame([(label,) for label, _, _ in LABELS], "bureau string")
    got = df.select("bureau", station_location("bureau").alias("l"), station_postcode("bureau").alias("p"))
    assert {(r["bureau"], r["l"], r["p"]) for r in got.collect()} == set(LABELS)


def golden_candidates(spark, tmp_path):
    path = tmp_path / "kandidaten.csv"
    path.write_text(fx.CANDIDATE_CSV, encoding="utf-8")
    return cand.normalize_candidate_list(read_candidate_csv(spark, str(path)))


def golden_party(spark):
    staged = spark.createDataFrame([(1, "Alfa"), (2, "Beta"), (1, "Alfa")], "party_id int, party string")
    return party_dimension(staged)


def test_candidate_grid_and_fill(spark, tmp_path):
    normalized = golden_candidates(spark, tmp_path)
    assert normalized.count() == 10
    distinct = cand.distinct_candidates(normalized)
    assert distinct.count() == 9
    assert cand.candidate_slot_grid(distinct).count() == 120
    slots = cand.filled_slots(normalized)
    dim = cand.candidate_dimension(slots, golden_party(spark))
    rows = dim.collect()
    assert len(rows) == 44
    assert Counter(r["party_id"] for r in rows) == Counter({1: 40, 2: 3, None: 1})
    assert all(r["first_name"] != "Otto" for r in rows)
    assert all(r["last_name"] != "Naamloos" for r in rows)
    beta = {(r["kieskring_id"], r["candidate_nr"]): r["first_name"] for r in rows if r["party_id"] == 2}
    assert beta == {(1, 1): "Bram", (2, 1): "Cas", (2, 2): "Bram"}
    bram = {r["candidate_id"] for r in rows if r["first_name"] == "Bram"}
    assert bram == {"e3bbe563"}
    overridden = cand.overridden_district_candidates(normalized).collect()
    assert [(r["kieskring_id"], r["first_name"]) for r in overridden] == [("1", "Otto")]


def test_person_id_vectors(spark, tmp_path):
    identity = cand.candidate_identity(cand.filled_slots(golden_candidates(spark, tmp_path)))
    got = {r["hash_input"]: (r["candidate_id"], r["cohort_name"]) for r in identity.collect()}
    assert got == {
        "Anna NA Visser": ("f2c9b0a6", "Anna Visser"),
        "Zoë van der Meer": ("eff43062", "Zoë van der Meer"),
        "Bram de Wit": ("e3bbe563", "Bram de Wit"),
        "Cas NA Smit": ("fb5f32fc", "Cas Smit"),
        "Dirk NA Mol": ("01718077", "Dirk Mol"),
    }


def test_position_text_and_missing_marker(spark):
    raw = spark.createDataFrame(
        [("alle", "P", "7a", "NA", "NA"), ("Alle", "P", " 3 ", "Ann", None), ("1", "P", "0", "Bo", "de")],
        "kieskring string, politieke_groepering string, nr string, roepnaam string, tussenvoegsel string",
    ).select(
        "*",
        F.lit("X").alias("achternaam"),
        F.lit(None).cast("string").alias("geslacht"),
        F.lit("NL").alias("taal"),
    )
    got = {
        (r["kieskring_id"], r["candidate_nr"], r["first_name"], r["infix"])
        for r in cand.normalize_candidate_list(raw).collect()
    }
    assert got == {("alle", None, None, None), ("Alle", 3, "Ann", None), ("1", 0, "Bo", "de")}
    national, regional = cand.split_list_scope(cand.normalize_candidate_list(raw))
    assert [r["kieskring_id"] for r in national.collect()] == ["alle"]
    assert sorted(r["kieskring_id"] for r in regional.collect()) == ["1", "Alle"]


def test_cohort_names_match_exactly(spark, tmp_path):
    slots = cand.filled_slots(golden_candidates(spark, tmp_path))
    # Made-up typed names: one with a trailing space, one typed twice, one on no list.
    cohort = spark.createDataFrame(
        [("Anna Visser",), ("Anna Visser",), ("Bram de Wit ",), ("Niemand Hier",), ("Zoë van der Meer",)],
        "full_name string",
    )
    got = {r["full_name"]: (r["n_slots"], r["n_districts"]) for r in cand.cohort_name_matches(cohort, slots).collect()}
    assert got == {
        "Anna Visser": (20, 20),
        "Bram de Wit ": (0, 0),
        "Niemand Hier": (0, 0),
        "Zoë van der Meer": (20, 20),
    }


def test_plain_numbers_are_read_without_patterns(spark):
    texts = ["12", "-3", "0", "-0", "007", " 7\n", "+5", "1.0", "7a", "", "2147483647", "2147483648", "\u0663", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").orderBy("i")
    read = lambda number: [r[0] for r in rows.select(number).collect()]
    assert read(lenient_int("t")) == [12, -3, 0, 0, 7, 7, None, None, None, None, 2147483647, None, None, None]
    assert read(lenient_int("t", signed=False, strip=False)) == [12, None, 0, None, 7, None, None, None, None, None, 2147483647, None, None, None]
    # Patterns only come after the ELSE, for text that is not written as Spark writes a number.
    first, _, rest = str(lenient_int("t")).partition("ELSE")
    assert "regexp_replace" not in first and "regexp_replace" in rest
