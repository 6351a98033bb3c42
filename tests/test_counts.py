"""Count documents: parsing, quarantine, header carry-down and flattening."""

from __future__ import annotations

import time
from collections import Counter

from pyspark.sql import functions as F

from stemtafel import schemas
from stemtafel.operators import counts
from stemtafel.operators.counts import read_count_xml
from stemtafel.sources.count_files import STATION_OPEN, count_file_manifest, cut_at_stations

from . import fixtures as fx


def files_df(spark, extra=()):
    return spark.createDataFrame(fx.count_rows(list(extra)), schemas.COUNT_FILE)


def flat(spark, extra=()):
    return counts.flatten_counts(counts.good_count_documents(files_df(spark, extra)), "file_id")


def test_golden_election_rows_and_totals(spark):
    rows = flat(spark)
    assert rows.count() == 12
    assert rows.agg(F.sum("votes")).first()[0] == 50
    by_party = {r["party"]: r["v"] for r in rows.groupBy("party").agg(F.sum("votes").alias("v")).collect()}
    assert by_party == {"Alfa": 29, "Beta": 21}
    by_pos = {
        (r["party"], r["candidate_nr"]): r["v"]
        for r in rows.groupBy("party", "candidate_nr").agg(F.sum("votes").alias("v")).collect()
    }
    assert by_pos == {("Alfa", 1): 21, ("Alfa", 2): 8, ("Beta", 1): 10, ("Beta", 2): 11}


def test_header_fields_keep_text_and_leading_zeros(spark):
    rows = flat(spark).filter(F.col("bureau_id") == "0014::SB2").collect()
    assert {r["gemeente_id"] for r in rows} == {"0014"}
    assert {r["kieskring_id"] for r in rows} == {"1"}
    assert {r["bureau"] for r in rows} == {"Stembureau Mobiel"}
    assert {r["party_id"] for r in rows} == {1, 2}


def test_municipal_totals_are_not_a_station(spark):
    stations = counts.explode_stations(counts.good_count_documents(files_df(spark)))
    assert sorted(r["bureau_id"] for r in stations.collect()) == ["0014::SB1", "0014::SB2", "0034::SB1"]
    assert {r["n_selections"] for r in stations.collect()} == {6}
    assert {r["n_candidates"] for r in stations.collect()} == {4}


def test_single_station_file_gives_one_station(spark):
    shape = {r["file_id"]: r for r in read_count_xml(files_df(spark)).collect()}
    assert shape[2]["n_stations"] == 1 and shape[1]["n_stations"] == 2
    assert shape[1]["n_selections"] == 12 and shape[1]["n_contests"] == 1
    assert shape[1]["gemeente_id"] == "0014"


def test_damaged_files_are_rejected_and_add_no_rows(spark):
    candidate_first = fx.document(
        "0050", "Kandidaatdorp", "3", "Oost",
        [fx.station("0050::SB1", "Stembureau Hal", [fx.selection_candidate("1", "4")] + fx.alfa_beta(1, 1, 1, 1))],
    )
    extra = [
        (3, "Gemeente tellingen/Telling_0060.eml.xml", fx.ZUIDSTAD.replace("0034", "0060")[:400]),
        (4, "Gemeente tellingen/Telling_0061.eml.xml", fx.ZUIDSTAD.replace("0034", "0061").replace("</Contest></Contests>", "</Contestt></Contests>")),
        (5, "Gemeente tellingen/Telling_leeg.eml.xml", ""),
        (6, "Gemeente tellingen/Telling_0050.eml.xml", candidate_first),
        (7, "Gemeente tellingen/Telling_0034.eml.xml.sig", "-----BEGIN SIGNATURE-----\nAAAA\n"),
        (8, "Gemeente tellingen/leesmij.txt", fx.ZUIDSTAD),
    ]
    classified = counts.classify_count_files(files_df(spark, extra))
    good, rejects = counts.quarantine_bad_counts(classified)
    assert sorted(r["file_id"] for r in rejects.collect()) == [3, 4, 5, 6, 7]
    assert sorted(r["file_id"] for r in good.select("file_id").distinct().collect()) == [1, 2]
    assert flat(spark, extra).count() == 12


def test_markup_that_only_looks_like_stations_or_roots(spark):
    """Comments and CDATA hold no stations, and a document ends with its root."""
    one = fx.document("0070", "Proefstad", "3", "Oost", [fx.station("0070::SB1", "Stembureau Hal", fx.alfa_beta(1, 1, 1, 1))])
    hidden = fx.station("0070::SB2", "Stembureau Weg", fx.alfa_beta(5, 5, 5, 5))
    start = one.index("<EML")
    texts = {
        3: f"{one} and more",
        4: one + one[start:],
        5: one.replace("<ReportingUnitVotes", f"<!-- {hidden} --><ReportingUnitVotes", 1),
        6: f"{one[:start]}<!--{'- x' * 40_000}-->{one[start:]}",
        7: one.replace("Stembureau Hal", "<![CDATA[Hal <ReportingUnitVotes > & <!-- zaal -->]]>"),
        8: one.replace("</EML>", "<!-- never closed </EML>"),
        9: f"{one}\n<!-- checked -->\n",
    }
    extra = [(i, f"Gemeente tellingen/Telling_{i}.eml.xml", text) for i, text in texts.items()]
    rows = flat(spark, extra).filter("gemeente_id = '0070'")
    assert {r["file_id"]: r["count"] for r in rows.groupBy("file_id").count().collect()} == {5: 4, 6: 4, 7: 4, 9: 4}
    assert {r["bureau"] for r in rows.filter("file_id = 7").collect()} == {"Hal <ReportingUnitVotes > & <!-- zaal -->"}
    _, rejects = counts.quarantine_bad_counts(counts.classify_count_files(files_df(spark, extra)))
    assert sorted(r["file_id"] for r in rejects.collect()) == [3, 4, 8]


def test_lenient_votes_and_nameless_header(spark):
    # Made-up file: a bad count, a padded count, an empty count and a header without name.
    doc = fx.document(
        "0070", "Havenstad", "4", "West",
        [fx.station("0070::SB1", "Stembureau Kade", [
            fx.selection_header("1", "Alfa"),
            fx.selection_candidate("1", "abc"),
            fx.selection_candidate("2", " 12"),
            fx.selection_candidate("3", ""),
            fx.selection_candidate("4", "1.0"),
            fx.selection_header("2", None),
            fx.selection_candidate("1", "-3"),
        ])],
    )
    rows = flat(spark, [(3, "Gemeente tellingen/Telling_0070.eml.xml", doc)]).filter(F.col("gemeente_id") == "0070")
    got = Counter((r["party"], r["party_id"], r["candidate_nr"], r["votes"]) for r in rows.collect())
    assert got == Counter(
        [("Alfa", 1, 1, None), ("Alfa", 1, 2, 12), ("Alfa", 1, 3, None), ("Alfa", 1, 4, None), (None, 2, 1, -3)]
    )


def test_one_line_and_crlf_documents_parse_alike(spark):
    extra = [
        (3, "Gemeente tellingen/a.eml.xml", fx.ZUIDSTAD.replace("\n", "").replace("0034", "0035")),
        (4, "Gemeente tellingen/b.eml.xml", fx.ZUIDSTAD.replace("\n", "\r\n").replace("0034", "0036")),
    ]
    rows = flat(spark, extra)
    sums = {r["gemeente_id"]: r["v"] for r in rows.groupBy("gemeente_id").agg(F.sum("votes").alias("v")).collect()}
    assert sums["0034"] == sums["0035"] == sums["0036"] == 19


def test_manifest_takes_the_id_from_raw_text(spark):
    extra = [(3, "Gemeente tellingen/x.eml.xml", "no id here"), (4, "Gemeente tellingen/readme.txt", fx.ZUIDSTAD)]
    got = {r["file_id"]: r["gemeente_id"] for r in count_file_manifest(files_df(spark, extra)).collect()}
    assert got == {1: "0014", 2: "0034", 3: None}


def test_station_pieces_match_whole_document_rules(spark):
    # Made-up file with CRLF line ends, an empty self-closing station, a station whose
    # label contains '>' and a normal one; all three are stations of one good file.
    doc = fx.document(
        "0080", "Pieceburg", "5", "Zuid",
        [
            "<ReportingUnitVotes/>",
            fx.station("0080::SB1", "Stembureau A &gt; B", fx.alfa_beta(1, 2, 3, 4)),
            fx.station("0080::SB2", "Stembureau Kerk", fx.alfa_beta(5, 6, 7, 8)),
        ],
    ).replace("\n", "\r\n")
    extra = [(3, "Gemeente tellingen/Telling_0080.eml.xml", doc)]
    classified = counts.classify_count_files(files_df(spark, extra)).filter(F.col("file_id") == 3)
    assert {r["reason"] for r in classified.collect()} == {None}
    shape = read_count_xml(files_df(spark, extra)).filter(F.col("file_id") == 3).first()
    assert (shape["n_contests"], shape["n_stations"], shape["n_selections"]) == (1, 3, 12)
    rows = flat(spark, extra).filter(F.col("file_id") == 3)
    got = Counter((r["bureau_id"], r["bureau"], r["party"], r["candidate_nr"], r["votes"]) for r in rows.collect())
    assert got == Counter(
        [
            ("0080::SB1", "Stembureau A > B", "Alfa", 1, 1), ("0080::SB1", "Stembureau A > B", "Alfa", 2, 2),
            ("0080::SB1", "Stembureau A > B", "Beta", 1, 3), ("0080::SB1", "Stembureau A > B", "Beta", 2, 4),
            ("0080::SB2", "Stembureau Kerk", "Alfa", 1, 5), ("0080::SB2", "Stembureau Kerk", "Alfa", 2, 6),
            ("0080::SB2", "Stembureau Kerk", "Beta", 1, 7), ("0080::SB2", "Stembureau Kerk", "Beta", 2, 8),
        ]
    )


def test_a_station_cut_short_rejects_the_whole_file(spark):
    # Made-up file: the second station lost its closing tag; no row of the file is kept.
    good_station = fx.station("0081::SB1", "Stembureau Dijk", fx.alfa_beta(1, 1, 1, 1))
    broken = fx.station("0081::SB2", "Stembureau Molen", fx.alfa_beta(2, 2, 2, 2)).replace("</ReportingUnitVotes>", "")
    doc = fx.document("0081", "Kortdorp", "5", "Zuid", [good_station, broken])
    extra = [(3, "Gemeente tellingen/Telling_0081.eml.xml", doc)]
    _, rejects = counts.quarantine_bad_counts(counts.classify_count_files(files_df(spark, extra)))
    assert [r["file_id"] for r in rejects.filter(F.col("file_id") == 3).collect()] == [3]
    assert flat(spark, extra).filter(F.col("file_id") == 3).count() == 0


def test_every_kind_of_markup_is_judged_right(spark):
    """Made-up variants of one file with four vote rows: markup beside elements changes nothing."""
    one = fx.document("0070", "Proefstad", "3", "Oost", [fx.station("0070::SB1", "Stembureau Hal", fx.alfa_beta(1, 1, 1, 1))])
    other = fx.station("0070::SB2", "Stembureau Weg", fx.alfa_beta(5, 5, 5, 5))
    start, end = one.index("<EML"), "</ReportingUnitVotes>"
    good = {
        11: f'{one[:start]}<?xml-stylesheet href="a.xsl"?>\n{one[start:]}',
        12: f"{one[:start]}<!DOCTYPE EML>\n{one[start:]}",
        13: f"{one[:start]}<!-- first --><!DOCTYPE EML SYSTEM \"a>b.dtd\" [<!ELEMENT EML ANY>]>\n{one[start:]}",
        14: one.replace(end, "</ReportingUnitVotes >"),
        15: one.replace("<ReportingUnitVotes", f"<?note {other} ?><ReportingUnitVotes", 1),
        16: f"{one}<?done?>\n<!-- checked -->",
        17: one.replace("</Contests>", f"{other}</Contests>"),
        18: one.replace("<Contests>", f"<Contests>{other}", 1),
        19: "\ufeff" + one,
    }
    bad = {
        21: f"{one}<?done?> and more",
        22: one.replace("<ReportingUnitVotes", "<!-- a -- b --><ReportingUnitVotes", 1),
        23: one.replace("<ReportingUnitVotes", "<!-- a ---><ReportingUnitVotes", 1),
        24: one.replace("<ReportingUnitVotes", "<?never closed <ReportingUnitVotes", 1),
        25: one.replace("</Contests>", f"{other.replace(end, '')}</Contests>"),
    }
    extra = [(i, f"Gemeente tellingen/Telling_{i}.eml.xml", text) for i, text in (good | bad).items()]
    classified = counts.classify_count_files(files_df(spark, extra))
    kept, rejects = counts.quarantine_bad_counts(classified)
    rows = counts.flatten_counts(kept, "file_id").filter("file_id > 2")
    assert {r["file_id"]: r["count"] for r in rows.groupBy("file_id").count().collect()} == dict.fromkeys(good, 4)
    assert {r["bureau_id"] for r in rows.collect()} == {"0070::SB1"}
    assert {r["file_id"] for r in rejects.collect()} == set(bad)


def test_subtotals_are_checked_against_candidates(spark):
    """Made-up file: a wrong station subtotal, parties on one side only, and a party without a number."""
    head, cand = fx.selection_header, fx.selection_candidate
    stations = [
        fx.station("0070::SB1", "Hal", [head("1", "Alfa", "5"), cand("1", "2"), cand("2", "3"), head("2", "Beta", "7"), cand("1", "4")]),
        fx.station("0070::SB2", "Weg", [head("1", "Alfa", " 1"), cand("1", "1"), head("x", "Gamma", "2"), cand("1", "abc"), head("4", "Delta", "0")]),
    ]
    total = "<TotalVotes>" + head("1", "Alfa", "6") + cand("1", "999") + head("3", "Epsilon", "8") + "</TotalVotes>"
    texts = {3: fx.document("0070", "Proefstad", "3", "Oost", stations, total), 4: fx.document("0071", "Zonder", "3", "Oost", stations[:1])}
    files = [(i, f"Gemeente tellingen/Telling_{i}.eml.xml", text) for i, text in texts.items()]
    found = counts.subtotal_mismatches(counts.good_count_documents(files_df(spark, files))).filter("file_id > 2")
    assert sorted(map(tuple, found.collect()), key=str) == sorted([
        (3, "0070::SB1", 2, 7, 4), (3, "0070::SB2", None, 2, 0), (3, None, 2, 0, 4), (3, None, 3, 8, 0), (4, "0070::SB1", 2, 7, 4),
    ], key=str)


def test_long_ballots_are_cut_in_proportion_to_their_length(spark):
    # Made-up ballot: each of 20,000 parties has one candidate.
    selection = """transform(sequence(0, 39999), i -> named_struct(
        'party', if(i % 2 = 0, named_struct('id', string(i), 'name', 'x'), null),
        'candidate', if(i % 2 = 1, named_struct('c', named_struct('id', string(i))), null), 'votes', '1'))"""
    ballot = spark.range(1).select(F.expr(selection).cast(schemas.REPORTING_UNIT["Selection"].dataType).alias("sel")).localCheckpoint()
    began = time.monotonic()
    cut = ballot.select(F.inline(counts.header_segments(F.col("sel")))).select(
        F.col("header._Id").cast("int").alias("party"), F.col("candidates.Candidate.CandidateIdentifier._Id").alias("own")
    )
    assert cut.where(F.size("own") != 1).count() == 0
    assert cut.where(F.col("own")[0].cast("int") == F.col("party") + 1).count() == 20_000
    assert time.monotonic() - began < 10


def test_text_is_cut_where_stations_begin(spark):
    # Made-up texts; the last one holds a character that no document may hold.
    texts = ["", "<EML/>", "a<ReportingUnitVotes>b</ReportingUnitVotes><ReportingUnitVotes/>c<ReportingUnitVotesX>", "a\x01<ReportingUnitVotes>b"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    for row in rows.select(cut_at_stations(F.col("text")).alias("cut"), F.split("text", STATION_OPEN).alias("want")).collect():
        assert row["cut"] == row["want"]
