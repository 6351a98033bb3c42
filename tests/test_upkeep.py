"""Corrections applied to stored tables, against tables built anew from the corrected votes."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stemtafel import schemas, tables
from stemtafel.plans import count_jobs, ingest, star, star_jobs, upkeep
from stemtafel.session import run_dir
from stemtafel.sources.staged import write_staged_votes

from . import fixtures as fx


def written_files(folder):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, files in os.walk(folder) for f in files}


@pytest.fixture(scope="module")
def candidate_list(spark, odd_dir):
    return tables.candidate_list(spark, odd_dir)


def test_corrected_tables_equal_those_built_anew(spark, odd_dir, candidate_list):
    base = run_dir(spark, "test")
    star_dir, staged, postcodes = f"{base}/tables", tables.staged_vote(spark, odd_dir), tables.postcode_area(spark, odd_dir)
    upkeep.store_star_tables(spark, staged, candidate_list, postcodes, star_dir)
    applied = upkeep.apply_corrections(spark, tables.count_file(spark, odd_dir), candidate_list, star_dir, f"{base}/bad")
    assert applied.count() > 0 and spark.read.parquet(f"{base}/bad").count() > 0
    corrected = count_jobs.refresh_corrected_municipalities(spark, odd_dir)
    wanted = star.build_star_tables(corrected, candidate_list, postcodes)
    stored = star.read_star_schema(spark, star_dir)
    for name in schemas.STAR_TABLES:
        assert stored[name].columns == wanted[name].columns
        assert Counter(stored[name].collect()) == Counter(wanted[name].collect()), name
    key = lambda df: df.agg(F.count("*"), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first()
    assert key(upkeep.stored_main(spark, star_dir)) == key(star.main_from_tables(wanted))

    before = written_files(star_dir)
    again = upkeep.apply_corrections(spark, tables.count_file(spark, odd_dir), candidate_list, star_dir, f"{base}/bad")
    assert again.count() == 0 and written_files(star_dir) == before


def test_only_delivered_municipalities_are_rewritten(spark, candidate_list):
    """Made-up votes: one municipality is corrected, one loses all its votes, one is new, one stays."""
    row = lambda gid, party, pid, nr, votes: (party, pid, nr, votes, f"Stembureau {gid}", f"{gid}::SB1", f"Dorp {gid}", gid, "Noord", "1")
    staged = spark.createDataFrame(
        [row("0014", "Alfa", 1, 1, 900), row("0050", "Gone", 9, 1, 50), row("0060", "Alfa", 1, 1, 10), row("0060", "Beta", 2, 1, None)], schemas.STAGED_VOTE
    )
    silent = fx.document("0050", "Dorp 0050", "1", "Noord", [fx.station("0050::SB1", "Stil", [fx.selection_header("9", "Gone")])])
    files = spark.createDataFrame(fx.count_rows([(3, "Gemeente tellingen/Telling_0050.eml.xml", silent)]), schemas.COUNT_FILE)
    base = run_dir(spark, "test")
    star_dir = f"{base}/tables"
    upkeep.store_star_tables(spark, staged, candidate_list, spark.createDataFrame([], schemas.POSTCODE_AREA), star_dir)
    before, kept = upkeep.standings(spark, star_dir).checkpoint(), written_files(f"{star_dir}/vote/gemeente_id=0060")
    upkeep.apply_corrections(spark, files, candidate_list, star_dir, f"{base}/bad")
    assert written_files(f"{star_dir}/vote/gemeente_id=0060") == kept
    stored = star.read_star_schema(spark, star_dir)
    assert {r["id"] for r in stored["gemeente"].collect()} == {"0014", "0034", "0060"}
    assert {(r["id"], r["name"]) for r in stored["party"].collect()} == {(1, "Alfa"), (2, "Beta")}
    found = upkeep.compare_standings(before, upkeep.standings(spark, star_dir)).collect()
    assert {r["party_id"]: (r["votes_before"], r["votes_after"]) for r in found} == {1: (910, 39), 2: (0, 21), 9: (50, 0)}
    assert sum(r["seats_before"] for r in found) == sum(r["seats_after"] for r in found) == 150

    # An older delivery that comes in late changes nothing.
    late = files.where("file_id = 1").withColumn("received_at", F.expr("received_at - INTERVAL 1 DAY"))
    assert upkeep.apply_corrections(spark, late, candidate_list, star_dir, f"{base}/bad").count() == 0


def test_parties_before_and_after(spark, odd_dir):
    found = {r["party_id"]: r for r in star_jobs.apply_corrections(spark, odd_dir).collect()}
    for side, rows in (("before", tables.staged_vote(spark, odd_dir)), ("after", count_jobs.refresh_corrected_municipalities(spark, odd_dir))):
        sums = rows.where("party_id IS NOT NULL").groupBy("party_id").agg(F.coalesce(F.sum("votes"), F.lit(0)).alias("votes"))
        assert {r["party_id"]: r["votes"] for r in sums.collect()} == {p: r[f"votes_{side}"] for p, r in found.items() if r[f"votes_{side}"]}
        assert sum(r[f"seats_{side}"] for r in found.values()) == 150


def test_a_delivery_without_candidates_clears_its_municipality(spark):
    """Made-up votes of two municipalities, one of which is delivered again with a party header only."""
    row = lambda gid: ("Alfa", 1, 1, 5, "Stembureau", f"{gid}::SB1", "Dorp", gid, "Noord", "1")
    silent = fx.document("0050", "Dorp", "1", "Noord", [fx.station("0050::SB1", "Stil", [fx.selection_header("1", "Alfa")])])
    files = spark.createDataFrame(fx.count_rows([(3, "Gemeente tellingen/Telling_0050.eml.xml", silent)]), schemas.COUNT_FILE).where("file_id = 3")
    base = run_dir(spark, "test")
    write_staged_votes(spark.createDataFrame([row("0050"), row("0060")], schemas.STAGED_VOTE), f"{base}/staged")
    left = ingest.refresh_corrected_municipalities(spark, files, f"{base}/staged", f"{base}/bad")
    assert [r["gemeente_id"] for r in left.collect()] == ["0060"]
