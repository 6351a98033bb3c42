"""Staging, resume, corrections and the streaming ingest on made-up count files."""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import functions as F

from stemtafel import schemas
from stemtafel.plans import ingest
from stemtafel.sources.count_files import scan_count_folder
from stemtafel.sources.staged import read_staged_votes, write_staged_votes
from stemtafel.streaming.count_stream import CountFileStreamIngest, read_count_file_stream

from . import fixtures as fx


def files_df(spark, extra=()):
    return spark.createDataFrame(fx.count_rows(list(extra)), schemas.COUNT_FILE)


def empty_staged(spark):
    return spark.createDataFrame([], schemas.STAGED_VOTE)


def staged_rows(spark, gid="0070", n=3):
    rows = [("Alfa", 1, i, i * 10, "Stembureau X", f"{gid}::SB1", "Havenstad", gid, "West", "4") for i in range(1, n + 1)]
    return spark.createDataFrame(rows + rows[:1], schemas.STAGED_VOTE)


def test_staging_keeps_text_ids_and_repeats(spark, tmp_path):
    staged = staged_rows(spark)
    write_staged_votes(staged, str(tmp_path / "staged"))
    back = read_staged_votes(spark, str(tmp_path / "staged"))
    assert back.columns == schemas.STAGED_VOTE_COLUMNS
    assert Counter(back.collect()) == Counter(staged.collect())
    assert {r["gemeente_id"] for r in back.collect()} == {"0070"}


def test_staged_files_follow_the_data_not_the_tasks(spark, tmp_path):
    rows = [("Alfa", 1, 1, 5, "Hal", f"{g}::SB{k}", "Stad", g, "West", "4") for g in ("0001", "0002") for k in range(200)]
    staged = spark.createDataFrame(rows, schemas.STAGED_VOTE).repartition(16)
    write_staged_votes(staged, str(tmp_path / "staged"))
    assert len(list((tmp_path / "staged").glob("*/*.parquet"))) == 2
    assert Counter(read_staged_votes(spark, str(tmp_path / "staged")).collect()) == Counter(staged.collect())


def test_ingest_resumes_and_a_second_run_adds_nothing(spark, tmp_path):
    redelivery = fx.NOORDDORP.replace(">10<", ">11<")
    files = files_df(spark, [(3, "Gemeente tellingen/Telling_gemeente_0014_herzien.eml.xml", redelivery)])
    prior = staged_rows(spark, gid="0034")
    staged_dir = str(tmp_path / "staged")
    first = ingest.ingest_count_files(spark, files, prior, staged_dir, str(tmp_path / "q1"))
    rows = first.new_rows.collect()
    assert {r["gemeente_id"] for r in rows} == {"0014"}
    # The first path by code point wins: the original file, not the correction.
    assert sum(r["votes"] for r in rows) == 31
    again = ingest.ingest_count_files(spark, files, prior, staged_dir, str(tmp_path / "q2"))
    assert again.new_rows.count() == 0
    assert read_staged_votes(spark, staged_dir).count() == 8


def test_refresh_replaces_whole_municipalities(spark, tmp_path):
    correction = fx.NOORDDORP.replace(">10<", ">11<")
    files = files_df(spark, [(3, "Gemeente tellingen/Telling_gemeente_0014_herzien.eml.xml", correction)])
    staged_dir = str(tmp_path / "staged")
    write_staged_votes(staged_rows(spark, gid="0014").unionByName(staged_rows(spark, gid="0099")), staged_dir)
    out = ingest.refresh_corrected_municipalities(spark, files, staged_dir, str(tmp_path / "q"))
    sums = {r["gemeente_id"]: r["v"] for r in out.groupBy("gemeente_id").agg(F.sum("votes").alias("v")).collect()}
    assert sums == {"0014": 32, "0034": 19, "0099": 70}
    first = Counter(out.collect())
    again = ingest.refresh_corrected_municipalities(spark, files, staged_dir, str(tmp_path / "q2"))
    assert Counter(again.collect()) == first


def write_folder(root, rows):
    for fid, path, when, content in rows:
        target = os.path.join(root, path)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "w", encoding="utf-8") as fh:
            fh.write(content)
        t = when.timestamp()
        os.utime(target, (t, t))


def test_folder_scan_is_not_recursive(spark, tmp_path):
    rows = fx.count_rows([(3, "Gemeente tellingen/notes.txt", "AuthorityIdentifier Id=\"0001\"")])
    write_folder(str(tmp_path), rows)
    write_folder(str(tmp_path / "Gemeente tellingen"), [(9, "sub/x.eml.xml", rows[0][2], fx.ZUIDSTAD)])
    got = {r["path"]: r for r in scan_count_folder(spark, str(tmp_path), "Gemeente tellingen").collect()}
    assert set(got) == {rows[0][1], rows[1][1]}
    assert got[rows[0][1]]["size_bytes"] == len(fx.NOORDDORP.encode("utf-8"))


def test_stream_stages_each_municipality_once_and_survives_restart(spark, tmp_path):
    root = str(tmp_path / "landing")
    correction = fx.NOORDDORP.replace(">10<", ">11<")
    rows = fx.count_rows([(3, "Gemeente tellingen/Telling_gemeente_0014_herzien.eml.xml", correction),
                          (4, "Gemeente tellingen/kapot.eml.xml", fx.ZUIDSTAD[:300])])
    write_folder(root, rows[:2])
    state = CountFileStreamIngest(staged_rows(spark, gid="0099"), str(tmp_path / "state"))
    checkpoint = str(tmp_path / "checkpoint")
    q = state.start(read_count_file_stream(spark, root, "Gemeente tellingen", 1), checkpoint)
    q.awaitTermination()
    write_folder(root, rows[2:])
    q = state.start(read_count_file_stream(spark, root, "Gemeente tellingen", 1), checkpoint)
    q.awaitTermination()
    staged = state.staged_rows(spark)
    sums = {r["gemeente_id"]: r["v"] for r in staged.groupBy("gemeente_id").agg(F.sum("votes").alias("v")).collect()}
    # The correction arrived later, so the first delivery of 0014 stays.
    assert sums == {"0014": 31, "0034": 19}
    assert [r["path"] for r in state.rejects(spark).collect()] == ["Gemeente tellingen/kapot.eml.xml"]
    write_folder(root, [(5, "Gemeente tellingen/leeg.eml.xml", rows[0][2], "")])
    assert {r["path"]: r["batch_id"] is None for r in state.rejects(spark, root, "Gemeente tellingen").collect()} == {
        "Gemeente tellingen/kapot.eml.xml": False,
        "Gemeente tellingen/leeg.eml.xml": True,
    }
    totals = {r["party_id"]: (r["votes"], r["n_stations"]) for r in state.party_totals(spark).collect()}
    assert totals == {1: (29 + 70, 4), 2: (21, 3)}
