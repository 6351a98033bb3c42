"""How often vote rows are shuffled and sorted, on plans made as for tables too large to broadcast."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from stemtafel import schemas
from stemtafel.operators import dimensions, quality, repair, reports
from stemtafel.plans import model_jobs, report_jobs, star, star_jobs
from stemtafel.sources import staged


@pytest.fixture
def large(spark):
    """Without hints, no join is a broadcast one."""
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield spark
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)


@pytest.fixture
def many_parts(large):
    """A setting for tables so large that a shuffle into as many parts holds what it writes."""
    usual = large.conf.get("spark.sql.shuffle.partitions")
    large.conf.set("spark.sql.shuffle.partitions", "1000")
    yield large
    large.conf.set("spark.sql.shuffle.partitions", usual)


def plan(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as text:
        df.explain()
    return text.getvalue()


def names_are_broadcast(df) -> bool:
    text = plan(df)
    return all(f"BroadcastHashJoin [{key}" in text and f"SortMergeJoin [{key}" not in text for key in ("kieskring_nr", "gemeente_id", "party_id"))


def parts_of_votes(df) -> set[str]:
    """The numbers of parts into which rows are dealt by their station alone."""
    return set(re.findall(r"hashpartitioning\(bureau_id#\d+, (\d+)\)", plan(df)))


def test_published_view_shuffles_votes_once(large, sf0001):
    assert names_are_broadcast(star_jobs.publish_main_view(large, sf0001))


def test_extract_deals_votes_before_names_are_joined(large, sf0001, monkeypatch):
    monkeypatch.setattr(dimensions, "ROWS_PER_TASK", 5000)
    text = plan(star_jobs.ordered_extract(large, sf0001))
    assert text.count("rangepartitioning") == 1
    assert text.index("BroadcastHashJoin [kieskring_nr") < text.index("rangepartitioning")


def test_stored_extract_deals_votes_before_names_are_joined(large, sf0001, tmp_path, monkeypatch):
    monkeypatch.setattr(dimensions, "ROWS_PER_TASK", 5000)
    star.write_star_schema(star_jobs.star_tables(large, sf0001), str(tmp_path))
    text = plan(reports.ordered_extract(star.main_for_sorting(star.read_star_schema(large, str(tmp_path)))))
    assert text.index("BroadcastHashJoin [kieskring_nr") < text.index("rangepartitioning")


def test_person_totals_count_a_station_in_two_districts_once(large, sf0001):
    assert "Expand" not in plan(report_jobs.candidate_votes_national(large, sf0001))
    rows = [("p", "s1", "1", 3), ("p", "s1", "2", 4), ("p", "s1", "2", None), ("p", "s2", "1", 5), ("q", "s1", "2", None), (None, "s1", "1", 9)]
    main = large.createDataFrame(rows, "candidate_id string, bureau_id string, kieskring_id string, votes int")
    made = reports.candidate_votes_national(main)
    assert sorted(tuple(r) for r in made.collect()) == [("p", 12, 2, 2), ("q", 0, 1, 1)]


def test_unmatched_positions_shuffle_votes_once(large, sf0001):
    assert names_are_broadcast(report_jobs.unmatched_vote_positions(large, sf0001))


def test_station_totals_do_not_sort_votes(large, sf0001):
    assert "Sort" not in plan(star_jobs.station_totals(large, sf0001))


def test_party_totals_do_not_sort_votes(large, sf0001):
    assert "Sort" not in plan(star_jobs.station_party_totals(large, sf0001))


def test_repair_shuffles_votes_once(large, sf0001):
    text = plan(repair.repair_staged_votes(star_jobs.staged(large, sf0001)))
    assert "SortMergeJoin" not in text and text.count("FileScan") == 1
    assert text.index("ShuffledHashJoin [bureau_id") < text.index("REPARTITION_BY_NUM")


def test_cohort_frame_shuffles_votes_once(large, sf0001):
    assert names_are_broadcast(model_jobs.cohort_analysis_frame(large, sf0001))


def test_repeated_keys_are_grouped_after_votes_are_dealt(large):
    row = ("Alfa", 1, 1, 10, "Hal", "0014::SB1", "Noorddorp", "0014", "Noord", "1")
    found = quality.vote_key_duplicates(large.createDataFrame([row, row], schemas.STAGED_VOTE))
    text = plan(found)
    assert text.rindex("HashAggregate") < text.index("Exchange")
    assert [tuple(r) for r in found.collect()] == [("0014::SB1", 1, 1, 2, 10, 10)]


def test_votes_are_gathered_without_being_held(large, sf0001):
    usual = large.conf.get("spark.sql.shuffle.partitions")
    large.conf.set("spark.sql.shuffle.partitions", "1000")
    try:
        text = plan(staged.gathered_by_municipality(star_jobs.staged(large, sf0001)))
    finally:
        large.conf.set("spark.sql.shuffle.partitions", usual)
    assert "REBALANCE_PARTITIONS_BY_COL" in text and ", 200), REBALANCE" in text


def test_unmatched_positions_do_not_hold_dealt_votes(many_parts, sf0001):
    assert parts_of_votes(report_jobs.unmatched_vote_positions(many_parts, sf0001)) == {"200"}


def test_party_totals_do_not_hold_dealt_votes(many_parts, sf0001):
    assert parts_of_votes(star_jobs.station_party_totals(many_parts, sf0001)) == {"200"}


def test_station_totals_do_not_hold_dealt_votes(many_parts, sf0001):
    assert parts_of_votes(star_jobs.station_totals(many_parts, sf0001)) == {"200"}


def test_cohort_frames_do_not_hold_dealt_votes(many_parts, sf0001):
    assert parts_of_votes(model_jobs.cohort_analysis_frame(many_parts, sf0001)) == {"200"}
