"""The vote-share model, its fit statistics and the what-if intervals."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from stemtafel.functions.stats import log_gamma
from stemtafel.operators import model, whatif
from stemtafel.plans import count_jobs, model_jobs


def flag_only_frame(spark):
    # Made-up rows: unflagged 8/100 and 12/100, flagged 25/100 and 35/100.
    rows = [
        ("Alfa", 1, 8, 100, False),
        ("Alfa", 2, 12, 100, False),
        ("Alfa", 3, 25, 100, True),
        ("Alfa", 4, 35, 100, True),
        ("Alfa", None, 7, 100, False),
        (None, 5, 3, 100, False),
        ("Alfa", 6, 0, 0, False),
    ]
    return spark.createDataFrame(
        rows, "party string, candidate_nr int, votes int, bureau_votes bigint, in_cohort boolean"
    )


def test_flag_only_model_closed_form(spark):
    pooled = model.pool_frame(flag_only_frame(spark))
    fit = model.fit_vote_share_model(pooled, [], with_party=False, with_spline=False)
    assert fit.intercept == pytest.approx(-2.1972245773, abs=1e-8)
    assert fit.cohort_coefficient() == pytest.approx(1.3499267169, abs=1e-8)
    assert fit.std_errors[fit.terms.index("in_cohort")] == pytest.approx(0.2817180849, abs=1e-8)
    odds = model.cohort_odds_ratio(spark, fit).first()
    assert odds["odds_ratio"] == pytest.approx(27 / 7)
    stats = model.model_fit_statistics(pooled, fit).first()
    assert stats["deviance"] == pytest.approx(3.2836808396, abs=1e-7)
    assert stats["null_deviance"] == pytest.approx(29.2267094916, abs=1e-7)
    assert stats["aic"] == pytest.approx(25.0920426765, abs=1e-7)
    assert stats["df_residual"] == 2 and stats["df_null"] == 3 and stats["n_rows"] == 4
    summary = {r["term"]: r for r in model.model_summary(spark, fit).collect()}
    z = summary["in_cohort"]["z_value"]
    assert summary["in_cohort"]["p_value"] == pytest.approx(math.erfc(abs(z) / math.sqrt(2)))


def test_knots_interpolate_over_all_rows_with_a_position(spark):
    pooled = model.pool_frame(flag_only_frame(spark))
    knots = [r["position"] for r in model.list_position_knots(pooled).orderBy("knot").collect()]
    values = sorted([1, 2, 3, 4, 5, 6])
    expected = []
    for q in (0.0, 0.2, 0.4, 0.6, 0.8, 1.0):
        h = (len(values) - 1) * q
        lo = math.floor(h)
        hi = min(lo + 1, len(values) - 1)
        expected.append(values[lo] + (h - lo) * (values[hi] - values[lo]))
    assert knots == pytest.approx(expected)


def test_log_gamma_against_math(spark):
    xs = [1, 2, 3, 7, 9.5, 10, 11, 100, 12345, 1e7]
    got = spark.createDataFrame([(float(x),) for x in xs], "x double").select(log_gamma(F.col("x")).alias("g")).collect()
    for x, r in zip(xs, got):
        assert r["g"] == pytest.approx(math.lgamma(x), abs=1e-9, rel=1e-12)


@pytest.mark.parametrize(
    "n,p,expected",
    [(100, 0.5, (40, 60)), (10_000_000, 0.001, (9805, 10196)), (1000, 27 / 370, (57, 89)), (50, 0.0, (0, 0)), (50, 1.0, (50, 50))],
)
def test_binomial_quantiles(spark, n, p, expected):
    df = spark.createDataFrame([("s", n, p)], "key string, total_votes bigint, p_new double")
    r = whatif.binomial_quantiles(df).first()
    assert (r["lo"], r["hi"]) == expected


def test_what_if_for_20_of_1000(spark):
    beta = math.log(27 / 7)
    pooled = spark.createDataFrame(
        [("Alfa", 22, 20), ("Alfa", 1, 980)], "party string, candidate_nr int, all_votes bigint"
    )
    r = whatif.counterfactual_interval(pooled, "Alfa", 22, beta).first()
    assert r["target_votes"] == 20 and r["total_votes"] == 1000
    assert r["p_new"] == pytest.approx(27 / 370)
    assert (r["lo"], r["hi"]) == (57, 89)


def test_tied_knots_are_reported_and_the_fit_goes_on(spark):
    rows = [(p, nr, 5 + 3 * nr + 7 * c, 200, bool(c)) for p in ("Alfa", "Beta") for nr in (1, 2, 3, 4) for c in (0, 1)]
    frame = spark.createDataFrame(rows, "party string, candidate_nr int, votes int, bureau_votes bigint, in_cohort boolean")
    fit = model.fit_vote_share_model(model.pool_frame(frame), [1.0, 1.0, 1.0, 2.0, 4.0, 4.0])
    assert [t for t in fit.terms if t.startswith("spline")] == ["spline_1", "spline_2"]
    assert any("tied knots" in w for w in fit.warnings)
    assert all(math.isfinite(e) and e < 10 for e in fit.std_errors)


def test_a_saved_model_predicts_rows_it_was_not_fitted_on(spark, tmp_path):
    """Made-up frame; the model is loaded in a new session and the prediction done by hand there."""
    rows = [(p, nr, 5 + 3 * nr + 7 * c + k, 200 + k, bool(c)) for k, p in enumerate(("Alfa", "Beta")) for nr in range(1, 9) for c in (0, 1)]
    frame = spark.createDataFrame(rows, "party string, candidate_nr int, votes int, bureau_votes bigint, in_cohort boolean")
    pooled = model.pool_frame(frame)
    fit = model.fit_vote_share_model(pooled, [r["position"] for r in model.list_position_knots(pooled).orderBy("knot").collect()])
    model.save_share_model(spark, fit, str(tmp_path))
    other = spark.newSession()
    loaded = model.load_share_model(other, str(tmp_path))
    assert (loaded.terms, loaded.coefficients, loaded.intercept, loaded.std_errors) == (fit.terms, fit.coefficients, fit.intercept, fit.std_errors)

    new = [("0001", "Alfa", nr, 1, 1000, False) for nr in (-9, -5, -1, 1, 4, 8, 12, 16, 20)]
    new += [("0002", "Beta", 3, 10, 100, True), ("0002", "Beta", 3, None, 300, False), ("0002", "Beta", 3, 5, None, False)]
    new += [("0002", "Gamma", 1, 7, 100, False), ("0002", None, 1, None, 100, False), ("0002", "Alfa", None, 3, 100, False)]
    scored = model.expected_votes(other.createDataFrame(new, "gemeente_id string, party string, candidate_nr int, votes int, bureau_votes bigint, in_cohort boolean"), loaded)
    found = {(r["gemeente_id"], r["party"], r["candidate_nr"]): (r["votes"], r["expected_votes"]) for r in scored.collect()}
    assert (found["0002", "Gamma", 1], found["0002", None, 1], found["0002", "Alfa", None]) == ((7, None), (0, None), (3, None))
    # The fitted rows' own shares are met closely; beyond the outer knots the log-odds are linear.
    log_odds = lambda nr: math.log(found["0001", "Alfa", nr][1] / (1000 - found["0001", "Alfa", nr][1]))
    assert found["0001", "Alfa", 4][1] == pytest.approx(1000 * 17 / 200, rel=0.1)
    assert log_odds(20) - log_odds(16) == pytest.approx(log_odds(16) - log_odds(12)) and log_odds(12) != pytest.approx(log_odds(8) * 1.5)
    assert log_odds(-1) - log_odds(-5) == pytest.approx(log_odds(-5) - log_odds(-9))
    used = loaded.pipeline.transform(model._features(pooled.where("used"), loaded.used_knots())).where("party = 'Beta' AND candidate_nr = 3")
    share = {r["in_cohort"]: r["prediction"] for r in used.collect()}
    assert found["0002", "Beta", 3] == (15, pytest.approx(100 * share[True] + 300 * share[False]))


def test_analysis_of_stored_tables_equals_the_single_jobs(spark, odd_dir):
    row = model_jobs.analysis_from_stored_tables(spark, odd_dir).first()
    frame = model_jobs.cohort_analysis_frame(spark, odd_dir)
    assert (row["frame_rows"], row["cohort_rows"]) == (frame.count(), frame.where("in_cohort").count())
    effect, interval = model_jobs.cohort_odds_ratio(spark, odd_dir).first(), model_jobs.counterfactual_interval(spark, odd_dir).first()
    assert (row["estimate"], row["odds_ratio"]) == (pytest.approx(effect["estimate"]), pytest.approx(effect["odds_ratio"]))
    assert [row[c] for c in ("target_votes", "total_votes", "lo", "hi")] == [interval[c] for c in ("target_votes", "total_votes", "lo", "hi")]


def test_new_municipalities_are_scored(spark, odd_dir):
    scored = model_jobs.score_new_counts(spark, odd_dir)
    assert scored.columns == ["gemeente_id", "party", "candidate_nr", "votes", "expected_votes"]
    rows = scored.collect()
    new = count_jobs.ingest_count_files(spark, odd_dir)
    assert {r["gemeente_id"] for r in rows} == {r["gemeente_id"] for r in new.select("gemeente_id").distinct().collect()}
    known = [r for r in rows if r["expected_votes"] is not None]
    assert known and 0.3 < sum(r["expected_votes"] for r in known) / sum(r["votes"] for r in known) < 3
