"""Vote-share model jobs over a folder of input tables.

The analysis frame is pooled once per job and the pooled table is stored in a run
folder; knots, the fit, its statistics and the what-if intervals all read that table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import tables
from ..operators import model, views, whatif
from ..session import run_dir
from . import count_jobs, star, upkeep
from .star_jobs import lazy_main

# The what-if scenario of the example analysis: one party name and list position.
WHATIF_PARTY = "Verbond Midden"
WHATIF_POSITION = 22


def cohort_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the analysis view with the cohort flag, all columns kept."""
    return views.with_cohort_flag(lazy_main(spark, tables_dir), tables.cohort_member(spark, tables_dir))


def pooled_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pooled analysis frame, stored once and read back."""
    path = f"{run_dir(spark, 'model')}/pooled"
    model.pool_frame(cohort_frame(spark, tables_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def fit_pooled(pooled: DataFrame) -> model.ShareModel:
    knots = [r["position"] for r in model.list_position_knots(pooled).orderBy("knot").collect()]
    return model.fit_vote_share_model(pooled, knots)


def fitted(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, model.ShareModel]:
    pooled = pooled_frame(spark, tables_dir)
    return pooled, fit_pooled(pooled)


def cohort_analysis_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model's columns of the analysis view with the cohort flag."""
    return views.cohort_analysis_frame(lazy_main(spark, tables_dir), tables.cohort_member(spark, tables_dir))


def target_and_total_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Votes of the what-if party and position, and all votes of the frame."""
    return whatif.target_and_total_votes(pooled_frame(spark, tables_dir), WHATIF_PARTY, WHATIF_POSITION)


def list_position_knots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six exact knots of the list-position spline."""
    return model.list_position_knots(pooled_frame(spark, tables_dir))


def approx_list_position_knots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six knots from a quantile sketch over the unpooled frame."""
    return model.approx_list_position_knots(cohort_frame(spark, tables_dir))


def fit_vote_share_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the model, save it beside the run's data, and report the coefficients."""
    _, fit = fitted(spark, tables_dir)
    model.save_share_model(spark, fit, f"{run_dir(spark, 'model')}/share_model")
    return model.model_summary(spark, fit)


def model_fit_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deviance, AIC and degrees of freedom of the fit on unpooled rows."""
    pooled, fit = fitted(spark, tables_dir)
    return model.model_fit_statistics(pooled, fit)


def score_new_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit and save the model on the staged votes, then load it to predict newly delivered municipalities."""
    path = f"{run_dir(spark, 'model')}/share_model"
    _, fit = fitted(spark, tables_dir)
    model.save_share_model(spark, fit, path)
    new_rows = count_jobs.ingest_count_files(spark, tables_dir)
    new_tables = star.build_star_tables(new_rows, tables.candidate_list(spark, tables_dir), tables.postcode_area(spark, tables_dir))
    frame = views.with_cohort_flag(star.main_from_tables(new_tables), tables.cohort_member(spark, tables_dir))
    return model.expected_votes(frame, model.load_share_model(spark, path))


def analyse_stored_cohort(spark: SparkSession, star_dir: str, cohort: DataFrame, results_dir: str) -> DataFrame:
    """The cohort analysis on stored tables: one row with the effect and the what-if interval.

    ``results_dir`` gets the pooled frame, the model without its data, and the coefficient table.
    """
    main = upkeep.publish_stored_main(spark, star_dir)
    model.pool_frame(views.with_cohort_flag(main, cohort)).write.mode("overwrite").parquet(f"{results_dir}/pooled")
    pooled = spark.read.parquet(f"{results_dir}/pooled")
    fit = fit_pooled(pooled)
    model.save_share_model(spark, fit, f"{results_dir}/share_model")
    model.model_summary(spark, fit).write.mode("overwrite").parquet(f"{results_dir}/coefficients")
    beta = fit.cohort_coefficient()
    rows = lambda condition: pooled.where(condition).select(F.coalesce(F.sum("n_rows"), F.lit(0)).cast("bigint")).scalar()
    interval = whatif.counterfactual_interval(pooled, WHATIF_PARTY, WHATIF_POSITION, beta)
    return interval.select(
        rows("true").alias("frame_rows"),
        rows("in_cohort").alias("cohort_rows"),
        F.lit(float(beta)).alias("estimate"),
        F.lit(float(fit.std_errors[fit.terms.index("in_cohort")])).alias("std_error"),
        F.exp(F.lit(float(beta))).alias("odds_ratio"),
        "target_votes", "total_votes", "p_new", "lo", "hi",
    )


def analysis_from_stored_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the seven tables, then make the whole cohort analysis from them alone."""
    base = run_dir(spark, "analysis")
    upkeep.store_star_tables(
        spark, tables.staged_vote(spark, tables_dir), tables.candidate_list(spark, tables_dir), tables.postcode_area(spark, tables_dir), f"{base}/tables"
    )
    return analyse_stored_cohort(spark, f"{base}/tables", tables.cohort_member(spark, tables_dir), f"{base}/results")


def cohort_odds_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cohort coefficient and its odds ratio."""
    _, fit = fitted(spark, tables_dir)
    return model.cohort_odds_ratio(spark, fit)


def cohort_effect_between_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An interval for the cohort's odds ratio with candidates as the independent units."""
    path = f"{run_dir(spark, 'model')}/pooled_by_candidate"
    model.pool_frame(cohort_frame(spark, tables_dir), by=("candidate_id",)).write.mode("overwrite").parquet(path)
    pooled = spark.read.parquet(path)
    return model.cohort_effect_between_candidates(pooled, fit_pooled(pooled))


def counterfactual_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What-if interval of the example party and position."""
    pooled, fit = fitted(spark, tables_dir)
    return whatif.counterfactual_interval(pooled, WHATIF_PARTY, WHATIF_POSITION, fit.cohort_coefficient())


def counterfactual_all_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What-if intervals of every party and position."""
    pooled, fit = fitted(spark, tables_dir)
    return whatif.counterfactual_all_positions(pooled, fit.cohort_coefficient())
