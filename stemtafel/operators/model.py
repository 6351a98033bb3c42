"""The vote-share model: a binomial logit of a candidate's station vote share.

Terms: an indicator per party name except the baseline (the first name by code point),
a natural cubic spline of the list position, and the cohort flag. Every row is ``votes``
successes in ``bureau_votes`` trials.

The frame is scanned once. One aggregation pools it by (party, position, flag) and also
carries what the unpooled statistics need: row counts for the knots, and per-row terms
of the saturated log-likelihood and of the binomial coefficients, which do not depend
on the fitted probabilities. Pooling leaves estimates and standard errors unchanged, so
Spark ML fits the pooled rows, and deviance, AIC and degrees of freedom are recovered
exactly from the pooled sums. Only the small pooled table and the coefficients reach
the driver.
"""

from __future__ import annotations

import json
import logging
import math
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.stats import log_choose, natural_spline_basis, xlogx

LOG = logging.getLogger(__name__)

# Quantiles of the inner spline knots (natural spline with five degrees of freedom).
INNER_KNOT_QUANTILES = (0.2, 0.4, 0.6, 0.8)
SPLINE_COLUMNS = [f"spline_{j}" for j in range(1, 6)]
# Iteration limit and convergence tolerance of the reweighted least-squares fit.
MAX_ITERATIONS = 100
TOLERANCE = 1e-8
# Relative rank error of the approximate knots.
APPROX_KNOT_ACCURACY = 10000


def model_row_condition() -> F.Column:
    """Rows that enter the fit: known party, position and votes, and a positive total."""
    return (
        F.col("party").isNotNull()
        & F.col("candidate_nr").isNotNull()
        & F.col("votes").isNotNull()
        & (F.col("bureau_votes") > 0)
    )


def pool_frame(frame: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Pool the analysis frame by (party, candidate_nr, in_cohort, used) and the columns ``by``.

    ``used`` marks rows that enter the fit. Columns: ``n_rows`` (all rows, for the
    knots), ``y`` and ``trials`` (votes and station totals of used rows), ``all_votes``
    (non-NULL votes of all rows), ``sat`` (the per-row saturated term
    y·ln y + (n-y)·ln(n-y) - n·ln n) and ``log_coef`` (ln C(n, y)), both summed over
    used rows.
    """
    used = model_row_condition()
    y = F.col("votes").cast("double")
    n = F.col("bureau_votes").cast("double")
    # Per-row terms are computed in their own projection on safe inputs (1 of 1 for
    # rows outside the fit) and only summed in the aggregation.
    safe_y = F.when(used, y).otherwise(F.lit(1.0))
    safe_n = F.when(used, n).otherwise(F.lit(1.0))
    base = frame.select(
        *by, "party", "candidate_nr", "in_cohort", used.alias("used"), "votes", "bureau_votes",
        safe_y.alias("_y"), safe_n.alias("_n"),
    )
    yy, nn = F.col("_y"), F.col("_n")
    terms = base.select(
        *by, "party", "candidate_nr", "in_cohort", "used", "votes", "bureau_votes",
        (xlogx(yy) + xlogx(nn - yy) - xlogx(nn)).alias("_sat"),
        log_choose(nn, yy).alias("_log_coef"),
    )
    return terms.groupBy(*by, "party", "candidate_nr", "in_cohort", "used").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.when(F.col("used"), y)).alias("y"),
        F.sum(F.when(F.col("used"), n)).alias("trials"),
        F.sum("votes").cast("bigint").alias("all_votes"),
        F.sum(F.when(F.col("used"), F.col("_sat"))).alias("sat"),
        F.sum(F.when(F.col("used"), F.col("_log_coef"))).alias("log_coef"),
    )


def list_position_knots(pooled: DataFrame) -> DataFrame:
    """Exact knots over all rows with a position: min, four quantiles, max.

    Quantiles interpolate linearly between order statistics. The row counts of the
    pooled table serve as frequencies, so no row-level sort is needed.
    """
    rows = pooled.filter(F.col("candidate_nr").isNotNull())
    qs = [0.0, *INNER_KNOT_QUANTILES, 1.0]
    agg = rows.agg(F.percentile(F.col("candidate_nr"), qs, F.col("n_rows")).alias("q"))
    return agg.select(F.posexplode("q").alias("knot", "position")).select(
        F.col("knot").cast("int"), F.col("position").cast("double")
    )


def approx_list_position_knots(frame: DataFrame, accuracy: int = APPROX_KNOT_ACCURACY) -> DataFrame:
    """Knots from a mergeable quantile sketch; the ends are the exact min and max."""
    rows = frame.filter(F.col("candidate_nr").isNotNull())
    agg = rows.agg(
        F.min("candidate_nr").alias("lo"),
        F.percentile_approx("candidate_nr", list(INNER_KNOT_QUANTILES), accuracy).alias("inner"),
        F.max("candidate_nr").alias("hi"),
    )
    qs = F.concat(F.array(F.col("lo")), F.col("inner"), F.array(F.col("hi")))
    return agg.select(F.posexplode(qs).alias("knot", "position")).select(
        F.col("knot").cast("int"), F.col("position").cast("double")
    )


@dataclass
class ShareModel:
    """A fitted vote-share model with what is needed to apply and report it."""

    pipeline: PipelineModel
    knots: list[float]
    levels: list[str]
    baseline: str
    terms: list[str]
    coefficients: list[float]
    std_errors: list[float]
    intercept: float
    intercept_std_error: float
    iterations: int
    converged: bool
    warnings: list[str] = field(default_factory=list)

    def cohort_coefficient(self) -> float:
        return self.coefficients[self.terms.index("in_cohort")]

    def used_knots(self) -> list[float] | None:
        """The knots, or None when the model has no spline terms."""
        return self.knots if any(t in SPLINE_COLUMNS for t in self.terms) else None


def _with_terms(rows: DataFrame, knots: list[float] | None) -> DataFrame:
    """Rows with the model's spline and cohort terms; beyond the outer knots the spline is linear."""
    # Positions that are all the same leave nothing for a spline to describe.
    basis = natural_spline_basis(F.col("candidate_nr"), knots) if len(set(knots or [])) > 1 else []
    return rows.select(
        "*", *[b.alias(name) for b, name in zip(basis, SPLINE_COLUMNS)], F.col("in_cohort").cast("double").alias("cohort")
    )


def _features(pooled_used: DataFrame, knots: list[float] | None) -> DataFrame:
    return _with_terms(pooled_used, knots).withColumn("share", F.col("y") / F.col("trials"))


def fit_vote_share_model(
    pooled: DataFrame, knots: list[float], with_party: bool = True, with_spline: bool = True
) -> ShareModel:
    """Fit the binomial logit on the pooled rows with Spark ML.

    Party levels are indexed in descending code-point order, so the one-hot encoder's
    dropped last level is the first name: the baseline. The pooled rows are
    checkpointed because the iterative fit scans them once per iteration.
    """
    warnings: list[str] = []
    used = pooled.filter(F.col("used") & (F.col("trials") > 0))
    data = _features(used, knots if with_spline else None).checkpoint(eager=True)
    indexer = StringIndexer(
        inputCol="party", outputCol="party_index", stringOrderType="alphabetDesc"
    ).fit(data)
    levels = list(indexer.labels)
    if with_party and len(levels) < 2:
        warnings.append("only one party level: no party terms")
        with_party = False
    encoder = OneHotEncoder(inputCol="party_index", outputCol="party_vec", dropLast=True)
    spline_cols = [name for name in SPLINE_COLUMNS if name in data.columns]
    if with_spline and len(spline_cols) < len(SPLINE_COLUMNS):
        warnings.append(f"tied knots: {len(spline_cols)} of {len(SPLINE_COLUMNS)} spline terms")
    assembler = VectorAssembler(
        inputCols=(["party_vec"] if with_party else []) + spline_cols + ["cohort"],
        outputCol="features",
    )
    glm = GeneralizedLinearRegression(
        family="binomial",
        link="logit",
        labelCol="share",
        weightCol="trials",
        featuresCol="features",
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
    )
    stages = ([indexer, encoder] if with_party else []) + [assembler, glm]
    pipeline = Pipeline(stages=stages).fit(data)
    # Descending order: the last label is the baseline, the others are indicators.
    baseline = levels[-1] if levels else None
    party_terms = [f"party:{name}" for name in levels[:-1]] if with_party else []
    terms = party_terms + spline_cols + ["in_cohort"]
    glm_model = pipeline.stages[-1]
    summary = glm_model.summary
    iterations = summary.numIterations
    converged = iterations < MAX_ITERATIONS
    if not converged:
        warnings.append(f"did not converge in {MAX_ITERATIONS} iterations")
    coefficients = list(glm_model.coefficients.toArray())
    try:
        errors = list(summary.coefficientStandardErrors)
    except Exception as err:  # the summary raises when the normal equations are singular
        warnings.append(f"singular fit: {err}")
        errors = [float("nan")] * (len(coefficients) + 1)
    if any(math.isnan(e) or math.isinf(e) for e in errors):
        warnings.append("singular or degenerate fit: standard errors are not finite")
    for warning in warnings:
        LOG.warning("vote share model: %s", warning)
    # Spark lists the intercept's standard error last.
    return ShareModel(
        pipeline=pipeline,
        knots=list(knots),
        levels=levels,
        baseline=baseline,
        terms=terms,
        coefficients=coefficients,
        std_errors=errors[:-1],
        intercept=float(glm_model.intercept),
        intercept_std_error=float(errors[-1]),
        iterations=int(iterations),
        converged=converged,
        warnings=warnings,
    )


COEFFICIENTS = T.StructType(
    [
        T.StructField("term", T.StringType()),
        T.StructField("estimate", T.DoubleType()),
        T.StructField("std_error", T.DoubleType()),
        T.StructField("z_value", T.DoubleType()),
        T.StructField("p_value", T.DoubleType()),
    ]
)


def _normal_two_sided(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2.0))


def model_summary(spark: SparkSession, model: ShareModel, include_spline: bool = False) -> DataFrame:
    """Coefficient table: estimate, standard error, z value and two-sided normal p value."""
    rows = [("intercept", model.intercept, model.intercept_std_error)]
    rows += list(zip(model.terms, model.coefficients, model.std_errors))
    out = []
    for term, est, se in rows:
        if not include_spline and term in SPLINE_COLUMNS:
            continue
        z = est / se if se and not math.isnan(se) else float("nan")
        out.append((term, float(est), float(se), float(z), _normal_two_sided(z)))
    return spark.createDataFrame(out, COEFFICIENTS)


def _linear_predictor(model: ShareModel) -> F.Column:
    """The fitted log-odds of a pooled row, as a Spark expression."""
    eta = F.lit(model.intercept)
    for name, coef in zip(model.terms, model.coefficients):
        if name.startswith("party:"):
            eta = eta + F.when(F.col("party") == F.lit(name[len("party:"):]), F.lit(coef)).otherwise(0.0)
        elif name == "in_cohort":
            eta = eta + F.col("cohort") * coef
        else:
            eta = eta + F.col(name) * coef
    return eta


def _probability(model: ShareModel) -> F.Column:
    return 1.0 / (1.0 + F.exp(-_linear_predictor(model)))


def model_fit_statistics(pooled: DataFrame, model: ShareModel) -> DataFrame:
    """Deviance, null deviance, AIC and degrees of freedom over the unpooled rows."""
    used = pooled.filter(F.col("used") & (F.col("trials") > 0))
    feats = _features(used, model.used_knots())
    mu = _probability(model)
    y, n = F.col("y"), F.col("trials")
    fitted_ll = F.when(y > 0, y * F.log(mu)).otherwise(0.0) + F.when(
        n - y > 0, (n - y) * F.log1p(-mu)
    ).otherwise(0.0)
    k = len(model.coefficients) + 1
    per_group = feats.select(
        "n_rows", "y", "trials", "sat", "log_coef", fitted_ll.alias("fitted_ll")
    )
    totals = per_group.agg(
        F.sum("n_rows").alias("n"),
        F.sum("y").alias("y_all"),
        F.sum("trials").alias("trials_all"),
        F.sum("sat").alias("sat"),
        F.sum("log_coef").alias("log_coef"),
        F.sum("fitted_ll").alias("fitted_ll"),
    )
    p0 = F.col("y_all") / F.col("trials_all")
    null_ll = F.when(F.col("y_all") > 0, F.col("y_all") * F.log(p0)).otherwise(0.0) + F.when(
        F.col("trials_all") - F.col("y_all") > 0, (F.col("trials_all") - F.col("y_all")) * F.log1p(-p0)
    ).otherwise(0.0)
    return totals.select(
        (2.0 * (F.col("sat") - F.col("fitted_ll"))).alias("deviance"),
        (2.0 * (F.col("sat") - null_ll)).alias("null_deviance"),
        (-2.0 * (F.col("log_coef") + F.col("fitted_ll")) + 2.0 * k).alias("aic"),
        (F.col("n") - k).cast("bigint").alias("df_residual"),
        (F.col("n") - 1).cast("bigint").alias("df_null"),
        F.col("n").cast("bigint").alias("n_rows"),
    )


def cohort_odds_ratio(spark: SparkSession, model: ShareModel) -> DataFrame:
    beta = model.cohort_coefficient()
    return spark.createDataFrame([(float(beta), math.exp(beta))], "estimate double, odds_ratio double")


def _weighted_gram(rows: DataFrame) -> np.ndarray:
    """The sum of weight · x · xᵀ over rows with a ``weight`` and an array ``x``."""

    def partial_sums(batches):
        for batch in batches:
            if len(batch):
                x = np.stack(batch["x"].to_numpy())
                yield pd.DataFrame({"gram": [((x * batch["weight"].to_numpy()[:, None]).T @ x).ravel()]})

    parts = rows.select("x", "weight").mapInPandas(partial_sums, "gram array<double>")
    cells = parts.select(F.posexplode("gram").alias("cell", "value")).groupBy("cell").agg(F.sum("value").alias("value"))
    values = np.array([r["value"] for r in cells.orderBy("cell").collect()])
    return values.reshape(math.isqrt(len(values)), -1)


def cohort_effect_between_candidates(pooled: DataFrame, model: ShareModel, z: float = 1.96) -> DataFrame:
    """The cohort effect with an error that allows for differences between candidates.

    The votes of one person rise and fall together, so persons, not single votes, are taken as
    independent: the variance is the cluster-robust (sandwich) one, without a small-sample
    factor. ``pooled`` is pooled by ``candidate_id`` too. Rows without one form a cluster per
    party and position. Only the diagonal entry of the cohort term is needed, so each
    cluster's score is projected on that term before the squares are summed.
    """
    used = pooled.where("used AND trials > 0")
    fitted = model.pipeline.transform(_features(used, model.used_knots()))
    mean = F.col("trials") * F.col("prediction")
    rows = fitted.select(
        "candidate_id", "party", "candidate_nr", "in_cohort",
        F.concat(F.array(F.lit(1.0)), vector_to_array("features")).alias("x"),
        (F.col("y") - mean).alias("residual"), (mean * (1.0 - F.col("prediction"))).alias("weight"),
    ).checkpoint()
    information = _weighted_gram(rows)
    cohort_term = np.zeros(len(information))
    cohort_term[1 + model.terms.index("in_cohort")] = 1.0
    projection = np.linalg.lstsq(information, cohort_term, rcond=None)[0]
    influence = F.aggregate(
        F.zip_with("x", F.array(*[F.lit(float(v)) for v in projection]), lambda a, b: a * b), F.lit(0.0), lambda a, b: a + b
    )
    unknown = F.col("candidate_id").isNull()
    clusters = rows.groupBy(
        "candidate_id", F.when(unknown, F.col("party")).alias("of_party"), F.when(unknown, F.col("candidate_nr")).alias("of_position")
    ).agg(F.sum(F.col("residual") * influence).alias("score"), F.max("in_cohort").alias("in_cohort"))
    beta = F.lit(float(model.cohort_coefficient()))
    error = F.col("std_error")
    return clusters.agg(
        F.count("*").alias("n_clusters"), F.count_if("in_cohort").alias("cohort_clusters"),
        F.sqrt(F.sum(F.col("score") * F.col("score"))).alias("std_error"),
    ).select(
        "n_clusters", "cohort_clusters", beta.alias("estimate"), "std_error", F.exp(beta).alias("odds_ratio"),
        F.exp(beta - z * error).alias("lo"), F.exp(beta + z * error).alias("hi"),
    )


def save_share_model(spark: SparkSession, model: ShareModel, path: str) -> None:
    """Persist the fitted pipeline, with knots, levels and fit notes beside it.

    Only the model is written, never the data it was fitted on.
    """
    model.pipeline.write().overwrite().save(f"{path}/pipeline")
    meta = {
        "knots": model.knots,
        "levels": model.levels,
        "baseline": model.baseline,
        "terms": model.terms,
        "iterations": model.iterations,
        "converged": model.converged,
        "warnings": model.warnings,
        "std_errors": model.std_errors,
        "intercept_std_error": model.intercept_std_error,
    }
    spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode(
        "overwrite"
    ).text(f"{path}/meta")


def load_share_model_meta(spark: SparkSession, path: str) -> dict:
    return json.loads(spark.read.text(f"{path}/meta").first()[0])


def load_share_model(spark: SparkSession, path: str) -> ShareModel:
    """A model saved by ``save_share_model``, ready to report or to apply to other rows."""
    pipeline = PipelineModel.load(f"{path}/pipeline")
    glm = pipeline.stages[-1]
    return ShareModel(
        pipeline=pipeline,
        coefficients=list(glm.coefficients.toArray()),
        intercept=float(glm.intercept),
        **load_share_model_meta(spark, path),
    )


def expected_votes(frame: DataFrame, model: ShareModel) -> DataFrame:
    """Votes and the model's expected votes per municipality, party and list position.

    A row's expected votes are its station's total times the probability that the model
    gives to its party, position and cohort flag. They are NULL without a party or position,
    and for parties that the model has not seen. Rows are summed before the model is applied,
    since the probability is the same for all stations.
    """
    keys = ["gemeente_id", "party", "candidate_nr"]
    sums = frame.groupBy(*keys, "in_cohort").agg(F.sum("votes").alias("votes"), F.sum("bureau_votes").alias("trials"))
    known = F.col("party").isin(*model.levels) & F.col("candidate_nr").isNotNull()
    expected = _with_terms(sums, model.used_knots()).select(
        *keys, "votes", F.when(known, F.coalesce(F.col("trials") * _probability(model), F.lit(0.0))).alias("expected")
    )
    return expected.groupBy(*keys).agg(
        F.coalesce(F.sum("votes"), F.lit(0)).cast("bigint").alias("votes"), F.sum("expected").alias("expected_votes")
    )
