"""What-if vote intervals: a position's national share shifted by the cohort effect.

The share is the observed one (target votes over all votes), moved on the log-odds
scale by the model's cohort coefficient. The interval holds binomial noise only: each
bound is the smallest k with P(X <= k) >= q for X ~ Binomial(total, p_new).

Spark SQL has no binomial quantile, so a small vectorised function computes them for a
batch of scenarios at a time. It sums the probabilities within mean ± (10σ + 30), where all
but a negligible part of them lies.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.stats import shift_log_odds

DEFAULT_QUANTILES = (0.025, 0.975)
SIGMA_SPAN = 10.0
EXTRA_SPAN = 30


def target_and_total_votes(pooled: DataFrame, party: str, candidate_nr: int) -> DataFrame:
    """Votes of one party name and position over all districts, and all votes."""
    target = F.when(
        (F.col("party") == F.lit(party)) & (F.col("candidate_nr") == F.lit(candidate_nr)),
        F.col("all_votes"),
    )
    return pooled.agg(
        F.coalesce(F.sum(target), F.lit(0)).cast("bigint").alias("target_votes"),
        F.coalesce(F.sum("all_votes"), F.lit(0)).cast("bigint").alias("total_votes"),
    ).select(
        F.lit(party).alias("party"),
        F.lit(candidate_nr).cast("int").alias("candidate_nr"),
        "target_votes",
        "total_votes",
    )


def all_position_votes(pooled: DataFrame) -> DataFrame:
    """Target votes of every non-NULL (party, position) with the frame's total beside it."""
    total = pooled.select(F.coalesce(F.sum("all_votes"), F.lit(0)).cast("bigint")).scalar()
    per_position = (
        pooled.filter(F.col("party").isNotNull() & F.col("candidate_nr").isNotNull())
        .groupBy("party", "candidate_nr")
        .agg(F.coalesce(F.sum("all_votes"), F.lit(0)).cast("bigint").alias("target_votes"))
    )
    return per_position.select("party", "candidate_nr", "target_votes", total.alias("total_votes"))


def shifted_shares(targets: DataFrame, beta: float | Column) -> DataFrame:
    """Adds ``p`` (observed share) and ``p_new`` (share with the cohort effect)."""
    beta = F.lit(beta) if not isinstance(beta, Column) else beta
    p = F.try_divide(F.col("target_votes").cast("double"), F.nullif("total_votes", F.lit(0)).cast("double"))
    return targets.withColumn("p", p).withColumn("p_new", shift_log_odds(F.col("p"), beta))


def _interval(n: int, p: float, quantiles: tuple[float, float]) -> list[int]:
    """Smallest k with P(X <= k) >= q for each q, for a non-degenerate Binomial(n, p)."""
    mean = n * p
    span = SIGMA_SPAN * math.sqrt(mean * (1.0 - p)) + EXTRA_SPAN
    low, high = max(0, math.floor(mean - span)), min(n, math.ceil(mean + span))
    k = np.arange(low, high, dtype=np.float64)
    # Neighbouring probabilities differ by the factor (n - k) / (k + 1) * p / (1 - p).
    steps = np.log((n - k) / (k + 1.0)) + (math.log(p) - math.log1p(-p))
    log_share = np.concatenate([[0.0], np.cumsum(steps)])
    below = np.cumsum(np.exp(log_share - log_share.max()))
    return [low + int(np.searchsorted(below, q * below[-1])) for q in quantiles]


def binomial_quantiles(
    scenarios: DataFrame,
    n_col: str = "total_votes",
    p_col: str = "p_new",
    quantiles: tuple[float, float] = DEFAULT_QUANTILES,
) -> DataFrame:
    """Adds ``lo`` and ``hi``: binomial quantiles of ``Binomial(n, p)`` per scenario.

    Without trials, or with a probability of 0 or 1 or none, both are the one possible count
    (0 where it is unknown).
    """

    @F.arrow_udf("struct<lo: bigint, hi: bigint>")
    def bounds(trials: pa.Array, chances: pa.Array) -> pa.Array:
        found = []
        for n, p in zip(trials.to_pylist(), chances.to_pylist()):
            fixed = n is None or p is None or n <= 0 or not 0.0 < p < 1.0
            found.append([n if fixed and p is not None and p >= 1.0 else 0] * 2 if fixed else _interval(n, p, quantiles))
        return pa.StructArray.from_arrays([pa.array([f[i] for f in found], pa.int64()) for i in (0, 1)], ["lo", "hi"])

    kept = scenarios.columns
    made = scenarios.select(*kept, bounds(F.col(n_col).cast("bigint"), F.col(p_col).cast("double")).alias("bounds"))
    return made.select(*kept, "bounds.lo", "bounds.hi")


WHATIF_COLUMNS = ["party", "candidate_nr", "target_votes", "total_votes", "p", "p_new", "lo", "hi"]


def counterfactual_interval(pooled: DataFrame, party: str, candidate_nr: int, beta: float) -> DataFrame:
    """The what-if interval of one party name and list position."""
    shares = shifted_shares(target_and_total_votes(pooled, party, candidate_nr), beta)
    return binomial_quantiles(shares).select(*WHATIF_COLUMNS)


def counterfactual_all_positions(pooled: DataFrame, beta: float) -> DataFrame:
    """The what-if interval of every party and list position at once."""
    shares = shifted_shares(all_position_votes(pooled), beta)
    return binomial_quantiles(shares).select(*WHATIF_COLUMNS)
