"""Logistic regression that estimates odds ratios of death in vaccine reports.

All terms are binary, so reports with the same covariate pattern are fitted as one weighted row.
Newton's method then needs only a few iterations, each a Spark aggregation, and unlike gradient
descent it estimates the coefficients of rare and common vaccine types equally precisely. The
Hessian is sparse, with an entry for each pair of terms that co-occur in a report, and each Newton
step is solved by the conjugate gradient method.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilake.functions.ages import OLDEST_BAND, UNKNOWN_BAND, age_band
from vigilake.functions.literals import sql_array_literal
from vigilake.functions.text import is_informative
from vigilake.operators.rows import create_small_df
from vigilake.schemas import BIGINT, DOUBLE, STRING, schema_of
from vigilake.session import materialize

ODDS_RATIOS_SCHEMA = schema_of(term=STRING, reports=BIGINT, odds_ratio=DOUBLE)
INTERCEPT = "intercept"

_MAX_ITERATIONS = 100
# Newton's method converges quadratically: the remaining error is about the last step squared.
_STEP_TOLERANCE = 1e-5

# A sparse matrix in coordinate (COO) format: row indices, column indices and values.
_CooMatrix = tuple[np.ndarray, np.ndarray, np.ndarray]


def fit_death_odds(
    events: DataFrame,
    doses: DataFrame,
    l2_penalty: float = 1.0,
    max_terms: int = 100_000,
) -> DataFrame:
    """Estimate odds ratios of death for sex, age, current illness and each vaccine type.

    The fit minimises the summed log loss plus `l2_penalty` / 2 times the sum of squared
    coefficients, excluding the intercept. The result is empty unless there are both fatal and
    non-fatal reports. Coefficients are held in driver memory, so exceeding `max_terms` raises
    ValueError.
    """
    indicators = _patient_terms()
    patterns = materialize(
        _count_covariate_patterns(events, doses, indicators), "term_patterns"
    )
    by_term = patterns.withColumn("term", F.explode("terms")).groupBy("term")
    report_counts = dict.fromkeys(indicators, 0)
    death_counts = dict.fromkeys(indicators, 0)
    term_totals = by_term.sum("reports", "deaths").orderBy("term").take(max_terms + 1)
    if len(term_totals) > max_terms:
        raise ValueError(f"the model would have more than {max_terms} terms")
    for term, *counts in term_totals:
        report_counts[term], death_counts[term] = counts

    rows = []
    if 0 < death_counts[INTERCEPT] < report_counts[INTERCEPT]:
        base_odds = death_counts[INTERCEPT] / (
            report_counts[INTERCEPT] - death_counts[INTERCEPT]
        )
        weights = _fit_by_newton(patterns, list(report_counts), base_odds, l2_penalty)
        rows = list(zip(report_counts, report_counts.values(), np.exp(weights)))
    return create_small_df(events.sparkSession, rows, ODDS_RATIOS_SCHEMA)


def _patient_terms() -> dict[str, Column]:
    band = age_band("age_yrs")
    return {
        INTERCEPT: F.lit(True),
        "male": F.col("sex") == "M",
        "infant": band == "infant",
        "elderly": band == OLDEST_BAND,
        "age_unknown": band == UNKNOWN_BAND,
        "ill": is_informative("cur_ill"),
    }


def _count_covariate_patterns(
    events: DataFrame, doses: DataFrame, indicators: dict[str, Column]
) -> DataFrame:
    """Count `reports` and `deaths` for each distinct list of active (value 1) `terms`."""
    patient_terms = F.array_compact(
        F.array(*(F.when(condition, term) for term, condition in indicators.items()))
    )
    vaccine_types = doses.groupBy("vaers_id").agg(
        F.expr("sort_array(collect_set('type=' || vax_type)) AS types")
    )
    return (
        events.join(vaccine_types, "vaers_id", "left")
        .groupBy(F.concat(patient_terms, F.coalesce("types", F.array())).alias("terms"))
        .agg(F.count("*").alias("reports"), F.count_if("died").alias("deaths"))
    )


def _fit_by_newton(
    patterns: DataFrame, terms: list[str], base_odds: float, l2_penalty: float
) -> np.ndarray:
    """Fit coefficients by Newton's method with step halving, starting from the overall odds."""
    term_names = F.lit(terms)
    indexed_patterns = patterns.withColumn(
        "terms",
        F.transform(
            "terms", lambda term: F.array_position(term_names, term).cast("int") - 1
        ),
    )
    ridge = np.r_[0, np.full(len(terms) - 1, l2_penalty)]
    best_weights = np.r_[np.log(base_odds), np.zeros(len(terms) - 1)]
    best_objective = np.inf
    step = np.zeros(len(terms))
    for _ in range(_MAX_ITERATIONS):
        trial_weights = best_weights + step
        loss, gradient, hessian = _log_loss(indexed_patterns, trial_weights)
        objective = loss + ridge @ trial_weights**2 / 2
        # Allow for floating-point error in the loss, since the summation order can vary.
        if objective > best_objective * (1 + 1e-12):
            step /= 2
            continue
        best_weights = trial_weights
        best_objective = objective
        step = -_solve_linear_system(
            partial(_hessian_vector_product, hessian, ridge),
            gradient + ridge * best_weights,
        )
        if np.abs(step).max() < _STEP_TOLERANCE:
            return best_weights + step
    raise ArithmeticError(
        f"the logistic fit did not converge in {_MAX_ITERATIONS} passes"
    )


def _hessian_vector_product(
    hessian: _CooMatrix, ridge: np.ndarray, vector: np.ndarray
) -> np.ndarray:
    rows, columns, values = hessian
    return np.bincount(rows, values * vector[columns], len(vector)) + ridge * vector


def _solve_linear_system(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Solve a positive definite system by conjugate gradients, given its matrix-vector product."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    while (residual_norm_sq := residual @ residual) > 1e-24 * (rhs @ rhs):
        product = matvec(direction)
        step_size = residual_norm_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = residual + (residual @ residual) / residual_norm_sq * direction
    return solution


def _log_loss(
    patterns: DataFrame, weights: np.ndarray
) -> tuple[float, np.ndarray, _CooMatrix]:
    """Compute the summed log loss, its gradient and its Hessian in a single aggregation."""
    margin = f"aggregate(terms, 0D, (total, t) -> total + {sql_array_literal(weights, 'DOUBLE')}[t])"
    sums = (
        patterns.selectExpr("*", f"{margin} AS z")
        .selectExpr("*", "1 / (1 + exp(-z)) AS p", "explode(terms) AS i")
        .selectExpr("*", "explode(terms) AS j")
        .groupBy("i", "j")
        .agg(
            F.expr(
                "sum(reports * (greatest(z, 0) + log1p(exp(-abs(z)))) - deaths * z)"
            ),
            F.expr("sum(reports * p - deaths)"),
            F.expr("sum(reports * p * (1 - p))"),
        )
    )
    i, j, losses, residuals, hessian_values = (
        column.to_numpy() for column in sums.toArrow().columns
    )
    # Term 0 is the intercept, which is active in every report.
    gradient = np.bincount(j[i == 0], residuals[i == 0], len(weights))
    return losses[(i == 0) & (j == 0)].item(), gradient, (i, j, hessian_values)
