"""Empirical Bayes shrinkage of reporting ratios.

A count is modelled as Poisson with mean `expected` times a ratio, and the ratios as gamma
variables with mean 1 and a common shape `alpha`. This is the one-component form of the shrinker in
DuMouchel, "Bayesian data mining in large frequency tables", The American Statistician, 1999.
"""

from __future__ import annotations

import math

import numpy as np
from numpy.polynomial import Chebyshev
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilake.functions.literals import sql_array_literal
from vigilake.session import materialize

SHAPE_RANGE = (0.01, 1000.0)

# The log-likelihood is smooth in log(alpha), so a polynomial of this degree matches it to machine
# precision. Evaluating all interpolation nodes in one pass avoids an iterative search.
_DEGREE = 79


def shrink_ratios(counts: DataFrame, row_key: str, column_key: str) -> DataFrame:
    """Add `expected`, `alpha` and `shrunk_ratio` to a contingency table of positive `reports`."""
    counts = materialize(counts, "cell_counts")
    row_totals = counts.groupBy(row_key).agg(F.sum("reports").alias("row_total"))
    column_totals = counts.groupBy(column_key).agg(
        F.sum("reports").alias("column_total")
    )
    # Safe to collect: positive integers summing to n have fewer than sqrt(2n) distinct values.
    row_hist = dict(row_totals.groupBy("row_total").count().collect())
    cell_hist = dict(counts.groupBy("reports").count().collect())
    grand_total = sum(row_total * num_rows for row_total, num_rows in row_hist.items())

    expected_expr = f"double(row_total) * column_total / {grand_total} AS expected"
    cells = (
        counts.join(row_totals, row_key)
        .join(column_totals, column_key)
        .selectExpr(row_key, column_key, "reports", expected_expr)
    )
    alpha = SHAPE_RANGE[1]
    if grand_total:
        # Cells with equal marginals share an expected count, so zero cells need not be enumerated.
        arrays = (
            sql_array_literal(values, "BIGINT")
            for values in (row_hist, row_hist.values())
        )
        all_cells = (
            column_totals.groupBy("column_total")
            .count()
            .selectExpr(
                "*", f"inline(arrays_zip({', '.join(arrays)})) AS (row_total, rows)"
            )
            .selectExpr(expected_expr, "0L AS reports", "rows * count AS cells")
        )
        terms = all_cells.unionByName(
            cells.selectExpr("expected", "reports", "0L AS cells")
        )
        alpha = _fit_prior_shape(terms, cell_hist)
    return cells.withColumn("alpha", F.lit(alpha)).selectExpr(
        "*", "(reports + alpha) / (expected + alpha) AS shrunk_ratio"
    )


def _fit_prior_shape(terms: DataFrame, cell_hist: dict[int, int]) -> float:
    """Return the gamma prior shape that maximises the negative binomial likelihood.

    Up to a constant, the log-likelihood of a cell with count n and expected count e is
    lgamma(n + a) - lgamma(a) - n log(a) - (n + a) log(1 + e / a).
    """

    def log_likelihood(log_shapes: np.ndarray) -> np.ndarray:
        shapes = np.exp(log_shapes)
        expected_terms = dict(
            terms.selectExpr(
                "*", f"posexplode({sql_array_literal(shapes, 'DOUBLE')}) AS (node, a)"
            )
            .groupBy("node")
            .agg(F.expr("sum((reports + cells * a) * log1p(expected / a))"))
            .collect()
        )
        count_terms = [
            math.fsum(
                num_cells * (math.lgamma(n + a) - math.lgamma(a) - n * math.log(a))
                for n, num_cells in cell_hist.items()
            )
            for a in shapes
        ]
        return np.array(
            [term - expected_terms[node] for node, term in enumerate(count_terms)]
        )

    poly = Chebyshev.interpolate(log_likelihood, _DEGREE, np.log(SHAPE_RANGE))
    low, high = poly.domain
    extrema = [
        math.exp(x.real)
        for x in poly.deriv().roots()
        if not x.imag and low < x.real < high
    ]
    return max([*SHAPE_RANGE, *extrema], key=lambda shape: poly(math.log(shape)))
