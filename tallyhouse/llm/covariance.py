"""Per-group minimum covariance determinant (MCD) estimation in pure Spark SQL.

A group's estimate is the mean and covariance of the fixed-size subset of its points with the
smallest covariance determinant. It is found by concentration steps (Rousseeuw and Van Driessen,
1999) from two deterministic initial estimates, and then reweighted. The identity matrix is added
to every covariance, as in the regularised MCD of Boudt et al. (2020), because a feature may be
constant in most of a group. Scale the points so that a difference of 1 is negligible.

A step never sorts or collects a group's points. It sums moments in narrow distance bins (the
``ring`` column), which allows map-side aggregation, and then takes the nearest bins plus the
required fraction of the next one.
"""

import math
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    floor,
    inline,
    least,
    lit,
    log2,
    struct,
)

from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import materialize

_RINGS_PER_DOUBLING = 16
_REWEIGHTED_SHARE = 0.975


def fit_robust_covariance(
    points_df: DataFrame,
    n_dims: int,
    min_points: int,
    support: float = 0.6,
    tolerance: float = 0.01,
) -> DataFrame:
    """Estimate the ``center`` and flattened ``precision`` matrix of vectors ``x`` per ``group``.

    Groups with fewer than ``min_points`` are omitted. ``support`` is the fraction of each group
    used for the estimate. Iteration stops once no group's log determinant drops by ``tolerance``.
    ``points_df`` is scanned once per step, so it should be materialized.
    """
    axes = range(n_dims)
    center_exprs = {
        "mean": [f"avg(x[{i}])" for i in axes],
        "median": [f"median(round(x[{i}], 1))" for i in axes],
    }
    initial_centers = [
        struct(lit(name), _array(center)) for name, center in center_exprs.items()
    ]
    estimates_df = materialize(
        points_df.groupBy("group")
        .agg(count("*").alias("n"), array(*initial_centers).alias("starts"))
        .filter(col("n") >= min_points)
        .select(
            "group",
            inline("starts").alias("start", "center"),
            lit([float(i == j) for i in axes for j in axes]).alias("precision"),
            lit(math.inf).alias("log_determinant"),
        )
    )
    while True:
        estimates_df = materialize(
            _run_concentration_step(points_df, estimates_df, n_dims, support)
        )
        if estimates_df.filter(
            col("before") - col("log_determinant") >= tolerance
        ).isEmpty():
            return materialize(_reweight(points_df, estimates_df, n_dims))


def squared_distance(n_dims: int) -> Column:
    """Return the squared Mahalanobis distance of ``x`` from ``center`` under ``precision``."""
    terms = (
        f"{1 + (i != j)} * precision[{i * n_dims + j}]"
        f" * (x[{i}] - center[{i}]) * (x[{j}] - center[{j}])"
        for i, j in combinations_with_replacement(range(n_dims), 2)
    )
    return expr(" + ".join(terms))


def chi_square_quantile(probability: float, dof: int) -> float:
    """Return the squared distance that encloses ``probability`` of a multivariate normal."""
    low, high = 0.0, 200.0 + 2 * dof
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (
            (mid, high) if _chi_square_cdf(mid, dof) < probability else (low, mid)
        )
    return high


def _chi_square_cdf(x: float, dof: int) -> float:
    powers = (dof / 2 + k for k in range(100 + 2 * int(x)))
    return sum(
        math.exp(p * math.log(x / 2) - x / 2 - math.lgamma(p + 1)) for p in powers
    )


def _array(exprs: list[str]) -> Column:
    return expr(f"array({', '.join(exprs)})")


def _moment_expressions(n_dims: int) -> dict[str, str]:
    axes = range(n_dims)
    products = {
        f"m{i}_{j}": f"x[{i}] * x[{j}]"
        for i, j in combinations_with_replacement(axes, 2)
    }
    return {"n": "1"} | {f"m{i}": f"x[{i}]" for i in axes} | products


def _run_concentration_step(
    points_df: DataFrame, estimates_df: DataFrame, n_dims: int, support: float
) -> DataFrame:
    """Refit each estimate on the ``support`` fraction of points nearest to it."""
    moments = _moment_expressions(n_dims)
    keys = ["group", "start", "before"]
    distance_bin = floor(log2(squared_distance(n_dims) + 1e-3) * _RINGS_PER_DOUBLING)
    binned_df = (
        lookup_join(points_df, estimates_df, ["group"], "x", "inner")
        .withColumn("before", col("log_determinant"))
        .groupBy(*keys, distance_bin.alias("ring"))
        .agg(*(expr(f"sum({term}) AS {name}") for name, term in moments.items()))
    )
    window = Window.partitionBy(*keys)
    n_closer = F.sum("n").over(window.orderBy("ring")) - col("n")
    bin_weight = least(
        (support * F.sum("n").over(window) - n_closer) / col("n"), lit(1)
    )
    moments_df = (
        binned_df.withColumn("needed", bin_weight)
        .filter("needed > 0")
        .groupBy(*keys)
        .agg(*(expr(f"sum(needed * {name}) AS {name}") for name in moments))
    )
    return _estimate_from_moments(moments_df, keys, n_dims, support)


def _reweight(points_df: DataFrame, estimates_df: DataFrame, n_dims: int) -> DataFrame:
    """Refit each group on all points that are inliers under its best estimate."""
    best_estimate = F.min(struct("log_determinant", "center", "precision")).alias(
        "best"
    )
    best_df = estimates_df.groupBy("group").agg(best_estimate).select("group", "best.*")
    moments_df = (
        lookup_join(points_df, best_df, ["group"], "x", "inner")
        .filter(
            squared_distance(n_dims) <= chi_square_quantile(_REWEIGHTED_SHARE, n_dims)
        )
        .groupBy("group")
        .agg(
            *(
                expr(f"sum({term}) AS {name}")
                for name, term in _moment_expressions(n_dims).items()
            )
        )
    )
    return _estimate_from_moments(
        moments_df, ["group"], n_dims, _REWEIGHTED_SHARE
    ).drop("log_determinant")


def _estimate_from_moments(
    moments_df: DataFrame, keys: list[str], n_dims: int, fraction: float
) -> DataFrame:
    """Compute estimates from the moments of the central ``fraction`` of a distribution.

    The covariance matrix is inverted with the sweep operator.
    """
    axes, d = range(n_dims), n_dims
    consistency_factor = fraction / _chi_square_cdf(
        chi_square_quantile(fraction, d), d + 2
    )
    covariance = [
        f"{consistency_factor}D * (m{min(i, j)}_{max(i, j)} / n - m{i} / n * m{j} / n) + {int(i == j)}"
        for i in axes
        for j in axes
    ]
    pivot = f"done.matrix[k * {d + 1}]"
    sweep_expr = f"""aggregate(
        sequence(0, {d - 1}),
        named_struct('matrix', covariance, 'log_determinant', 0D),
        (done, k) -> named_struct(
            'matrix', transform(done.matrix, (entry, place) -> CASE
                WHEN place = k * {d + 1} THEN -1 / entry
                WHEN k IN (place DIV {d}, place % {d}) THEN entry / {pivot}
                ELSE entry - done.matrix[place - place % {d} + k]
                    * done.matrix[k * {d} + place % {d}] / {pivot}
            END),
            'log_determinant', done.log_determinant + ln({pivot})))"""
    center = _array([f"m{i} / n" for i in axes])
    return (
        moments_df.select(
            *keys, center.alias("center"), _array(covariance).alias("covariance")
        )
        .withColumn("swept", expr(sweep_expr))
        .selectExpr(
            *(f"`{key}`" for key in keys),
            "center",
            "transform(swept.matrix, entry -> -entry) AS precision",
            "swept.log_determinant",
        )
    )
