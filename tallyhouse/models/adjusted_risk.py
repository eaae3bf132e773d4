"""Merchant failure risk, adjusted for the mix of payment methods, devices and times of day.

Failures follow a multiplicative model with one factor each for merchant, method, device and time
of day. Given the other factors, the merchant factor has a closed form, so only the dozen or so
shared factors are fitted iteratively. Each Newton step scans the merchants once and returns a few
hundred sums, regardless of the number of merchants.
"""

from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    col,
    collect_list,
    count,
    inline,
    lit,
    struct,
    try_divide,
)

from tallyhouse.functions.measures import status_count
from tallyhouse.rules import DEFAULT_RULES, FAILED, TIME_SEGMENTS, CleansingRules
from tallyhouse.sources.scratch import materialize

_TOLERANCE = 1e-7
_MAX_STEPS = 100
_MAX_STEP_SIZE = 2.0


def adjusted_failure_risk(
    payments: DataFrame, rules: CleansingRules = DEFAULT_RULES
) -> DataFrame:
    """Return each merchant's observed failures, mix-adjusted expected failures, and their ratio."""
    levels = {
        "payment_method": rules.method_names,
        "device_type": rules.device_names,
        "time_segment": TIME_SEGMENTS,
    }
    # A context is one combination of factor levels, one-hot encoded as a row of the design matrix.
    context = lit(0)
    for column, values in levels.items():
        context = (
            context * len(values) + array_position(lit(list(values)), col(column)) - 1
        )
    indicators = (np.eye(len(values)) for values in levels.values())
    design = np.array(
        [np.concatenate(combination) for combination in product(*indicators)]
    )

    merchants = materialize(
        payments.groupBy("merchant_id", context.alias("context"))
        .agg(count("*").alias("rows"), status_count(FAILED).alias("failures"))
        .groupBy("merchant_id")
        .agg(
            F.sum("rows").alias("payments"),
            F.sum("failures").alias("failed"),
            collect_list(struct("context", "rows", "failures")).alias("cells"),
        )
    )
    payment_counts, failures = totals = np.zeros((2, len(design)))
    by_context = (
        merchants.select(inline("cells")).groupBy("context").sum("rows", "failures")
    )
    for context_idx, *sums in by_context.collect():
        totals[:, context_idx] = sums

    rates = np.zeros(len(design))
    if failures.any():
        rates = _fit_rates(
            merchants.filter(col("failed") > 0), design, payment_counts, failures
        )
        rates *= failures.sum() / (rates @ payment_counts)
    rate_lookup = lit(rates)
    expected = aggregate(
        "cells",
        lit(0.0),
        lambda acc, cell: acc + cell["rows"] * rate_lookup[cell["context"]],
    )
    return merchants.select(
        "merchant_id", "payments", "failed", expected.alias("expected_failures")
    ).withColumn("risk_ratio", try_divide("failed", "expected_failures"))


def _fit_rates(
    merchants: DataFrame,
    design: np.ndarray,
    payment_counts: np.ndarray,
    failures: np.ndarray,
) -> np.ndarray:
    """Fit relative failure rates per context that reproduce each level's observed failures."""
    observed = failures @ design
    # A level with no failures has a factor of 0, which no finite log-scale coefficient can reach.
    has_nonzero_rate = design[:, observed == 0].sum(axis=1) == 0
    log_factors = np.log(
        np.maximum(observed, 1) / np.maximum(payment_counts @ design, 1)
    )
    step = np.zeros_like(log_factors)
    best_log_likelihood = -np.inf
    for _ in range(_MAX_STEPS):
        rates = np.exp(design @ (log_factors + step)) * has_nonzero_rate
        log_exposure, fitted, cross_products = _aggregate_likelihood_terms(
            merchants, design, rates
        )
        gradient = observed - fitted @ design
        if (np.abs(gradient) <= _TOLERANCE * observed).all():
            return rates
        log_likelihood = observed @ (log_factors + step) - log_exposure
        if log_likelihood < best_log_likelihood - 1e-12 * abs(best_log_likelihood):
            step /= 2
            continue
        log_factors = log_factors + step
        best_log_likelihood = log_likelihood
        neg_hessian = design.T @ (design * fitted[:, None]) - cross_products
        # Only ratios within a factor are identifiable. A small ridge keeps the system nonsingular.
        step = np.linalg.solve(neg_hessian + np.diag(1e-10 * (observed + 1)), gradient)
        step /= max(1.0, np.abs(step).max() / _MAX_STEP_SIZE)
    raise RuntimeError(f"The failure factors did not settle within {_MAX_STEPS} steps")


def _aggregate_likelihood_terms(
    merchants: DataFrame, design: np.ndarray, rates: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Aggregate the merchant-dependent terms of the log-likelihood, gradient and Hessian."""
    n_contexts, n_levels = design.shape

    def sum_partition(batches):
        sums = np.zeros(1 + n_contexts + n_levels**2)
        for batch in batches:
            failed = batch["failed"].to_numpy()
            cells = batch["cells"]
            merchant_idx = cells.value_parent_indices().to_numpy()
            flat = cells.flatten()
            counts = np.zeros((len(failed), n_contexts))
            counts[merchant_idx, flat.field("context").to_numpy()] = flat.field(
                "rows"
            ).to_numpy()
            exposure = counts @ rates
            shares = counts * rates / exposure[:, None]
            level_shares = shares @ design
            cross_products = level_shares.T @ (level_shares * failed[:, None])
            sums += np.concatenate(
                [[failed @ np.log(exposure)], failed @ shares, cross_products.ravel()]
            )
        yield pa.record_batch({"place": np.arange(len(sums)), "value": sums})

    partial_sums = merchants.select("failed", "cells").mapInArrow(
        sum_partition, "place long, value double"
    )
    sums = np.array(
        [
            value
            for _, value in sorted(partial_sums.groupBy("place").sum("value").collect())
        ]
    )
    return (
        sums[0],
        sums[1 : 1 + n_contexts],
        sums[1 + n_contexts :].reshape(n_levels, n_levels),
    )
