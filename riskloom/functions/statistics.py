"""Per-bin terms and p-values for two-sample drift tests."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    exp,
    get,
    lit,
    log,
    sequence,
    sqrt,
    try_divide,
    when,
)

# Lower bound on bin proportions, since an empty bin would make the PSI infinite.
MIN_PROPORTION = 0.0001

SERIES_TERMS = 100


def psi_term(expected_proportion: Column, actual_proportion: Column) -> Column:
    """Return one bin's population stability index (PSI) term; null if either proportion is null."""
    p, q = (
        when(proportion < MIN_PROPORTION, MIN_PROPORTION).otherwise(proportion)
        for proportion in (expected_proportion, actual_proportion)
    )
    return (p - q) * log(p / q)


def jensen_shannon_term(p: Column, q: Column) -> Column:
    """Return one category's contribution to the Jensen-Shannon divergence, in nats."""
    mixture = (p + q) / 2
    kl_p, kl_q = (
        when(proportion == 0, 0.0).otherwise(
            proportion * log(try_divide(proportion, mixture))
        )
        for proportion in (p, q)
    )
    return (kl_p + kl_q) / 2


def chi_square_term(
    count_a: Column, count_b: Column, total_a: Column, total_b: Column
) -> Column:
    """Return one category's contribution to Pearson's two-sample chi-square statistic."""
    diff = count_a.cast("double") * total_b - count_b.cast("double") * total_a
    return try_divide(
        diff * diff, total_a.cast("double") * total_b * (count_a + count_b)
    )


def kolmogorov_p_value(distance: Column, n: Column, m: Column) -> Column:
    """Return the asymptotic p-value of a Kolmogorov-Smirnov `distance` for sample sizes `n`, `m`.

    The series converges too slowly near 0 and underflows for large values, so its limits of 1 and
    0 are used in those ranges.
    """
    scaled = distance * sqrt(try_divide(n.cast("double") * m, n + m))
    series = aggregate(
        sequence(lit(1), lit(SERIES_TERMS)),
        lit(0.0),
        lambda acc, k: acc
        + F.pow(lit(-1.0), k - 1) * exp(-2 * k * k * scaled * scaled),
    )
    return when(scaled < 0.2, 1.0).when(scaled > 18, 0.0).otherwise(2 * series)


def chi_square_p_value(statistic: Column, dof: Column, max_dof: int) -> Column:
    """Return the upper-tail chi-square p-value for up to `max_dof` (about 10) degrees of freedom.

    Sums the power series of the incomplete gamma function. For a statistic above 80, the p-value is
    below 1e-12 and is returned as 0. With no degrees of freedom the samples can't differ, so it is 1.
    """
    x, shape = statistic / 2, dof / 2
    gamma = get(lit([math.gamma(d / 2 + 1) for d in range(max_dof + 1)]), dof)
    series = aggregate(
        sequence(lit(SERIES_TERMS), lit(1)),
        lit(1.0),
        lambda acc, k: 1 + acc * x / (shape + k),
    )
    lower_tail = F.pow(x, shape) * exp(-x) * series / gamma
    return (
        when((dof < 1) & statistic.isNotNull(), 1.0)
        .when(statistic > 80, 0.0)
        .otherwise(F.abs(1 - lower_tail))
    )
