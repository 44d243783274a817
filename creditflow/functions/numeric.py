"""Numeric helpers shared by the feature and profiling operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Amounts are summed as exact cents.
CENTS = "decimal(18,2)"


def cents(amount: Column) -> Column:
    """An amount as exact cents; NULL where it is missing, NaN or infinite, or too large for any real payment (1e16)."""
    return amount.try_cast(CENTS)


def nan_to_null(c: Column | str) -> Column:
    """Treat a floating NaN as missing, the way aggregates should skip it."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c), c)


def log1p_keep(x: Column | str) -> Column:
    """ln(1 + x) that is exactly -infinity at x = -1 and NULL below -1 or for NULL."""
    x = F.col(x) if isinstance(x, str) else x
    return F.when(x == -1, F.lit(float("-inf"))).when(x > -1, F.log1p(x))


def round2_half_even(x: Column | str) -> Column:
    """Round a double to 2 places by scaling: rint(x * 100) / 100, ties to even.

    Scaling first is what makes 1.015 round to 1.01 (its double is just below
    1.015) while 0.125 rounds to 0.12 and 0.545 to 0.55.
    """
    x = F.col(x) if isinstance(x, str) else x
    return F.rint(x * 100.0) / 100.0


def is_finite(x: Column | str) -> Column:
    """True for a non-null, non-NaN, non-infinite double."""
    x = F.col(x) if isinstance(x, str) else x
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def sigmoid(margin: Column) -> Column:
    """Logistic function 1 / (1 + e^-margin)."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))
