"""Imputation, cleaning and scaling of numeric and categorical columns.

Each learner returns its fitted statistics as a small dict (medians, means,
deviations) and an ``apply_*`` function turns them into a projection, so a
statistic is learned once and reused on any later batch of rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditflow.functions.numeric import is_finite
from creditflow.operators.quantiles import approx_quantiles, exact_median

_INF = float("inf")


def fit_medians(df: DataFrame, columns: list[str], *, approximate: bool = False,
                rank_error: float = 0.001) -> dict[str, float]:
    """Median of each column's finite non-null values; 0 for a column with none."""
    if approximate:
        med = {c: v[0] for c, v in approx_quantiles(df, columns, [0.5], rank_error=rank_error).items()}
    else:
        med = exact_median(df, columns)
    return {c: (0.0 if v is None else float(v)) for c, v in med.items()}


def impute_median(df: DataFrame, medians: dict[str, float]) -> DataFrame:
    """Fill NULL (and NaN) with the column median, as double; infinities stay."""
    out = df
    for c, m in medians.items():
        x = F.col(c).cast("double")
        out = out.withColumn(c, F.when(x.isNull() | F.isnan(x), F.lit(m)).otherwise(x))
    return out


def clean_features(df: DataFrame, medians: dict[str, float]) -> DataFrame:
    """Make each column finite: NULL, NaN and +/-infinity all take the median."""
    out = df
    for c, m in medians.items():
        x = F.col(c).cast("double")
        out = out.withColumn(c, F.when(is_finite(x), x).otherwise(F.lit(m)))
    return out


def fit_cluster_input_medians(df: DataFrame, columns: list[str]) -> dict[str, float]:
    """Median of each column's non-null values, infinities included; 0 if none."""
    med = exact_median(df, columns, keep_infinite=True)
    return {c: (0.0 if v is None or math.isnan(v) else float(v)) for c, v in med.items()}


def clean_cluster_inputs(df: DataFrame, medians: dict[str, float]) -> DataFrame:
    """Fill NULL with the (infinity-aware) median FIRST, then set +/-infinity to 0."""
    out = df
    for c, m in medians.items():
        x = F.col(c).cast("double")
        filled = F.when(x.isNull() | F.isnan(x), F.lit(m)).otherwise(x)
        out = out.withColumn(c, F.when(F.abs(filled) == F.lit(_INF), F.lit(0.0)).otherwise(filled))
    return out


def fit_standard_scaler(df: DataFrame, columns: list[str]) -> dict[str, tuple[float, float]]:
    """Mean and population deviation (divisor n) of each column, in one pass."""
    aggs = []
    for c in columns:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
    row = df.agg(*aggs).collect()[0]
    return {c: (float(row[f"m_{c}"] or 0.0), float(row[f"s_{c}"] or 0.0)) for c in columns}


def standard_scale(df: DataFrame, stats: dict[str, tuple[float, float]],
                   suffix: str = "", keep_input: bool = False) -> DataFrame:
    """z = (x - mean) / population deviation; a constant column gives 0."""
    out = df
    for c, (mean, std) in stats.items():
        z = F.lit(0.0) if std == 0.0 else (F.col(c) - F.lit(mean)) / F.lit(std)
        out = out.withColumn(c + suffix, z)
        if keep_input is False and suffix:
            out = out.drop(c)
    return out


def impute_constant(df: DataFrame, columns: list[str], fill: str = "missing") -> DataFrame:
    """Replace NULL in text columns with a constant; every other value is kept as stored."""
    return df.fillna(fill, subset=columns)
