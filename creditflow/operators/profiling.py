"""Exploratory profile of a transaction table, as small result tables.

Every profile is one or two aggregates over the table; the results are a
few rows (one per column, bin, class or hour), never the data itself.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditflow.functions.numeric import nan_to_null
from creditflow.functions.timestamps import parse_timestamp
from creditflow.operators.quantiles import approx_quantiles, exact_quantiles


def table_overview(df: DataFrame) -> DataFrame:
    """One row per column: position, name, Spark type, with the row and column counts."""
    n = df.count()
    spark = df.sparkSession
    rows = [(i + 1, f.name, f.dataType.simpleString(), n, len(df.columns)) for i, f in enumerate(df.schema.fields)]
    schema = "position int, column_name string, data_type string, row_count bigint, column_count int"
    return spark.createDataFrame(rows, schema)


def _missing_expr(df: DataFrame, c: str):
    dtype = df.schema[c].dataType
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.count_if(F.col(c).isNull() | F.isnan(c))
    return F.count_if(F.col(c).isNull())


def missing_values(df: DataFrame) -> DataFrame:
    """Missing count per column that has any; NaN counts as missing in float columns."""
    counts = df.agg(*[_missing_expr(df, c).alias(c) for c in df.columns])
    stacked = counts.unpivot([], df.columns, "column_name", "missing")
    return stacked.where(F.col("missing") > 0)


def describe_numeric(df: DataFrame, columns: list[str]) -> DataFrame:
    """count, mean, sample std, min, exact p25/p50/p75 and max per numeric column.

    A column without values has count 0 and nothing else.
    """
    long = df.select(*[nan_to_null(F.col(c).cast("double")).alias(c) for c in columns]).unpivot(
        [], columns, "column_name", "v").where(F.col("v").isNotNull())
    basic = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("count"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"), F.max("v").alias("max"))
    q = exact_quantiles(df, columns, [0.25, 0.5, 0.75], keep_infinite=True)
    spark = df.sparkSession
    qdf = spark.createDataFrame([(c, *q[c]) for c in columns],
                                "column_name string, p25 double, p50 double, p75 double")
    return qdf.join(basic, "column_name", "left").select(
        "column_name", F.coalesce("count", F.lit(0)).alias("count"), "mean", "std", "min", "p25", "p50", "p75", "max")


def amount_stats(df: DataFrame, col: str = "Amount") -> DataFrame:
    """Mean, exact median and bias-corrected skewness g * sqrt(n(n-1)) / (n-2)."""
    x = nan_to_null(F.col(col).cast("double"))
    base = df.select(x.alias("x")).where(F.col("x").isNotNull()).agg(
        F.count(F.lit(1)).alias("n"), F.avg("x").alias("mean"), F.skewness("x").alias("g"),
        F.stddev_pop("x").alias("sd"))
    med = exact_quantiles(df.select(x.alias("x")), ["x"], [0.5], keep_infinite=True)["x"][0]
    n = F.col("n").cast("double")
    skew = F.when((F.col("n") >= 3) & (F.col("sd") > 0),
                  F.col("g") * F.sqrt(n * (n - 1.0)) / (n - 2.0))
    return base.select("mean", F.lit(med).cast("double").alias("median"), skew.alias("skewness"))


def equal_width_histogram(values: DataFrame, col: str, bins: int, lo: float | None, hi: float | None,
                          count_name: str = "n") -> DataFrame:
    """Counts in ``bins`` equal-width bins over [lo, hi]; the last bin is closed.

    A zero-width range is widened by 0.5 each way.  Every bin is returned,
    empty ones with 0, by joining the counts to a ``range(bins)`` spine.
    """
    spark = values.sparkSession
    spine = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    if lo is None or hi is None:
        return spine.select("bin", F.lit(None).cast("double").alias("lower"),
                            F.lit(None).cast("double").alias("upper"), F.lit(0).cast("long").alias(count_name))
    lo, hi = float(lo), float(hi)
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    w = (hi - lo) / bins
    x = F.col(col)
    guess = F.floor((x - F.lit(lo)) / F.lit(w)).cast("int")
    # Correct the float guess against the edges lo + i*w actually reported.
    guess = F.when(x < F.lit(lo) + guess.cast("double") * F.lit(w), guess - 1).otherwise(guess)
    guess = F.when(x >= F.lit(lo) + (guess + 1).cast("double") * F.lit(w), guess + 1).otherwise(guess)
    b = F.least(F.greatest(guess, F.lit(0)), F.lit(bins - 1))
    counts = values.select(b.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias(count_name))
    return spine.join(F.broadcast(counts), "bin", "left").select(
        "bin",
        (F.lit(lo) + F.col("bin").cast("double") * F.lit(w)).alias("lower"),
        (F.lit(lo) + (F.col("bin") + 1).cast("double") * F.lit(w)).alias("upper"),
        F.coalesce(F.col(count_name), F.lit(0)).cast("long").alias(count_name),
    ).orderBy("bin")


def clipped_histogram(df: DataFrame, col: str = "Amount", bins: int = 50, cap_q: float = 0.95) -> DataFrame:
    """Amounts capped at their exact 95th percentile, in equal-width bins from the minimum."""
    x = df.select(nan_to_null(F.col(col).cast("double")).alias("x")).where(F.col("x").isNotNull())
    cap = exact_quantiles(x, ["x"], [cap_q], keep_infinite=True)["x"][0]
    if cap is None:
        return equal_width_histogram(x, "x", bins, None, None)
    lo = x.agg(F.min("x")).collect()[0][0]
    capped = x.select(F.least(F.col("x"), F.lit(cap)).alias("x"))
    return equal_width_histogram(capped, "x", bins, lo, cap)


def log_histogram(df: DataFrame, col: str = "Amount", bins: int = 50) -> DataFrame:
    """ln(1 + amount) in equal-width bins; amounts at or below -1 are left out."""
    a = nan_to_null(F.col(col).cast("double"))
    x = df.select(F.when(a > -1, F.log1p(a)).alias("x")).where(F.col("x").isNotNull())
    r = x.agg(F.min("x"), F.max("x")).collect()[0]
    return equal_width_histogram(x, "x", bins, r[0], r[1])


def class_distribution(df: DataFrame, col: str = "FraudResult") -> DataFrame:
    """Rows per non-null class and their percentage of all non-null rows."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    # One row per class: the total over the few class rows is a tiny window.
    return counts.select(col, "n", (F.lit(100.0) * F.col("n") / F.sum("n").over(Window.partitionBy())).alias("pct"))


def activity_histogram(df: DataFrame, customer_col: str = "CustomerId", cap: int = 50,
                       bins: int = 30) -> DataFrame:
    """Rows per customer, capped, in equal-width bins over the customers' range."""
    per = (df.where(F.col(customer_col).isNotNull()).groupBy(customer_col)
           .agg(F.least(F.count(F.lit(1)), F.lit(cap)).cast("double").alias("c")))
    r = per.agg(F.min("c"), F.max("c")).collect()[0]
    return equal_width_histogram(per, "c", bins, r[0], r[1], count_name="customers")


def hourly_counts(df: DataFrame, time_col: str = "TransactionStartTime") -> DataFrame:
    """Rows per hour of day of the wall-clock event time, in hour order; empty hours absent."""
    h = F.hour(parse_timestamp(F.col(time_col)))
    return (df.select(h.alias("hour")).where(F.col("hour").isNotNull())
            .groupBy("hour").agg(F.count(F.lit(1)).alias("n")).orderBy("hour")
            .select(F.col("hour").cast("int"), "n"))


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson matrix over pairwise-complete rows; NULL where a side is constant.

    All pairs come out of one aggregate of sample covariances and deviations.
    """
    xs = df.select(*[nan_to_null(F.col(c).cast("double")).alias(c) for c in columns])
    aggs = []
    for i, a in enumerate(columns):
        aggs.append(F.stddev_samp(a).alias(f"sd_{i}"))
        for j, b in enumerate(columns):
            if j <= i:
                continue
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            aggs += [
                F.covar_samp(F.when(both, F.col(a)), F.when(both, F.col(b))).alias(f"cov_{i}_{j}"),
                F.stddev_samp(F.when(both, F.col(a))).alias(f"sda_{i}_{j}"),
                F.stddev_samp(F.when(both, F.col(b))).alias(f"sdb_{i}_{j}"),
            ]
    r = xs.agg(*aggs).collect()[0]
    rows = []
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            if i == j:
                sd = r[f"sd_{i}"]
                v = 1.0 if sd is not None and sd > 0 else None
            else:
                lo, hi = min(i, j), max(i, j)
                cov, sa, sb = r[f"cov_{lo}_{hi}"], r[f"sda_{lo}_{hi}"], r[f"sdb_{lo}_{hi}"]
                v = cov / (sa * sb) if None not in (cov, sa, sb) and sa > 0 and sb > 0 else None
                if v is not None and math.isnan(v):
                    v = None
            rows.append((a, b, v))
    return df.sparkSession.createDataFrame(rows, "row_var string, col_var string, corr double")


def top_categories(df: DataFrame, col: str = "ProductCategory", k: int = 10) -> DataFrame:
    """The k most frequent non-null values, ties by code-point order of the text."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.col("n").desc(), F.col(col).asc()).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.col("n").desc(), F.col(col).asc())).cast("int").alias("rank"),
        col, "n")


def preview(df: DataFrame, order: list[str], k: int = 5) -> DataFrame:
    """The first k rows in the given order (a distributed top-k, not a sort of everything)."""
    return df.orderBy(*order).limit(k)


def amount_quantiles_approx(df: DataFrame, col: str = "Amount",
                            probs=(0.05, 0.25, 0.5, 0.75, 0.95), rank_error: float = 0.001) -> DataFrame:
    """Approximate quantiles from a mergeable sketch, within ``rank_error * n`` ranks."""
    x = df.select(nan_to_null(F.col(col).cast("double")).alias("x"))
    vals = approx_quantiles(x, ["x"], list(probs), rank_error=rank_error)["x"]
    return df.sparkSession.createDataFrame([(float(p), v) for p, v in zip(probs, vals)], "q double, value double")
