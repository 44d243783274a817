"""Weight of evidence (WoE) and information value (IV) of text features.

The mapping is a long table ``(feature, category, n_good, n_bad, woe,
iv_part)``, never a literal map, so wide vocabularies stay distributed.
Fitting unpivots all features at once and counts (feature, category) with
one partial + final aggregate, instead of a scan per category.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Predictive-power bands of the information value: upper bound (exclusive), label.
IV_BANDS = [(0.02, "Not useful"), (0.1, "Weak"), (0.3, "Medium"), (0.5, "Strong")]
IV_TOP_BAND = "Suspicious"


def woe_fit(df: DataFrame, features: list[str], target: str, min_samples: int = 5) -> DataFrame:
    """Fit the WoE table of each text feature against a 0/1 target (0 good, 1 bad).

    Per category, good = max(n_good, min_samples) and bad = max(n_bad,
    min_samples); woe = ln((good/G) / (bad/B)) with G and B the unfloored
    totals, and iv_part = (good/G - bad/B) * woe.  A missing category is one
    category whose counts are taken as 0 before the floor (its rows still
    count in G and B).  With G or B zero, woe and iv_part are 0.
    """
    rows = df.where(F.col(target).isNotNull()).select(
        F.col(target).cast("int").alias("_y"), *[F.col(c).cast("string").alias(c) for c in features])
    long = rows.unpivot(["_y"], features, "feature", "category")
    counts = long.groupBy("feature", "category").agg(
        F.count_if(F.col("_y") == 0).alias("n_good"),
        F.count_if(F.col("_y") == 1).alias("n_bad"),
    )
    tot = rows.agg(F.count_if(F.col("_y") == 0).alias("g"), F.count_if(F.col("_y") == 1).alias("b")).collect()[0]
    g_total, b_total = int(tot["g"] or 0), int(tot["b"] or 0)
    return woe_from_counts(counts, g_total, b_total, min_samples)


def woe_from_counts(counts: DataFrame, g_total: int, b_total: int, min_samples: int = 5) -> DataFrame:
    """Turn (feature, category, n_good, n_bad) counts into the WoE table."""
    is_null = F.col("category").isNull()
    n_good = F.when(is_null, F.lit(0)).otherwise(F.col("n_good")).cast("long")
    n_bad = F.when(is_null, F.lit(0)).otherwise(F.col("n_bad")).cast("long")
    out = counts.select("feature", "category", n_good.alias("n_good"), n_bad.alias("n_bad"))
    if g_total == 0 or b_total == 0:
        return out.withColumn("woe", F.lit(0.0)).withColumn("iv_part", F.lit(0.0))
    good = F.greatest(F.col("n_good"), F.lit(min_samples)).cast("double") / F.lit(float(g_total))
    bad = F.greatest(F.col("n_bad"), F.lit(min_samples)).cast("double") / F.lit(float(b_total))
    return (out.withColumn("woe", F.log(good / bad))
            .withColumn("iv_part", (good - bad) * F.col("woe")))


def information_value(mapping: DataFrame) -> DataFrame:
    """IV per feature: the sum of iv_part over its categories."""
    return mapping.groupBy("feature").agg(F.sum("iv_part").alias("IV"))


def predictive_power(iv: Column) -> Column:
    """Band label of an information value."""
    expr = None
    for bound, label in IV_BANDS:
        expr = F.when(iv < bound, label) if expr is None else expr.when(iv < bound, label)
    return expr.otherwise(IV_TOP_BAND)


def iv_summary(iv: DataFrame) -> DataFrame:
    """(rank, Feature, IV, Predictive_Power), rank 1 for the highest IV, ties by name.

    One row per feature, a handful of rows, so the ranking window is small.
    """
    from pyspark.sql import Window

    return iv.select(
        F.row_number().over(Window.orderBy(F.col("IV").desc(), F.col("feature").asc())).cast("int").alias("rank"),
        F.col("feature").alias("Feature"),
        F.col("IV"),
        predictive_power(F.col("IV")).alias("Predictive_Power"),
    )


def woe_transform(df: DataFrame, mapping: DataFrame, features: list[str], suffix: str = "_woe",
                  drop_original: bool = True) -> DataFrame:
    """Replace each fitted feature by its WoE; unseen values get 0.

    A NULL value takes the fitted missing category's WoE (NULL-safe match).
    Features absent from the input are skipped.  Spark broadcasts the mapping
    if its measured size allows.
    """
    present = [c for c in features if c in df.columns]
    out = df
    for c in present:
        m = mapping.where(F.col("feature") == c).select(
            F.col("category").alias(f"_cat_{c}"), F.col("woe").alias(f"_woe_{c}"))
        out = out.join(m, out[c].eqNullSafe(m[f"_cat_{c}"]), "left")
        out = out.withColumn(c + suffix, F.coalesce(F.col(f"_woe_{c}"), F.lit(0.0))).drop(f"_cat_{c}", f"_woe_{c}")
        if drop_original:
            out = out.drop(c)
    return out


class WoeModel:
    """A fitted WoE mapping that can be saved with a model and applied at scoring."""

    def __init__(self, mapping: DataFrame, features: list[str]):
        self.mapping = mapping
        self.features = features

    @classmethod
    def fit(cls, df: DataFrame, features: list[str], target: str, min_samples: int = 5) -> "WoeModel":
        return cls(woe_fit(df, features, target, min_samples), features)

    def transform(self, df: DataFrame, drop_original: bool = True) -> DataFrame:
        return woe_transform(df, self.mapping, self.features, drop_original=drop_original)

    def save(self, path: str) -> None:
        self.mapping.write.parquet(f"{path}/mapping")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "WoeModel":
        mapping = spark.read.parquet(f"{path}/mapping")
        feats = [r["feature"] for r in mapping.select("feature").distinct().orderBy("feature").collect()]
        return cls(mapping, feats)
