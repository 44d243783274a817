"""One-hot encoding and assembly of model feature vectors."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditflow.operators.cleaning import fit_medians, fit_standard_scaler, impute_median


def fit_one_hot(df: DataFrame, columns: list[str]):
    """Fit one indicator per distinct value of each column, in code-point order.

    ``StringIndexer(alphabetAsc, keep)`` reserves a slot for unseen values
    and ``OneHotEncoder(dropLast=True)`` drops exactly that slot, so fitted
    values all get an indicator and an unseen value encodes as all zeros.
    """
    stages = []
    for c in columns:
        stages.append(StringIndexer(inputCol=c, outputCol=f"{c}__idx", stringOrderType="alphabetAsc",
                                    handleInvalid="keep"))
        stages.append(OneHotEncoder(inputCol=f"{c}__idx", outputCol=f"{c}__vec", dropLast=True))
    return Pipeline(stages=stages).fit(df)


def one_hot(df: DataFrame, model, columns: list[str], as_array: bool = True) -> DataFrame:
    """Apply a fitted one-hot model; each ``{c}_vec`` is a dense array (or a vector)."""
    out = model.transform(df)
    for c in columns:
        vec = vector_to_array(F.col(f"{c}__vec")) if as_array else F.col(f"{c}__vec")
        out = out.withColumn(f"{c}_vec", vec).drop(f"{c}__idx", f"{c}__vec")
    return out


def assemble_features(df: DataFrame, columns: list[str], out_col: str = "features") -> DataFrame:
    """Gather numeric columns, in the given order, into one array<double>."""
    return df.withColumn(out_col, F.array(*[F.col(c).cast("double") for c in columns]))


def fit_preprocessing(df: DataFrame, numeric: list[str], categorical: list[str]) -> PipelineModel:
    """Learn how to turn rows into one numeric vector each, as a pipeline that can be saved and loaded.

    A missing number takes the column's median; then numbers are standardised.  A missing category becomes 'missing',
    and each fitted category has an indicator; one that was not fitted has zeros in the whole block.  Numbers
    come first, in order, then one block for each categorical column.
    """
    medians = fit_medians(df, numeric)
    stats = fit_standard_scaler(impute_median(df.select(*numeric), medians), numeric)
    exact = lambda x: f"double('{x!r}')"
    columns = [f"coalesce(`{c}`, 'missing') AS `{c}__text`" for c in categorical]
    for c, (mean, std) in stats.items():
        filled = f"coalesce(nanvl(double(`{c}`), NULL), {exact(medians[c])})"
        columns.append(f"({filled} - {exact(mean)}) / {exact(std)} AS `{c}__z`" if std else f"double(0) AS `{c}__z`")
    fill = SQLTransformer(statement=f"SELECT *, {', '.join(columns)} FROM __THIS__")
    texts = [f"{c}__text" for c in categorical]
    encoders = fit_one_hot(fill.transform(df), texts).stages
    vector = VectorAssembler(inputCols=[*[f"{c}__z" for c in numeric], *[f"{c}__vec" for c in texts]], outputCol="features")
    return PipelineModel([fill, *encoders, vector])


def encode_transactions(preprocessing: PipelineModel, df: DataFrame, key: str = "TransactionId") -> DataFrame:
    """``key`` and ``features`` of each row, by a fitted preprocessing; nothing is learned from the rows."""
    return preprocessing.transform(df).select(key, vector_to_array("features").alias("features"))
