"""Landed CSV export files (one row per file, the whole text in ``content``).

Files differ in column order, extra columns, line ends, byte order marks
and quoting, so the header of each file decides where each field is.  A
file row is split into physical lines, each line into fields by standard
double-quote rules, and fields are matched to the header by name; all of it
with Spark expressions, one output row per data line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Target columns of a transaction line and their Spark types.
TRANSACTION_FIELDS = [
    ("TransactionId", "string"), ("BatchId", "string"), ("AccountId", "string"),
    ("CustomerId", "string"), ("ProviderId", "string"), ("ProductCategory", "string"),
    ("ChannelId", "string"), ("Amount", "double"), ("Value", "bigint"),
    ("TransactionStartTime", "string"), ("PricingStrategy", "int"), ("FraudResult", "int"),
]
_TYPES = {"string": T.StringType(), "double": T.DoubleType(), "bigint": T.LongType(), "int": T.IntegerType()}
LINE_SCHEMA = T.StructType(
    [T.StructField("drop_id", T.LongType()), T.StructField("line_no", T.IntegerType())]
    + [T.StructField(n, _TYPES[t]) for n, t in TRANSACTION_FIELDS]
)

# A field after a leading comma: a quoted field ("" escapes a quote) or plain text.
# Possessive repeats never backtrack, so a very long field needs no stack.
_FIELD = r',("(?:[^"]++|"")*+"|[^,"]*+)'
_DECIMAL = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"
_INTEGER = r"^[+-]?\d+$"


def split_fields(line: Column) -> Column:
    """CSV fields of one line as array<string>; quotes removed, '""' unescaped, '' -> NULL."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)
    plain = F.transform(raw, lambda f: F.when(
        f.startswith('"'), F.replace(F.substring(f, 2, F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f))
    return F.transform(plain, lambda f: F.when(f != "", f))


def _typed(text: Column, dtype: str) -> Column:
    """Convert field text; anything that is not a plain signed decimal number is NULL."""
    if dtype == "string":
        return text
    if dtype == "double":
        return F.when(text.rlike(_DECIMAL), text.try_cast("double"))
    return F.when(text.rlike(_INTEGER), text.try_cast(dtype))


def file_lines(files: DataFrame) -> DataFrame:
    """(drop_id, line_no, line, header): every non-empty data line with its file's header.

    line_no is the physical line number, the header being 0; a leading byte
    order mark is dropped and the CR of CRLF line ends removed.  The header
    is split before the lines are exploded, so no join is needed.
    """
    text = F.regexp_replace(F.col("content"), "^\ufeff", "")
    lines = F.split(text, "\n")
    header = split_fields(F.regexp_replace(F.element_at(lines, 1), "\r$", ""))
    extra = [c for c in ("landed_at", "file_name") if c in files.columns]
    out = files.select("drop_id", *extra, header.alias("header"), F.posexplode(lines).alias("line_no", "line"))
    out = out.withColumn("line", F.regexp_replace("line", "\r$", ""))
    return out.where((F.col("line_no") > 0) & (F.col("line") != ""))


def _typed_fields() -> list[Column]:
    """The transaction columns of a line, from its fields ``_f`` and the names in ``header``."""
    cols = []
    for name, dtype in TRANSACTION_FIELDS:
        idx = F.array_position(F.col("header"), F.lit(name)).cast("int")
        text = F.when(idx > 0, F.try_element_at(F.col("_f"), idx))
        cols.append(_typed(text, dtype).alias(name))
    return cols


def parse_lines(lines: DataFrame) -> DataFrame:
    """Map fields to columns by header name and type them; adds ``n_fields``/``n_header``."""
    extra = [c for c in ("landed_at",) if c in lines.columns]
    return (lines.withColumn("_f", split_fields(F.col("line")))
            .select("drop_id", F.col("line_no").cast("int"), *extra, *_typed_fields(),
                    F.size("_f").alias("n_fields"), F.size("header").alias("n_header")))


def read_transactions_csv(files: DataFrame) -> DataFrame:
    """Typed transaction rows, one per data line of every landed file."""
    return parse_lines(file_lines(files)).select(*[f.name for f in LINE_SCHEMA.fields])


def read_csv_folder(spark: SparkSession, path: str) -> DataFrame:
    """Typed transaction rows of a CSV file, or of all files in a folder, with each row's ``file_name``.

    Every file is read by its own header. Files are read line by line, so a large one is
    split over many tasks; the headers, one row a file, are joined to the lines.
    """
    # Row ids grow within a file's first block, whose first line is the header.
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("start"), F.monotonically_increasing_id().alias("id"),
        F.regexp_replace("value", "\r$", "").alias("line"))
    first = F.min(F.when(F.col("start") == 0, F.struct("id", "line")))
    headers = lines.groupBy("file_path").agg(first.alias("first")).select(
        "file_path", F.col("first.id").alias("header_id"),
        split_fields(F.regexp_replace("first.line", "^\ufeff", "")).alias("header"))
    rows = lines.join(headers, "file_path").where((F.col("id") != F.col("header_id")) & (F.col("line") != ""))
    return rows.withColumn("_f", split_fields(F.col("line"))).select("file_name", *_typed_fields())
