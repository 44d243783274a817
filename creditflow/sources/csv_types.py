"""Find a type for each column of CSV export files, and read all files with these types.

Fields are judged where they stand: each line gives a small code for each column, and only
counts of the codes are shuffled, never texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditflow.sources.csv_drops import file_lines, split_fields

# Field texts that stand for a missing value, besides the empty field.
MISSING = ["NaN", "nan", "NA", "N/A", "n/a", "NULL", "null", "None"]
_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def _present(field: Column) -> Column:
    """The field's text, or NULL if it stands for a missing value."""
    return F.when(~field.isin(MISSING), field)


def _kind(field: Column) -> Column:
    """'missing', 'whole', 'number' or 'text'."""
    text = _present(field)
    whole = ~F.contains(text, F.lit(".")) & text.try_cast("bigint").isNotNull()
    return (F.when(text.isNull(), "missing").when(~text.rlike(_NUMBER), "text")
            .when(whole, "whole").otherwise("number"))


def infer_types(files: DataFrame) -> DataFrame:
    """One row for each column name: column_name, data_type, files, filled, not_numbers.

    data_type is 'bigint' if all fields that aren't missing are whole numbers of 64 bits, 'double' if all are
    numbers, else 'string', also for a column without any value.  ``files`` counts the headers with that name, ``filled`` the
    fields that aren't missing and ``not_numbers`` those of them that aren't numbers.  Names compare exactly; an unnamed column is
    left out, and of a name that a header repeats the first column counts.  No files give no rows.
    """
    first_line = F.regexp_replace(F.substring_index(F.regexp_replace("content", "^\ufeff", ""), "\n", 1), "\r$", "")
    headers = files.select(F.explode(F.array_distinct(split_fields(first_line))).alias("column_name"), F.lit("header").alias("kind"))
    names = F.array_distinct("header")
    field = lambda name: F.try_element_at(F.col("_f"), F.array_position(F.col("header"), name).cast("int"))
    fields = file_lines(files).withColumn("_f", split_fields(F.col("line"))).select(F.explode(F.transform(
        F.filter(names, lambda name: name.isNotNull()),
        lambda name: F.struct(name.alias("column_name"), _kind(field(name)).alias("kind")))).alias("field")).select("field.*")
    count = lambda *kinds: F.count_if(F.col("kind").isin(*kinds))
    counts = headers.unionByName(fields).where(F.col("column_name").isNotNull()).groupBy("column_name").agg(
        count("header").alias("files"), count("whole", "number", "text").alias("filled"),
        count("text").alias("not_numbers"), count("whole").alias("_whole"))
    data_type = (F.when((F.col("filled") == 0) | (F.col("not_numbers") > 0), "string")
                 .when(F.col("_whole") == F.col("filled"), "bigint").otherwise("double"))
    return counts.select("column_name", data_type.alias("data_type"), "files", "filled", "not_numbers")


def read_with_types(files: DataFrame, types: dict[str, str]) -> DataFrame:
    """Every data line of the files with all columns in ``types``, a data type for each name, after drop_id and line_no.

    A missing field is NULL, as is one that its file lacks.  A name that differs from an earlier one, or from
    drop_id and line_no, only in case gets a number after it, since Spark doesn't tell them apart.
    """
    taken, columns = {"drop_id", "line_no"}, []
    for name in sorted(types):
        label, n = name, 2
        while label.lower() in taken:
            label, n = f"{name}_{n}", n + 1
        taken.add(label.lower())
        place = F.array_position("header", F.lit(name)).cast("int")
        field = F.when(place > 0, F.try_element_at(F.col("_f"), place))
        columns.append(_present(field).try_cast(types[name]).alias(label))
    return file_lines(files).withColumn("_f", split_fields(F.col("line"))).select("drop_id", "line_no", *columns)
