"""Jobs over what was known at earlier dates, and readers of exported files; all rows are made up for the tests."""

import math

from pyspark.sql import functions as F

from creditflow.jobs.history import medians_by_snapshot, versions_at
from creditflow.sources.csv_drops import read_csv_folder

DATES = ["2024-01-01 00:00:00", "2024-02-01 00:00:00", "2024-03-01 00:00:00"]


def test_versions_known_at_each_date(spark):
    log = spark.createDataFrame(
        [("t1", 1.0, "2023-12-05"), ("t1", 1.0, "2023-12-05"), ("t1", 2.0, "2024-02-01"), ("t2", 3.0, "2024-01-10"),
         ("t3", 4.0, "2024-03-01")], "TransactionId string, Amount double, landed string",
    ).withColumn("received_at", F.to_timestamp("landed"))
    known = versions_at(log, DATES).select(F.month("snapshot"), "TransactionId", "Amount").collect()
    # A version that lands at a date isn't known at that date; a copy counts once.
    assert sorted(map(tuple, known)) == [(1, "t1", 1.0), (2, "t1", 1.0), (2, "t2", 3.0), (3, "t1", 2.0), (3, "t2", 3.0)]


def test_medians_by_snapshot(spark):
    rows = [(1, 1.0), (1, 1.0), (1, 4.0), (1, 6.0), (1, None), (1, math.inf), (2, 5.0), (2, 5.0), (2, 9.0), (3, None)]
    found = medians_by_snapshot(spark.createDataFrame(rows, "snapshot int, x double"), ["x"]).collect()
    assert {r.snapshot: r.medians["x"] for r in found} == {1: 2.5, 2: 5.0}


def test_csv_folder_reads_each_file_by_its_header(spark, scratch):
    files = {"a.csv": "﻿TransactionId,Amount\r\nt1,1.5\r\n\r\nTransactionId,Amount\r\n",
             "b.csv": 'Amount,Note,TransactionId\n2,"x, ""y""",t2\n', "c.csv": "TransactionId,Amount\n", "d.csv": ""}
    for name, text in files.items():
        with open(f"{scratch}/{name}", "w", encoding="utf-8", newline="") as out:
            out.write(text)
    read = lambda path: sorted(map(tuple, read_csv_folder(spark, path).select("file_name", "TransactionId", "Amount").collect()))
    # A header that is repeated further down is a line like any other.
    assert read(scratch) == [("a.csv", "TransactionId", None), ("a.csv", "t1", 1.5), ("b.csv", "t2", 2.0)]
    assert read(f"{scratch}/b.csv") == [("b.csv", "t2", 2.0)]
