"""CSV landing: parsing, quarantine, newest version, merge and incremental runs."""

import datetime as dt
import glob

from pyspark.sql import functions as F

from creditflow.plans.ingest import LineLedger, current_table, quarantine, validated_lines
from creditflow.sources.csv_drops import read_transactions_csv

HEADER = "TransactionId,BatchId,AccountId,CustomerId,ProviderId,ProductCategory,ChannelId,Amount,Value,TransactionStartTime,PricingStrategy,FraudResult"
REORDERED = "CustomerId,TransactionId,Amount,TransactionStartTime,Remarks,BatchId,AccountId,ProviderId,ChannelId,Value,PricingStrategy,FraudResult"

# Made-up export files: BOM + CRLF, quoted comma, reordered columns with a
# remark, junk amounts, a short line, a bad time, a header-only file, and a
# later file that re-sends T1 with a new amount.
FILES = [
    (1, "a.csv", dt.datetime(2025, 1, 1), "﻿" + HEADER + "\r\n"
     + 'T1,B1,A1,C1,PV-1,"tv, movies",CH-1,10.50,11,2025-01-01T10:00:00Z,2,0\r\n'
     + "T2,B1,A1,C1,PV-1,airtime,CH-1,n/a,5,2025-01-01T10:00:00Z,2,0\r\n"
     + "T3,B1,A1,C1,PV-1,airtime,CH-1,1,250.00,5\r\n\r\n"),
    (2, "b.csv", dt.datetime(2025, 1, 2), REORDERED + "\n"
     + 'C2,T4,-7,2025-01-02 09:00:00,"said ""hi"", twice",B2,A2,PV-2,CH-2,7,4,1\n'
     + "C2,T5,3,31/12/2024 10:00,,B2,A2,PV-2,CH-2,3,4,0"),
    (3, "c.csv", dt.datetime(2025, 1, 3), HEADER + "\n"),
    (4, "d.csv", dt.datetime(2025, 1, 4), HEADER + "\n" + "T1,B1,A1,C1,PV-1,tv,CH-1,12.00,12,2025-01-01T10:00:00Z,2,0\n"),
]


def files(spark, subset=None):
    rows = [f for f in FILES if subset is None or f[0] in subset]
    return spark.createDataFrame(rows, "drop_id bigint, file_name string, landed_at timestamp, content string")


def test_parse(spark):
    rows = {(r["drop_id"], r["line_no"]): r for r in read_transactions_csv(files(spark)).collect()}
    assert set(rows) == {(1, 1), (1, 2), (1, 3), (2, 1), (2, 2), (4, 1)}
    assert rows[(1, 1)]["ProductCategory"] == "tv, movies" and rows[(1, 1)]["Amount"] == 10.5
    assert rows[(1, 2)]["Amount"] is None and rows[(1, 3)]["Value"] is None
    assert rows[(2, 1)]["TransactionId"] == "T4" and rows[(2, 1)]["Amount"] == -7.0
    assert rows[(2, 1)]["ProductCategory"] is None and rows[(2, 1)]["FraudResult"] == 1


def test_quarantine_and_newest(spark):
    lines = validated_lines(files(spark))
    q = {(r["drop_id"], r["line_no"]): r["reason"] for r in quarantine(lines).collect()}
    assert q == {(1, 2): "missing_amount", (1, 3): "too_few_fields", (2, 2): "bad_time"}
    table = {r["TransactionId"]: r for r in current_table(lines).collect()}
    assert set(table) == {"T1", "T4"}
    assert table["T1"]["Amount"] == 12.0 and table["T1"]["drop_id"] == 4
    assert table["T4"]["event_time"] == dt.datetime(2025, 1, 2, 9, 0)


def test_incremental_equals_full(spark, scratch):
    full = LineLedger(spark, f"{scratch}/full")
    full.ingest(files(spark))
    inc = LineLedger(spark, f"{scratch}/inc")
    for i in (1, 2, 3, 4):
        inc.ingest(files(spark, {i}))
    inc.ingest(files(spark, {2, 4}))  # a repeated landing adds nothing
    assert sorted(map(tuple, full.table().collect())) == sorted(map(tuple, inc.table().collect()))
    assert sorted(map(tuple, full.quarantine().collect())) == sorted(map(tuple, inc.quarantine().collect()))


def test_quarantine_has_its_own_folder(spark, scratch):
    ledger = LineLedger(spark, scratch)
    ledger.ingest(files(spark))
    folders = glob.glob(f"{scratch}/lines/run=*/status=quarantined")
    assert len(folders) == 1 and spark.read.parquet(folders[0]).count() == ledger.quarantine().count() == 3
