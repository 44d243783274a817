"""Streams equal batch, across micro-batches and restarts."""

import datetime as dt
import json

import pytest

from creditflow.plans.ingest import current_table, quarantine, validated_lines
from creditflow.plans.requests import score_requests
from creditflow.streaming.drops_stream import ledger_quarantine, ledger_table, start_drop_ingest

WEIGHTS = {"intercept": 2.0, "Recency_log": 0.6, "Frequency_log": -2.4}
SNAPSHOT = "2025-07-01 00:00:00"


def _requests(spark):
    # Made-up requests; r3 is delivered twice, once in a later file.
    rows = []
    for i in range(6):
        body = json.dumps({"customer_id": f"C{i % 2}", "transactions": [
            {"TransactionId": f"T{i}{j}", "CustomerId": "x", "Amount": 10 * j,
             "TransactionStartTime": f"2025-06-{10 + j:02d}T10:00:00Z"} for j in range(i)]})
        rows.append((f"r{i}", f"2025-06-20 10:0{i}:00", body))
    rows.append(("r3", "2025-06-20 10:03:00", rows[3][2]))
    return spark.createDataFrame(rows, "request_id string, received_at string, body string").selectExpr(
        "request_id", "cast(received_at as timestamp) as received_at", "body")


def test_drop_stream_equals_batch(spark, scratch):
    from tests.test_ingest import files

    src = f"{scratch}/drops"
    for i in (1, 2, 3, 4):
        files(spark, {i}).coalesce(1).write.parquet(f"{src}/f={i}")
    ledger, ckpt = f"{scratch}/ledger", f"{scratch}/ckpt"
    start_drop_ingest(spark, src, ledger, ckpt, max_files_per_trigger=1).awaitTermination()
    start_drop_ingest(spark, src, ledger, ckpt, max_files_per_trigger=1).awaitTermination()
    lines = validated_lines(files(spark))
    assert sorted(map(tuple, ledger_table(spark, ledger).collect())) == sorted(map(tuple, current_table(lines).collect()))
    assert sorted(map(tuple, ledger_quarantine(spark, ledger).collect())) == sorted(map(tuple, quarantine(lines).collect()))
