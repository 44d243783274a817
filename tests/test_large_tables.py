"""Jobs that must not gather, cache or rewrite more than they need."""

import datetime as dt

from creditflow.operators import dedup


def test_whole_rows_are_dealt_over_more_tasks_as_they_grow(spark, monkeypatch):
    monkeypatch.setattr(dedup, "ROWS_PER_TASK", 20)
    day = lambda n: dt.datetime(2025, 1, n)
    tx = spark.createDataFrame([(f"T{i % 300}", day(1 + i // 300)) for i in range(600)], "TransactionId string, received_at timestamp")
    latest = dedup.latest_transactions(dedup.deal_by_id(tx))
    assert latest.rdd.getNumPartitions() == 30
    assert sorted(map(tuple, latest.collect())) == sorted((f"T{i}", day(2)) for i in range(300))


def test_profile_report_caches_no_rows(spark, scratch, monkeypatch):
    from creditflow.jobs import profiling

    schema = ("TransactionId string, CustomerId string, ProductCategory string, Amount double, Value bigint, "
              "TransactionStartTime string, PricingStrategy int, FraudResult int")
    tx = spark.createDataFrame([(f"T{i}", f"C{i % 3}", "x", float(i), i, "2025-01-01T05:00:00Z", 2, i % 2) for i in range(9)], schema)
    tx.write.parquet(f"{scratch}/transactions.parquet")

    def no_cache(*_args, **_kwargs):
        raise AssertionError("whole rows were cached")

    monkeypatch.setattr(type(tx), "persist", no_cache)
    report = {(r["section"], r["item"], r["metric"]): r["value"] for r in profiling.eda_profile_report(spark, scratch).collect()}
    assert report["describe", "Amount", "p50"] == "4.0" and report["hourly", "5", "n"] == "9"
