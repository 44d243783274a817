"""Land CSV export files into the transaction table, with a quarantine.

Lines are validated and appended to a line ledger, in which good and quarantined lines
have folders of their own; the current transaction table is the newest good line per TransactionId
(latest landing, then highest drop id, then highest line number).  Because
that pick depends only on the lines and not on the order or grouping in
which they arrived, running file by file, restarting in between, or
streaming in any micro-batches all end in the same table and quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditflow.functions.timestamps import parse_timestamp
from creditflow.operators.dedup import latest_versions
from creditflow.sources.csv_drops import TRANSACTION_FIELDS, file_lines, parse_lines

TABLE_COLUMNS = [
    "TransactionId", "BatchId", "AccountId", "CustomerId", "ProviderId", "ProductCategory", "ChannelId",
    "Amount", "Value", "event_time", "PricingStrategy", "FraudResult", "drop_id", "landed_at",
]
QUARANTINE_COLUMNS = ["drop_id", "line_no", "reason"]

# Quarantine reasons, checked in this order; the first that applies is recorded.
REASONS = ["too_few_fields", "missing_transaction_id", "missing_customer_id", "missing_amount", "bad_time"]


def _reason() -> Column:
    checks = [
        F.col("n_fields") < F.col("n_header"),
        F.col("TransactionId").isNull(),
        F.col("CustomerId").isNull(),
        F.col("Amount").isNull(),
        F.col("event_time").isNull(),
    ]
    expr = None
    for cond, code in zip(checks, REASONS):
        expr = F.when(cond, code) if expr is None else expr.when(cond, code)
    return expr


def validated_lines(files: DataFrame) -> DataFrame:
    """Every data line of the files, typed, with event_time and a NULL or error ``reason``."""
    lines = parse_lines(file_lines(files))
    lines = lines.withColumn("event_time", parse_timestamp(F.col("TransactionStartTime")))
    return lines.withColumn("reason", _reason()).select(
        "drop_id", "line_no", "landed_at", *[n for n, _ in TRANSACTION_FIELDS], "event_time", "reason",
        F.when(F.col("reason").isNull(), "good").otherwise("quarantined").alias("status"))


def current_table(lines: DataFrame) -> DataFrame:
    """Newest good line per TransactionId."""
    good = lines.where(F.col("status") == "good")
    newest = latest_versions(good, "TransactionId",
                             [F.col("landed_at").desc(), F.col("drop_id").desc(), F.col("line_no").desc()])
    return newest.select(*TABLE_COLUMNS)


def quarantine(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("status") == "quarantined").select(*QUARANTINE_COLUMNS)


class LineLedger:
    """Append-only ledger of validated lines under one folder.

    ``ingest`` appends the lines of files not yet in the ledger, each run in
    its own new sub-folder, so re-running a landing adds nothing and a failed
    run leaves no committed part behind.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _has_lines(self) -> bool:
        from pyspark.errors import AnalysisException

        try:
            self.lines()
            return True
        except AnalysisException:
            return False

    def lines(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/lines")

    def ingest(self, files: DataFrame) -> None:
        """Validate the files that are not yet in the ledger and append their lines."""
        import uuid

        new = files
        if self._has_lines():
            seen = self.lines().select("drop_id").distinct()
            new = files.join(seen, "drop_id", "left_anti")
        validated_lines(new).write.partitionBy("status").parquet(f"{self.root}/lines/run={uuid.uuid4().hex}")

    def table(self) -> DataFrame:
        return current_table(self.lines())

    def quarantine(self) -> DataFrame:
        return quarantine(self.lines())
