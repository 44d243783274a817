"""Ingest CSV export files continuously as they land.

Parsing and validating a file is a projection of its own row, so the
stream is stateless: each micro-batch appends its validated lines to a
ledger through the exactly-once file sink.  The transaction table and the
quarantine are read from the ledger (newest good line per id), which makes
them independent of how files were grouped into micro-batches and of any
restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from creditflow.plans.ingest import current_table, quarantine, validated_lines

DROP_SCHEMA = "drop_id bigint, file_name string, landed_at timestamp, content string"


def start_drop_ingest(spark: SparkSession, source_path: str, ledger_path: str, checkpoint_path: str,
                      available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    reader = spark.readStream.schema(DROP_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = validated_lines(reader.parquet(source_path))
    writer = (lines.writeStream.format("parquet").partitionBy("status").outputMode("append")
              .option("path", f"{ledger_path}/lines").option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def ledger_table(spark: SparkSession, ledger_path: str) -> DataFrame:
    return current_table(spark.read.parquet(f"{ledger_path}/lines"))


def ledger_quarantine(spark: SparkSession, ledger_path: str) -> DataFrame:
    return quarantine(spark.read.parquet(f"{ledger_path}/lines"))
