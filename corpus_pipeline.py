"""From raw documents to token ids: quality, duplicates, mixture, encoding.

Each stage takes ``(spark, docs, data_dir)`` and returns the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditflow.llm import bpe, exact_dedup, jobs, quality, simhash
from creditflow.llm.storage import read_table
from creditflow.session import new_table_dir


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality.keep_good(docs, jobs.quality_model(spark, docs, data_dir))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Bring domains, languages and sources to their target weights; a document comes once for each epoch."""
    return jobs.mix_to_weights(docs).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document."""
    return bpe.encode_texts(docs, jobs.tokenizer_file())


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_exact_duplicates),
    ("SimHash near-dedup", drop_near_duplicates),
    ("mixing sources to target weights", mix_sources),
    ("BPE encoding and decoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written out before the next stage reads it."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = new_table_dir(spark, "corpus/" + name.lower().replace(" ", "_"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
