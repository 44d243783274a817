"""Jobs that apply the text operators to the tables of a data folder.

Each takes ``(spark, data_dir)`` and returns the result as a DataFrame.
Tokenizer files come from the folder that ``TOKENIZER_DIR`` names, the same on every machine.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditflow.llm import bpe, collocations, exact_dedup, line_dedup, manifest, mixture, quality, sharding, simhash, token_counts, token_files, url_filter
from creditflow.llm.storage import read_table
from creditflow.session import new_table_dir

URL_RULES = [
    url_filter.Rule("block", "net"),
    url_filter.Rule("allow", "example.net", "/en/"),
    url_filter.Rule("block", "example.com", "/de/"),
    url_filter.Rule("allow", "org", "/fr/"),
]

#: The one large source is a web crawl; all others are curated.
CRAWL_SOURCE = "src0"
#: Weights of the languages; all others and texts without a language share that of ``OTHER_LANGUAGES``.
OTHER_LANGUAGES = "other"
LANGUAGE_WEIGHTS = {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15, OTHER_LANGUAGES: 0.02}
#: Target weights in the tree domain / language / source. Sources share their language's part equally.
MIX_WEIGHTS = {
    "crawl": 0.4, "curated": 0.6,
    **{f"{domain}/{lang}": weight for domain in ("crawl", "curated") for lang, weight in LANGUAGE_WEIGHTS.items()},
}

SHARDS = [f"shard-{n:03d}" for n in range(256)]


#: Tokens that a model can read at once.
CONTEXT_TOKENS = 2048


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def deduplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page texts without the lines that are boilerplate of their site."""
    pages = read_table(spark, data_dir, "pages")
    return line_dedup.drop_site_boilerplate(pages, line_dedup.url_host(F.col("url")), line_dedup.html_lines(F.col("html")))


def mix_to_weights(docs: DataFrame) -> DataFrame:
    """Documents repeated or cut to the weights of ``MIX_WEIGHTS``, as many tokens as before."""
    domain = F.when(F.col("source") == CRAWL_SOURCE, "crawl").otherwise("curated")
    lang = F.when(F.col("lang").isin(*LANGUAGE_WEIGHTS), F.col("lang")).otherwise(OTHER_LANGUAGES)
    return mixture.mix_sources(docs, [domain, lang, F.col("source")], MIX_WEIGHTS, seed=17)


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents the mixture uses, and in which epochs."""
    return mix_to_weights(read_table(spark, data_dir, "documents")).select("doc_id", "lang", "source", "mix_epoch")


def _digests(encoded: DataFrame) -> DataFrame:
    """Decode ids again and sum both sides up in digests."""
    decoded = bpe.decode_ids(encoded, tokenizer_file())
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))


def encode_and_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they spell."""
    return _digests(bpe.encode_texts(read_table(spark, data_dir, "documents"), tokenizer_file()))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The document that stands for each document's text."""
    return exact_dedup.find_exact_duplicates(read_table(spark, data_dir, "documents"))


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, read these back and report each document's place and checksum."""
    path = new_table_dir(spark, "token_files")
    token_files.write_token_files(read_table(spark, data_dir, "documents"), path, tokenizer_file())
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def judge_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """A verdict for every page's url, by ``URL_RULES`` or by its host's links."""
    return url_filter.filter_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash and near-duplicate group of every document."""
    return simhash.find_near_duplicates(read_table(spark, data_dir, "documents"))


def held_out(doc_id: str = "doc_id"):
    """A fifth of the ids, which quality models never learn from."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def quality_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> quality.QualityModel:
    """A quality model of the given documents and the labels of the data folder."""
    return quality.train_quality_model(docs, read_table(spark, data_dir, "labels").where(~held_out()))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and decision for every document."""
    docs = read_table(spark, data_dir, "documents")
    scored = quality.score_quality(docs, quality_model(spark, docs, data_dir))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def place_on_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id")
    return sharding.assign_shards(docs, "doc_id", SHARDS)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is too long for a model to read at once."""
    counted = token_counts.count_tokens(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most telling phrases of each language."""
    return collocations.mine_collocations(read_table(spark, data_dir, "documents"))


def document_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """A proof for every document that it belongs to the dataset, tried on altered documents, too.

    Every seventh document, by its id's checksum, pretends to have one more character; its proof must then fail.
    """
    docs = read_table(spark, data_dir, "documents")
    altered = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    digest = lambda n_chars: manifest.leaf_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))
    leaves = docs.select("doc_id", "lang", digest(F.col("n_chars")).alias("leaf"),
                         F.when(altered, digest(F.col("n_chars") + 1)).alias("altered_leaf"))
    proofs = manifest.prove_rows(leaves, "lang", "doc_id")
    folded = manifest.fold_proof(F.coalesce("altered_leaf", "leaf"), F.col("steps"))
    return (proofs.select("doc_id", "leaf", "subroot", "root", manifest.proof_digest(F.col("steps")).alias("proof_sha256"),
                          folded.alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
