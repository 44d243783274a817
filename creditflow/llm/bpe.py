"""Byte-level BPE encoding and decoding of whole tables.

The corpus decides which words are worth a place in a lexicon: its most frequent ones are
encoded once, compiled into a transducer and sent to every executor as one file, which Python
workers map into memory.  Words that the lexicon lacks are merged by the tokenizer's own rules, so the
ids are the same with any lexicon.
"""

from __future__ import annotations

import os
import uuid
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditflow.llm.lexicon import Lexicon, compile_lexicon
from creditflow.llm.pieces import LONGEST_KEPT, PieceEncoder, rank_merger, special_texts, split_pieces, token_bytes
from creditflow.llm.storage import materialize

#: Words in the lexicon.  They cover most of a text; the rest is merged.
LEXICON_WORDS = 50_000
#: Characters of text whose words are counted together, which bounds the counter's size.
_COUNTED_AT_ONCE = 32_000_000


def _counts(tokenizer: str, kept: int = 300_000):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        special, seen, size = special_texts(tokenizer), Counter(), 0

        def flush() -> pa.RecordBatch:
            rows = [(word, n) for word, n in seen.items() if len(word) <= LONGEST_KEPT]
            seen.clear()
            return pa.record_batch([pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.int64())],
                                   ["word", "n"])

        for batch in batches:
            for text in batch.column("text"):
                text = text.as_py() or ""
                seen.update(split_pieces(text, special))
                size += len(text)
                if len(seen) > kept or size > _COUNTED_AT_ONCE:
                    yield flush()
                    size = 0
        yield flush()

    return count


def frequent_words(docs: DataFrame, tokenizer: str, text_col: str = "text", words: int = LEXICON_WORDS) -> list[str]:
    """The most frequent words of all texts, with the space before them: at most ``words``, each seen twice or more.

    The words are never ranked: how many words there are of each rounded count tells
    which counts fit, and only the words with these reach the driver.
    """
    counted = (docs.select(F.col(text_col).cast("string").alias("text")).mapInArrow(_counts(tokenizer), "word string, n long")
               .groupBy("word").agg(F.sum("n").alias("n")).where("n > 1"))
    counted = materialize(counted.select("word", F.floor(F.log2("n") * 64).cast("int").alias("size")))
    total, least = 0, None
    for row in sorted(counted.groupBy("size").count().collect(), reverse=True):
        total += row["count"]
        if total > words:
            break
        least = row["size"]
    return [] if least is None else [row.word for row in counted.where(F.col("size") >= least).collect()]


def ship_lexicon(docs: DataFrame, tokenizer: str, words: list[str]) -> str:
    """Compile a lexicon and give it to every executor; returns the name of its file."""
    merge = rank_merger(tokenizer)
    content = compile_lexicon({w.encode(): np.frombuffer(merge(w), "<u4") for w in words})
    name = f"lexicon-{uuid.uuid4().hex}.bin"
    folder = os.path.join(SparkFiles.getRootDirectory(), "compiled")  # Spark clears it with the application
    os.makedirs(folder, exist_ok=True)
    content.tofile(os.path.join(folder, name))
    docs.sparkSession.sparkContext.addFile(os.path.join(folder, name))
    return name


@lru_cache(maxsize=2)
def _encoder(tokenizer: str, lexicon_file: str) -> PieceEncoder:
    """Look pieces up in the lexicon and merge the rest; a Python worker keeps this over its tasks."""
    lexicon, merge = Lexicon.open(SparkFiles.get(lexicon_file)), rank_merger(tokenizer)

    def encode_new(pieces: list[str]) -> list[bytes]:
        ranks = lexicon.ranks([p.encode() for p in pieces]).tolist()
        return [lexicon.ids(rank) if rank >= 0 else merge(p) for p, rank in zip(pieces, ranks)]

    return PieceEncoder(encode_new, special_texts(tokenizer))


def _encode(tokenizer: str, lexicon_file: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(tokenizer, lexicon_file)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                ids = list(encode(t.as_py() or "" for t in part.column("text")))
                ends = np.cumsum([0, *(len(i) // 4 for i in ids)]).astype(np.int64)
                values = pa.array(np.frombuffer(b"".join(ids), "<i4"))
                lists = pa.LargeListArray.from_arrays(pa.array(ends), values).cast(pa.list_(pa.int32()))
                yield pa.record_batch([part.column("doc_id"), lists], ["doc_id", "ids"])

    return run


def encode_texts(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                 words: int = LEXICON_WORDS) -> DataFrame:
    """The id and ``ids``, the token ids of each whole text.

    ``tokenizer`` is the path of a byte-level BPE tokenizer's JSON file on every
    machine.  No special tokens are added; those that stand in a text
    are encoded as such.  A null or empty text has no ids.  Repeated rows come back
    repeated, and other columns are ignored.
    """
    lexicon_file = ship_lexicon(docs, tokenizer, frequent_words(docs, tokenizer, text_col, words))
    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
            .mapInArrow(_encode(tokenizer, lexicon_file), f"doc_id {kind}, ids array<int>")
            .withColumnRenamed("doc_id", id_col))


def _decode(tokenizer: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = token_bytes(tokenizer)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids = part.column("ids")
                ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(ids), 0).to_pylist()]).tolist()
                tokens = list(map(table.__getitem__, ids.flatten().to_numpy().tolist()))
                texts = [b"".join(tokens[a:b]).decode("utf-8", "replace") for a, b in zip(ends, ends[1:])]
                yield pa.record_batch([part.column("doc_id"), part.column("ids"), pa.array(texts, pa.string())],
                                      ["doc_id", "ids", "text"])

    return run


def decode_ids(encoded: DataFrame, tokenizer: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """The id, the ids and ``text``, what they spell; special tokens are spelled out.

    Bytes that aren't valid UTF-8 become replacement characters.  Null ids spell an empty text.
    """
    kind = encoded.schema[id_col].dataType.simpleString()
    return (encoded.select(F.col(id_col).alias("doc_id"), F.col(ids_col).alias("ids"))
            .mapInArrow(_decode(tokenizer), f"doc_id {kind}, ids array<int>, text string")
            .withColumnRenamed("doc_id", id_col).withColumnRenamed("ids", ids_col))
