"""Token ids in files of byte planes.

The ids of all documents follow each other in the order of the document ids.  They
are cut into blocks of a fixed number of ids; each block is transposed, so that all first bytes come
first, then all second bytes and so on, and each of these planes is compressed with zstandard by
itself.  The high planes of a small vocabulary shrink to almost nothing.

A file is a Parquet file with one row for each block, which any Parquet reader can open:

==============  ==================================================================
``shard``       number of the file's range of documents; ranges ascend
``block``       number of the block in its shard
``first``       ids of the shard before the block
``n_ids``       ids in the block
``planes``      four compressed planes, lowest byte first
``documents``   index of the documents with ids in the block: id, where its ids begin in the
                shard, and how many it has
==============  ==================================================================
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditflow.llm.pieces import rank_merger

BLOCK_IDS = 1 << 16
_WIDTH = 4


def pack_block(ids: np.ndarray, level: int = 3) -> list[bytes]:
    """Transpose unsigned 32-bit ids into byte planes and compress each."""
    planes = np.ascontiguousarray(ids.astype("<u4").view(np.uint8).reshape(-1, _WIDTH).T)
    compressor = zstandard.ZstdCompressor(level=level)
    return [compressor.compress(plane.tobytes()) for plane in planes]


def unpack_block(planes: list[bytes], n_ids: int) -> np.ndarray:
    """Inverse of ``pack_block``."""
    reader = zstandard.ZstdDecompressor()
    whole = b"".join(reader.decompress(p, max_output_size=n_ids) for p in planes)
    return np.ascontiguousarray(np.frombuffer(whole, np.uint8).reshape(_WIDTH, -1).T).view("<u4").ravel()


def _writer(tokenizer: str, end_id: int, block_ids: int, doc_type: pa.DataType):
    index = pa.list_(pa.struct([("doc_id", doc_type), ("begin", pa.int64()), ("n_tokens", pa.int64())]))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = rank_merger(tokenizer), np.array([end_id], "<u4").tobytes()
        shard, block, written = TaskContext.get().partitionId(), 0, 0
        held, size, documents = [], 0, []  # ids of whole documents that aren't written yet

        def cut(n: int) -> pa.RecordBatch:
            nonlocal held, size, documents, block, written
            whole = b"".join(held)
            ids, stop = np.frombuffer(whole[: 4 * n], "<u4"), written + n
            row = {"shard": shard, "block": block, "first": written, "n_ids": n, "planes": pack_block(ids),
                   "documents": [d for d in documents if d["begin"] < stop]}
            held, size, block, written = [whole[4 * n:]], size - n, block + 1, stop
            documents = [d for d in documents if d["begin"] + d["n_tokens"] > stop]
            return pa.record_batch([pa.array([row["shard"]], pa.int32()), pa.array([row["block"]], pa.int32()),
                                    pa.array([row["first"]], pa.int64()), pa.array([row["n_ids"]], pa.int32()),
                                    pa.array([row["planes"]], pa.list_(pa.binary())),
                                    pa.array([row["documents"]], index)], list(row))

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = encode(text.as_py() or "")
                n = len(ids) // 4 + 1
                documents.append({"doc_id": doc_id, "begin": written + size, "n_tokens": n})
                held += [ids, end]
                size += n
                while size >= block_ids:
                    yield cut(block_ids)
        if size:
            yield cut(size)

    return write


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0, id_col: str = "doc_id",
                      text_col: str = "text", block_ids: int = BLOCK_IDS) -> None:
    """Encode every whole text, end it with ``end_id`` and write the ids in ascending order of ``id_col``.

    ``tokenizer`` is the path of a tokenizer's JSON file on every machine.  No special tokens
    are added but the end.  A null text counts as empty and has the end alone; a null id comes
    first.  Rows with equal ids stay next to each other.  An empty table gives files without blocks.
    """
    from pyspark.sql.pandas.types import to_arrow_type

    kind = docs.schema[id_col].dataType
    (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(_writer(tokenizer, end_id, block_ids, to_arrow_type(kind)),
                 "shard int, block int, first long, n_ids int, planes array<binary>, "
                 f"documents array<struct<doc_id: {kind.simpleString()}, begin: long, n_tokens: long>>")
     .write.option("compression", "none").parquet(path))


def _reader(doc_type: pa.DataType):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The part of each document's ids that lies in a block."""
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack_block(row["planes"], row["n_ids"]).tobytes()
                docs, first = row["documents"], row["first"]
                parts = [ids[4 * max(0, d["begin"] - first): 4 * max(0, d["begin"] + d["n_tokens"] - first)] for d in docs]
                yield pa.record_batch(
                    [pa.array([row["shard"]] * len(docs), pa.int32()), pa.array([row["block"]] * len(docs), pa.int32()),
                     pa.array([d["doc_id"] for d in docs], doc_type), pa.array([d["begin"] for d in docs], pa.int64()),
                     pa.array([d["n_tokens"] for d in docs], pa.int64()), pa.array(parts, pa.binary())],
                    ["shard", "block", "doc_id", "begin", "n_tokens", "ids"])

    return read


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the files at ``path``: ``doc_id, start, n_tokens, ids``.

    ``start`` counts the ids of all documents before it.  ``ids`` are little-endian unsigned 32-bit
    integers.  Blocks are read alone, in any order; only the documents that
    run over the end of a block are put together in a shuffle.
    """
    from pyspark.sql.pandas.types import to_arrow_type

    blocks = spark.read.parquet(path)
    kind = blocks.schema["documents"].dataType.elementType["doc_id"].dataType
    parts = blocks.mapInArrow(_reader(to_arrow_type(kind)), f"shard int, block int, doc_id {kind.simpleString()}, "
                                                            "begin long, n_tokens long, ids binary")
    whole = F.octet_length("ids") == 4 * F.col("n_tokens")
    joined = (parts.where(~whole).groupBy("shard", "begin", "doc_id", "n_tokens")
              .agg(F.array_sort(F.collect_list(F.struct("block", "ids"))).alias("parts"))
              .select("shard", "doc_id", "begin", "n_tokens", F.unhex(F.array_join(
                  F.transform("parts", lambda p: F.hex(p["ids"])), "")).alias("ids")))
    totals = (blocks.groupBy("shard").agg(F.sum("n_ids").alias("n"))
              .withColumn("before", F.coalesce(F.sum("n").over(
                  Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))))
    return (parts.where(whole).select(joined.columns).unionByName(joined).join(totals, "shard")
            .select("doc_id", (F.col("before") + F.col("begin")).alias("start"), "n_tokens", "ids"))
