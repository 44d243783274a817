"""Exact duplicate detection with a compressed fingerprint exchange.

Every partition fingerprints its texts, and sends each owner of a hash range
one sorted, Golomb-Rice coded list of the fingerprints it saw.  An owner finds
fingerprints that occur more than once and answers each partition with a
bitmap.  Only the texts marked in these bitmaps are moved and compared byte by
byte, so a false alarm of the short fingerprints costs time, never a wrong
result.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditflow.llm.storage import materialize, with_row_key

#: ASCII white space, which does not count when texts are compared.
IGNORED = " \t\n\x0b\f\r"
#: Fingerprint bits beyond log2 of the row count: one row in 2**SPARE_BITS is a false suspect.
SPARE_BITS = 12

_PRINTS = "block int, doc_id {id}, n_chars long, digest binary"


def golomb_encode(values: np.ndarray, parameter: int) -> bytes:
    """Code ascending, distinct unsigned integers as gaps: unary quotients, then remainders."""
    gaps = np.diff(values, prepend=np.uint64(0)).astype(np.uint64)
    quotients = (gaps >> np.uint64(parameter)).astype(np.int64)
    unary = np.zeros(int(quotients.sum()) + len(gaps), np.uint8)
    unary[np.cumsum(quotients + 1) - 1] = 1
    shifts = np.arange(parameter, dtype=np.uint64)
    remainders = ((gaps[:, None] >> shifts) & np.uint64(1)).astype(np.uint8)
    return np.packbits(unary).tobytes() + np.packbits(remainders).tobytes()


def golomb_decode(code: bytes, count: int, parameter: int) -> np.ndarray:
    """Inverse of ``golomb_encode``."""
    packed = np.frombuffer(code, np.uint8)
    tail = (count * parameter + 7) // 8
    stops = np.flatnonzero(np.unpackbits(packed[: len(packed) - tail]))[:count]
    gaps = (np.diff(stops, prepend=-1) - 1).astype(np.uint64) << np.uint64(parameter)
    bits = np.unpackbits(packed[len(packed) - tail :])[: count * parameter].reshape(count, parameter)
    for shift in range(parameter):
        gaps |= bits[:, shift].astype(np.uint64) << np.uint64(shift)
    return np.cumsum(gaps, dtype=np.uint64)


def _fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    block = TaskContext.get().partitionId()
    ignored = IGNORED.encode()
    for batch in batches:
        texts = batch.column("text").cast(pa.binary())
        digests = [hashlib.sha256((t.as_py() or b"").translate(None, ignored)).digest() for t in texts]
        yield pa.record_batch(
            [pa.array([block] * len(digests), pa.int32()), batch.column("doc_id"), batch.column("n_chars"),
             pa.array(digests, pa.binary())], ["block", "doc_id", "n_chars", "digest"])


def _shorten(digests: pa.Array, bits: int) -> np.ndarray:
    """The leading ``bits`` of every digest as unsigned integers."""
    whole = np.frombuffer(b"".join(d[:8] for d in digests.to_pylist()), ">u8").astype(np.uint64)
    return whole >> np.uint64(64 - bits)


def _owner(prints: np.ndarray, bits: int, owners: int) -> np.ndarray:
    """Owners hold equal, consecutive ranges of the leading fingerprint bits."""
    top = min(bits, 32)
    return ((prints >> np.uint64(bits - top)) * np.uint64(owners)) >> np.uint64(top)


def _sender(bits: int, owners: int):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, block = [], None
        for batch in batches:
            if batch.num_rows:
                block = batch.column("block")[0].as_py()
                parts.append(_shorten(batch.column("digest"), bits))
        if not parts:
            return
        prints, counts = np.unique(np.concatenate(parts), return_counts=True)
        rows = []
        owner = _owner(prints, bits, owners)
        starts = np.flatnonzero(np.diff(owner, prepend=owner[0] + np.uint64(1)))
        for lo, hi in zip(starts, [*starts[1:], len(prints)]):
            mine = prints[lo:hi]
            parameter = max(0, int(math.log2(max(1, int(mine[-1] - mine[0]) // len(mine)))))
            base = int(mine[0])
            rows.append((int(owner[lo]), block, base, len(mine), parameter,
                         golomb_encode(mine - np.uint64(base), parameter),
                         np.packbits(counts[lo:hi] > 1).tobytes()))
        names = ["owner", "block", "base", "n", "parameter", "code", "repeated"]
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), [
            pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.binary()])], names)

    return send


_SENT = "owner int, block int, base long, n int, parameter int, code binary, repeated binary"


def _find_repeated(lists: pa.Table) -> pa.Table:
    """At an owner: answer every sender with a bitmap over its list of fingerprints."""
    rows = lists.to_pylist()
    values = [golomb_decode(r["code"], r["n"], r["parameter"]) + np.uint64(r["base"]) for r in rows]
    marks = [np.unpackbits(np.frombuffer(r["repeated"], np.uint8))[: r["n"]].astype(bool) for r in rows]
    together = np.sort(np.concatenate(values))
    shared = np.unique(together[1:][together[1:] == together[:-1]])
    answers = [np.packbits(m | np.isin(v, shared, assume_unique=True)).tobytes() for v, m in zip(values, marks)]
    return pa.table({"owner": lists.column("owner"), "block": lists.column("block"),
                     "bitmap": pa.array(answers, pa.binary())})


def _marker(bits: int, owners: int, id_type: pa.DataType):
    def mark(prints: pa.Table, answers: pa.Table) -> pa.Table:
        """Back at a sender: the documents whose fingerprint an owner marked."""
        if not prints.num_rows:
            return pa.table({"doc_id": pa.array([], id_type)})
        mine = _shorten(prints.column("digest"), bits)
        distinct, where = np.unique(mine, return_inverse=True)
        owner, flags = _owner(distinct, bits, owners), np.zeros(len(distinct), bool)
        for row in answers.to_pylist():
            at = np.flatnonzero(owner == row["owner"])
            flags[at] = np.unpackbits(np.frombuffer(row["bitmap"], np.uint8))[: len(at)]
        return pa.table({"doc_id": prints.column("doc_id").filter(pa.array(flags[where])).combine_chunks()})

    return mark


def squeezed(text: Column) -> Column:
    """A text without its ASCII white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def find_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          owners: int | None = None) -> DataFrame:
    """One row per document with the document that stands for its text.

    Texts are equal when they agree in every byte other than ASCII white space.
    Of equal texts the one with the most code points stays, then the smallest
    id.  Returns ``doc_id, keep_id, group_size, kept, text_sha256``.

    A null text counts as empty.  Rows that repeat an id are all counted in
    ``group_size`` and are kept or dropped together; a row with a null id stays
    only in a group without other ids.  An empty table gives an empty result;
    other columns are ignored.  ``owners`` is the number of hash ranges, by
    default the session's number of shuffle partitions.
    """
    spark = docs.sparkSession
    owners = owners or int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    id_type = texts.schema["doc_id"].dataType
    prints = materialize(
        texts.withColumn("n_chars", F.coalesce(F.char_length("text"), F.lit(0)).cast("long"))
        .mapInArrow(_fingerprint, _PRINTS.format(id=id_type.simpleString())))
    bits = min(63, max(8, prints.count().bit_length() + SPARE_BITS))

    answers = (prints.mapInArrow(_sender(bits, owners), _SENT)
               .groupBy("owner").applyInArrow(_find_repeated, "owner int, block int, bitmap binary"))
    arrow_id = pa.int64() if id_type.simpleString() == "bigint" else _arrow_type(id_type)
    suspects = (prints.groupBy("block").cogroup(answers.groupBy("block"))
                .applyInArrow(_marker(bits, owners, arrow_id), f"doc_id {id_type.simpleString()}").distinct())

    # Grouping by the text itself compares bytes; copies collapse before the shuffle.
    lengths = (texts.join(suspects, texts.doc_id.eqNullSafe(suspects.doc_id), "left_semi")
               .groupBy(squeezed(F.col("text")).alias("body"), F.coalesce(F.char_length("text"), F.lit(0)).alias("n"))
               .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("rows"))
               .select(F.unhex(F.sha2("body", 256)).alias("digest"), "n", "first_id", "rows"))
    groups = (lengths.groupBy("digest")
              .agg(F.max_by("first_id", F.struct(F.col("first_id").isNotNull(), F.col("n"))).alias("keep_id"),
                   F.sum("rows").alias("group_size"))
              .where("group_size > 1"))
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return (prints.join(groups, "digest", "left")
            .select("doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                    F.col("doc_id").eqNullSafe(keep).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256")))


def _arrow_type(spark_type) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(spark_type)


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each text, with all its columns: the longest, then the one with the smallest id.

    Rows are told apart even if they share an id or have none.
    """
    rows, key = with_row_key(docs, id_col, text_col)
    dropped = find_exact_duplicates(rows, key, text_col).where("not kept").select(F.col("doc_id").alias(key))
    return rows.join(dropped, key, "left_anti").select(docs.columns)
