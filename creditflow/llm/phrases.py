"""Document fingerprints from Lempel-Ziv phrases.

A compressor that has read one text shortens another the more phrases they
share.  Each document is parsed into the phrases a Lempel-Ziv dictionary would
learn from it, and its fingerprint keeps the smallest hashes of that phrase set.
Two fingerprints then estimate the overlap of the sets without the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

#: Hashes kept for each document; the standard error of a likeness is about 1/sqrt(SIZE).
SIZE = 64
_DIGITS = 10
#: An odd 64-bit number with mixed bits.
_BASE = 0x9E3779B97F4A7C15


def phrase_ends(text: str) -> list[int]:
    """Parse a text from the left and tell where its phrases end: each is the shortest one not seen before.

    Every phrase is an earlier one and one more character, so the dictionary is a tree of characters.
    What remains at the end of a text is an earlier phrase, or the beginning of one.
    """
    ends: list[int] = []
    node = root = {}
    for end, char in enumerate(text, 1):
        if char in node:
            node = node[char]
        else:
            node[char] = {}
            node = root
            ends.append(end)
    return ends


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[:1] = 1
    return np.multiply.accumulate(factors)


def phrase_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of each phrase, which depends on its characters only and not on its place.

    Sums of characters times powers of a base, all modulo 2**64, give the hash of any
    part of the text by one subtraction; dividing by the power at its start removes the place.
    """
    ends = np.array([0, *phrase_ends(text)], np.int64)
    chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64) + np.uint64(1)
    sums = np.zeros(len(chars) + 1, np.uint64)
    np.cumsum(chars * _powers(_BASE, len(chars)), out=sums[1:])
    hashes = np.diff(sums[ends]) * _powers(pow(_BASE, -1, 2**64), len(chars) + 1)[ends[:-1]]
    for _ in range(2):  # spread every bit over the whole number
        hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(_BASE)
    return hashes ^ (hashes >> np.uint64(32))


def text_fingerprint(text: str, size: int = SIZE) -> str:
    """The ``size`` smallest phrase hashes, ascending, as hex digits of equal length."""
    hashes = np.sort(phrase_hashes(text) >> np.uint64(64 - 4 * _DIGITS))
    distinct = hashes[np.diff(hashes, prepend=~hashes[:1]) != 0]
    return distinct[:size].astype(">u8").view(np.uint8).reshape(-1, 8)[:, -_DIGITS // 2:].tobytes().hex()


def add_fingerprint(docs: DataFrame, text_col: str = "text", name: str = "fingerprint", size: int = SIZE) -> DataFrame:
    """All rows and columns, with the fingerprint of the whole text as column ``name``.

    Equal texts have equal fingerprints.  A null or empty text has an empty one.
    Needs no shuffle: every row is read alone.  An input column called ``name`` is replaced.
    """
    if name == text_col:
        raise ValueError("the fingerprint needs a column of its own")
    kept = docs.drop(name)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_fingerprint(t.as_py() or "", size) for t in batch.column(text_col)]
            yield batch.append_column(name, pa.array(found, pa.string()))

    return kept.mapInArrow(run, StructType([*kept.schema.fields, StructField(name, StringType())]))


def likeness(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of common phrases of two fingerprints, from 0 to 1; two empty ones are alike.

    Of the ``size`` smallest hashes of both together, it is the part that both have.
    """
    hashes = lambda c: F.regexp_extract_all(c, F.lit(f".{{{_DIGITS}}}"), 0)
    union = F.slice(F.array_sort(F.array_union(hashes(a), hashes(b))), 1, size)
    shared = F.size(F.array_intersect(union, F.array_intersect(hashes(a), hashes(b))))
    return F.when(F.size(union) == 0, 1.0).otherwise(shared / F.size(union))
