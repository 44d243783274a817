"""Token counts of whole texts, of any length, with bounded memory.

A text is encoded in chunks that overlap.  Both encodings of an overlap tell where
their tokens begin.  A place where a token begins in both, right behind white space, is a
stable boundary: the tokenizer drops white space and joins nothing across it, so the
tokens before the place are those of the left chunk and the tokens from there on those of the
right one, just as in an encoding of the whole text.  The chunks are spliced there.  An overlap without a
stable boundary is widened until it has one.

Most texts fit in one chunk.  These are counted word by word, and each worker remembers the counts of
the words that it has met.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import filterfalse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from creditflow.llm.pieces import LONGEST_KEPT, byte_letters, load_tokenizer

#: Characters of a chunk, and of the overlap that is tried first.
CHUNK, OVERLAP = 32_768, 256
#: Words whose counts a Python worker remembers.
KEPT_WORDS = 400_000
_SPACE = " \t\n\r"


def token_starts(tokenizer: Tokenizer, text: str, at: int, size: int) -> np.ndarray:
    """Where in the text the tokens of a chunk begin."""
    offsets = tokenizer.encode(text[at: at + size], add_special_tokens=False).offsets
    return np.fromiter((start for start, _ in offsets), np.int64, len(offsets)) + at


def count_in_chunks(tokenizer: Tokenizer, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """The tokens of a text, spliced from overlapping chunks.

    A text without white space has no stable boundary; its chunk then grows to the end of the text.
    """
    total, begin, end = 0, 0, chunk
    left = token_starts(tokenizer, text, 0, chunk)
    while end < len(text):
        width, stable = overlap, []
        while not len(stable) and end - width > begin:
            right = token_starts(tokenizer, text, end - width, chunk + width)
            stable = [p for p in np.intersect1d(left, right).tolist() if p > end - width and text[p - 1] in _SPACE]
            width *= 2
        if len(stable):
            splice = stable[-1]
            total += int(np.searchsorted(left, splice))
            left, begin, end = right[np.searchsorted(right, splice):], splice, end + chunk
        else:
            end += end - begin
            left = token_starts(tokenizer, text, begin, end - begin)
    return total + len(left)


class TokenCounter:
    """Counts the tokens of texts and remembers the counts of short words.

    Most words that come up only once are letters with a mark behind them.  The tokenizer takes letters in lower case
    and the mark apart from them, so such words go straight to its merges.
    """

    def __init__(self, tokenizer: Tokenizer, chunk: int = CHUNK, overlap: int = OVERLAP, kept: int = KEPT_WORDS):
        self._tokenizer, self._chunk, self._overlap, self._kept = tokenizer, chunk, overlap, kept
        self._merge, self._letters = tokenizer.model.tokenize, byte_letters()
        self._known: dict[str, int] = {}
        self._marks = {"": 0}

    def _count_letters(self, word: str) -> int | None:
        """The tokens of a word of Latin letters with or without closing marks; None for any other."""
        letters = word.rstrip(".,;:!?")
        if not letters.isalpha() or max(letters) > "\xff":
            return None
        marks = word[len(letters):]
        if marks not in self._marks:
            if len(marks) > LONGEST_KEPT:
                return None
            self._marks[marks] = len(self._tokenizer.encode(marks, add_special_tokens=False))
        spelled = letters.lower().encode().decode("latin-1").translate(self._letters)
        return len(self._merge(spelled)) + self._marks[marks]

    def __call__(self, text: str) -> int:
        if len(text) > self._chunk:
            return count_in_chunks(self._tokenizer, text, self._chunk, self._overlap)
        words = text.replace("\n", " ").split(" ")
        new = {word: self._count_letters(word) for word in set(filterfalse(self._known.__contains__, words))}
        others = [word for word, n in new.items() if n is None]
        new.update(zip(others, map(len, self._tokenizer.encode_batch_fast(others, add_special_tokens=False))))
        self._known.update(new)
        total = sum(map(self._known.__getitem__, words))
        for word in new:
            if len(word) > LONGEST_KEPT:
                del self._known[word]
        if len(self._known) > self._kept:
            self._known.clear()
        if len(self._marks) > self._kept:
            self._marks = {"": 0}
        return total


@lru_cache(maxsize=2)
def _counter(path: str, chunk: int, overlap: int) -> TokenCounter:
    return TokenCounter(load_tokenizer(path), chunk, overlap)


def _count(path: str, chunk: int, overlap: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _counter(path, chunk, overlap)
        for batch in batches:
            counts = [count(text.as_py() or "") for text in batch.column("text")]
            yield pa.record_batch([batch.column("doc_id"), batch.column("n_bytes"), pa.array(counts, pa.int64())],
                                  ["doc_id", "n_bytes", "n_tokens"])

    return run


def count_tokens(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                 chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """The id, ``n_bytes`` in UTF-8 and ``n_tokens`` of every whole text.

    ``tokenizer`` is the path, on every machine, of a JSON file of a tokenizer that drops white space.  No special tokens are
    added.  A null text counts as empty and has 0 of both.  Repeated rows and null ids come back
    as they are, an empty table gives an empty result, and other columns are ignored.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    return (docs.select(F.col(id_col).alias("doc_id"), text.alias("text"), F.octet_length(text).cast("long").alias("n_bytes"))
            .mapInArrow(_count(tokenizer, chunk, overlap), f"doc_id {kind}, n_bytes long, n_tokens long")
            .withColumnRenamed("doc_id", id_col))
