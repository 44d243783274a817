"""Collocations: phrases whose words stand together more often than chance would have it.

Frequent phrases are mined in Toivonen's way.  A sample of the texts proposes words and pairs of
words, with a lower bar than the one for all texts.  One pass over all texts then counts

- exactly, the proposed words, the proposed pairs and all longer phrases whose pairs are proposed;
- their negative border: words that weren't proposed, and pairs that weren't although both words were.

The border is large, so that its phrases are only counted in buckets by their hash.  A bucket that stays below the bar
proves that all its phrases are rare.  The others are proposed, too, and a further pass counts the phrases that
only now qualify, exactly or as border, until no bucket reaches the bar.  As every part of a frequent phrase is
frequent, nothing is missing then.

Proposals travel as a bitmap with a bit for each bucket, whose size has a fixed limit.  On a corpus too large for it
buckets fill up and more phrases are counted exactly, which changes no result.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditflow.llm.storage import materialize, written
from creditflow.llm.token_files import pack_block, unpack_block

LONGEST_PHRASE = 5
#: Share of the texts in the sample, and how far below their expected number there phrases are still proposed.
SAMPLE, SLACK = 0.25, 0.3
#: Buckets at most; a bitmap of them takes 32 MB.
MOST_BUCKETS = 1 << 28
#: Buckets whose counts are added up together.
SLICE = 1 << 21
#: Words that are counted together; their phrases fit in a Python worker's memory.
_AT_ONCE = 2_000_000

_ENDS = b".,;:!?\n\x0b\x0c\r"
_CLEAN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ" + _ENDS, b"abcdefghijklmnopqrstuvwxyz" + b"\xff" * len(_ENDS))
_COUNTS = "lang string, size int, phrase string, n long, slice int, gaps array<binary>, counts array<binary>"
_SCHEMA = pa.schema([("lang", pa.string()), ("size", pa.int32()), ("phrase", pa.string()), ("n", pa.int64()), ("slice", pa.int32()),
                     ("gaps", pa.list_(pa.binary())), ("counts", pa.list_(pa.binary()))])


def phrase_runs(text: bytes, most: int = 4_000_000) -> Iterator[list[bytes]]:
    """Lower-case words of a UTF-8 text, with ``\xff``, which no text holds, wherever a phrase must end.

    A very long text comes in several lists, cut where phrases end anyway.
    """
    text, begin = text.translate(_CLEAN), 0
    while begin < len(text):
        end = text.find(b"\xff", begin + most) + 1 or len(text)
        yield text[begin:end].replace(b"\xff", b" \xff ").split() + [b"\xff"]
        begin = end


def _turn(values: np.ndarray, bits: int) -> np.ndarray:
    return (values << np.uint64(bits)) | (values >> np.uint64(64 - bits))


class Buckets:
    """Gives every word and pair of words of a language its bucket, and tells whether that is proposed."""

    def __init__(self, bitmap: np.ndarray):
        self._bitmap, self._mask = bitmap, np.uint64(8 * len(bitmap) - 1)

    def place(self, lang: int, first: np.ndarray, second: np.ndarray | None = None) -> np.ndarray:
        return (first ^ np.uint64(lang) if second is None else _turn(first, 21) ^ second ^ np.uint64(lang)) & self._mask

    def proposed(self, places: np.ndarray) -> np.ndarray:
        return self._bitmap[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8) & np.uint8(1) == 1


def _bucket_rows(places: list[np.ndarray]) -> pa.RecordBatch:
    """How often each bucket occurs, a compressed row for each slice of them."""
    found, n = np.unique(np.concatenate(places).astype(np.uint32), return_counts=True)
    edges = np.searchsorted(found, np.arange(0, (int(found[-1]) // SLICE + 2) * SLICE, SLICE) if len(found) else [])
    rows = [(at, b - a, pack_block(np.diff(found[a:b] % SLICE, prepend=np.uint32(0))), pack_block(n[a:b]))
            for at, (a, b) in enumerate(zip(edges, edges[1:])) if b > a]
    nothing = [None] * len(rows)
    at, size, gaps, counts = zip(*rows) if rows else ((), (), (), ())
    return pa.record_batch([nothing, size, nothing, nothing, at, gaps, counts], schema=_SCHEMA)


class _Texts:
    """The words of some texts in one language, as numbers."""

    def __init__(self, lang: str):
        self.lang, self.numbers, self.parts = lang, defaultdict(count().__next__), []
        self.numbers[b"\xff"]

    def add(self, words: list[bytes]) -> int:
        self.parts.append(np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words)))
        return len(words)

    def _encode(self, buckets: Buckets) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
        """All words in their order, and the hash and the bucket of each distinct one."""
        hashes = np.array([xxhash.xxh64_intdigest(w) for w in self.numbers], np.uint64)
        lang = xxhash.xxh64_intdigest(self.lang.encode(), 1)
        return np.concatenate(self.parts), hashes, buckets.place(lang, hashes), lang

    def propose(self, border: list[np.ndarray], buckets: Buckets, *_) -> Iterator[pa.RecordBatch]:
        """Add the buckets of all words and pairs to ``border``."""
        text, hashes, words, lang = self._encode(buckets)
        at = np.flatnonzero((text[:-1] > 0) & (text[1:] > 0))
        border += [words[text[text > 0]], buckets.place(lang, hashes[text[at]], hashes[text[at + 1]])]
        yield from ()

    def count(self, border: list[np.ndarray], now: Buckets, before: Buckets | None, longest: int) -> Iterator[pa.RecordBatch]:
        """Count the phrases that qualify by the proposals ``now`` and did not by those ``before``.

        The buckets of the phrases that are only border go to ``border``.
        """
        text, hashes, words, lang = self._encode(now)
        spelled = pa.array(list(self.numbers), pa.binary())

        def rows(phrases: list[np.ndarray], n: np.ndarray) -> pa.RecordBatch:
            parts = [spelled.take(pa.array(numbers)) for numbers in phrases]
            joined = pc.binary_join_element_wise(*parts, b" ") if parts else pa.array([b""] * len(n))
            nothing = [None] * len(n)
            return pa.record_batch([pa.array([self.lang] * len(n), pa.string()), pa.array([len(parts)] * len(n), pa.int32()),
                                    joined.cast(pa.string()), pa.array(n, pa.int64()), *[pa.array(nothing, t) for t in _SCHEMA.types[4:]]],
                                   schema=_SCHEMA)

        def qualifying(by: Buckets | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            """Which words are proposed, where two of them follow each other, and where these are a proposed pair, too."""
            known = np.zeros(len(words), bool) if by is None else by.proposed(words)
            known[0] = False  # the end of a phrase
            both = known[text[:-1]] & known[text[1:]]
            linked, at = both.copy(), np.flatnonzero(both)
            if len(at):
                linked[at] = by.proposed(by.place(lang, hashes[text[at]], hashes[text[at + 1]]))
            return known, both, linked

        known, both, linked = qualifying(now)
        was_known, was_both, was_linked = qualifying(before)
        found, n = np.unique(text, return_counts=True)
        new = (known & ~was_known)[found]
        yield rows([found[new]], n[new])
        if before is None:
            yield rows([], np.array([n[found > 0].sum()]))
            border.append(words[text[~known[text] & (text > 0)]])
        at = np.flatnonzero(both & ~linked & ~was_both)
        border.append(now.place(lang, hashes[text[at]], hashes[text[at + 1]]))

        names, run, was_run = text, linked, was_linked
        for size in range(2, longest + 1):
            # Each phrase is named after the phrase that it begins with and its last word.
            at = np.flatnonzero(run)
            _, first, name, n = np.unique(names[at] << 32 | text[at + size - 1], True, True, True)
            names = np.zeros(len(text), np.int64)
            names[at] = name
            new = ~was_run[at[first]]
            yield rows([text[at[first[new]] + i] for i in range(size)], n[new])
            run, was_run = run[:-1] & linked[size - 1:], was_run[:-1] & was_linked[size - 1:]


def _counter(step, now, before, longest: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets = Buckets(now.value), before and Buckets(before.value)
        texts: dict[str, _Texts] = {}

        def flush() -> Iterator[pa.RecordBatch]:
            border = [np.empty(0, np.uint64)]
            for held in texts.values():
                yield from step(held, border, *buckets, longest)
            texts.clear()
            yield _bucket_rows(border)

        size = 0
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
                for words in phrase_runs(text.as_py()):
                    if lang not in texts:
                        texts[lang] = _Texts(lang)
                    size += texts[lang].add(words)
                    if size > _AT_ONCE:
                        yield from flush()
                        size = 0
        yield from flush()

    return run


def _full_buckets(least: int):
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Bits of the buckets that reach the bar.  Rows come slice by slice, so that one slice is held at a time."""
        here, total = None, np.zeros(SLICE, np.int64)

        def full() -> pa.RecordBatch:
            return pa.record_batch([pa.array([here], pa.int32()), pa.array([np.packbits(total >= least, bitorder="little").tobytes()])],
                                   ["slice", "bits"])

        for batch in batches:
            for row in batch.to_pylist():
                if row["slice"] != here:
                    if here is not None and (total >= least).any():
                        yield full()
                    here, total = row["slice"], np.zeros(SLICE, np.int64)
                gaps, counts = (unpack_block(row[c], row["size"]).astype(np.int64) for c in ("gaps", "counts"))
                np.add.at(total, np.cumsum(gaps), counts)
        if here is not None and (total >= least).any():
            yield full()

    return add_up


def _add_full_buckets(counted: DataFrame, least: int, bitmap: np.ndarray) -> np.ndarray | None:
    """The bitmap with the buckets that reach the bar; None if none does."""
    full = (counted.where("slice is not null").select("slice", "size", "gaps", "counts").repartition("slice")
            .sortWithinPartitions("slice").mapInArrow(_full_buckets(least), "slice int, bits binary").toArrow().to_pylist())
    more = bitmap.copy()
    for row in full:
        begin = row["slice"] * SLICE // 8
        more[begin: begin + SLICE // 8] |= np.frombuffer(row["bits"], np.uint8)
    return more if full else None


def frequent_phrases(docs: DataFrame, least: int = 100, lang_col: str = "lang", text_col: str = "text",
                     longest: int = LONGEST_PHRASE, sample: float = SAMPLE, slack: float = SLACK, seed: int = 11) -> DataFrame:
    """All phrases of up to ``longest`` words that occur ``least`` times or more in a language: ``lang, size, phrase, n``.

    The row of size 0 holds the number of all words of the language.  Occurrences may overlap.  ``sample`` and
    ``slack`` decide how much work the mining takes, never its result.
    """
    share = docs.sparkSession.sparkContext.broadcast
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"),
                        F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bitmap = np.zeros(min(MOST_BUCKETS, max(SLICE, 1 << (size // 8).bit_length())) // 8, np.uint8)

    proposed = texts.sample(sample, seed).mapInArrow(_counter(_Texts.propose, share(bitmap), None, longest), _COUNTS)
    bitmap = _add_full_buckets(proposed, max(1, int(least * sample * slack)), bitmap)
    frequent, before, now = None, None, share(np.zeros(SLICE // 8, np.uint8) if bitmap is None else bitmap)
    while True:
        counted = materialize(texts.mapInArrow(_counter(_Texts.count, now, before, longest), _COUNTS))
        found = (counted.where("slice is null").groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n"))
                 .where(F.col("n") >= least))
        frequent = found if frequent is None else frequent.unionByName(found)
        more = _add_full_buckets(counted, least, now.value)
        if more is None:
            return frequent
        before, now = now, share(more)


def mine_collocations(docs: DataFrame, least: int = 100, top: int = 2000, lang_col: str = "lang", text_col: str = "text",
                      **mining) -> DataFrame:
    """The ``top`` phrases of each language by how much oftener they occur than their parts would by chance.

    Texts are taken in lower case (A-Z) and cut into phrases at ``.,;:!?`` and line ends, and these into words at
    spaces and tabs.  A phrase of 2 to 5 words that occurs ``a >= least`` times is cut in two where that gives the
    lowest score ``floor(1000 a n / (l r))``: ``n`` counts the language's words, ``l`` and ``r`` the occurrences of the two
    parts.  On a tie the first cut counts.  A phrase inside a longer one that occurs as often is left out.

    Returns ``lang, rank, phrase, a, l, r, n, score``.  Null texts count as empty, null languages as ``und``;
    repeated rows count again, an empty table gives an empty result, and other columns are ignored.
    """
    frequent = materialize(frequent_phrases(docs, least, lang_col, text_col, **mining))
    phrases = frequent.where("size > 0").select("lang", "phrase", "n")
    long = frequent.where("size > 1").withColumn("words", F.split("phrase", " "))
    cuts = long.select("lang", "phrase", "n", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"), "words", "size").select(
        "lang", "phrase", F.col("n").alias("a"), "cut", F.array_join(F.slice("words", 1, F.col("cut")), " ").alias("first"),
        F.array_join(F.slice("words", F.col("cut") + 1, F.col("size") - F.col("cut")), " ").alias("rest"))
    exact = lambda name: F.col(name).cast("decimal(18,0)")
    scored = (cuts.join(phrases.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
              .join(phrases.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
              .join(written(frequent.where("size = 0").select("lang", "n"), "words_by_language"), "lang")
              .withColumn("top", (exact("a") * exact("n") * F.lit(1000)).cast("decimal(38,0)"))
              .withColumn("bottom", (exact("l") * exact("r")).cast("decimal(38,0)"))
              .withColumn("score", F.expr("top div bottom")))
    best = (scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "cut", "a", "l", "r", "n")).alias("best"))
            .select("lang", "phrase", "best.*"))

    starts = F.sequence(F.lit(1), F.col("size") - 1)
    inner = F.flatten(F.transform(starts, lambda start: F.transform(
        F.sequence(F.lit(2), F.col("size") - 1), lambda width: F.struct(start.alias("start"), width.alias("width")))))
    inside = (long.where("size > 2").select("lang", "n", "words", "size", F.explode(inner).alias("part"))
              .where("part.start + part.width <= size + 1")
              .groupBy("lang", F.array_join(F.slice("words", F.col("part.start"), F.col("part.width")), " ").alias("phrase"))
              .agg(F.max("n").alias("longer")))
    left = best.join(inside, ["lang", "phrase"], "left").where("longer is null or longer < a")

    # Ranked in parts first, so that no task sees all phrases of a language.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    parts = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(256))).orderBy(*order)
    finalists = left.withColumn("rank", F.row_number().over(parts)).where(F.col("rank") <= top)
    ranked = finalists.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return ranked.where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
