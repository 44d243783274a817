"""Quality classifier on random-indexing word vectors.

Every word has a fixed sparse index vector of a few random +1 and -1.  A word's
vector is the sum of the index vectors of its neighbours over the whole corpus, so
words used alike get similar vectors.  A document is the mean of its words' vectors,
and a small two-layer network turns that into a probability, which a temperature
fitted on rows it wasn't trained on calibrates.

Words share ``BUCKETS`` rows of the vector table by hash: the table has the same size for
any corpus and can be sent to every executor.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS, DIMENSIONS, NONZERO, WINDOW = 8192, 64, 2, 2
#: Most labelled rows that a model is fitted on; those with the smallest id hashes are taken.
SAMPLE_ROWS = 20_000

#: Words, and runs of signs, which count as words too.
_WORD = re.compile(r"\w+|[^\w\s]+")


class _Buckets(dict):
    """Table row of each word, worked out once."""

    def __missing__(self, word: str) -> int:
        if len(self) > 500_000:
            self.clear()
        self[word] = bucket = zlib.crc32(word.encode()) % BUCKETS
        return bucket


_buckets = _Buckets()


def _word_rows(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Table rows of the words of some texts in one array, and the number of words of each."""
    for at in range(0, len(texts), 500):
        rows = [np.fromiter(map(_buckets.__getitem__, _WORD.findall(t.as_py() or "")), np.int32)
                for t in texts[at: at + 500]]
        yield np.concatenate(rows), np.array([len(r) for r in rows])


def index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Positions and signs of the nonzero elements of each bucket's index vector."""
    random = np.random.default_rng(7)
    return random.integers(0, DIMENSIONS, (BUCKETS, NONZERO)), random.choice([-1.0, 1.0], (BUCKETS, NONZERO))


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the neighbours' index vectors of every word in this partition."""
    positions, signs = index_vectors()
    sums = np.zeros(BUCKETS * DIMENSIONS)
    for batch in batches:
        for words, lengths in _word_rows(batch.column("text")):
            document = np.repeat(np.arange(len(lengths)), lengths)
            for step in range(1, WINDOW + 1):
                together = document[step:] == document[:-step]
                left, right = words[:-step][together], words[step:][together]
                for word, other in ((left, right), (right, left)):
                    for k in range(NONZERO):
                        sums += np.bincount(word * DIMENSIONS + positions[other, k], signs[other, k], len(sums))
    table = sums.reshape(BUCKETS, DIMENSIONS)
    used = np.flatnonzero(table.any(axis=1))
    yield pa.record_batch([pa.array(used, pa.int32()), *[pa.array(c) for c in table[used].T]],
                          ["bucket", *[f"v{i}" for i in range(DIMENSIONS)]])


def word_vectors(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """The vector table: context sums over all texts, centred and scaled to length 1."""
    names = [f"v{i}" for i in range(DIMENSIONS)]
    sums = (docs.select(F.col(text_col).cast("string").alias("text"))
            .mapInArrow(_contexts, "bucket int, " + ", ".join(f"{n} double" for n in names))
            .groupBy("bucket").agg(*[F.sum(n).alias(n) for n in names]).toPandas())  # BUCKETS rows at most
    table = np.zeros((BUCKETS, DIMENSIONS), np.float32)
    if len(sums):
        vectors = sums[names].to_numpy()
        vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
        vectors -= vectors.mean(axis=0)
        table[sums["bucket"]] = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    return table


def pool(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """The mean word vector of each text; zeros for a text without words."""
    parts = []
    for words, lengths in _word_rows(texts):
        pooled = np.zeros((len(lengths), DIMENSIONS), np.float32)
        ends = np.cumsum(lengths)
        for i in np.flatnonzero(lengths):
            counts = np.bincount(words[ends[i] - lengths[i]: ends[i]])
            used = np.flatnonzero(counts)
            pooled[i] = counts[used].astype(np.float32) @ vectors[used] / lengths[i]
        parts.append(pooled)
    return np.concatenate(parts) if parts else np.zeros((0, DIMENSIONS), np.float32)


@dataclass
class Network:
    """Two layers on standardised inputs, with a temperature for its outputs."""

    mean: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return (np.maximum((inputs - self.mean) / self.scale @ w1 + b1, 0) @ w2 + b2)[:, 0]

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(inputs) / self.temperature, -30, 30)))


def fit_network(inputs: np.ndarray, labels: np.ndarray, hidden: int = 32, epochs: int = 60, rate: float = 3e-3,
                decay: float = 1e-4) -> Network:
    """Train on four fifths of the rows with Adam, then calibrate on the rest.

    Without rows, every probability is 0.5.
    """
    random = np.random.default_rng(11)
    net = Network(np.zeros(DIMENSIONS), np.ones(DIMENSIONS), [
        random.normal(0, (2 / DIMENSIONS) ** 0.5, (DIMENSIONS, hidden)), np.zeros(hidden), np.zeros((hidden, 1)), np.zeros(1)])
    if not len(labels):
        return net
    net.mean, net.scale = inputs.mean(axis=0), inputs.std(axis=0) + 1e-6
    order = random.permutation(len(labels))
    held, train = order[: len(labels) // 5], order[len(labels) // 5:]
    x, y = (inputs[train] - net.mean) / net.scale, labels[train].astype(float)
    first, second = [np.zeros_like(p) for p in net.layers], [np.zeros_like(p) for p in net.layers]
    step = 0
    for _ in range(epochs):
        for rows in np.array_split(random.permutation(len(y)), max(1, len(y) // 128)):
            w1, b1, w2, b2 = net.layers
            inner = np.maximum(x[rows] @ w1 + b1, 0)
            error = (1 / (1 + np.exp(-np.clip(inner @ w2 + b2, -30, 30))) - y[rows, None]) / len(rows)
            back = error @ w2.T * (inner > 0)
            slopes = [x[rows].T @ back + decay * w1, back.sum(0), inner.T @ error + decay * w2, error.sum(0)]
            step += 1
            for p, slope, m, v in zip(net.layers, slopes, first, second):
                m += 0.1 * (slope - m)
                v += 0.001 * (slope**2 - v)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    if len(held):
        logits, truth = net.logits(inputs[held]), labels[held]
        loss = lambda t: np.logaddexp(0, np.where(truth == 1, -1, 1) * logits / t).mean()
        net.temperature = float(min(np.geomspace(0.25, 8, 61), key=loss))
    return net


@dataclass
class QualityModel:
    vectors: np.ndarray
    network: Network

    def scores(self, texts: pa.Array) -> np.ndarray:
        return self.network.probabilities(pool(texts, self.vectors))


def train_quality_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        label_col: str = "quality", sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Learn word vectors from all texts and a network from labelled ones.

    ``labels`` has an id and a label, 1 for good texts and 0 for bad ones; rows where either is null are
    left out.  At most ``sample_rows`` of them are used.  Only the texts are inputs.
    """
    vectors = word_vectors(docs, text_col)
    sample = (labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
              .select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
              .orderBy(F.xxhash64("id"), "id", "label").limit(sample_rows))
    shared = docs.sparkSession.sparkContext.broadcast(vectors)

    def inputs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pooled = pool(batch.column("text"), shared.value)
            yield pa.record_batch([batch.column("id"), batch.column("label"),
                                   pa.array(list(pooled), pa.list_(pa.float32()))], ["id", "label", "inputs"])

    # The sample is bounded, so it can go to every executor.
    kind = docs.schema[id_col].dataType.simpleString()
    rows = (docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
            .join(F.broadcast(sample), "id").select("id", "text", "label")
            .mapInArrow(inputs, f"id {kind}, label int, inputs array<float>").toPandas())
    rows = rows.sort_values(["id", "label"])
    known = np.stack(rows["inputs"].to_list()) if len(rows) else np.zeros((0, DIMENSIONS))
    return QualityModel(vectors, fit_network(known.astype(float), rows["label"].to_numpy()))


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and ``score`` of each document: the probability that it is good.

    A null text counts as empty; an empty text is scored as one without any
    features.  Repeated rows come back repeated; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch.column("id"), pa.array(shared.value.scores(batch.column("text")), pa.float64())],
                                  ["id", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
            .mapInArrow(score, f"id {kind}, score double").withColumnRenamed("id", id_col))


def keep_good(docs: DataFrame, model: QualityModel, text_col: str = "text", threshold: float = 0.3) -> DataFrame:
    """The documents that score at least ``threshold``, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(shared.value.scores(batch.column(text_col)) >= threshold))

    return docs.mapInArrow(keep, docs.schema)
