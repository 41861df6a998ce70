"""Quality classifier: random-indexing word vectors, pooled per document, and
a two-layer network with calibrated probabilities.

Every piece of three characters has a fixed sparse random vector.  A word's
index vector is the sum over its pieces, so unseen words have one too; the
vector of a frequent word also holds the index vectors of its neighbours in
the labelled texts.  A document is the mean of its words' vectors.  The
network is fitted to a bounded sample of labelled documents, and a
temperature, fitted to a part kept aside, scales its output.

A null or blank text is the zero vector, and is scored as such.  Labels that
are null are not learned from.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm.buffers import blocks, mix, padded
from civicflow.llm.text import documents, fold

LABELLED_DOCS = 6000  # documents that are learned from, about
THRESHOLD = 0.3
_SIZE, _HIDDEN, _ROWS = 48, 24, 4096
_LONGEST = 24  # bytes of a word that its vector looks at
_COMMON = 20_000  # words with neighbours in their vector


def _index_vectors() -> np.ndarray:
    """Four entries of plus or minus one in each of the random vectors."""
    random = np.random.default_rng(7)
    table = np.zeros((_ROWS, _SIZE), np.float32)
    for k in range(4):
        table[np.arange(_ROWS), random.integers(0, _SIZE, _ROWS)] += random.choice((-1, 1), _ROWS)
    return table


_INDEX = _index_vectors()


def words_of(texts: pa.Array) -> Iterator[tuple[int, pa.Array, np.ndarray]]:
    """For groups of texts: how many, their words, and the n + 1 offsets."""
    gap = np.isin(np.arange(256), (9, 10, 11, 12, 13, 32))
    for _, data, offsets in blocks(texts):
        inside = ~gap[data]
        first = np.append(True, ~inside[:-1])[:len(data)]
        first[offsets[:-1][offsets[:-1] < len(data)]] = True
        start = np.flatnonzero(inside & first)
        last = np.append(~inside[1:], True)[:len(data)]
        last[offsets[1:][offsets[1:] > 0] - 1] = True
        length = np.flatnonzero(inside & last) + 1 - start
        bounds = np.append(0, np.cumsum(length)).astype(np.int32)
        found = pa.Array.from_buffers(pa.binary(), len(start), [
            None, pa.py_buffer(bounds), pa.py_buffer(data[inside])])
        yield len(offsets) - 1, found, np.searchsorted(start, offsets)


def index_vectors(words: pa.Array) -> np.ndarray:
    """Mean of the vectors of each word's three-character pieces."""
    chars, length = padded(words, _LONGEST)
    chars = np.pad(chars, ((0, 0), (1, 2))).astype(np.uint64)
    total = np.zeros((len(words), _SIZE), np.float32)
    for k in range(_LONGEST):
        rows = np.flatnonzero(length > k)
        piece = chars[rows, k] << np.uint64(16) | chars[rows, k + 1] << np.uint64(8) | chars[rows, k + 2]
        total[rows] += _INDEX[(mix(piece) % np.uint64(_ROWS)).astype(np.int64)]
    return total / np.maximum(np.minimum(length, _LONGEST), 1)[:, None]


class QualityModel:
    """Word vectors, network weights and temperature."""

    def __init__(self, common: pa.Array, around: np.ndarray):
        self.common, self.around = common, around
        self.weights: list[np.ndarray] = []
        self.mean, self.spread, self.temperature = np.zeros(_SIZE), np.ones(_SIZE), 1.0

    def pool(self, texts: pa.Array) -> np.ndarray:
        pooled = []
        for count, words, offsets in words_of(texts):
            total = np.zeros((count, _SIZE), np.float32)
            if len(words):
                coded = words.dictionary_encode()
                vectors = index_vectors(coded.dictionary)
                place = pc.index_in(coded.dictionary, self.common).fill_null(len(self.common)).to_numpy()
                vectors += self.around[place]
                some = np.flatnonzero(np.diff(offsets))
                total[some] = np.add.reduceat(vectors[coded.indices.to_numpy()], offsets[some], 0)
            pooled.append(total / np.maximum(np.diff(offsets), 1)[:, None])
        return np.concatenate(pooled) if pooled else np.zeros((0, _SIZE), np.float32)

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        return np.tanh((pooled - self.mean) / self.spread @ w1 + b1) @ w2 + b2

    def score(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-self.logits(self.pool(texts)) / self.temperature))


def neighbours(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The frequent words and, for each, the mean index vector of the two
    words on either side; one more row of zeros stands for other words."""
    parts = [(words, offsets) for _, words, offsets in words_of(texts) if len(words)]
    if not parts:
        return pa.array([], pa.binary()), np.zeros((1, _SIZE), np.float32)
    coded = pa.chunked_array([w for w, _ in parts]).combine_chunks().dictionary_encode()
    which = coded.indices.to_numpy()
    counts = np.bincount(which, minlength=len(coded.dictionary))
    top = np.argsort(-counts, kind="stable")[:_COMMON]
    place = np.full(len(counts), len(top))
    place[top] = np.arange(len(top))
    vectors, total = index_vectors(coded.dictionary), np.zeros((len(top) + 1, _SIZE), np.float32)
    seen = np.zeros(len(top) + 1)
    for away in (1, 2):
        for a, b in ((which[:-away], which[away:]), (which[away:], which[:-away])):
            rows = place[a]
            seen += np.bincount(rows, minlength=len(seen))
            for k in range(_SIZE):
                total[:, k] += np.bincount(rows, vectors[b, k], len(seen))
    total[-1] = 0
    return coded.dictionary.take(pa.array(top)), total / np.maximum(seen, 1)[:, None].astype(np.float32)


def fit(texts: pa.Array, labels: np.ndarray) -> QualityModel:
    """Fit vectors, network and temperature; the share of label 1 is the
    score of every text when only one label is there."""
    model, random = QualityModel(*neighbours(texts)), np.random.default_rng(11)
    model.weights = [random.normal(0, 0.3, (_SIZE, _HIDDEN)), np.zeros(_HIDDEN), np.zeros(_HIDDEN), np.zeros(1)]
    if not len(labels) or labels.min() == labels.max():
        model.weights[3] += 0 if not len(labels) else 4 * (2 * labels[0] - 1)
        return model
    pooled = model.pool(texts)
    model.mean, model.spread = pooled.mean(0), pooled.std(0) + 1e-6
    order = random.permutation(len(labels))
    aside, rest = order[:len(order) // 5], order[len(order) // 5:]
    x = (pooled - model.mean) / model.spread
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in model.weights]
    step = 0
    for _ in range(60):
        for rows in np.array_split(random.permutation(rest), max(1, len(rest) // 64)):
            w1, b1, w2, b2 = model.weights
            hidden = np.tanh(x[rows] @ w1 + b1)
            error = (1 / (1 + np.exp(-(hidden @ w2 + b2))) - labels[rows]) / max(len(rows), 1)
            back = np.outer(error, w2) * (1 - hidden ** 2)
            step += 1
            for w, g, (m, v) in zip(model.weights, (x[rows].T @ back + 1e-4 * w1, back.sum(0), hidden.T @ error + 1e-4 * w2,
                                                    error.sum(keepdims=True)), moments):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= 0.003 * m / (1 - 0.9 ** step) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    out = model.logits(pooled[aside]) if len(aside) else np.zeros(0)
    losses = {t: np.logaddexp(0, (1 - 2 * labels[aside]) * out / t).mean() for t in np.geomspace(0.25, 8, 41)} if len(aside) else {1.0: 0}
    model.temperature = float(min(losses, key=losses.get))
    return model


def learn(docs: DataFrame, labels: DataFrame, most: int = LABELLED_DOCS) -> QualityModel:
    """Fit a model to about ``most`` of the labelled documents, chosen by a
    hash of the id."""
    known = labels.filter("quality is not null").select("doc_id", "quality").dropDuplicates(["doc_id"])
    part = F.pmod(F.xxhash64("doc_id", F.lit("quality")), F.lit(1_000_000)) / 1_000_000
    sample = known.filter(part < most / max(known.count(), 1))
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "quality").toArrow().combine_chunks()
    texts = rows.column("text").combine_chunks() if rows.num_rows else pa.array([], pa.string())
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    return fit(texts, rows.column("quality").to_numpy().astype(float))


def quality(text: Column, model: Broadcast) -> Column:
    """Probability that a text is of good quality."""
    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(model.value.score(texts), pa.float64())
    return score.asNondeterministic()(text)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document.  A fifth of the documents, by a hash of
    their id, is held out from learning."""
    docs = documents(spark, root)
    held_out = fold(F.col("doc_id"), 5) == 0
    labels = spark.read.parquet(f"{root}/labels.parquet").filter(~held_out)
    model = spark.sparkContext.broadcast(learn(docs, labels))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality(docs["text"], model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
