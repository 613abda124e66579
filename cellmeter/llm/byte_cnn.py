"""Quality classifier: a convolutional network over the bytes of a text.

Filters of ``WIDTH`` bytes slide over the whole text, which is cut into chunks of
``CHUNK`` places; the bytes of neighbouring chunks overlap by a filter's width less
one, and the last chunk reaches back so that it is as long as the others. A filter's
strongest answer within a chunk is that chunk's feature (max pooling). The features
pass through a small hidden layer to one number per chunk, and the mean of these
numbers gives the text's probability of being good. Chunks that only repeat a few
words lack features that ordinary prose always has, so repetition tells too.

The network is fitted in numpy to at most ``DOCUMENTS`` labelled documents. Scoring
runs in Spark tasks. There, neighbouring filter weights are joined into tables by
pairs of bytes, so each place costs half as many additions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WIDTH = 6
FILTERS = 16
HIDDEN = 8
CHUNK = 256
#: Labelled documents that the network is fitted to, at most: half of each class.
DOCUMENTS = 2_000
#: Longer documents, in bytes, are scored like others but not learned from.
LONGEST_LEARNED = 100_000
EPOCHS = 24
BATCH = 24
LEARNING_RATE = 0.005
#: Bytes that are scored at a time.
BLOCK = 1 << 18


@dataclass
class Chunks:
    """Some texts as ``data``, with zeros between them; the first place of each chunk, how many places it has,
    and the number of each text's first chunk."""

    data: np.ndarray
    starts: np.ndarray
    places: np.ndarray
    firsts: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes]) -> Chunks:
        sizes = np.array([len(text) for text in texts])
        data = np.frombuffer(bytes(WIDTH).join([*texts, bytes(CHUNK)]), np.uint8)
        begins = np.cumsum(sizes + WIDTH) - sizes - WIDTH
        chunks = np.maximum(-(-sizes // CHUNK), 1)
        firsts = np.cumsum(chunks) - chunks
        inside = np.arange(chunks.sum()) - np.repeat(firsts, chunks)
        last = np.repeat(np.maximum(sizes - CHUNK, 0), chunks)
        places = np.repeat(np.clip(sizes, 1, CHUNK), chunks)
        return cls(data, np.repeat(begins, chunks) + np.minimum(inside * CHUNK, last), places, firsts)

    def strongest(self, tables: list[np.ndarray], values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each chunk's largest answer per filter and its place; ``tables`` hold the weights by value of ``values``."""
        at = self.starts[:, None] + np.arange(CHUNK)
        step = WIDTH // len(tables)
        answers = tables[0][values[at]]
        for k, table in enumerate(tables[1:], 1):
            answers += table[values[at + k * step]]
        answers[np.arange(CHUNK) >= self.places[:, None]] = -np.inf
        best = answers.argmax(axis=1)
        return np.take_along_axis(answers, best[:, None], axis=1)[:, 0], self.starts[:, None] + best

    def mean(self, numbers: np.ndarray) -> np.ndarray:
        return np.add.reduceat(numbers, self.firsts) / self.counts()

    def counts(self) -> np.ndarray:
        return np.diff(np.append(self.firsts, len(self.starts)))


def _probability(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits.astype(float), -50, 50)))


@dataclass
class Network:
    """Weights: ``filters`` by place in the filter, byte and filter; then the layers behind the pooling."""

    filters: np.ndarray
    bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    @classmethod
    def fresh(cls, logit: float = 0.0, spread: float = 0.3, seed: int = 7) -> Network:
        """Small random weights; with no ``spread`` the network gives every text the probability of ``logit``."""
        normal = np.random.default_rng(seed).normal
        shapes = [(WIDTH, 256, FILTERS), (FILTERS,), (FILTERS + 1, HIDDEN), (HIDDEN,), (HIDDEN,)]
        weights = [normal(0, spread, shape) * (len(shape) > 1 or shape is shapes[-1]) for shape in shapes]
        return cls(*[w.astype(np.float32) for w in weights], np.array([logit], np.float32))

    def _layers(self, strongest: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        length = (places / np.float32(CHUNK)).astype(np.float32)
        features = np.column_stack([np.maximum(strongest + self.bias, 0), length])
        inner = np.maximum(features @ self.hidden + self.hidden_bias, 0)
        return features, inner, inner @ self.out + self.out_bias

    def learn(self, texts: list[bytes], good: np.ndarray, weights: np.ndarray) -> list[np.ndarray]:
        """The gradient of the weighted log loss, one array for each array of weights."""
        chunks = Chunks.of(texts)
        strongest, places = chunks.strongest(list(self.filters), chunks.data)
        features, inner, logits = self._layers(strongest, chunks.places)
        errors = weights * (_probability(chunks.mean(logits)) - good) / len(texts)
        d_logit = np.repeat(errors / chunks.counts(), chunks.counts()).astype(np.float32)
        d_inner = np.outer(d_logit, self.out) * (inner > 0)
        d_features = ((d_inner @ self.hidden.T) * (features > 0))[:, :-1]
        d_filters = np.zeros_like(self.filters)
        for k in range(WIDTH):  # only a chunk's strongest place counts
            np.add.at(d_filters[k], (chunks.data[places + k], np.arange(FILTERS)), d_features)
        return [d_filters, d_features.sum(0), features.T @ d_inner, d_inner.sum(0), inner.T @ d_logit,
                d_logit.sum(keepdims=True)]

    def scorer(self):
        """A function from a list of texts to their probabilities."""
        pairs = [(self.filters[k][:, None] + self.filters[k + 1]).reshape(1 << 16, -1) for k in range(0, WIDTH, 2)]

        def probabilities(texts: list[bytes]) -> np.ndarray:
            chunks = Chunks.of(texts)
            values = chunks.data[:-1].astype(np.uint16) << 8 | chunks.data[1:]
            return _probability(chunks.mean(self._layers(chunks.strongest(pairs, values)[0], chunks.places)[2]))
        return probabilities


def _excerpt(text: bytes, order: np.random.Generator) -> bytes:
    """Up to a chunk from anywhere in ``text``: few documents are short, and the network must know them too."""
    size = order.integers(1, CHUNK + 1)
    start = order.integers(0, max(len(text) - size, 0) + 1)
    return text[start:start + size]


def train(texts: list[bytes], good: np.ndarray, share: float, epochs: int = EPOCHS) -> Network:
    """A network fitted to ``texts``; ``good`` holds 1 or 0 for each, and ``share`` is how many are good in truth.

    Without texts of both classes every text gets the probability ``share``.
    """
    if not 0 < good.sum() < len(good):
        share = min(max(share, 0.01), 0.99)
        return Network.fresh(np.log(share / (1 - share)), spread=0)
    weights = np.where(good == 1, share / good.mean(), (1 - share) / (1 - good.mean()))
    network, order = Network.fresh(), np.random.default_rng(1)
    arrays = list(vars(network).values())
    means, squares = ([np.zeros_like(a) for a in arrays] for _ in range(2))
    step = 0
    for _ in range(epochs):
        shuffled = order.permutation(len(texts))
        for at in range(0, len(texts), BATCH):
            some = shuffled[at:at + BATCH]
            step += 1
            both = [texts[i] for i in some] + [_excerpt(texts[i], order) for i in some]
            gradients = network.learn(both, np.tile(good[some], 2), np.tile(weights[some], 2))
            for a, g, mean, square in zip(arrays, gradients, means, squares):  # Adam
                mean += 0.1 * (g - mean)
                square += 0.001 * (g * g - square)
                a -= LEARNING_RATE * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return network


def fit_network(docs: DataFrame, labels: DataFrame, documents: int = DOCUMENTS) -> Network:
    """Fits a network to the texts of ``docs`` that ``labels`` (``doc_id, quality``) marks 1 or 0.

    At most ``documents`` are used, half of each class, picked by a hash of the id. A
    document with several labels counts by the lowest; null labels are left out.
    """
    known = (labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
             .groupBy("doc_id").agg(F.min("quality").alias("quality")))
    count, share = known.agg(F.count("*"), F.avg("quality")).first()
    picked = [known.where(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents // 2) for q in (0, 1)]
    rows = (docs.select("doc_id", "text").where(F.octet_length("text") <= LONGEST_LEARNED)
            .join(F.broadcast(picked[0].unionByName(picked[1])), "doc_id")
            .groupBy("doc_id").agg(F.min("text").alias("text"), F.min("quality").alias("quality"))
            .orderBy("doc_id").toArrow())
    texts = [text.encode() for text in rows.column("text").to_pylist()]
    return train(texts, rows.column("quality").to_numpy().astype(float), share if count else 0.5)


def score_quality(docs: DataFrame, network: Network) -> DataFrame:
    """``(doc_id, score)``: the probability that each whole text is good.

    Null texts count as empty; an empty text is one chunk of zeros. Each row is scored by itself.
    """
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        probabilities = network.scorer()
        for batch in batches:
            texts, scores, some, size = batch.column("text"), [], [], 0
            for text in texts:
                some.append(text.as_buffer().to_pybytes())
                size += max(len(some[-1]), CHUNK)
                if size >= BLOCK:
                    scores.append(probabilities(some))
                    some, size = [], 0
            if some:
                scores.append(probabilities(some))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.concatenate(scores or [np.zeros(0)]))],
                                             names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        scored, "doc_id long, score double")
