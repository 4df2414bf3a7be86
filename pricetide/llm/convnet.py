"""A convolutional text classifier in NumPy: hashed word embeddings, filters, max pooling.

The architecture follows Kim, "Convolutional Neural Networks for Sentence Classification" (2014). A
word's embedding is the sum of the hashed rows for the word and its byte prefixes, so inflected
forms share parameters. Max pooling propagates the gradient to only one position in a text, so from
a random initialization it would rarely find the one predictive word among thousands. The first
embedding dimension is therefore computed from counts instead of trained: it holds each row's
smoothed log odds of the label (target encoding).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pricetide.llm.boosting import sigmoid
from pricetide.llm.columns import iter_text_slices
from pricetide.llm.words import ALPHANUMERIC, GOLDEN_RATIO, Words, hash_spans

STEM_BYTES = (3, 4, 5, 6)

_PADDING_ROW = 0
_POSITIONS_AT_ONCE = 1 << 14


@dataclass(frozen=True)
class NetSettings:
    buckets: int = 1 << 20
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    smoothing: float = 10.0
    epochs: int = 3
    min_steps: int = 150
    batch_texts: int = 32
    learning_rate: float = 0.02
    embedding_rate: float = 2.0
    seed: int = 0


def _embedding_rows(
    texts: pa.Array, buckets: int, padding: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the embedding row indices, one column per word, and the offsets of each text.

    Each text is followed by `padding` columns of padding.
    """
    words = Words.of(pc.utf8_lower(texts), ALPHANUMERIC)
    stem_ends = (np.minimum(words.ends, words.starts + length) for length in STEM_BYTES)
    offsets = words.bounds + padding * np.arange(len(words.bounds))
    positions = np.arange(len(words.starts)) + padding * words.owners()
    rows = np.full((1 + len(STEM_BYTES), offsets[-1]), _PADDING_ROW, np.int32)
    for i, ends in enumerate([words.ends, *stem_ends]):
        hashes = (
            hash_spans(words.data, words.starts, ends) + np.uint64(i)
        ) * GOLDEN_RATIO
        rows[i, positions] = 1 + (((hashes >> 32) * np.uint64(buckets - 1)) >> 32)
    return rows, offsets


class ConvNet(NamedTuple):
    """The classifier's parameters and forward pass.

    `filters` is indexed by offset, filter and dimension; narrower filters are right-padded with 0.
    """

    embeddings: np.ndarray
    filters: np.ndarray
    filter_biases: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def embed(self, rows: np.ndarray) -> np.ndarray:
        return sum(self.embeddings.take(indices, axis=0) for indices in rows)

    def convolve(self, vectors: np.ndarray) -> np.ndarray:
        """Return activations with one row per filter and one column per window start."""
        activations = self.filters[0] @ vectors.T
        for offset in range(1, len(self.filters)):
            activations[:, :-offset] += self.filters[offset] @ vectors[offset:].T
        return activations

    def decide(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute the hidden layer and positive-class probability from max-pooled activations."""
        hidden = np.maximum(pooled + self.filter_biases, 0)
        return hidden, sigmoid(
            (hidden * self.weights).sum(axis=1, dtype=np.float64) + self.bias
        )

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Predict the positive-class probability for each text, without truncation."""
        max_width = len(self.filters)
        rows, offsets = _embedding_rows(texts, len(self.embeddings), max_width)
        pooled = np.zeros((len(texts), len(self.weights)), np.float32)
        for start in range(0, offsets[-1], _POSITIONS_AT_ONCE):
            end = min(start + _POSITIONS_AT_ONCE, offsets[-1])
            activations = self.convolve(self.embed(rows[:, start : end + max_width]))[
                :, : end - start
            ]
            # Mask windows that start in the padding, as they would extend into the next text.
            activations[:, rows[0, start:end] == _PADDING_ROW] = 0
            chunk = slice(
                np.searchsorted(offsets, start, "right") - 1,
                np.searchsorted(offsets, end),
            )
            maxima = np.maximum.reduceat(
                activations, np.maximum(offsets[chunk] - start, 0), axis=1
            )
            pooled[chunk] = np.maximum(pooled[chunk], maxima.T)
        return self.decide(pooled)[1]


class _Trainer:
    """Trains by backpropagation, with Adam for the dense layers and SGD for the embeddings."""

    def __init__(
        self, examples: Sequence[np.ndarray], labels: np.ndarray, settings: NetSettings
    ):
        self.examples = examples
        self.labels = labels
        self.settings = settings
        self.random = np.random.default_rng(settings.seed)
        doc_freqs = np.zeros((2, settings.buckets), np.float32)
        for rows, label in zip(examples, labels):
            # Duplicate indices are incremented only once, so this counts document frequency.
            doc_freqs[label, rows] += 1
        self.log_odds = self._smoothed_log_odds(doc_freqs)
        # Train on leave-one-out log odds, since a text's own label is not counted at inference.
        self.log_odds_without = [
            self._smoothed_log_odds(np.maximum(doc_freqs - one_hot[:, None], 0))
            for one_hot in np.eye(2, dtype=np.float32)
        ]

        widths = np.repeat(settings.widths, settings.filters_per_width)
        self.in_filter = (np.arange(widths.max())[:, None] < widths)[:, :, None]
        filters = self.random.normal(
            0, 0.1, (widths.max(), len(widths), settings.dimensions)
        )
        filters[:, :, 0] = np.abs(filters[:, :, 0])
        layers = (
            np.zeros((settings.buckets, settings.dimensions), np.float32),
            filters * self.in_filter,
            np.zeros(len(widths)),
            np.full(len(widths), 0.1),
            np.zeros(1),
        )
        self.net = ConvNet(*(layer.astype(np.float32, copy=False) for layer in layers))
        self.moments = [np.zeros((2, *layer.shape)) for layer in self.net[1:]]

    def train(self) -> ConvNet:
        settings = self.settings
        ids_by_label = [
            np.flatnonzero(self.labels == label) for label in np.unique(self.labels)
        ]
        steps = max(
            settings.min_steps,
            settings.epochs * len(self.labels) // settings.batch_texts,
        )
        for step in range(1, steps + 1 if ids_by_label else 0):
            batch = [
                self.random.choice(ids, settings.batch_texts // 2)
                for ids in ids_by_label
            ]
            self._learn(np.concatenate(batch), step, decay=1 - (step - 1) / steps)
        self.net.embeddings[:, 0] = self.log_odds
        return self.net

    def _smoothed_log_odds(self, doc_freqs: np.ndarray) -> np.ndarray:
        base_rate = (self.labels.sum() + 1) / (len(self.labels) + 2)
        priors = self.settings.smoothing * np.array(
            [[1 - base_rate], [base_rate]], np.float32
        )
        negative, positive = np.log1p(doc_freqs / priors)
        return (positive - negative) * (np.arange(len(positive)) != _PADDING_ROW)

    def _strongest_windows(self, example_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedding rows and vectors of each filter's max-pooled window in a text."""
        rows = self.examples[example_id]
        vectors = self.net.embed(rows)
        vectors[:, 0] = (
            self.log_odds_without[self.labels[example_id]].take(rows).sum(axis=0)
        )
        starts = self.net.convolve(vectors).argmax(axis=1)
        positions = np.minimum(
            starts + np.arange(len(self.net.filters))[:, None], len(vectors) - 1
        )
        return rows[:, positions], vectors[positions]

    def _learn(self, batch: np.ndarray, step: int, decay: float) -> None:
        net = self.net
        rows, windows = map(np.stack, zip(*map(self._strongest_windows, batch)))
        hidden, probs = net.decide(np.einsum("tofd,ofd->tf", windows, net.filters))
        logit_grads = (probs - self.labels[batch]) / len(batch)
        pooled_grads = logit_grads[:, None] * net.weights * (hidden > 0)
        embed_grads = pooled_grads[:, None, None, :, None] * net.filters
        indices = rows[..., None] * self.settings.dimensions + np.arange(
            self.settings.dimensions
        )
        updates = np.broadcast_to(
            decay * self.settings.embedding_rate * embed_grads, indices.shape
        )
        np.subtract.at(
            net.embeddings.ravel(), indices.ravel(), updates.astype(np.float32).ravel()
        )
        net.embeddings[_PADDING_ROW] = 0

        gradients = (
            np.einsum("tf,tofd->ofd", pooled_grads, windows) * self.in_filter,
            pooled_grads.sum(axis=0),
            logit_grads @ hidden,
            logit_grads.sum(),
        )
        for layer, gradient, (mean, mean_sq) in zip(net[1:], gradients, self.moments):
            mean += 0.1 * (gradient - mean)
            mean_sq += 0.01 * (gradient**2 - mean_sq)
            direction = (mean / (1 - 0.9**step)) / (
                np.sqrt(mean_sq / (1 - 0.99**step)) + 1e-8
            )
            layer -= decay * self.settings.learning_rate * direction
        # With non-negative weights, patterns only raise the score, so benign words cannot lower it.
        np.maximum(net.weights, 0, out=net.weights)


def train_convnet(
    texts: pa.Array, labels: np.ndarray, settings: NetSettings = NetSettings()
) -> ConvNet:
    """Train the classifier by minimizing log loss on class-balanced batches.

    Training is deterministic. With no training texts, the model always predicts 0.5.
    """
    examples = []
    for chunk in iter_text_slices(texts):
        rows, offsets = _embedding_rows(
            texts[chunk], settings.buckets, max(settings.widths)
        )
        examples += np.split(rows, offsets[1:], axis=1)[:-1]
    return _Trainer(examples, labels, settings).train()
