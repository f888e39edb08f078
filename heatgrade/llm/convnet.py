"""A small byte-level convolutional text classifier in NumPy.

A text is split into overlapping chunks. Each chunk passes through a byte embedding, a convolution,
max pooling and a hidden layer. The hidden activations are averaged over all chunks to produce one
probability, so the result is not biased by text length.

Narrow filters cannot detect repetitive text. To expose repetition, a learned vector (`echo`) is
added to the embedding of each byte that ends an n-gram seen earlier in its chunk.
"""

import math
import zlib
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from heatgrade.llm.minimizers import hash_ngrams

CHUNK_BYTES = 256
CHUNK_OVERLAP = 16
KERNEL_SIZE = 5
NUM_FILTERS = 32
REPEAT_NGRAM_BYTES = 12
CHUNKS_PER_SAMPLE = 3

_EMBEDDING_SIZE = 8
_HIDDEN_SIZE = 16
_PAD_ID = 256
_VOCAB_SIZE = 257
_CHUNK_BATCH_SIZE = 32

_TRAIN_BATCH_SIZE = 32
_CROP_BYTES = (3, 12, 24, 64, CHUNK_BYTES, CHUNK_BYTES, CHUNK_BYTES)
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 0.3


def split_into_chunks(text: bytes) -> np.ndarray:
    """Split a text into overlapping rows of `CHUNK_BYTES` token ids, padding only if shorter."""
    token_ids = np.full(max(len(text), CHUNK_BYTES), _PAD_ID, np.int16)
    token_ids[: len(text)] = np.frombuffer(text, np.uint8)
    last_start = len(token_ids) - CHUNK_BYTES
    starts = [*range(0, last_start, CHUNK_BYTES - CHUNK_OVERLAP), last_start]
    return sliding_window_view(token_ids, CHUNK_BYTES)[starts]


def sample_training_chunks(text: bytes, num_texts: int, steps: int) -> np.ndarray:
    """Sample this text's chunks for `steps` training steps over `num_texts` texts.

    The result has shape (samples, chunks, tokens). Chunks are drawn independently from the whole
    text, with a deterministic seed.
    """
    num_samples = math.ceil(steps * _TRAIN_BATCH_SIZE / num_texts)
    return np.random.default_rng(zlib.crc32(text)).choice(
        split_into_chunks(text), (num_samples, CHUNKS_PER_SAMPLE)
    )


class ByteConvNet(NamedTuple):
    """The weights of the network."""

    embedding: np.ndarray
    echo: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def fit(
        cls,
        examples: Sequence[np.ndarray],
        labels: Sequence[int],
        steps: int,
        seed: int = 0,
    ) -> "ByteConvNet":
        """Train on `sample_training_chunks` output and 0/1 labels, using AdamW and cross-entropy.

        With no examples, the model predicts 0.5 for every text.
        """
        rng = np.random.default_rng(seed)
        net = cls._initial(rng, (sum(labels) + 1) / (len(labels) + 2))
        if not examples:
            return net
        first_moments, second_moments = (
            [np.zeros_like(weights) for weights in net] for _ in range(2)
        )
        samples = np.concatenate(examples)
        targets = np.array(labels, np.float32).repeat(list(map(len, examples)))
        batches = np.resize(rng.permutation(len(samples)), (steps, _TRAIN_BATCH_SIZE))
        for step, batch in enumerate(batches, start=1):
            learning_rate = _LEARNING_RATE * min(1, 2 * (1 - step / (steps + 1)))
            augmented = _random_crop(_augment_with_repeats(samples[batch], rng), rng)
            gradients = net.gradients(augmented, targets[batch])
            for weights, gradient, m, v in zip(
                net, gradients, first_moments, second_moments
            ):
                m += 0.1 * (gradient - m)
                v += 0.01 * (gradient**2 - v)
                update = m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
                weights -= learning_rate * (
                    update + _WEIGHT_DECAY * (weights.ndim > 1) * weights
                )
        return net

    def probability(self, text: bytes) -> float:
        """Return the predicted probability of label 1 for a whole text."""
        chunks = split_into_chunks(text)
        total = np.zeros(_HIDDEN_SIZE)
        for start in range(0, len(chunks), _CHUNK_BATCH_SIZE):
            marked = _mark_repeated_ngrams(chunks[start : start + _CHUNK_BATCH_SIZE])
            feature_maps = self._windows(marked) @ self.filters
            total += self._judged(feature_maps.max(axis=0)).sum(axis=0)
        return _sigmoid(total / len(chunks) @ self.output + self.output_bias).item()

    def gradients(self, batch: np.ndarray, targets: np.ndarray) -> "ByteConvNet":
        """Return the mean cross-entropy gradient for a batch of shape (texts, chunks, tokens)."""
        batch_size, chunks_per_text, _ = batch.shape
        chunks = _mark_repeated_ngrams(batch.reshape(-1, CHUNK_BYTES))
        windows = self._windows(chunks)
        max_positions = (windows @ self.filters).argmax(axis=0)
        chunk_index = np.arange(len(chunks))[:, None]
        # Max pooling selects one window per chunk and filter, and only those receive a gradient.
        max_windows = windows[max_positions, chunk_index]
        pooled = np.einsum("cfw,wf->cf", max_windows, self.filters)
        activations = self._judged(pooled)
        mean_activations = activations.reshape(batch_size, chunks_per_text, -1).mean(
            axis=1
        )

        grad_logit = (
            _sigmoid(mean_activations @ self.output + self.output_bias) - targets
        ) / batch_size
        grad_hidden = np.outer(
            grad_logit.repeat(chunks_per_text) / chunks_per_text, self.output
        ) * (activations > 0)
        grad_pooled = grad_hidden @ self.hidden.T
        grad_windows = grad_pooled[:, :, None] * self.filters.T
        token_ids = chunks[
            chunk_index[:, :, None], max_positions[:, :, None] + np.arange(KERNEL_SIZE)
        ]
        grad_embedding = np.zeros(
            (2 * _VOCAB_SIZE, _EMBEDDING_SIZE), self.embedding.dtype
        )
        np.add.at(
            grad_embedding, token_ids.ravel(), grad_windows.reshape(-1, _EMBEDDING_SIZE)
        )
        return ByteConvNet(
            embedding=grad_embedding[:_VOCAB_SIZE] + grad_embedding[_VOCAB_SIZE:],
            echo=grad_embedding[_VOCAB_SIZE:].sum(axis=0),
            filters=np.einsum("cfw,cf->wf", max_windows, grad_pooled),
            hidden=pooled.T @ grad_hidden,
            hidden_bias=grad_hidden.sum(axis=0),
            output=mean_activations.T @ grad_logit,
            output_bias=grad_logit.sum(keepdims=True),
        )

    @classmethod
    def _initial(cls, rng: np.random.Generator, base_rate: float) -> "ByteConvNet":
        def init_layer(fan_in: int, fan_out: int) -> np.ndarray:
            return rng.standard_normal((fan_in, fan_out), np.float32) / fan_in**0.5

        return cls(
            embedding=0.3
            * rng.standard_normal((_VOCAB_SIZE, _EMBEDDING_SIZE), np.float32),
            echo=rng.standard_normal(_EMBEDDING_SIZE, np.float32),
            filters=init_layer(KERNEL_SIZE * _EMBEDDING_SIZE, NUM_FILTERS),
            hidden=init_layer(NUM_FILTERS, _HIDDEN_SIZE),
            hidden_bias=np.zeros(_HIDDEN_SIZE, np.float32),
            output=np.zeros(_HIDDEN_SIZE, np.float32),
            output_bias=np.log([base_rate / (1 - base_rate)], dtype=np.float32),
        )

    def _windows(self, chunks: np.ndarray) -> np.ndarray:
        """Return the convolution input windows, shaped (positions, chunks, embedded bytes)."""
        token_ids = sliding_window_view(chunks, KERNEL_SIZE, axis=1).swapaxes(0, 1)
        embedding_table = np.concatenate([self.embedding, self.embedding + self.echo])
        return embedding_table.take(token_ids, axis=0).reshape(*token_ids.shape[:2], -1)

    def _judged(self, pooled: np.ndarray) -> np.ndarray:
        return np.maximum(pooled @ self.hidden + self.hidden_bias, 0)


def _augment_with_repeats(batch: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Repeat a short span in each chunk, so good text is not penalised for incidental repeats."""
    positions = np.arange(CHUNK_BYTES)
    half = CHUNK_BYTES // 2
    starts = rng.integers(half, CHUNK_BYTES, (*batch.shape[:2], 1))
    ends = starts + rng.integers(
        REPEAT_NGRAM_BYTES + KERNEL_SIZE - 1, size=starts.shape
    )
    is_copied = (starts <= positions) & (positions < ends) & (batch != _PAD_ID)
    return np.where(is_copied, np.roll(batch, half, axis=2), batch)


def _random_crop(batch: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Truncate some texts' chunks, so the model learns every feature and not just the strongest."""
    lengths = rng.choice(_CROP_BYTES, (len(batch), 1, 1))
    return np.where(np.arange(CHUNK_BYTES) < lengths, batch, _PAD_ID)


def _mark_repeated_ngrams(chunks: np.ndarray) -> np.ndarray:
    """Add `_VOCAB_SIZE` to each byte ending a `REPEAT_NGRAM_BYTES`-gram seen before in its chunk."""
    ends = np.arange(REPEAT_NGRAM_BYTES - 1, CHUNK_BYTES, dtype=np.uint64)
    sorted_keys = np.sort(
        hash_ngrams(chunks.T, REPEAT_NGRAM_BYTES).T * np.uint64(CHUNK_BYTES) + ends
    )
    chunk_index, rank = np.nonzero(np.diff(sorted_keys) < CHUNK_BYTES)
    is_repeat = np.zeros(chunks.shape, bool)
    is_repeat[chunk_index, sorted_keys[chunk_index, rank + 1] % CHUNK_BYTES] = True
    return np.where(is_repeat & (chunks != _PAD_ID), chunks + _VOCAB_SIZE, chunks)


def _sigmoid(logit: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logit / 2)) / 2
