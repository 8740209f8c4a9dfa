"""A fastText-style classifier: a linear softmax over mean-pooled, hashed subword embeddings (Joulin et al., 2017)."""

import math
from dataclasses import dataclass

import numpy as np

from duebook.llm.arrays import GOLDEN_RATIO_64, lengths_to_offsets, concat_ranges
from duebook.llm.text import CharKind, TextBatch

BUCKET_BITS = 17
MAX_SUBWORD_LENGTH = 4
SUM_BATCH_SIZE = 2**16


@dataclass(frozen=True)
class Letters:
    """Concatenated code points of texts normalised to lowercase words, with a 0 before, between and after words."""

    points: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: list[str]) -> "Letters":
        """Normalise and concatenate the texts. A text with no letters becomes empty."""
        batch = TextBatch([f" {text}" for text in texts])
        in_word = batch.kinds >= CharKind.MARK
        keep_mask = in_word | np.roll(in_word, 1)
        keep_mask[batch.offsets[:-1]] = True
        keep_mask &= np.logical_or.reduceat(
            batch.kinds >= CharKind.UPPER, batch.offsets[:-1]
        ).repeat(np.diff(batch.offsets))
        lengths = np.add.reduceat(keep_mask, batch.offsets[:-1], dtype=np.int64)
        return cls((batch.points * in_word)[keep_mask], lengths_to_offsets(lengths))

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def excerpts(self, starts: np.ndarray, lengths: np.ndarray) -> "Letters":
        return Letters(
            self.points[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def subwords(self) -> np.ndarray:
        """Return the hash bucket of the character n-gram at each position, for each n up to MAX_SUBWORD_LENGTH.

        N-grams that extend past the end of a word or text map to padding bucket 0, whose embedding stays zero.
        """
        buckets = np.zeros((MAX_SUBWORD_LENGTH, len(self.points)), np.int32)
        hashes = np.zeros(len(self.points), np.uint64)
        valid = np.ones(len(self.points), bool)
        has_next = valid.copy()
        has_next[self.offsets[1:][self.lengths > 0] - 1] = False
        for shift in range(MAX_SUBWORD_LENGTH):
            code_points = np.roll(self.points, -shift)
            hashes = (hashes + code_points + 1) * GOLDEN_RATIO_64
            buckets[shift] = (hashes >> 64 - BUCKET_BITS) * valid
            valid &= np.roll(has_next, -shift) & ((code_points != 0) | (shift == 0))
        return buckets


def mean_pool_subwords(
    table: np.ndarray, subwords: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Sum the `table` rows for each text's subwords and divide by the text's character count."""
    sums = np.zeros((len(offsets) - 1, table.shape[1]))
    for block_start in range(0, offsets[-1], SUM_BATCH_SIZE):
        vectors = sum(
            table.take(buckets, axis=0)
            for buckets in subwords[:, block_start : block_start + SUM_BATCH_SIZE]
        )
        bounds = np.clip(offsets - block_start, 0, len(vectors))
        (text_indices,) = np.diff(bounds).nonzero()
        sums[text_indices] += np.add.reduceat(
            vectors, bounds[text_indices], dtype=np.float64
        )
    return sums / np.maximum(np.diff(offsets), 1)[:, None]


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class SubwordTrainer:
    """Minimises cross-entropy loss by stochastic gradient descent, decaying the learning rate linearly to zero."""

    dimensions: int = 16
    batch_size: int = 64
    min_steps: int = 600
    learning_rate: float = 0.3

    def fit(
        self, texts: Letters, labels: np.ndarray, n_classes: int, seed: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Train the embeddings and output weights for one epoch, or as many as are needed to reach `min_steps`."""
        rng = np.random.default_rng(seed)
        embeddings = np.zeros((2**BUCKET_BITS, self.dimensions), np.float32)
        output_weights = rng.normal(
            0, self.dimensions**-0.5, (self.dimensions, n_classes)
        )
        n_batches = math.ceil(len(labels) / self.batch_size)
        epoch_orders = [
            rng.permutation(len(labels))
            for _ in range(math.ceil(self.min_steps / n_batches))
        ]
        batches = [
            indices
            for order in epoch_orders
            for indices in np.array_split(order, n_batches)
        ]
        lengths = texts.lengths
        for step, batch in enumerate(batches):
            batch_texts = texts.excerpts(texts.offsets[batch], lengths[batch])
            subwords = batch_texts.subwords()
            hidden = mean_pool_subwords(embeddings, subwords, batch_texts.offsets)
            logit_grads = softmax(hidden @ output_weights)
            logit_grads[np.arange(len(batch)), labels[batch]] -= 1
            logit_grads *= self.learning_rate * (1 - step / len(batches))
            updates = (
                (logit_grads @ output_weights.T / batch_texts.lengths[:, None])
                .astype(np.float32)
                .repeat(batch_texts.lengths, axis=0)
            )
            for buckets in subwords:
                flat_indices = buckets[:, None] * self.dimensions + np.arange(
                    self.dimensions
                )
                np.subtract.at(
                    embeddings.ravel(), flat_indices.ravel(), updates.ravel()
                )
            embeddings[0] = 0
            output_weights -= hidden.T @ logit_grads / len(batch)
        return embeddings, output_weights.astype(np.float32)
