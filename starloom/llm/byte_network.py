"""A small byte-level convolutional network for text classification, implemented in NumPy.

Filters of several widths slide over a fixed-length window of one-hot bytes, followed by global max pooling, a ReLU
and a softmax layer that outputs class probabilities. See Kim, "Convolutional Neural Networks for Sentence
Classification" (2014).
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from starloom.llm.words import (
    SPACE,
    prefix_sums,
    concat_ranges,
    build_translation_table,
)

# Digits and punctuation carry little signal about the language, and the network would overfit to them.
_LETTERS = build_translation_table(
    f"{string.ascii_letters}'".encode() + bytes(range(0x80, 0x100)), lower=True
)
# Sized so that a batch's feature maps fit in the CPU cache.
_WINDOWS_PER_BATCH = 64
_WINDOWS_PER_STEP = 96
_LEARNING_RATE = 0.03
_TRUNCATION_RATE = 0.4
_MIN_TRUNCATED_LENGTH = 6


class ByteNetwork:
    """A CNN classifier for UTF-8 encoded texts. Weights are randomly initialized and trained by `fit`."""

    def __init__(
        self,
        classes: int,
        widths: Sequence[int] = (2, 3, 4),
        filters: int = 16,
        window: int = 64,
        seed: int = 0,
    ):
        self._random = np.random.default_rng(seed)
        self._window = window
        self._stride = window - max(widths) + 1
        # On one-hot input, a convolution reduces to a sum of embedding lookups: one per offset, indexed by byte value.
        self._filters = [self._initial(width, 256, filters) for width in widths]
        self._filter_bias = self._initial(len(widths) * filters)
        self._dense, self._dense_bias = self._initial(
            len(widths) * filters, classes
        ), self._initial(classes)

    @property
    def weights(self) -> list[np.ndarray]:
        """All trainable parameters, in the same order as `gradients`."""
        return [*self._filters, self._filter_bias, self._dense, self._dense_bias]

    def predict(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return class probabilities for each text, averaged over its windows and weighted by letter count.

        Consecutive windows overlap just enough for every filter to be applied once at every position.
        """
        all_windows, starts, lengths = self._laid_out(texts)
        counts = -(-lengths // self._stride)
        offsets = concat_ranges(np.zeros_like(counts), counts) * self._stride
        window_starts = np.repeat(starts, counts) + offsets
        batches = np.split(
            window_starts,
            range(_WINDOWS_PER_BATCH, len(window_starts), _WINDOWS_PER_BATCH),
        )
        weighted_probs = [
            self.classify(windows)
            * (windows[:, : self._stride] != SPACE).sum(axis=1, keepdims=True)
            for windows in map(all_windows.__getitem__, batches)
        ]
        totals = np.add.reduceat(np.vstack(weighted_probs), prefix_sums(counts)[:-1])
        return totals / np.maximum(totals.sum(axis=1, keepdims=True), 1)

    def classify(self, windows: np.ndarray) -> np.ndarray:
        """Return class probabilities for each byte window."""
        return self._head(
            np.hstack(
                [feature_map.max(axis=0) for feature_map in self._convolve(windows)]
            )
        )[1]

    def fit(self, texts: Sequence[bytes], labels: np.ndarray, steps: int) -> None:
        """Minimize cross-entropy with Adam on random windows, truncating some to simulate short texts."""
        all_windows, starts, lengths = self._laid_out(texts)
        first_moments, second_moments = (
            [np.zeros_like(weights) for weights in self.weights] for _ in range(2)
        )
        for step in range(1, steps + 1):
            indices = self._random.integers(len(texts), size=_WINDOWS_PER_STEP)
            windows = all_windows[
                starts[indices]
                + self._random.integers(
                    np.maximum(lengths[indices] - self._stride, 0) + 1
                )
            ]
            is_truncated = self._random.random(len(indices)) < _TRUNCATION_RATE
            ends = np.where(
                is_truncated,
                self._random.integers(
                    _MIN_TRUNCATED_LENGTH, self._window, len(indices)
                ),
                self._window,
            )
            windows[np.arange(self._window) >= ends[:, None]] = SPACE
            step_size = (
                _LEARNING_RATE
                * (1 - step / (steps + 1))
                * (1 - 0.99**step) ** 0.5
                / (1 - 0.9**step)
            )
            grads = self.gradients(windows, labels[indices])
            for weights, first_moment, second_moment, grad in zip(
                self.weights, first_moments, second_moments, grads
            ):
                first_moment += 0.1 * (grad - first_moment)
                second_moment += 0.01 * (grad * grad - second_moment)
                weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-6)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean cross-entropy. Max pooling backpropagates only to each filter's argmax."""
        feature_maps = list(self._convolve(windows))
        hidden, errors = self._head(
            np.hstack([feature_map.max(axis=0) for feature_map in feature_maps])
        )
        errors[np.arange(len(labels)), labels] -= 1
        errors /= len(labels)
        hidden_errors = (errors @ self._dense.T) * (hidden > 0)
        filter_grads = [np.zeros_like(filters) for filters in self._filters]
        for grad, feature_map, pooled_errors in zip(
            filter_grads, feature_maps, np.hsplit(hidden_errors, len(feature_maps))
        ):
            max_positions = feature_map.argmax(axis=0)
            for offset, offset_grad in enumerate(grad):
                byte_values = np.take_along_axis(
                    windows, max_positions + offset, axis=1
                )
                np.add.at(
                    offset_grad,
                    (byte_values, np.arange(offset_grad.shape[1])),
                    pooled_errors,
                )
        return [
            *filter_grads,
            hidden_errors.sum(axis=0),
            hidden.T @ errors,
            errors.sum(axis=0),
        ]

    def _convolve(self, windows: np.ndarray) -> Iterator[np.ndarray]:
        """Yield a feature map of shape (positions, windows, filters) for each filter width."""
        by_position = np.ascontiguousarray(windows.T, np.intp)
        for filters in self._filters:
            feature_map = filters[0].take(by_position[: self._stride], axis=0)
            for offset in range(1, len(filters)):
                feature_map += filters[offset].take(
                    by_position[offset : offset + self._stride], axis=0
                )
            yield feature_map

    def _head(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self._filter_bias, 0)
        logits = hidden @ self._dense + self._dense_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return hidden, exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def _laid_out(
        self, texts: Sequence[bytes]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a sliding window view of the padded, concatenated texts, plus each text's start offset and length."""
        padding = b" " * self._window
        data = np.frombuffer(
            b"".join(b" " + text + padding for text in texts).translate(_LETTERS),
            np.uint8,
        )
        lengths = np.array([len(text) + 1 for text in texts])
        return (
            sliding_window_view(data, self._window),
            prefix_sums(lengths + self._window)[:-1],
            lengths,
        )

    def _initial(self, *shape: int) -> np.ndarray:
        return self._random.normal(0, 0.1, shape).astype(np.float32)
