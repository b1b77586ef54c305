"""A small convolutional classifier of byte windows (after Kim, EMNLP 2014), in NumPy.

The model applies a byte embedding, convolution filters of several widths, max-over-time
pooling, and a softmax output layer.
"""

from typing import NamedTuple

import numpy as np

WINDOW = 128
WIDTHS = (2, 3, 4)
FILTERS_PER_WIDTH = 16
EMBEDDING = 8
# Number of valid positions for the widest filter. Windows at this stride cover every byte n-gram.
STRIDE = WINDOW - max(WIDTHS) + 1
# Pads the last window of a text. This byte never occurs in UTF-8.
PADDING = 0xFF
# Windows per batch, sized so that the filter activations fit in the CPU cache.
BATCH_SIZE = 32


class Network(NamedTuple):
    """Model weights. Each row of `filters` is a filter; one of width w uses only its first w * EMBEDDING columns."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities for one or more windows of `WINDOW` bytes."""
        batches = (
            windows[start : start + BATCH_SIZE]
            for start in range(0, len(windows), BATCH_SIZE)
        )
        pooled = np.concatenate(
            [self._responses(batch)[1].max(axis=2).T for batch in batches]
        )
        return self._classify(pooled)[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> "Network":
        """Compute the gradient of the mean cross-entropy loss with respect to every weight."""
        patches, activations = self._responses(windows)
        rows = np.arange(len(windows))
        max_positions = activations.argmax(axis=2)
        features, logit_grad = self._classify(activations.max(axis=2).T)
        logit_grad[rows, labels] -= 1
        logit_grad /= len(windows)
        # Max pooling backpropagates only to the position of each filter's maximum.
        pooled_grad = ((logit_grad @ self.output.T) * (features > 0)).T
        filter_grad = (
            np.einsum("fb,pfb->fp", pooled_grad, patches[:, rows, max_positions])
            * _filter_mask()
        )
        patch_bytes = windows[
            rows[:, None], max_positions[:, :, None] + np.arange(max(WIDTHS))
        ].ravel()
        patch_grad = (pooled_grad[:, :, None] * self.filters[:, None, :]).reshape(
            -1, EMBEDDING
        )
        embedding_grad = np.stack(
            [
                np.bincount(patch_bytes, dim_grad, minlength=256)
                for dim_grad in patch_grad.T
            ]
        )
        return Network(
            embedding_grad,
            filter_grad,
            pooled_grad.sum(axis=1),
            features.T @ logit_grad,
            logit_grad.sum(axis=0),
        )

    def _responses(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedded patches for the widest filter and all filter activations, by window and position."""
        embedded = self.embedding.take(windows, axis=1)
        patches = np.concatenate(
            [embedded[:, :, shift : shift + STRIDE] for shift in range(max(WIDTHS))]
        )
        flat = patches.reshape(len(patches), -1)
        activations = np.empty((len(self.filters), flat.shape[1]), flat.dtype)
        for i, width in enumerate(WIDTHS):
            group = slice(i * FILTERS_PER_WIDTH, (i + 1) * FILTERS_PER_WIDTH)
            np.matmul(
                self.filters[group, : width * EMBEDDING],
                flat[: width * EMBEDDING],
                out=activations[group],
            )
        return patches, activations.reshape(-1, len(windows), STRIDE)

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.filter_bias, 0)
        logits = features.astype(np.float64) @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def train(
    windows: np.ndarray,
    labels: np.ndarray,
    steps: int,
    seed: int,
    learning_rate: float = 0.01,
) -> Network:
    """Train a network with Adam on windows with class labels 0, 1, ..."""
    rng = np.random.default_rng(seed)
    network = _init_network(labels.max() + 1, rng)
    moments = [(np.zeros_like(weights), np.zeros_like(weights)) for weights in network]
    for step, batch in enumerate(
        rng.integers(len(labels), size=(steps, BATCH_SIZE)), 1
    ):
        step_size = (
            learning_rate
            * (1 - (step - 1) / steps)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        gradients = network.gradients(windows[batch], labels[batch])
        for weights, gradient, (first_moment, second_moment) in zip(
            network, gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient * gradient - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network


def _init_network(n_classes: int, rng: np.random.Generator) -> Network:
    mask = _filter_mask()
    weights = (
        rng.normal(0, 0.3, (EMBEDDING, 256)),
        rng.normal(0, 0.2, mask.shape) * mask,
        np.zeros(len(mask)),
        rng.normal(0, 0.1, (len(mask), n_classes)),
        np.zeros(n_classes),
    )
    return Network(*(array.astype(np.float32) for array in weights))


def _filter_mask() -> np.ndarray:
    return (
        np.arange(max(WIDTHS) * EMBEDDING)
        < np.repeat(WIDTHS, FILTERS_PER_WIDTH)[:, None] * EMBEDDING
    )
