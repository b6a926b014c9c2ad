"""A small convolutional network over byte windows (based on Kim, EMNLP 2014).

The layers are a byte embedding, convolutions of several widths, global max pooling and a softmax
classifier. All widths share one matrix multiplication: narrow filters are zero-padded to the
maximum width.
"""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

WINDOW_BYTES = 128
FILTER_WIDTHS = (2, 3, 5)
_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
_CHANNELS = 8
# Small enough for a batch's activations to fit in the CPU cache.
_BATCH_SIZE = 32
_LEARNING_RATE = 0.02
_MOMENTUM, _SQUARE_MOMENTUM = 0.9, 0.99


@dataclass
class ByteNetwork:
    """Network weights. Input is a byte matrix with one row of ``WINDOW_BYTES`` per window."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(
        cls, num_classes: int, filters_per_width: int, rng: np.random.Generator
    ) -> "ByteNetwork":
        def sample_normal(*shape: int) -> np.ndarray:
            return rng.standard_normal(shape, np.float32)

        filter_mask = np.arange(_MAX_FILTER_WIDTH).repeat(_CHANNELS)[
            :, None
        ] < np.repeat(FILTER_WIDTHS, filters_per_width)
        fan_in, num_filters = filter_mask.shape
        return cls(
            embedding=sample_normal(256, _CHANNELS) / 2,
            filters=sample_normal(fan_in, num_filters) * filter_mask / fan_in**0.5,
            filter_bias=np.zeros(num_filters, np.float32),
            output=sample_normal(num_filters, num_classes) / num_filters,
            output_bias=np.zeros(num_classes, np.float32),
        )

    def chances(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each window. Requires at least one window."""
        pooled = [
            self._responses(self._patches(windows[start : start + _BATCH_SIZE])).max(
                axis=0
            )
            for start in range(0, len(windows), _BATCH_SIZE)
        ]
        return self._softmax(np.maximum(np.concatenate(pooled) + self.filter_bias, 0))

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> "ByteNetwork":
        """Return the gradient of the mean cross-entropy loss with respect to each weight."""
        patches = self._patches(windows)
        rows = np.arange(len(windows))
        activations = self._responses(patches)
        hidden = np.maximum(activations.max(axis=0) + self.filter_bias, 0)
        output_grad = self._softmax(hidden)
        output_grad[rows, labels] -= 1
        output_grad /= len(windows)
        hidden_grad = output_grad @ self.output.T * (hidden > 0)

        # Max pooling propagates the gradient only to each filter's argmax patch.
        max_patches = patches[activations.argmax(axis=0), rows[:, None]]
        patch_embeddings = self.embedding[max_patches].reshape(*hidden.shape, -1)
        embedding_grad = np.zeros_like(self.embedding)
        patch_grad = hidden_grad[:, :, None] * self.filters.T
        np.add.at(
            embedding_grad, max_patches.ravel(), patch_grad.reshape(-1, _CHANNELS)
        )
        return ByteNetwork(
            embedding=embedding_grad,
            filters=np.einsum("wfi,wf->if", patch_embeddings, hidden_grad)
            * (self.filters != 0),
            filter_bias=hidden_grad.sum(axis=0),
            output=hidden.T @ output_grad,
            output_bias=output_grad.sum(axis=0),
        )

    @staticmethod
    def _patches(windows: np.ndarray) -> np.ndarray:
        """Return byte patches of the maximum filter width, indexed by position and window."""
        return sliding_window_view(windows.T, _MAX_FILTER_WIDTH, axis=0)

    def _responses(self, patches: np.ndarray) -> np.ndarray:
        embedded = self.embedding.take(patches, axis=0).reshape(-1, len(self.filters))
        return (embedded @ self.filters).reshape(*patches.shape[:2], -1)

    def _softmax(self, hidden: np.ndarray) -> np.ndarray:
        logits = hidden @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def split_into_windows(text: bytes) -> np.ndarray:
    """Split text into one or more zero-padded windows that overlap to cover every patch."""
    stride = WINDOW_BYTES - _MAX_FILTER_WIDTH + 1
    num_windows = len(text) // stride + 1
    padded = (b" " + text).ljust(num_windows * stride + _MAX_FILTER_WIDTH - 1, b"\0")
    return np.ndarray(
        (num_windows, WINDOW_BYTES), np.uint8, padded, strides=(stride, 1)
    )


def train(
    examples: list[np.ndarray], filters_per_width: int, steps: int, seed: int = 0
) -> ByteNetwork:
    """Train a network on per-class windows using Adam and class-balanced sampling.

    Half of the windows are randomly truncated so that the model also handles short texts.
    """
    rng = np.random.default_rng(seed)
    network = ByteNetwork.untrained(len(examples), filters_per_width, rng)
    class_sizes = np.array([len(windows) for windows in examples])
    class_offsets = np.cumsum(class_sizes) - class_sizes
    all_windows = np.concatenate(examples)
    first_moments, second_moments = dict.fromkeys(vars(network), 0.0), dict.fromkeys(
        vars(network), 0.0
    )
    for step in range(1, steps + 1):
        labels = rng.integers(len(examples), size=_BATCH_SIZE)
        lengths = rng.integers(
            _MAX_FILTER_WIDTH, 2 * WINDOW_BYTES, size=(_BATCH_SIZE, 1)
        )
        windows = all_windows[class_offsets[labels] + rng.integers(class_sizes[labels])]
        grads = network.gradients(windows * (np.arange(WINDOW_BYTES) < lengths), labels)
        bias_correction = (1 - _SQUARE_MOMENTUM**step) ** 0.5 / (1 - _MOMENTUM**step)
        step_size = _LEARNING_RATE * bias_correction * (1 - (step - 1) / steps)
        for name, grad in vars(grads).items():
            first_moments[name] = (
                _MOMENTUM * first_moments[name] + (1 - _MOMENTUM) * grad
            )
            second_moments[name] = (
                _SQUARE_MOMENTUM * second_moments[name]
                + (1 - _SQUARE_MOMENTUM) * grad**2
            )
            vars(network)[name] -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-8)
            )
    return network
