"""Forward and backward passes of the sequence network on one batch of trips. Runs inside Spark tasks.

Branch `a` detects individual informative readings; the branch of `b1` and `b2` detects patterns spanning
about fifteen readings. Both are globally max-pooled over the trip and feed a hidden layer of 16 units,
the trip's embedding, from which the final layer computes the log-odds that the trip was unsafe.

Arrays have shape (trips, units, steps), so that NumPy's inner loops run along the long time axis.
"""

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from ridelens.operators.sequences import CHANNELS, SEQUENCE_LENGTH

# Each layer's (kernel size, inputs, outputs), in weight vector order.
LAYER_SHAPES = {
    "a": (1, 16, 8),
    "b1": (3, 16, 8),
    "b2": (3, 8, 16),
    "hidden": (1, 24, 16),
    "final": (1, 16, 1),
}
POOL_SIZE = 5
# The receptive field of one b2 output: three pooling windows plus the two extra kernel taps of b1.
MAX_EFFECTIVE_PADDING = 3 * POOL_SIZE + 2
MERGED_UNITS, EMBEDDING_SIZE = LAYER_SHAPES["hidden"][1:]
WEIGHT_COUNT = sum(
    (kernel_size * inputs + 1) * outputs
    for kernel_size, inputs, outputs in LAYER_SHAPES.values()
)

# Infinite readings are replaced with this magnitude, so that they saturate the network rather than produce NaN.
INFINITY_SUBSTITUTE = 1e18

# Trips padded and run per batch; small enough for their matrices to stay in the CPU cache.
INFERENCE_BATCH_SIZE = 16


class Layer(NamedTuple):
    """Views into one layer's slice of a weight vector; the kernel has shape (kernel size, inputs, outputs)."""

    kernel: np.ndarray
    bias: np.ndarray

    def apply(self, inputs: np.ndarray) -> np.ndarray:
        """Apply a 1D convolution along the time axis, without padding."""
        steps = inputs.shape[2] - len(self.kernel) + 1
        result = self.kernel[0].T @ inputs[:, :, :steps]
        for tap in range(1, len(self.kernel)):
            result += self.kernel[tap].T @ inputs[:, :, tap : tap + steps]
        result += self.bias[:, None]
        return result

    def take_gradient(self, inputs: np.ndarray, grad_output: np.ndarray) -> None:
        """Write the kernel and bias gradients into these views, given the layer's input and output gradient."""
        steps = grad_output.shape[2]
        grad_by_step = grad_output.swapaxes(1, 2)
        for tap, grad_weights in enumerate(self.kernel):
            (inputs[:, :, tap : tap + steps] @ grad_by_step).sum(
                axis=0, out=grad_weights
            )
        grad_output.sum(axis=(0, 2), out=self.bias)

    def input_slopes(self, grad_output: np.ndarray) -> np.ndarray:
        """Backpropagate the loss gradient from the layer's output to its input."""
        (batch_size, _, steps), (kernel_size, in_channels, _) = (
            grad_output.shape,
            self.kernel.shape,
        )
        grad_input = np.zeros(
            (batch_size, in_channels, steps + kernel_size - 1), grad_output.dtype
        )
        for tap, weights in enumerate(self.kernel):
            grad_input[:, :, tap : tap + steps] += weights @ grad_output
        return grad_input


Layers = dict[str, Layer]


class Activations(NamedTuple):
    """The intermediate and final outputs of a forward pass."""

    a: np.ndarray
    b1: np.ndarray
    pooled: np.ndarray
    b2: np.ndarray
    merged: np.ndarray
    hidden: np.ndarray
    logits: np.ndarray


def split_layers(weights: np.ndarray) -> Layers:
    """Split a weight vector into layers, as views that share its memory."""
    layers, start = {}, 0
    for name, (kernel_size, inputs, outputs) in LAYER_SHAPES.items():
        end = start + kernel_size * inputs * outputs
        layers[name] = Layer(
            weights[start:end].reshape(kernel_size, inputs, outputs),
            weights[end : end + outputs],
        )
        start = end + outputs
    return layers


def sequences(steps: pa.ListArray) -> list[np.ndarray]:
    """Return the flat, unpadded sequence of each trip in an Arrow batch, without copying."""
    values = steps.values.to_numpy()
    return [
        values[start:end] for start, end in pairwise(steps.offsets.to_numpy().tolist())
    ]


def pad_sequences(trips: Sequence[np.ndarray]) -> np.ndarray:
    """Left-pad a batch of `sequences` with zeros into an array of shape (trips, channels, steps).

    All-zero spans produce the same activations at any position. Padding shared by the whole batch is
    therefore trimmed beyond `MAX_EFFECTIVE_PADDING`, in whole pooling windows, without changing the result.
    """
    max_steps = max(map(len, trips)) // len(CHANNELS)
    length = (
        SEQUENCE_LENGTH
        - max(0, SEQUENCE_LENGTH - max_steps - MAX_EFFECTIVE_PADDING)
        // POOL_SIZE
        * POOL_SIZE
    )
    padded = np.zeros((len(trips), length * len(CHANNELS)), trips[0].dtype)
    for row, values in zip(padded, trips):
        row[len(row) - len(values) :] = values
    np.copysign(INFINITY_SUBSTITUTE, padded, out=padded, where=np.isinf(padded))
    return padded.reshape(len(trips), length, len(CHANNELS)).swapaxes(1, 2)


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def forward(
    layers: Layers, trips: np.ndarray, dropout_mask: np.ndarray | float = 1.0
) -> Activations:
    """Run a forward pass on padded trips. The merged branches are multiplied by `dropout_mask`."""
    a = layers["a"].apply(trips)
    b1 = np.maximum(layers["b1"].apply(trips), 0)
    pool_windows = b1[:, :, : b1.shape[2] // POOL_SIZE * POOL_SIZE].reshape(
        *b1.shape[:2], -1, POOL_SIZE
    )
    pooled = pool_windows @ np.full(POOL_SIZE, 1 / POOL_SIZE, b1.dtype)
    b2 = layers["b2"].apply(pooled)
    merged = (
        np.maximum(np.concatenate([a.max(axis=2), b2.max(axis=2)], axis=1), 0)[
            :, :, None
        ]
        * dropout_mask
    )
    hidden = sigmoid(layers["hidden"].apply(merged))
    return Activations(a, b1, pooled, b2, merged, hidden, layers["final"].apply(hidden))


def infer(
    weights: np.ndarray, trips: Sequence[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return embeddings and logits for any number of `sequences`, batched by length and without dropout."""
    layers = split_layers(weights)
    length_order = np.argsort([len(trip) for trip in trips])
    embeddings = np.empty((len(trips), EMBEDDING_SIZE))
    logits = np.empty(len(trips))
    for start in range(0, len(trips), INFERENCE_BATCH_SIZE):
        batch_indices = length_order[start : start + INFERENCE_BATCH_SIZE]
        activations = forward(
            layers, pad_sequences([trips[index] for index in batch_indices])
        )
        embeddings[batch_indices], logits[batch_indices] = (
            activations.hidden[:, :, 0],
            activations.logits.ravel(),
        )
    return embeddings, logits


def backward(
    layers: Layers,
    trips: np.ndarray,
    labels: np.ndarray,
    dropout_mask: np.ndarray | float,
    gradient: Layers,
) -> None:
    """Write the gradient of the batch's mean cross-entropy loss into `gradient`."""
    activations = forward(layers, trips, dropout_mask)
    grad_logits = (sigmoid(activations.logits) - labels[:, None, None]) / len(trips)
    grad_hidden = (
        layers["final"].input_slopes(grad_logits)
        * activations.hidden
        * (1 - activations.hidden)
    )
    grad_merged = (
        layers["hidden"].input_slopes(grad_hidden)
        * dropout_mask
        * (activations.merged > 0)
    )
    grad_a = _global_max_pool_backward(
        activations.a, grad_merged[:, : activations.a.shape[1]]
    )
    grad_b2 = _global_max_pool_backward(
        activations.b2, grad_merged[:, activations.a.shape[1] :]
    )
    grad_pool_input = (layers["b2"].input_slopes(grad_b2) / POOL_SIZE).repeat(
        POOL_SIZE, axis=2
    )
    grad_b1 = grad_pool_input * (activations.b1[:, :, : grad_pool_input.shape[2]] > 0)
    gradient["final"].take_gradient(activations.hidden, grad_logits)
    gradient["hidden"].take_gradient(activations.merged, grad_hidden)
    gradient["b2"].take_gradient(activations.pooled, grad_b2)
    gradient["b1"].take_gradient(trips, grad_b1)
    gradient["a"].take_gradient(trips, grad_a)


def _global_max_pool_backward(
    inputs: np.ndarray, grad_output: np.ndarray
) -> np.ndarray:
    """Backpropagate through global max pooling, routing each gradient to the argmax step only."""
    series = inputs.reshape(grad_output.size, -1)
    grad_input = np.zeros(series.shape, series.dtype)
    grad_input[np.arange(grad_output.size), series.argmax(axis=1)] = grad_output.ravel()
    return grad_input.reshape(inputs.shape)
