"""NumPy kernels for the neural network: forward pass, backpropagation and optimiser step on a batch of encoded rows.

All weights of a network are stored in one flat vector, which makes it easy to average them across tasks.
"""

from collections.abc import Sequence
from itertools import accumulate, pairwise

import numpy as np

# Each entry maps the error (prediction minus target) to the loss and its derivative.
LOSSES = {
    "absolute": lambda error: (np.abs(error), np.sign(error)),
    "huber": lambda error: (
        np.where(np.abs(error) < 1, error**2 / 2, np.abs(error) - 0.5),
        np.clip(error, -1, 1),
    ),
    "squared": lambda error: (error**2, 2 * error),
}

_SUM_DECAY, _SQUARES_DECAY = 0.9, 0.999
_MIN_GRADIENT = 1e-16

# Selecting only the active units is faster once a layer has at least this many inactive ones.
_MIN_INACTIVE_UNITS = 32


def initial_weights(widths: Sequence[int], rng: np.random.Generator) -> np.ndarray:
    """Sample uniform weights and biases, scaled by 1 / sqrt(fan-in). ``widths`` are ordered from input to output."""
    per_layer = [
        rng.uniform(-1, 1, (n_in + 1) * n_out) / np.sqrt(n_in)
        for n_in, n_out in pairwise(widths)
    ]
    return np.concatenate(per_layer).astype(np.float32)


def output(
    weights: np.ndarray, widths: Sequence[int], inputs: np.ndarray
) -> np.ndarray:
    """Run the forward pass without dropout and return one value per row of ``inputs``."""
    *hidden_layers, output_layer = _layer_views(weights, widths)
    for layer in hidden_layers:
        inputs = inputs @ layer[1:]
        inputs += layer[0]
        np.maximum(inputs, 0, out=inputs)
    return (inputs @ output_layer[1:] + output_layer[0]).ravel()


def loss_and_gradient(
    weights: np.ndarray,
    widths: Sequence[int],
    inputs: np.ndarray,
    target: np.ndarray,
    loss: str,
    dropout: float,
    rng: np.random.Generator,
) -> tuple[float, np.ndarray]:
    """Return the total loss of a batch and the gradient of its mean loss.

    Many units soon become inactive for a whole batch. Their gradient is zero, so backpropagation skips them.
    """
    layers = _layer_views(weights, widths)
    dropout_scale = 1 / (1 - dropout)
    activations, active = [inputs], [None]
    for layer in layers[:-1]:
        hidden = activations[-1] @ layer[1:]
        hidden += layer[0]
        is_active = hidden > 0
        if dropout:
            is_active &= rng.random(hidden.shape, np.float32) >= dropout
        hidden *= is_active
        hidden *= dropout_scale
        activations.append(hidden)
        active.append(_active_units(is_active))
    losses, loss_grad = LOSSES[loss](
        (activations[-1] @ layers[-1][1:] + layers[-1][0]).ravel() - target
    )

    gradient = np.empty_like(weights)
    delta = loss_grad[:, None] / len(target)
    active_out = None
    for layer, grad, x, active_in in reversed(
        list(zip(layers, _layer_views(gradient, widths), activations, active))
    ):
        x_active = _columns(x, active_in)
        # A single-output layer has too few weights to benefit from skipping inactive inputs.
        _store_layer_gradient(
            grad,
            *((x, None) if layer.shape[1] == 1 else (x_active, active_in)),
            delta,
            active_out
        )
        if x is not inputs:
            delta *= dropout_scale
            active_weights = _columns(
                layer[1:] if active_in is None else layer[1 + active_in], active_out
            )
            delta = (
                delta * active_weights.T
                if active_weights.shape[1] == 1
                else delta @ active_weights.T
            )
            delta *= x_active > 0
        active_out = active_in
    return float(losses.sum()), gradient


def _active_units(is_active: np.ndarray) -> np.ndarray | None:
    """Return the indices of the units active in any row, or ``None`` (all units) if too few are inactive."""
    active = np.flatnonzero(is_active.any(axis=0))
    return active if is_active.shape[1] - len(active) >= _MIN_INACTIVE_UNITS else None


def _columns(matrix: np.ndarray, indices: np.ndarray | None) -> np.ndarray:
    return matrix if indices is None else matrix.take(indices, axis=1, mode="wrap")


def _store_layer_gradient(
    grad: np.ndarray,
    x: np.ndarray,
    active_in: np.ndarray | None,
    delta: np.ndarray,
    active_out: np.ndarray | None,
) -> None:
    """Write a layer's gradient into ``grad``, given its active inputs ``x`` and the ``delta`` of its active outputs."""
    is_dense = active_in is None and active_out is None
    block = grad if is_dense else np.empty((1 + x.shape[1], delta.shape[1]), grad.dtype)
    delta.sum(axis=0, out=block[0])
    np.matmul(x.T, delta, out=block[1:])
    if not is_dense:
        rows = (
            np.arange(len(grad)) if active_in is None else np.append(0, 1 + active_in)
        )
        grad.fill(0)
        if active_out is None:
            grad[rows] = block
        else:
            grad.ravel()[
                (rows[:, None] * grad.shape[1] + active_out).ravel()
            ] = block.ravel()


class AdamW:
    """Adam with decoupled weight decay (Loshchilov and Hutter, 2019), operating on a copy of ``state``.

    ``state`` has three rows: the weights, and the exponentially decayed sums of the gradients and of the squared
    gradients over ``steps`` updates.
    """

    def __init__(self, state: np.ndarray, steps: float, weight_decay: float):
        self.state = state.copy()
        self.steps = steps
        self._weight_decay = weight_decay
        self.weights, self._sum, self._sum_of_squares = self.state

    def step(self, gradient: np.ndarray, learning_rate: float) -> None:
        """Apply one update. ``gradient`` is used as a scratch buffer and overwritten."""
        self.steps += 1
        # Keep the sums of unused weights from decaying into subnormal floats, on which arithmetic is very slow.
        gradient += _MIN_GRADIENT
        self._sum *= _SUM_DECAY
        self._sum += gradient
        self._sum_of_squares *= _SQUARES_DECAY
        self._sum_of_squares += np.square(gradient, out=gradient)
        # Dividing a decayed sum by the sum of its decay factors gives Adam's bias-corrected moment estimate.
        count, squares_count = (
            (1 - decay**self.steps) / (1 - decay)
            for decay in (_SUM_DECAY, _SQUARES_DECAY)
        )
        update = np.sqrt(self._sum_of_squares, out=gradient)
        update += 1e-8 * squares_count**0.5
        np.divide(self._sum, update, out=update)
        update *= learning_rate * squares_count**0.5 / count
        self.weights *= 1 - learning_rate * self._weight_decay
        self.weights -= update


def _layer_views(weights: np.ndarray, widths: Sequence[int]) -> list[np.ndarray]:
    """Return views of ``weights`` as one matrix per layer, each with the biases in its first row."""
    offsets = accumulate(
        ((n_in + 1) * n_out for n_in, n_out in pairwise(widths)), initial=0
    )
    return [
        weights[start:end].reshape(-1, n_out)
        for (start, end), n_out in zip(pairwise(offsets), widths[1:])
    ]
