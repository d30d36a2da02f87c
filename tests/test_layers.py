"""Tests for gradient computation in networks with many dead units."""

import numpy as np
import pytest

from doortime.models import layers

LAYER_WIDTHS = (5, 48, 40, 36, 1)


def make_network_with_dead_units(
    n_active: tuple[int, ...],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return weights with only ``n_active`` live units per hidden layer, plus an input batch and its targets."""
    rng = np.random.default_rng(0)
    weights = layers.initial_weights(LAYER_WIDTHS, rng).astype(np.float64)
    for layer, n_units in zip(layers._layer_views(weights, LAYER_WIDTHS), n_active):
        layer[0] = 0.3
        layer[0, rng.permutation(layer.shape[1])[n_units:]] = -100
    return weights, rng.normal(size=(9, LAYER_WIDTHS[0])), 2 * rng.normal(size=9)


@pytest.mark.parametrize(
    "n_firing", [(48, 5, 36), (6, 5, 3), (6, 1, 36), (48, 0, 2), (0, 40, 0)]
)
def test_gradient_with_dead_units_matches_finite_differences(n_firing):
    weights, *batch = make_network_with_dead_units(n_firing)

    def evaluate(params: np.ndarray):
        return layers.loss_and_gradient(
            params, LAYER_WIDTHS, *batch, "huber", 0.25, np.random.default_rng(1)
        )

    directions = np.random.default_rng(2).normal(size=(20, len(weights)))
    finite_diffs = [
        (evaluate(weights + h)[0] - evaluate(weights - h)[0]) / 2e-7 / 9
        for h in 1e-7 * directions
    ]
    np.testing.assert_allclose(
        directions @ evaluate(weights)[1], finite_diffs, atol=1e-7
    )


def test_gradient_computation_skips_dead_units(monkeypatch):
    output_shapes, original_matmul = [], np.matmul
    monkeypatch.setattr(
        np,
        "matmul",
        lambda *args, out: output_shapes.append(out.shape)
        or original_matmul(*args, out=out),
    )
    weights, *batch = make_network_with_dead_units((6, 5, 3))
    layers.loss_and_gradient(
        weights, LAYER_WIDTHS, *batch, "huber", 0, np.random.default_rng(1)
    )
    assert output_shapes == [(36, 1), (5, 3), (6, 5), (5, 6)]
