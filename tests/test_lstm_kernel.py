"""The NumPy LSTM kernel: gradients, shapes, repeatability and learning on a sine wave."""

import tracemalloc

import numpy as np
import pytest

from seriesops.operators import lstm


def test_shapes_and_param_count():
    assert lstm.n_params(50) == 10_400 + 20_200 + 51
    w = lstm.init_weights(4, np.random.default_rng(0))
    assert [a.shape for a in w] == lstm.shapes(4)
    assert np.allclose(w[2][4:8], 1.0) and np.allclose(w[2][:4], 0.0)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    units = 3
    w = lstm.init_weights(units, rng)
    x = rng.normal(size=(5, 6))
    y = rng.normal(size=5)
    _, grads = lstm.loss_and_grads(w, x, y)
    vec, gvec = lstm.to_vector(w), lstm.to_vector(grads)
    eps = 1e-6
    for j in rng.choice(len(vec), size=40, replace=False):
        plus, minus = vec.copy(), vec.copy()
        plus[j] += eps
        minus[j] -= eps
        lp, _ = lstm.loss_and_grads(lstm.from_vector(plus, units), x, y)
        lm, _ = lstm.loss_and_grads(lstm.from_vector(minus, units), x, y)
        assert (lp - lm) / (2 * eps) == pytest.approx(gvec[j], rel=1e-4, abs=1e-7)


def test_flat_round_trip_and_bad_weights():
    w = lstm.init_weights(2, np.random.default_rng(2))
    back = lstm.unflatten(lstm.flatten(w), 2)
    assert all(np.allclose(a, b, atol=1e-6) for a, b in zip(w, back))
    with pytest.raises(ValueError):
        lstm.unflatten(lstm.flatten(w)[:7], 2)


def test_seeded_fit_is_repeatable_and_beats_the_mean():
    t = np.arange(260)
    series = 0.5 + 0.4 * np.sin(t / 6.0)
    length = 12
    x = np.stack([series[i - length:i] for i in range(length, len(series))])
    y = series[length:]
    cut = int(len(y) * 0.9)
    cfg = lstm.FitConfig(units=8, epochs=30, batch_size=16, dropout=0.0, patience=5, lr=0.01, seed=3)
    a = lstm.fit(x[:cut], y[:cut], x[cut:], y[cut:], cfg)
    b = lstm.fit(x[:cut], y[:cut], x[cut:], y[cut:], cfg)
    assert a.loss == b.loss
    pred = lstm.predict(a.weights, x[cut:])
    assert np.mean((pred - y[cut:]) ** 2) < np.var(y[cut:])
    assert a.val_loss[a.best_epoch - 1] == min(a.val_loss)


def test_memory_of_predictions_does_not_grow_with_the_windows():
    weights = lstm.init_weights(50, np.random.default_rng(1))
    windows = np.random.default_rng(2).random((4096, 60))
    tracemalloc.start()
    got = lstm.predict(weights, windows)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 200e6
    assert np.allclose(got[:40], lstm.predict(weights, windows[:40]))


def test_predictions_hold_the_gates_of_one_step_only():
    weights = lstm.init_weights(50, np.random.default_rng(1))
    windows = np.random.default_rng(2).random((256, 60))
    tracemalloc.start()
    lstm.predict(weights, windows)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    every_gate = 60 * 256 * 4 * 50 * 8
    assert peak < 2 * every_gate
