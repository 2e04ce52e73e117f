"""The forecaster's network as a small NumPy kernel, run inside Spark tasks.

Architecture: LSTM(u, full sequence) -> dropout -> LSTM(u, last state) -> dropout -> Dense(1),
on windows of ``L`` scalar values. Weights are 8 arrays, row-major, gates ordered input,
forget, cell, output:

    0: layer-1 input kernel (1 x 4u)    1: layer-1 recurrent kernel (u x 4u)    2: layer-1 bias (4u)
    3: layer-2 input kernel (u x 4u)    4: layer-2 recurrent kernel (u x 4u)    5: layer-2 bias (4u)
    6: dense kernel (u x 1)             7: dense bias (1)

Training follows the usual defaults for this model: Glorot-uniform input kernels, orthogonal
recurrent kernels, zero biases except 1 for the forget gate, inverted dropout in training only,
mean squared error, Adam (lr 0.001, betas 0.9 / 0.999, eps 1e-7), mini-batches reshuffled each
epoch. Computation follows the precision of the weights: training and stored weights are float32, scoring
is float64.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

N_ARRAYS = 8


def shapes(units: int) -> list[tuple[int, ...]]:
    u = units
    return [(1, 4 * u), (u, 4 * u), (4 * u,), (u, 4 * u), (u, 4 * u), (4 * u,), (u, 1), (1,)]


def n_params(units: int) -> int:
    return int(sum(np.prod(s) for s in shapes(units)))


def unflatten(arrays, units: int) -> list[np.ndarray]:
    """Stored arrays (flat lists) to shaped float64 arrays; raises on a wrong count or size."""
    if arrays is None or len(arrays) != N_ARRAYS:
        raise ValueError("weights must hold 8 arrays")
    out = []
    for a, s in zip(arrays, shapes(units)):
        arr = np.asarray(a, dtype=np.float64)
        if arr.size != int(np.prod(s)):
            raise ValueError(f"weight array of size {arr.size} does not fit shape {s}")
        out.append(arr.reshape(s))
    return out


def flatten(weights: list[np.ndarray]) -> list[list[float]]:
    return [np.asarray(w, dtype=np.float32).ravel().tolist() for w in weights]


def to_vector(weights: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([np.asarray(w).ravel() for w in weights])


def from_vector(vec: np.ndarray, units: int) -> list[np.ndarray]:
    out, at = [], 0
    for s in shapes(units):
        size = int(np.prod(s))
        out.append(vec[at:at + size].reshape(s))
        at += size
    return out


def init_weights(units: int, rng: np.random.Generator) -> list[np.ndarray]:
    u = units

    def glorot(fan_in, fan_out):
        limit = np.sqrt(6.0 / (fan_in + fan_out))
        return rng.uniform(-limit, limit, size=(fan_in, fan_out))

    def orthogonal(rows, cols):
        a = rng.normal(size=(max(rows, cols), min(rows, cols)))
        q, r = np.linalg.qr(a)
        q = q * np.sign(np.diag(r))
        return q if rows >= cols else q.T

    def bias():
        b = np.zeros(4 * u)
        b[u:2 * u] = 1.0
        return b

    return [glorot(1, 4 * u), orthogonal(u, 4 * u), bias(), glorot(u, 4 * u), orthogonal(u, 4 * u), bias(),
            glorot(u, 1), np.zeros(1)]


#: Gates are worked on in the order cell, input, forget, output: the last three are sigmoids, the first three act on the cell state.
GATES, STORED = [2, 0, 1, 3], [1, 2, 0, 3]


def _by_gate(columns: np.ndarray, order: list[int]) -> np.ndarray:
    """The gates of (rows, 4u) in another order."""
    return columns.reshape(len(columns), 4, -1)[:, order].reshape(columns.shape)


def _layer_forward(x: np.ndarray, w: np.ndarray, r: np.ndarray, b: np.ndarray, keep: bool = True):
    """x: (L, d, B), steps first and windows last, so that each gate of a step is one stretch of memory.

    Returns hidden states (L, u, B) and what the gradients need: what each step sees (its input, the hidden state before
    it and 1), cell states, their tanh, and the gates (L, 4u, B). These gates are only those of the last step unless ``keep``.
    """
    steps, d, n = x.shape
    u = r.shape[0]
    # sigmoid(z) = (1 + tanh(z / 2)) / 2, so all gates of a step share one matrix product and one tanh.
    matrix = _by_gate(np.concatenate([w, r, b[None]]), GATES).T.copy()
    matrix[u:] *= 0.5
    seen = np.empty((steps + 1, d + u + 1, n), dtype=r.dtype)
    seen[:-1, :d], seen[0, d:-1], seen[:, -1] = x, 0, 1
    gates = np.empty((steps if keep else 1, 4 * u, n), dtype=r.dtype)
    cs = np.zeros((steps + 1, u, n), dtype=r.dtype)
    tc = np.empty((steps, u, n), dtype=r.dtype)
    for t in range(steps):
        z = np.matmul(matrix, seen[t], out=gates[t if keep else 0])
        np.tanh(z, out=z)
        sigmoids = z[u:]
        sigmoids *= 0.5
        sigmoids += 0.5
        cell = np.multiply(z[2 * u:3 * u], cs[t], out=cs[t + 1])
        cell += z[:u] * z[u:2 * u]
        np.multiply(z[3 * u:], np.tanh(cell, out=tc[t]), out=seen[t + 1, d:-1])
    return seen[1:, d:-1], (seen, cs, tc, gates)


def _layer_backward(w: np.ndarray, r: np.ndarray, cache, dhs: np.ndarray):
    """dhs: gradient w.r.t. each step's hidden state (L, u, B). Returns dx, dw, dr, db.

    The slopes of a step's gates are worked out where they are used, since arrays of one step stay in the processor's cache.
    """
    seen, cs, tc, gates = cache
    steps, u, n = dhs.shape
    d = len(w)
    back = _by_gate(np.concatenate([w, r]), GATES)
    flat = np.empty((steps, 4 * u, n), dtype=r.dtype)
    dseen = np.empty((steps, d + u, n), dtype=r.dtype)
    dh_next = np.zeros((u, n), dtype=r.dtype)
    dc = np.zeros((u, n), dtype=r.dtype)
    for t in range(steps - 1, -1, -1):
        g, i, f, o = gates[t].reshape(4, u, n)
        dh = dhs[t] + dh_next
        dc += dh * o * (1 - tc[t] * tc[t])
        dz = np.subtract(1, gates[t], out=flat[t])
        dz *= gates[t]
        dz = dz.reshape(4, u, n)
        np.multiply(i, 1 - g * g, out=dz[0])
        dz[1] *= g
        dz[2] *= cs[t]
        dz[:3] *= dc
        dz[3] *= tc[t] * dh
        dh_next = np.matmul(back, flat[t], out=dseen[t])[d:]
        dc *= f
    grads = _by_gate(np.tensordot(seen[:-1], flat, ([0, 2], [0, 2])), STORED)
    return dseen[:, :d], grads[:d], grads[d:-1], grads[-1]


def _steps_first(x: np.ndarray, dtype) -> np.ndarray:
    return np.asarray(x, dtype=dtype).T[:, None]


def predict(weights: list[np.ndarray], x: np.ndarray, rows: int = 256) -> np.ndarray:
    """Predictions (B,) for windows x of shape (B, L), ``rows`` at a time, since the states of every step are held; no dropout."""
    out = np.empty(len(x), dtype=weights[0].dtype)
    for a in range(0, len(x), rows):
        h1 = _layer_forward(_steps_first(x[a:a + rows], weights[0].dtype), *weights[:3], keep=False)[0]
        h2 = _layer_forward(h1, *weights[3:6], keep=False)[0]
        out[a:a + rows] = h2[-1].T @ weights[6][:, 0] + weights[7]
    return out


def loss_and_grads(weights: list[np.ndarray], x: np.ndarray, y: np.ndarray, dropout: float = 0.0,
                   rng: np.random.Generator | None = None) -> tuple[float, list[np.ndarray]]:
    """Mean squared error of one mini-batch and its gradients (inverted dropout when ``dropout > 0``)."""
    n, dtype = x.shape[0], weights[0].dtype
    keep = 1.0 - dropout

    def mask(*shape):
        return (rng.random(shape, dtype=np.float32) < keep).swapaxes(-1, -2) * dtype.type(1 / keep) if dropout > 0 else 1

    h1, cache1 = _layer_forward(_steps_first(x, dtype), *weights[:3])
    m1 = mask(len(h1), n, h1.shape[1])
    h2, cache2 = _layer_forward(h1 * m1, *weights[3:6])
    m2 = mask(n, h2.shape[1])
    last = h2[-1] * m2
    err = last.T @ weights[6][:, 0] + weights[7] - y
    dy = ((2.0 / n) * err).astype(dtype)
    dh2 = np.zeros(h2.shape, dtype=dtype)
    dh2[-1] = weights[6] * dy * m2
    dx2, dw2, dr2, db2 = _layer_backward(weights[3], weights[4], cache2, dh2)
    _, dw1, dr1, db1 = _layer_backward(weights[0], weights[1], cache1, dx2 * m1)
    return float(np.mean(err * err)), [dw1, dr1, db1, dw2, dr2, db2, (last @ dy)[:, None], dy.sum(keepdims=True)]


@dataclass
class Adam:
    """Adam optimiser state over the flat parameter vector."""

    lr: float = 0.001
    beta1: float = 0.9
    beta2: float = 0.999
    eps: float = 1e-7
    m: np.ndarray | None = None
    v: np.ndarray | None = None
    t: int = 0

    def step(self, params: np.ndarray, grad: np.ndarray) -> np.ndarray:
        if self.m is None:
            self.m = np.zeros_like(params)
            self.v = np.zeros_like(params)
        self.t += 1
        self.m = self.beta1 * self.m + (1 - self.beta1) * grad
        self.v = self.beta2 * self.v + (1 - self.beta2) * grad * grad
        lr_t = self.lr * np.sqrt(1 - self.beta2 ** self.t) / (1 - self.beta1 ** self.t)
        return params - (lr_t * self.m / (np.sqrt(self.v) + self.eps)).astype(params.dtype)


@dataclass
class FitConfig:
    units: int = 50
    epochs: int = 100
    batch_size: int = 32
    dropout: float = 0.2
    patience: int = 10
    lr: float = 0.001
    seed: int = 42


def start(cfg: FitConfig) -> np.ndarray:
    """Fresh single-precision parameters for one training run."""
    return to_vector(init_weights(cfg.units, np.random.default_rng(cfg.seed))).astype(np.float32)


def run_epoch(params: np.ndarray, opt: Adam, x: np.ndarray, y: np.ndarray, cfg: FitConfig,
              rng: np.random.Generator) -> tuple[np.ndarray, float]:
    """One pass of shuffled mini-batches; returns new parameters and the mean training loss."""
    n = len(y)
    if n == 0:
        return params, float("nan")
    order = rng.permutation(n)
    total = 0.0
    for start in range(0, n, cfg.batch_size):
        idx = order[start:start + cfg.batch_size]
        loss, grads = loss_and_grads(from_vector(params, cfg.units), x[idx], y[idx], cfg.dropout, rng)
        params = opt.step(params, to_vector(grads))
        total += loss * len(idx)
    return params, total / n


def mse(params: np.ndarray, units: int, x: np.ndarray, y: np.ndarray) -> float:
    if len(y) == 0:
        return float("nan")
    err = predict(from_vector(params, units), x) - y
    return float(np.mean(err * err))


@dataclass
class FitResult:
    """Epochs count from 1; ``best_epoch`` is the one whose weights were kept."""

    weights: list[np.ndarray]
    loss: list[float] = field(default_factory=list)
    val_loss: list[float] = field(default_factory=list)
    best_epoch: int = 0


class EarlyStopping:
    """Remembers the epoch with the lowest validation loss; stops ``patience`` epochs after it."""

    def __init__(self, patience: int):
        self.patience, self.best, self.best_loss, self.best_epoch = patience, None, np.inf, 0

    def stop(self, epoch: int, loss: float, params: np.ndarray) -> bool:
        if self.best is None or loss < self.best_loss:
            self.best, self.best_loss, self.best_epoch = params.copy(), loss, epoch
        return epoch - self.best_epoch >= self.patience


def fit(x: np.ndarray, y: np.ndarray, x_val: np.ndarray, y_val: np.ndarray, cfg: FitConfig) -> FitResult:
    """Train from scratch with early stopping on validation loss, restoring the best weights."""
    rng = np.random.default_rng(cfg.seed)
    params, opt, stopping, result = start(cfg), Adam(lr=cfg.lr), EarlyStopping(cfg.patience), FitResult([])
    for epoch in range(1, cfg.epochs + 1):
        params, loss = run_epoch(params, opt, x, y, cfg, rng)
        result.loss.append(loss)
        result.val_loss.append(mse(params, cfg.units, x_val, y_val))
        if stopping.stop(epoch, result.val_loss[-1], params):
            break
    result.weights, result.best_epoch = from_vector(stopping.best, cfg.units), stopping.best_epoch
    return result
