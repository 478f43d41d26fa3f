"""Vectorised NumPy primitives shared by the graph models."""

from __future__ import annotations

import math
import zlib

import numpy as np

LEAKY_SLOPE = 0.01
BN_EPS = 1e-5


def _erf_series(step: float = 1 / 32, top: float = 6.0, terms: int = 9) -> np.ndarray:
    """Taylor coefficients of the error function around 0, ``step``, ... ``top``: one row per power. With
    g = 2 / sqrt(pi) exp(-x^2), g' = -2 x g gives (k + 1) g[k + 1] = -2 (x g[k] + g[k - 1])."""
    x = np.arange(round(top / step) + 1) * step
    slope = [2.0 / np.sqrt(np.pi) * np.exp(-x * x)]
    for k in range(terms - 1):
        slope.append(-2.0 * (x * slope[k] + (slope[k - 1] if k else 0.0)) / (k + 1))
    return np.stack([np.array([math.erf(v) for v in x])] + [g / (k + 1) for k, g in enumerate(slope)])


_ERF = _erf_series()


def erf(x: np.ndarray) -> np.ndarray:
    """The error function in double precision, by its series around the nearest multiple of 1/32. Beyond 6 it is 1."""
    a = np.minimum(np.abs(x), 6.0)
    near = np.nan_to_num(np.rint(a * 32)).astype(np.intp)
    h = a - near / 32
    total = _ERF[-1][near]
    for row in _ERF[-2::-1]:
        total = total * h + row[near]
    return np.sign(x) * np.minimum(total, 1.0)


def gelu(x: np.ndarray) -> np.ndarray:
    """Exact GELU, x * (1 + erf(x / sqrt 2)) / 2."""
    return 0.5 * x * (1.0 + erf(x / np.sqrt(2.0)))


def gelu_grad(x: np.ndarray) -> np.ndarray:
    cdf = 0.5 * (1.0 + erf(x / np.sqrt(2.0)))
    pdf = np.exp(-0.5 * x * x) / np.sqrt(2.0 * np.pi)
    return cdf + x * pdf


def leaky_relu(x: np.ndarray) -> np.ndarray:
    return np.where(x > 0, x, LEAKY_SLOPE * x)


def logsumexp(z: np.ndarray) -> np.ndarray:
    m = z.max(axis=1, keepdims=True)
    return (m + np.log(np.exp(z - m).sum(axis=1, keepdims=True)))[:, 0]


def softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def cross_entropy(z: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Per-row loss logsumexp(z) - z[y]."""
    return logsumexp(z) - z[np.arange(len(y)), y]


def rng_for(seed: int, name: str) -> np.random.Generator:
    return np.random.default_rng([seed, zlib.crc32(name.encode())])


def linear_init(seed: int, name: str, out_dim: int, in_dim: int, bias: bool = True) -> dict[str, np.ndarray]:
    """Uniform(-1/sqrt(in), 1/sqrt(in)) weights, seeded by (seed, name)."""
    bound = 1.0 / np.sqrt(max(in_dim, 1))
    rng = rng_for(seed, name)
    out = {f"{name}.weight": rng.uniform(-bound, bound, (out_dim, in_dim))}
    if bias:
        out[f"{name}.bias"] = rng.uniform(-bound, bound, out_dim)
    return out


def segment_sum(values: np.ndarray, seg: np.ndarray, n: int) -> np.ndarray:
    """Per-segment sum; rows of ``seg`` must be sorted; empty segments give zeros."""
    return segment_extreme(values, seg, n, np.add)


def segment_extreme(values: np.ndarray, seg: np.ndarray, n: int, fn) -> np.ndarray:
    """Per-segment minimum or maximum (``fn`` is np.minimum or np.maximum); rows of
    ``seg`` must be sorted; empty segments give zeros."""
    out = np.zeros((n,) + values.shape[1:])
    if len(values) == 0:
        return out
    starts = np.flatnonzero(np.r_[True, seg[1:] != seg[:-1]])
    out[seg[starts]] = fn.reduceat(values, starts, axis=0)
    return out


class Adam:
    """Adam with the usual defaults (betas 0.9 and 0.999, eps 1e-8)."""

    def __init__(self, lr: float = 0.01, b1: float = 0.9, b2: float = 0.999, eps: float = 1e-8):
        self.lr, self.b1, self.b2, self.eps = lr, b1, b2, eps

    def init_state(self, params: dict[str, np.ndarray]) -> dict:
        return {"t": 0, "m": {k: np.zeros_like(v) for k, v in params.items()},
                "v": {k: np.zeros_like(v) for k, v in params.items()}}

    def step(self, params: dict, grads: dict, state: dict) -> None:
        state["t"] += 1
        t = state["t"]
        for k, g in grads.items():
            m = state["m"][k] = self.b1 * state["m"][k] + (1 - self.b1) * g
            v = state["v"][k] = self.b2 * state["v"][k] + (1 - self.b2) * g * g
            mhat = m / (1 - self.b1 ** t)
            vhat = v / (1 - self.b2 ** t)
            params[k] = params[k] - self.lr * mhat / (np.sqrt(vhat) + self.eps)


# Gauss-Legendre nodes and weights on [0, 1] for path integrals.
def gauss_legendre(n: int) -> tuple[np.ndarray, np.ndarray]:
    x, w = np.polynomial.legendre.leggauss(n)
    return (x + 1.0) / 2.0, w / 2.0
