"""Tail probabilities for test statistics, evaluated on model rows.

The normal tail comes from ``erfc``.  For Student's t with ``v`` degrees of
freedom, ``t = sqrt(v) sinh(u)`` turns the density into a power of ``1/cosh(u)``:

    P(|T| >= t) = 2 G(v) * integral from u0 to infinity of cosh(u)**-v du,
    G(v) = gamma((v + 1) / 2) / (sqrt(pi) gamma(v / 2)),  sinh(u0) = t / sqrt(v).

The integrand is taken relative to its value at ``u0``, is positive and falls
at least exponentially, so a double-exponential quadrature is accurate to
about 1e-13 of the result for every ``v`` and ``t``.
"""

from __future__ import annotations

import math

import numpy as np

# Double-exponential rule for an integral over (0, infinity) of a function that falls like exp(-s):
# s = exp(x - exp(-x)) on an even grid of x.
_X = np.linspace(-4.0, 5.0, 289)
_NODES = np.exp(_X - np.exp(-_X))
_WEIGHTS = _NODES * (1.0 + np.exp(-_X)) * (_X[1] - _X[0])


def _half_step_gamma_ratio(x: float) -> float:
    """gamma(x + 1/2) / gamma(x), by its expansion in 1/x after moving x up to where that is exact."""
    factor = 1.0
    while x < 40.0:
        factor *= x / (x + 0.5)
        x += 1.0
    y = 1.0 / x
    series = 1 - y / 8 + y**2 / 128 + 5 * y**3 / 1024 - 21 * y**4 / 32768 - 399 * y**5 / 262144 + 869 * y**6 / 4194304
    return factor * math.sqrt(x) * series


def normal_two_sided(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2.0))


def student_t_two_sided(t: float, df: float) -> float:
    """P(|T| >= |t|) for Student's t with ``df`` degrees of freedom."""
    if math.isnan(t) or df <= 0:
        return float("nan")
    if math.isinf(t):
        return 0.0
    t = abs(t)
    slope = t / math.sqrt(df + t * t)  # tanh(u0)
    width = 1.0 / max(df * slope, math.sqrt(df), df if df < 1 else 0.0)
    s = width * _NODES
    with np.errstate(over="ignore"):
        # log(cosh(u0 + s) / cosh(u0)), without cancellation for small s and without overflow for large s
        near = np.log1p(2 * np.sinh(np.minimum(s, 300) / 2) ** 2 + slope * np.sinh(np.minimum(s, 300)))
        far = s + math.log((1 + slope) / 2)
    integral = width * float(np.dot(_WEIGHTS, np.exp(-df * np.where(s < 300, near, far))))
    at_start = math.exp(-0.5 * df * math.log1p(t * t / df))
    return min(1.0, 2.0 * _half_step_gamma_ratio(df / 2.0) / math.sqrt(math.pi) * at_start * integral)
