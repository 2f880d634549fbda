"""Upper-tail probabilities of the chi-square and F distributions.

The test statistics are computed by Spark aggregates; the tail probability of
the single resulting value is a scalar function evaluated here (regularised
incomplete gamma and beta functions by series / continued fractions).
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

_EPS = 1e-15
_TINY = 1e-300
_MAX_ITER = 10_000


def _gamma_p_series(a: float, x: float) -> float:
    term = total = 1.0 / a
    ap = a
    for _ in range(_MAX_ITER):
        ap += 1.0
        term *= x / ap
        total += term
        if abs(term) < abs(total) * _EPS:
            break
    return total * math.exp(-x + a * math.log(x) - math.lgamma(a))


def _gamma_q_fraction(a: float, x: float) -> float:
    b = x + 1.0 - a
    c = 1.0 / _TINY
    d = 1.0 / b
    h = d
    for i in range(1, _MAX_ITER):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = _TINY if abs(d) < _TINY else d
        c = b + an / c
        c = _TINY if abs(c) < _TINY else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < _EPS:
            break
    return math.exp(-x + a * math.log(x) - math.lgamma(a)) * h


def gamma_q(a: float, x: float) -> float:
    """Regularised upper incomplete gamma function Q(a, x)."""
    if x <= 0.0:
        return 1.0
    if x < a + 1.0:
        return 1.0 - _gamma_p_series(a, x)
    return _gamma_q_fraction(a, x)


def chi2_sf(x: float, dof: float) -> float:
    """P(X > x) for X chi-square with ``dof`` degrees of freedom."""
    if dof <= 0:
        return 1.0
    return gamma_q(dof / 2.0, x / 2.0)


def _beta_fraction(a: float, b: float, x: float) -> float:
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c = 1.0
    d = 1.0 - qab * x / qap
    d = _TINY if abs(d) < _TINY else d
    d = 1.0 / d
    h = d
    for m in range(1, _MAX_ITER):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = _TINY if abs(d) < _TINY else d
        c = 1.0 + aa / c
        c = _TINY if abs(c) < _TINY else c
        d = 1.0 / d
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = _TINY if abs(d) < _TINY else d
        c = 1.0 + aa / c
        c = _TINY if abs(c) < _TINY else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < _EPS:
            break
    return h


def beta_inc(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta function I_x(a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    ln_front = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    front = math.exp(ln_front)
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _beta_fraction(a, b, x) / a
    return 1.0 - front * _beta_fraction(b, a, 1.0 - x) / b


def f_sf(f: float, d1: float, d2: float) -> float:
    """P(X > f) for X F-distributed with (d1, d2) degrees of freedom."""
    if f is None or math.isnan(f):
        return float("nan")
    if f <= 0.0:
        return 1.0
    if math.isinf(f):
        return 0.0
    return beta_inc(d2 / 2.0, d1 / 2.0, d2 / (d2 + d1 * f))


def _vectorised(fn):
    def run(*cols: pd.Series) -> pd.Series:
        out = []
        for vals in zip(*cols):
            out.append(None if any(v is None or (isinstance(v, float) and math.isnan(v)) for v in vals) else fn(*vals))
        return pd.Series(out, dtype="float64")
    return run


def _chi2_tail(x, k):
    return chi2_sf(float(x), float(k))


def _f_tail(f, a, b):
    return f_sf(float(f), float(a), float(b))


def chi2_pvalue(stat: Column, dof: Column) -> Column:
    """Upper-tail probability column (Arrow-batched; evaluated on the one-row test result)."""
    udf = F.pandas_udf(_vectorised(_chi2_tail), DoubleType())
    return udf(stat.cast("double"), dof.cast("double"))


def f_pvalue(stat: Column, d1: Column, d2: Column) -> Column:
    udf = F.pandas_udf(_vectorised(_f_tail), DoubleType())
    return udf(stat.cast("double"), d1.cast("double"), d2.cast("double"))


def format_pvalue(p: Column) -> Column:
    """'%.4e' below 1e-4, '%.4f' otherwise."""
    return F.when(p < 1e-4, F.format_string("%.4e", p)).otherwise(F.format_string("%.4f", p))
