"""Distribution tails for drift tests, applied to small per-feature result tables.

Spark SQL has no incomplete gamma or Kolmogorov distribution, so the p-values of the drift tests
are computed by vectorised pandas UDFs on the aggregated statistics (one row per feature).
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark import cloudpickle
from pyspark.sql import types as T

# Ship these helpers with the task by value, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _gammaincc(a: float, x: float) -> float:
    """Regularized upper incomplete gamma Q(a, x) by series or continued fraction."""
    if x < 0 or a <= 0:
        return float("nan")
    if x == 0:
        return 1.0
    gln = math.lgamma(a)
    if x < a + 1:
        ap, total, delta = a, 1.0 / a, 1.0 / a
        for _ in range(10000):
            ap += 1
            delta *= x / ap
            total += delta
            if abs(delta) < abs(total) * 1e-15:
                break
        return max(0.0, 1.0 - total * math.exp(-x + a * math.log(x) - gln))
    b = x + 1 - a
    c = 1.0 / 1e-300
    d = 1.0 / b
    h = d
    for i in range(1, 10000):
        an = -i * (i - a)
        b += 2
        d = an * d + b
        d = 1e-300 if abs(d) < 1e-300 else d
        c = b + an / c
        c = 1e-300 if abs(c) < 1e-300 else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1) < 1e-15:
            break
    return min(1.0, math.exp(-x + a * math.log(x) - gln) * h)


def chi2_sf_value(x: float, dof: float) -> float | None:
    if x is None or dof is None or not np.isfinite(x) or dof < 1:
        return None
    return _gammaincc(dof / 2.0, x / 2.0)


def kolmogorov_sf_value(lam: float) -> float | None:
    """P(K > lam) of the Kolmogorov distribution (asymptotic two-sided KS p-value)."""
    if lam is None or not np.isfinite(lam):
        return None
    if lam <= 0:
        return 1.0
    if lam < 1.18:
        s = sum(math.exp(-((2 * k - 1) ** 2) * math.pi**2 / (8 * lam * lam)) for k in range(1, 50))
        return min(1.0, max(0.0, 1.0 - math.sqrt(2 * math.pi) / lam * s))
    s = sum((-1) ** (k - 1) * math.exp(-2 * k * k * lam * lam) for k in range(1, 101))
    return min(1.0, max(0.0, 2 * s))


def normal_two_sided_value(z: float) -> float | None:
    if z is None or not np.isfinite(z):
        return None
    return math.erfc(abs(z) / math.sqrt(2.0))


def _vectorize(fn, *cols: pd.Series) -> pd.Series:
    return pd.Series([fn(*[None if pd.isna(v) else float(v) for v in vals]) for vals in zip(*cols)], dtype="float64")


@F.pandas_udf(T.DoubleType())
def chi2_sf(x: pd.Series, dof: pd.Series) -> pd.Series:
    return _vectorize(chi2_sf_value, x, dof)


@F.pandas_udf(T.DoubleType())
def kolmogorov_sf(lam: pd.Series) -> pd.Series:
    return _vectorize(kolmogorov_sf_value, lam)


@F.pandas_udf(T.DoubleType())
def normal_two_sided(z: pd.Series) -> pd.Series:
    return _vectorize(normal_two_sided_value, z)
