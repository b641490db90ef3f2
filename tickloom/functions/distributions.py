"""Distribution functions: the normal quantile as a column expression and
upper-tail probabilities of the chi-square and F distributions.

The normal quantile follows Wichura's algorithm AS 241 (PPND16, Applied
Statistics 37, 1988), written as a Spark expression so it runs inside
generated code.  The tail probabilities are sums of positive terms that follow
from integration by parts; they are evaluated in a pandas UDF applied only to
one-row-per-series test results, never to raw rows.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

# AS 241 coefficients: central region (|q| <= 0.425), numerator a0..a7 and
# denominator b1..b7.
_A = (3.3871328727963666080e0, 1.3314166789178437745e2, 1.9715909503065514427e3, 1.3731693765509461125e4,
      4.5921953931549871457e4, 6.7265770927008700853e4, 3.3430575583588128105e4, 2.5090809287301226727e3)
_B = (1.0, 4.2313330701600911252e1, 6.8718700749205790830e2, 5.3941960214247511077e3,
      2.1213794301586595867e4, 3.9307895800092710610e4, 2.8729085735721942674e4, 5.2264952788528545610e3)
# Intermediate tail (r <= 5): c0..c7 and d1..d7.
_C = (1.42343711074968357734e0, 4.63033784615654529590e0, 5.76949722146069140550e0, 3.64784832476320460504e0,
      1.27045825245236838258e0, 2.41780725177450611770e-1, 2.27238449892691845833e-2, 7.74545014278341407640e-4)
_D = (1.0, 2.05319162663775882187e0, 1.67638483018380384940e0, 6.89767334985100004550e-1,
      1.48103976427480074590e-1, 1.51986665636164571966e-2, 5.47593808499534494600e-4, 1.05075007164441684324e-9)
# Far tail (r > 5): e0..e7 and f1..f7.
_E = (6.65790464350110377720e0, 5.46378491116411436990e0, 1.78482653991729133580e0, 2.96560571828504891230e-1,
      2.65321895265761230930e-2, 1.24266094738807843860e-3, 2.71155556874348757815e-5, 2.01033439929228813265e-7)
_F = (1.0, 5.99832206555887937690e-1, 1.36929880922735805310e-1, 1.48753612908506148525e-2,
      7.86869131145613259100e-4, 1.84631831751005468180e-5, 1.42151175831644588870e-7, 2.04426310338993978564e-15)


def _poly(coeffs: tuple[float, ...], x: Column) -> Column:
    """Horner evaluation of sum(coeffs[i] * x**i)."""
    acc = F.lit(coeffs[-1])
    for c in reversed(coeffs[:-1]):
        acc = acc * x + F.lit(c)
    return acc


def normal_quantile(p: Column) -> Column:
    """Standard normal quantile of ``p`` in (0, 1); NULL outside."""
    q = p - 0.5
    r_central = F.lit(0.180625) - q * q
    central = q * _poly(_A, r_central) / _poly(_B, r_central)
    tail_p = F.when(q < 0, p).otherwise(1 - p)
    r = F.sqrt(-F.log(tail_p))
    near = _poly(_C, r - 1.6) / _poly(_D, r - 1.6)
    far = _poly(_E, r - 5.0) / _poly(_F, r - 5.0)
    tail = F.when(r <= 5.0, near).otherwise(far)
    signed_tail = F.when(q < 0, -tail).otherwise(tail)
    inside = (p > 0) & (p < 1)
    return F.when(inside & (F.abs(q) <= 0.425), central).when(inside, signed_tail)


def chi2_upper_tail(x: float, df: float) -> float:
    """P(X > x) for a whole number ``df`` of degrees of freedom.

    Integration by parts lowers the degrees by two at a time and leaves a finite
    sum of Poisson-like terms, plus a normal tail when ``df`` is odd."""
    if df < 1 or df != int(df):
        raise ValueError(f"degrees of freedom must be a positive whole number, not {df}")
    if x <= 0:
        return 1.0
    half = x / 2
    odd = df % 2
    powers = np.arange(odd / 2, df / 2)
    logs = powers * math.log(half) - half - np.array([math.lgamma(k + 1) for k in powers])
    return (math.erfc(math.sqrt(half)) if odd else 0.0) + float(np.exp(logs).sum())


def _beta_below(x: float, a: float, b: float) -> float:
    """P(B < x) of the beta distribution, by its expansion in beta densities.

    Every term is positive, and term j + 1 is x * (a + b + j) / (a + 1 + j) times
    term j.  That ratio tends to x, so what is left after a term is below a geometric
    sum; terms are added until this bound no longer counts."""
    log_first = a * math.log(x) + b * math.log1p(-x) + math.lgamma(a + b) - math.lgamma(a + 1) - math.lgamma(b)
    total, term, at = 1.0, 1.0, 0
    while True:
        steps = np.arange(at, at + 256)
        terms = term * np.cumprod(x * (a + b + steps) / (a + 1 + steps))
        total, term, at = total + float(terms.sum()), float(terms[-1]), at + 256
        ratio = max(x, x * (a + b + at) / (a + 1 + at))
        if ratio < 1 and term * ratio / (1 - ratio) <= 1e-16 * total:
            return math.exp(log_first + math.log(total))


def f_upper_tail(f: float, d1: float, d2: float) -> float:
    """P(X > f) of the F distribution with ``d1`` and ``d2`` degrees of freedom."""
    if f <= 0:
        return 1.0
    if math.isinf(f):
        return 0.0
    # The smaller side is summed, where few terms count.
    if f >= 1:
        return _beta_below(d2 / (d2 + d1 * f), d2 / 2, d1 / 2)
    return 1 - _beta_below(d1 * f / (d2 + d1 * f), d1 / 2, d2 / 2)


def _apply(fn, *series: pd.Series) -> pd.Series:
    out = np.full(len(series[0]), np.nan)
    cols = [s.to_numpy(dtype="float64", na_value=np.nan) for s in series]
    for i, args in enumerate(zip(*cols)):
        if not any(math.isnan(v) for v in args):
            out[i] = fn(*args)
    return pd.Series(out)


@pandas_udf(DoubleType())
def chi2_sf(x: pd.Series, df: pd.Series) -> pd.Series:
    """Upper tail of the chi-square distribution (NULL in, NULL out)."""
    return _apply(chi2_upper_tail, x, df)


@pandas_udf(DoubleType())
def f_sf(f: pd.Series, d1: pd.Series, d2: pd.Series) -> pd.Series:
    """Upper tail of the F distribution (NULL in, NULL out)."""
    return _apply(f_upper_tail, f, d1, d2)
