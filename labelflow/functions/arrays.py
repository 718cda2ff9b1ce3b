"""Element-wise arithmetic on array columns, as built-in lambdas (no Python)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def vector_add(a, b) -> Column:
    """Element-wise sum of two equal-length arrays (null where lengths differ)."""
    x, y = _c(a), _c(b)
    return F.when(F.size(x) == F.size(y), F.zip_with(x, y, lambda u, v: u + v))


def vector_scale(a, factor: float) -> Column:
    """Every element multiplied by ``factor``."""
    return F.transform(_c(a), lambda u: u * F.lit(factor))


def polynomial(a, coefficients: Sequence[float]) -> Column:
    """``c0 + c1 x + c2 x^2 + ...`` applied to every element (Horner's rule)."""

    def horner(u):
        out = F.lit(float(coefficients[-1]))
        for c in reversed(coefficients[:-1]):
            out = out * u + F.lit(float(c))
        return out

    return F.transform(_c(a), horner)


def dot(a, b) -> Column:
    """Sum of element-wise products, in double (null where lengths differ)."""
    x, y = _c(a), _c(b)
    products = F.zip_with(x, y, lambda u, v: u.cast("double") * v.cast("double"))
    return F.when(F.size(x) == F.size(y), F.aggregate(products, F.lit(0.0), lambda s, v: s + v))
