"""Anomaly price shapes, written once for Spark columns and for Python scalars.

Every injected shape is one of three families, each a multiple of the base price
at the anomaly's start:

* ``flat``: one value ``c1`` on the whole span (halts, fat-finger trades);
* ``ramp2``: ``ramp(c1, c2, d1)`` on the first ``d1`` rows, then ``ramp(c2, c3, r - s - d1)``
  up to the span end ``r`` (momentum ignition, closing imbalance, flash crash and spike);
* ``alternate``: ``c1`` at even offsets from the start and ``c2`` at odd ones (spoofing).

``ramp(x, y, m)`` is ``m`` evenly spaced values from ``x`` to ``y`` inclusive; for
``m = 1`` it is just ``x``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FAMILIES = ("flat", "ramp2", "alternate")


class PyOps:
    """Scalar backend."""

    @staticmethod
    def where(cond, a, b):
        return a if cond else b

    @staticmethod
    def maximum(a, b):
        return max(a, b)


class ColumnOps:
    """Spark column backend."""

    @staticmethod
    def where(cond, a, b):
        return F.when(cond, a).otherwise(b)

    @staticmethod
    def maximum(a, b):
        return F.greatest(a, F.lit(b))


def ramp(ops, x0, y0, m, j):
    """The ``j``-th of ``m`` evenly spaced values from ``x0`` to ``y0`` (the last is exactly ``y0``)."""
    step = (y0 - x0) / ops.maximum(m - 1, 1)
    return ops.where((m > 1) & (j == m - 1), y0, j * step + x0)


def ramp2(ops, x, s, d1, r, c1, c2, c3):
    j = x - s
    first = ramp(ops, c1, c2, d1, j)
    second = ramp(ops, c2, c3, r - s - d1, j - d1)
    return ops.where(j < d1, first, second)


def alternate(ops, x, s, c1, c2):
    return ops.where((x - s) % 2 == 0, c1, c2)


def shape_value_py(family: str, x, s, d1, r, c1, c2, c3) -> float:
    if family == "flat":
        return float(c1)
    if family == "ramp2":
        return float(ramp2(PyOps, x, s, d1, r, c1, c2, c3))
    if family == "alternate":
        return float(alternate(PyOps, x, s, c1, c2))
    raise ValueError(f"unknown shape family {family}")


def shape_value_col(family: Column, x: Column, s, d1, r, c1, c2, c3) -> Column:
    """Column form of :func:`shape_value_py`; one CASE over the families."""
    return (
        F.when(family == "flat", c1)
        .when(family == "ramp2", ramp2(ColumnOps, x, s, d1, r, c1, c2, c3))
        .when(family == "alternate", alternate(ColumnOps, x, s, c1, c2))
    )
