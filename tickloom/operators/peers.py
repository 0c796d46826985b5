"""Symbols that move together: per symbol, the peers whose hourly returns correlate most with its own.

Correlations of all pairs are products of return matrices. Symbols are dealt into blocks, every pair
of blocks is one task, and each task passes on only the best peers it found for each
symbol. So a table of all pairs never exists.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.time import MICROS_PER_SECOND, epoch_micros
from .bars import RECORD_ORDER, order_key

BLOCK = 256
#: Returns of one block that a task holds.
BLOCK_RETURNS = 1 << 21
#: Hours that are multiplied at once.
SLICE = 1 << 12
FOUND = "symbol string, peer string, hours long, correlation double"


def hourly_returns(ticks: DataFrame) -> DataFrame:
    """Per symbol, its log returns from one UTC hour's close to the next, as the arrays ``hours`` and ``returns``.

    Only ticks with a symbol and a price above 0 count. Symbols without two neighbouring hours are left out.
    """
    hour = F.floor(epoch_micros("timestamp") / F.lit(3600 * MICROS_PER_SECOND))
    closes = (
        ticks.where("symbol IS NOT NULL AND price > 0")
        .groupBy("symbol", hour.alias("hour"))
        .agg(F.max_by("price", order_key(RECORD_ORDER)).alias("close"))
    )
    before = Window.partitionBy("symbol").orderBy("hour")
    step = F.when(F.lag("hour").over(before) == F.col("hour") - 1, F.log(F.col("close") / F.lag("close").over(before)))
    return (
        closes.select("symbol", "hour", step.alias("log_return"))
        .where("log_return IS NOT NULL")
        .groupBy("symbol")
        .agg(F.sort_array(F.collect_list(F.struct("hour", "log_return"))).alias("r"))
        .select("symbol", F.col("r.hour").alias("hours"), F.col("r.log_return").alias("returns"))
    )


def _products(a: list, b: list, first: int, last: int) -> np.ndarray:
    """For every pair of a row of ``a`` and one of ``b``, over the hours that both have: their number, and the
    sums of x, y, x², y² and xy."""
    total = np.zeros((6, len(a), len(b)))
    for start in range(first, last + 1, SLICE):
        sides = []
        for rows in (a, b):
            has, value = np.zeros((2, len(rows), min(SLICE, last + 1 - start)))
            for i, (hours, values) in enumerate(rows):
                lo, hi = np.searchsorted(hours, [start, start + SLICE])
                has[i, hours[lo:hi] - start], value[i, hours[lo:hi] - start] = 1, values[lo:hi]
            sides.append((has, value, value * value))
        (m, x, xx), (k, y, yy) = sides
        total += [m @ k.T, x @ k.T, m @ y.T, xx @ k.T, m @ yy.T, x @ y.T]
    return total


def correlations(a: list, b: list) -> tuple[np.ndarray, np.ndarray]:
    """Common hours and Pearson correlation of every pair of ``(hours, returns)``; NaN where a side is constant."""
    first, last = min(r[0][0] for r in a + b), max(r[0][-1] for r in a + b)
    # Around their own mean, sums of squares keep their precision.
    near = [[(hours, values - values.mean()) for hours, values in rows] for rows in (a, b)]
    n, x, y, xx, yy, xy = _products(*near, first, last)
    spread_x, spread_y = n * xx - x * x, n * yy - y * y
    with np.errstate(all="ignore"):
        found = np.clip((n * xy - x * y) / np.sqrt(spread_x * spread_y), -1, 1)
    # What is left of a spread that cancels out is noise; those few pairs are computed from their differences.
    doubtful = (n > 1) & ((spread_x <= 1e-8 * n * xx) | (spread_y <= 1e-8 * n * yy))
    for i, j in zip(*np.nonzero(doubtful), strict=True):
        _, at, to = np.intersect1d(a[i][0], b[j][0], assume_unique=True, return_indices=True)
        u, v = a[i][1][at], b[j][1][to]
        constant = (u == u[0]).all() or (v == v[0]).all()
        found[i, j] = np.nan if constant else np.corrcoef(u, v)[0, 1]
    return n, found


def _best(names_a, names_b, n, found, least_hours: int, most: int) -> pd.DataFrame:
    order = np.argsort(names_b, kind="stable")
    names_b, n, found = names_b[order], n[:, order], found[:, order]
    usable = (n >= least_hours) & ~np.isnan(found) & (names_a[:, None] != names_b)
    top = np.argsort(np.where(usable, -found, np.inf), axis=1, kind="stable")[:, :most]
    row = np.repeat(np.arange(len(names_a)), top.shape[1])
    top = top.ravel()
    row, top = row[usable[row, top]], top[usable[row, top]]
    return pd.DataFrame({"symbol": names_a[row], "peer": names_b[top], "hours": n[row, top].round().astype("int64"), "correlation": found[row, top]})


def symbol_peers(ticks: DataFrame, most: int = 5, least_hours: int = 24, block: int = BLOCK) -> DataFrame:
    """Per symbol up to ``most`` peers by correlation of hourly returns, ranked from 1, ties by name.

    Pairs with fewer than ``least_hours`` common returns, or with a side that is constant over them, are left out.
    """
    # A symbol with too few returns, or always the same one, has no peers.
    moving = F.array_min("returns") < F.array_max("returns")
    series = hourly_returns(ticks).where((F.size("hours") >= least_hours) & moving).checkpoint()
    symbols, longest = series.agg(F.count(F.lit(1)), F.max(F.size("hours"))).first()
    blocks = -(-symbols // max(1, min(block, BLOCK_RETURNS // (longest or 1)))) or 1
    own = F.pmod(F.xxhash64("symbol"), F.lit(blocks))
    pairs = F.transform(
        F.sequence(F.lit(0), F.lit(blocks - 1)), lambda b: F.struct(F.least(b, own).alias("i"), F.greatest(b, own).alias("j"))
    )

    def compare(key: tuple, cell: pd.DataFrame) -> pd.DataFrame:
        sides = [cell[cell["own"] == side] for side in key]
        rows = [list(zip(map(np.asarray, s["hours"]), map(np.asarray, s["returns"]), strict=True)) for s in sides]
        names = [s["symbol"].to_numpy(object) for s in sides]
        if not all(rows):
            return pd.DataFrame(columns=["symbol", "peer", "hours", "correlation"])
        n, found = correlations(*rows)
        out = [_best(*names, n, found, least_hours, most)]
        if key[0] != key[1]:
            out.append(_best(*names[::-1], n.T, found.T, least_hours, most))
        return pd.concat(out)

    found = series.select("*", own.alias("own"), F.explode(pairs).alias("p")).groupBy("p.i", "p.j").applyInPandas(compare, FOUND)
    best = Window.partitionBy("symbol").orderBy(F.col("correlation").desc(), "peer")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
    return ranked.select("symbol", "rank", "peer", "hours", "correlation")
