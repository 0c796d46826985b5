"""New price and volume series with the drift, volatility and activity of observed ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .series import log_returns, path_series

#: Positions that one task draws for one series at a time.
DRAWS = 1 << 14


def normal_draw(seed: int, *names: Column) -> Column:
    """A standard normal number fixed by ``seed`` and the values of ``names`` (Box-Muller over two hashes)."""
    u, v = ((F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.lit(side), *names), 11) + F.lit(0.5)) / F.lit(2.0**53) for side in (1, 2))
    return F.sqrt(-2 * F.log(u)) * F.cos(F.lit(2) * F.pi() * v)


def series_profile(series: DataFrame) -> DataFrame:
    """What a simulated series takes from an observed one: ``symbol, n, mean, deviation, vol_level, start_price``.

    Series without two different returns, a volume or a price above 0 have no profile.
    """
    moves = log_returns(series).groupBy("symbol").agg(
        F.avg("log_return").alias("mean"), F.stddev_samp("log_return").alias("deviation")
    )
    levels = series.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("volume").alias("vol_level"),
        F.min_by("price", F.when(F.col("price") > 0, F.col("idx"))).alias("start_price"),
    )
    return levels.join(moves, "symbol").where("deviation > 0 AND vol_level IS NOT NULL AND start_price > 0")


def simulated_series(series: DataFrame, seed: int) -> DataFrame:
    """One random series per profile, as long as the observed one; the same seed gives the same rows."""
    profile = series_profile(series).checkpoint()
    blocks = profile.withColumn("_from", F.explode(F.sequence(F.lit(0), F.col("n") - 1, F.lit(DRAWS)))).repartition("symbol", "_from")
    rows = blocks.withColumn("idx", F.explode(F.sequence("_from", F.least(F.col("_from") + DRAWS, "n") - 1)))
    returns = rows.select("symbol", "idx", (F.col("mean") + F.col("deviation") * normal_draw(seed, F.col("symbol"), F.col("idx"))).alias("log_return"))
    level = F.col("vol_level") * F.exp(0.2 * normal_draw(seed, F.col("symbol")))
    return path_series(returns, profile.select("symbol", "start_price", level.alias("vol_level")))
