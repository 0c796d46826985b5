"""Positional price series: numbering, sessions, returns, paths and rescaling."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.positional import DEFAULT_CHUNK, previous_row, running_sum
from ..functions.time import utc_date

ROWS_PER_DAY = 23_400  # 390 minutes of 60 rows


def distinct_series(series: DataFrame) -> DataFrame:
    """One row per (symbol, idx); repeated rows are exact copies."""
    return series.dropDuplicates(["symbol", "idx"])


def series_length(series: DataFrame) -> DataFrame:
    """``n`` = 1 + greatest idx, per symbol."""
    return series.groupBy("symbol").agg((F.max("idx") + 1).cast("long").alias("n"))


def series_index(ticks: DataFrame) -> DataFrame:
    """Dense zero-based positions per symbol ordered by (timestamp, partition, offset).

    ``day`` is the dense rank of the symbol's UTC dates. Ticks are sorted over all tasks by ranges
    of equal size, so a busy symbol fills as many tasks as it needs, whatever its rate. The sorted
    ticks are kept in the shared checkpoint folder. A small table of how many ticks each
    symbol has per range and date then turns places in a range into positions.
    """
    order = ["symbol", "timestamp", "partition", "offset"]
    placed = (
        ticks.where("symbol IS NOT NULL").select(*order, "price", "volume")
        .repartitionByRange(*order).sortWithinPartitions(*order)
        .withColumn("_at", F.monotonically_increasing_id())  # the range in the upper bits, the row below
        .checkpoint()
        .withColumns({"_range": F.shiftright("_at", 33), "_date": utc_date("timestamp")})
    )
    part = ["symbol", "_range", "_date"]
    along = Window.partitionBy("symbol").orderBy("_range", "_date").rowsBetween(Window.unboundedPreceding, -1)
    dates = Window.partitionBy("symbol").orderBy("_date")
    parts = placed.groupBy(*part).agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n")).select(
        *part, (F.coalesce(F.sum("_n").over(along), F.lit(0)) - F.col("_first")).alias("_shift"), (F.dense_rank().over(dates) - 1).cast("long").alias("day")
    )
    return placed.join(parts, part).select("symbol", (F.col("_at") + F.col("_shift")).alias("idx"), "day", "timestamp", "price", "volume")


def session_bounds(series: DataFrame) -> DataFrame:
    """First and last position and row count of every (symbol, day) session."""
    return series.groupBy("symbol", "day").agg(
        F.min("idx").alias("start_idx"),
        F.max("idx").alias("end_idx"),
        F.count(F.lit(1)).alias("rows"),
    )


def compound_returns(
    returns: DataFrame, params: DataFrame, chunk_size: int = DEFAULT_CHUNK
) -> DataFrame:
    """Prices ``start_price * exp(sum of log returns up to and including idx)``.

    Null returns add 0. Paths without a params row give no rows.
    """
    r = returns.join(params.select("symbol", "start_price"), "symbol")
    summed = running_sum(
        r, ["symbol"], "idx", F.coalesce(F.col("log_return"), F.lit(0.0)), "_cum", chunk_size
    )
    return summed.select(
        "symbol", "idx", (F.col("start_price") * F.exp("_cum")).alias("price")
    )


def activity_volume(returns: DataFrame, params: DataFrame) -> DataFrame:
    """``vol_level * (0.4 + 0.6 * |r| / mean|r|)``; null where r is null or mean|r| is 0."""
    r = returns.join(params.select("symbol", "vol_level"), "symbol")
    mean_abs = r.groupBy("symbol").agg(F.avg(F.abs("log_return")).alias("_a"))
    ratio = F.try_divide(F.abs("log_return"), F.col("_a"))
    vol = F.when(F.col("_a") != 0, F.col("vol_level") * (F.lit(0.4) + F.lit(0.6) * ratio))
    return r.join(mean_abs, "symbol").select("symbol", "idx", vol.alias("volume"))


def path_series(returns: DataFrame, params: DataFrame, rows_per_day: int = ROWS_PER_DAY) -> DataFrame:
    """Price and volume series with sessions, built from returns and path parameters."""
    prices = compound_returns(returns, params)
    volumes = activity_volume(returns, params)
    return prices.join(volumes, ["symbol", "idx"]).select(
        "symbol",
        "idx",
        F.floor(F.col("idx") / rows_per_day).cast("long").alias("day"),
        "price",
        "volume",
    )


def reanchor(series: DataFrame, anchors: DataFrame) -> DataFrame:
    """Scale prices from each symbol's anchor row ``k`` on so that row ``k`` takes ``level``.

    ``anchors`` has (symbol, k, level). Unchanged when the price at ``k`` is 0 or
    the row is absent; later returns are preserved.
    """
    at_k = series.join(
        anchors.select("symbol", F.col("k").alias("idx"), "level"), ["symbol", "idx"]
    ).select("symbol", F.col("idx").alias("_k"), F.try_divide(F.col("level"), F.col("price")).alias("_f"))
    at_k = at_k.where(F.col("_f").isNotNull())
    scaled = F.when(F.col("idx") >= F.col("_k"), F.col("price") * F.col("_f")).otherwise(F.col("price"))
    return series.join(at_k, "symbol", "left").select(
        "symbol",
        "idx",
        "day",
        F.when(F.col("_k").isNull(), F.col("price")).otherwise(scaled).alias("price"),
        "volume",
    )


def log_returns(series: DataFrame, chunk_size: int = DEFAULT_CHUNK) -> DataFrame:
    """``ln(price_idx / price_(idx-1))``; null at idx 0, after a missing row and for zero prices."""
    with_prev = previous_row(
        series.select("symbol", "idx", "price"), ["symbol"], "idx", "price", "_prev", chunk_size
    )
    ok = (F.col("price") != 0) & (F.col("_prev") != 0)
    return with_prev.select(
        "symbol",
        "idx",
        F.when(ok, F.log(F.col("price") / F.col("_prev"))).alias("log_return"),
    )
