"""Distribution statistics of ticks: lags, prices, activity and top symbols."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.time import epoch_millis_floor, floor_to, utc_date

# Rank error of percentile_approx is 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def ingest_lag_quantiles(ticks: DataFrame) -> DataFrame:
    """Per symbol: count and approximate p50/p90/p99 of record time minus trade time (ms)."""
    lag = (epoch_millis_floor("timestamp") - F.col("unix_timestamp")).alias("lag_ms")
    q = F.percentile_approx("lag_ms", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        ticks.where(F.col("symbol").isNotNull() & F.col("unix_timestamp").isNotNull())
        .select("symbol", lag)
        .groupBy("symbol")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "symbol",
            "n",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


def price_quantiles_daily(ticks: DataFrame) -> DataFrame:
    """Per symbol and UTC day: count and approximate p05/p50/p95 of price."""
    q = F.percentile_approx("price", [0.05, 0.5, 0.95], QUANTILE_ACCURACY)
    return (
        ticks.where(F.col("symbol").isNotNull() & F.col("price").isNotNull())
        .withColumn("day", utc_date("timestamp"))
        .groupBy("symbol", "day")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "symbol",
            "day",
            "n",
            F.col("_q")[0].alias("p05"),
            F.col("_q")[1].alias("p50"),
            F.col("_q")[2].alias("p95"),
        )
    )


def distinct_symbols_hourly(records: DataFrame) -> DataFrame:
    """Per UTC hour: exact record count and approximate distinct keys (HLL++, 1% error)."""
    return (
        records.withColumn("hour_start", floor_to("timestamp", 3600))
        .groupBy("hour_start")
        .agg(
            F.count(F.lit(1)).alias("ticks"),
            F.approx_count_distinct("key", 0.01).cast("long").alias("symbols"),
        )
    )


def top_symbols_daily(ticks: DataFrame, k: int = 10) -> DataFrame:
    """Per UTC day, the ``k`` symbols of greatest volume (ties by symbol)."""
    daily = (
        ticks.where(F.col("symbol").isNotNull())
        .withColumn("day", utc_date("timestamp"))
        .groupBy("day", "symbol")
        .agg(
            F.coalesce(F.sum("volume"), F.lit(0.0)).alias("volume"),
            F.count(F.lit(1)).alias("ticks"),
        )
    )
    w = Window.partitionBy("day").orderBy(F.col("volume").desc(), F.col("symbol").asc())
    return (
        daily.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("day", "rank", "symbol", "volume", "ticks")
    )


def session_vwap(ticks: DataFrame) -> DataFrame:
    """Per symbol and UTC day: volume-weighted average price, traded volume and tick count.

    Only ticks with both a price and a volume count towards the average; ``vwap``
    is null when their volume sums to zero.
    """
    priced = ticks.where(
        F.col("symbol").isNotNull() & F.col("price").isNotNull() & F.col("volume").isNotNull()
    )
    return (
        priced.withColumn("day", utc_date("timestamp"))
        .groupBy("symbol", "day")
        .agg(
            F.sum(F.col("price") * F.col("volume")).alias("_pv"),
            F.sum("volume").alias("volume"),
            F.count(F.lit(1)).alias("ticks"),
        )
        .select(
            "symbol", "day",
            F.try_divide(F.col("_pv"), F.nullif(F.col("volume"), F.lit(0.0))).alias("vwap"),
            "volume", "ticks",
        )
    )
