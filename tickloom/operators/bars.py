"""Open/high/low/close/volume bars: time bars, roll-ups, count bars and bar analytics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.time import MICROS_PER_SECOND, epoch_micros, floor_to, utc_date, window_struct
from .decode import RECORD_ID, decode_ticks

RECORD_ORDER = ("timestamp", "partition", "offset")
#: Ticks that one task removes copies from and cuts into bars, which takes a few hundred bytes each.
TICKS_PER_TASK = 500_000


def _ohlcv(price: str, order: Column) -> list[Column]:
    """open/close are the prices of the first/last row in ``order``, nulls included;
    high/low/volume skip nulls."""
    return [
        F.min_by(price, order).alias("open"),
        F.max(price).alias("high"),
        F.min(price).alias("low"),
        F.max_by(price, order).alias("close"),
        F.sum("volume").alias("volume"),
    ]


def order_key(cols: Sequence[str]) -> Column:
    """A single ordering value for min_by/max_by: the column itself or a struct."""
    cols = list(cols)
    return F.col(cols[0]) if len(cols) == 1 else F.struct(*[F.col(c) for c in cols])


def time_bars(
    ticks: DataFrame,
    time_col: str = "timestamp",
    width_seconds: int = 15,
    order: Sequence[str] = RECORD_ORDER,
    key: str = "symbol",
) -> DataFrame:
    """Bars per ``key`` over epoch-aligned, half-open windows of ``time_col``.

    One row per (key, window) holding at least one row; a null key is its own
    group and rows with a null time belong to no window. Works on streaming input
    (add a watermark on ``time_col`` first).
    """
    return (
        ticks.where(F.col(time_col).isNotNull())
        .groupBy(key, F.window(time_col, f"{int(width_seconds)} seconds").alias("window"))
        .agg(*_ohlcv("price", order_key(order)))
    )


def _distinct_time_bars(ticks: DataFrame, time_col: str, width_seconds: int, order: Sequence[str], rows: int | None) -> DataFrame:
    """Bars of ticks that may hold re-read copies of records, with one exchange of decoded ticks.

    Copies share symbol and time, so the exchange by symbol and window that the bars need also brings
    copies together. Rows without a time are dropped at the end: a filter on a decoded time would move
    down to the scan and parse every payload a second time. Given the number of ``rows``, the exchange deals
    them to enough tasks that the memory of one does not grow with the topic.
    """
    start = F.floor(epoch_micros(time_col) / F.lit(width_seconds * MICROS_PER_SECOND)).alias("_w")
    columns = dict.fromkeys(["price", "volume", *order, "topic", "partition", "offset"])
    tasks = [] if rows is None else [max(ticks.sparkSession.sparkContext.defaultParallelism, rows // TICKS_PER_TASK + 1)]
    dealt = ticks.select("symbol", start, *columns).repartition(*tasks, "symbol", "_w")
    distinct = dealt.dropDuplicates(["symbol", "_w", *RECORD_ID])
    bars = distinct.groupBy("symbol", "_w").agg(*_ohlcv("price", order_key(order)), F.max("_w").alias("_timed"))
    bars = bars.where("_timed IS NOT NULL")
    window = window_struct(F.timestamp_micros(F.col("_w") * F.lit(width_seconds * MICROS_PER_SECOND)), width_seconds)
    return bars.select("symbol", window.alias("window"), "open", "high", "low", "close", "volume")


def record_time_bars(records: DataFrame, width_seconds: int = 15, rows: int | None = None) -> DataFrame:
    """Bars of distinct trade records cut on record time, ordered by time, partition, offset.

    Pass the number of ``rows`` of a large topic to keep tasks small.
    """
    return _distinct_time_bars(decode_ticks(records, keep=("topic",)), "timestamp", width_seconds, RECORD_ORDER, rows)


def trade_time_ticks(ticks: DataFrame) -> DataFrame:
    """Ticks with ``trade_time``: the payload's epoch-millisecond trade time as a timestamp.

    It is null for times outside the years 1 to 9999, which timestamps cannot hold.
    """
    ms = F.col("unix_timestamp")
    valid = ms.between(-62_135_596_800_000, 253_402_300_799_999)
    return ticks.withColumn("trade_time", F.timestamp_millis(F.when(valid, ms)))


def trade_time_bars(records: DataFrame, width_seconds: int = 15, rows: int | None = None) -> DataFrame:
    """Bars cut on exchange trade time, ordered by trade time, partition, offset; ``rows`` as in `record_time_bars`."""
    ticks = trade_time_ticks(decode_ticks(records, keep=("topic",)))
    return _distinct_time_bars(ticks, "trade_time", width_seconds, ("unix_timestamp", "partition", "offset"), rows)


def roll_up(bars: DataFrame, width_seconds: int) -> DataFrame:
    """Coarser bars from finer ones of the same alignment.

    The first row of a coarse window lies in its earliest fine bar and the last
    row in its latest, so open/close come from those bars; the result equals bars
    computed from the ticks.
    """
    start = floor_to(F.col("window.start"), width_seconds)
    return (
        bars.withColumn("_start", start)
        .groupBy("symbol", "_start")
        .agg(
            F.min_by("open", "window.start").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", "window.start").alias("close"),
            F.sum("volume").alias("volume"),
        )
        .select("symbol", window_struct(F.col("_start"), width_seconds).alias("window"),
                "open", "high", "low", "close", "volume")
    )


def multi_width_bars(bars: DataFrame, base_width: int, widths: Sequence[int]) -> DataFrame:
    """Bars of several widths in one table, all rolled up from ``base_width`` bars.

    Each base bar is repeated once per width and every width is aggregated in the
    same pass, so the ticks are read and aggregated only once.
    """
    for w in widths:
        if w % base_width:
            raise ValueError(f"width {w} is not a multiple of {base_width}")
    per_width = bars.select(
        F.explode(F.array(*[F.lit(int(w)) for w in widths])).alias("width_seconds"),
        "symbol",
        epoch_micros("window.start").alias("_fine"),
        "open", "high", "low", "close", "volume",
    )
    w_us = F.col("width_seconds").cast("long") * F.lit(MICROS_PER_SECOND)
    start = F.floor(F.col("_fine") / w_us) * w_us
    return (
        per_width.withColumn("_start", start)
        .groupBy("width_seconds", "symbol", "_start")
        .agg(
            F.min_by("open", "_fine").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", "_fine").alias("close"),
            F.sum("volume").alias("volume"),
        )
        .select(
            "width_seconds",
            "symbol",
            F.timestamp_micros("_start").alias("window_start"),
            F.timestamp_micros(F.col("_start") + w_us).alias("window_end"),
            "open", "high", "low", "close", "volume",
        )
    )


def count_bars(
    series: DataFrame,
    rows_per_bar: int = 60,
    bars_per_day: int = 390,
    pos: str = "idx",
    keep_times: bool = False,
) -> DataFrame:
    """Bars of ``rows_per_bar`` consecutive positions; partial bars are dropped.

    open/close are the prices at the lowest/highest position. With
    ``keep_times`` the first and last ``timestamp`` of each bar are kept.
    """
    extra = []
    if keep_times:
        extra = [
            F.min_by("timestamp", pos).alias("start_ts"),
            F.max_by("timestamp", pos).alias("end_ts"),
        ]
    return (
        series.withColumn("bar_idx", F.floor(F.col(pos) / rows_per_bar).cast("long"))
        .groupBy("symbol", "bar_idx")
        .agg(F.count(F.lit(1)).alias("_rows"), *extra, *_ohlcv("price", F.col(pos)))
        .where(F.col("_rows") == rows_per_bar)
        .withColumn("day", F.floor(F.col("bar_idx") / bars_per_day).cast("long"))
        .drop("_rows")
    )


def bar_log_returns(bars: DataFrame, width_seconds: int = 15) -> DataFrame:
    """Close-to-close log return against the bar of the window just before.

    A self-join on (symbol, start) keeps hot symbols spread over tasks.
    """
    cur = bars.where(F.col("symbol").isNotNull()).select(
        "symbol", F.col("window.start").alias("window_start"), "close"
    )
    prev = cur.select(
        "symbol",
        F.timestamp_micros(
            epoch_micros("window_start") + F.lit(width_seconds * MICROS_PER_SECOND)
        ).alias("window_start"),
        F.col("close").alias("_prev"),
    )
    ok = (F.col("close") > 0) & (F.col("_prev") > 0)
    return (
        cur.join(prev, ["symbol", "window_start"], "left")
        .select(
            "symbol",
            "window_start",
            "close",
            F.when(ok, F.log(F.col("close") / F.col("_prev"))).alias("log_return"),
        )
    )


def quiet_windows(ticks: DataFrame, width_seconds: int = 15) -> DataFrame:
    """Per symbol and UTC day: windows spanned, empty windows and longest empty run.

    Works on the distinct occupied windows, at most 86400 / width per symbol-day.
    """
    w_us = width_seconds * MICROS_PER_SECOND
    occ = (
        ticks.where(F.col("symbol").isNotNull())
        .select(
            "symbol",
            utc_date("timestamp").alias("day"),
            F.floor(epoch_micros("timestamp") / F.lit(w_us)).alias("w"),
        )
        .distinct()
    )
    order = Window.partitionBy("symbol", "day").orderBy("w")
    gaps = occ.withColumn("gap", F.col("w") - F.lag("w").over(order) - 1)
    return gaps.groupBy("symbol", "day").agg(
        (F.max("w") - F.min("w") + 1).cast("long").alias("windows"),
        (F.max("w") - F.min("w") + 1 - F.count(F.lit(1))).cast("long").alias("quiet"),
        F.coalesce(F.max("gap"), F.lit(0)).cast("long").alias("longest_quiet"),
    )


def gap_filled_bars(bars: DataFrame, width_seconds: int = 15) -> DataFrame:
    """A regular grid of bars per symbol and UTC day, from its first to its last bar.

    Windows with no bar get ``open = high = low = close`` equal to the last
    non-null close before them and volume 0; ``filled`` marks them. A bar whose
    rows were all undecodable keeps its nulls. A symbol-day holds at
    most 86400 / width windows, so the forward fill works within bounded groups.
    """
    w_us = width_seconds * MICROS_PER_SECOND
    b = bars.where(F.col("symbol").isNotNull()).select(
        "symbol",
        utc_date("window.start").alias("day"),
        (epoch_micros("window.start") / F.lit(w_us)).cast("long").alias("_w"),
        "open", "high", "low", "close", "volume",
        F.lit(True).alias("_has"),
    )
    span = b.groupBy("symbol", "day").agg(F.min("_w").alias("_lo"), F.max("_w").alias("_hi"))
    grid = span.select("symbol", "day", F.explode(F.sequence("_lo", "_hi")).alias("_w"))
    joined = grid.join(b, ["symbol", "day", "_w"], "left")
    order = Window.partitionBy("symbol", "day").orderBy("_w").rowsBetween(Window.unboundedPreceding, 0)
    last_close = F.last("close", ignorenulls=True).over(order)
    filled = F.col("_has").isNull()
    start = F.timestamp_micros(F.col("_w") * F.lit(w_us))
    return joined.select(
        "symbol",
        window_struct(start, width_seconds).alias("window"),
        F.when(filled, last_close).otherwise(F.col("open")).alias("open"),
        F.when(filled, last_close).otherwise(F.col("high")).alias("high"),
        F.when(filled, last_close).otherwise(F.col("low")).alias("low"),
        F.when(filled, last_close).otherwise(F.col("close")).alias("close"),
        F.when(filled, F.lit(0.0)).otherwise(F.col("volume")).alias("volume"),
        filled.alias("filled"),
    )
