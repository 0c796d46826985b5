"""A live price board: one current row per symbol over the last 24 hours of the trade topic.

The board covers the day that ends with the newest tick of all symbols. Recomputing it from a day
of ticks for each micro-batch would cost more the longer the day, so the job keeps two tables:

- ``ticks``: every distinct tick once, under the micro-batch that brought it;
- ``slices``: what each micro-batch adds to each symbol and time slice (first and last tick,
  extremes, volume, number of ticks).

A micro-batch writes only its own part of both, so running it again after a failure replaces that
part and counts nothing twice. The board then adds up the slices inside the day; only the one slice that
the start of the day cuts in two is read tick by tick. Ticks may arrive in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.time import MICROS_PER_SECOND, epoch_micros
from .jobs import RECORD_ID, StreamRun, finish, read_topic, tick_stream

SPAN_SECONDS = 86_400
SLICE_SECONDS = 300

_TICK = "symbol string, timestamp timestamp, partition int, offset long, price double, volume double"
_POINT = "struct<timestamp timestamp, partition int, offset long, price double>"
_SUMMARY = (
    f"symbol string, slice long, first {_POINT}, last {_POINT}, high double, low double, volume double, ticks long"
)
BOARD_COLUMNS = ["symbol", "last_ts", "last_price", "open_price", "change", "high", "low", "volume", "ticks"]


def _slice(time) -> F.Column:
    return F.floor(epoch_micros(time) / F.lit(SLICE_SECONDS * MICROS_PER_SECOND))


def summarise(ticks: DataFrame) -> DataFrame:
    """One summary per symbol and time slice of ``ticks``."""
    point = F.struct("timestamp", "partition", "offset", "price")
    return ticks.groupBy("symbol", _slice("timestamp").alias("slice")).agg(
        F.min(point).alias("first"), F.max(point).alias("last"), F.max("price").alias("high"), F.min("price").alias("low"),
        F.sum("volume").alias("volume"), F.count(F.lit(1)).alias("ticks"),
    )


def _part(table: DataFrame, batch_id: int, path: str) -> None:
    """Write a micro-batch's part of a table in place of what an earlier attempt left."""
    (
        table.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch").parquet(path)
    )


def _table(spark: SparkSession, schema: str, path: str) -> DataFrame:
    return spark.read.schema(f"{schema}, batch long").parquet(path)


def update_board(batch: DataFrame, batch_id: int, table: str) -> None:
    """Add a micro-batch of decoded ticks to the board at ``table``.

    Ticks without a symbol or a price are left out. A copy of a record that an earlier
    micro-batch brought is known by its partition and offset and is not counted again.
    """
    spark = batch.sparkSession
    new = batch.where("symbol IS NOT NULL AND price IS NOT NULL").select(
        "symbol", "timestamp", "partition", "offset", "price", "volume"
    ).persist()
    lo, hi = new.select(F.min("offset"), F.max("offset")).first()
    if lo is not None:
        held = _table(spark, _TICK, f"{table}/ticks").where(F.col("offset").between(lo, hi) & (F.col("batch") < batch_id))
        _part(new.dropDuplicates(RECORD_ID).join(held.select(*RECORD_ID), RECORD_ID, "left_anti"), batch_id, f"{table}/ticks")
        _part(summarise(_table(spark, _TICK, f"{table}/ticks").where(F.col("batch") == batch_id)), batch_id, f"{table}/slices")
        # Written to two places in turn, so the one before stays whole while this one is written.
        (
            current_board(spark, table).withColumn("as_of", F.lit(batch_id)).withColumn("turn", F.lit(batch_id % 2))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("turn").parquet(f"{table}/board")
        )
    new.unpersist()


def current_board(spark: SparkSession, table: str, span_seconds: int = SPAN_SECONDS) -> DataFrame:
    """The board from the slices and ticks that ``table`` holds."""
    slices = _table(spark, _SUMMARY, f"{table}/slices")
    newest = slices.agg(F.max("last.timestamp")).first()[0]
    start = F.lit(newest) - F.make_dt_interval(secs=F.lit(span_seconds))
    cut = _slice(start)
    ticks = _table(spark, _TICK, f"{table}/ticks")
    # The bounds on the plain column reach the Parquet reader.
    edge = ticks.where((F.col("timestamp") > start) & (F.col("timestamp") < start + F.make_dt_interval(secs=F.lit(SLICE_SECONDS))))
    edge = edge.where(_slice("timestamp") == cut)
    inside = slices.where(F.col("slice") > cut).drop("batch").unionByName(summarise(edge))
    whole = inside.groupBy("symbol").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.sum("volume").alias("volume"), F.sum("ticks").alias("ticks"),
    )
    opening = F.col("first.price")
    return whole.select(
        "symbol", F.col("last.timestamp").alias("last_ts"), F.col("last.price").alias("last_price"), opening.alias("open_price"),
        F.when(opening != 0, F.try_divide(F.col("last.price"), opening) - 1).alias("change"), "high", "low", "volume", "ticks",
    )


def read_board(spark: SparkSession, table: str) -> DataFrame:
    """The newest whole board at ``table``."""
    boards = spark.read.parquet(f"{table}/board")
    newest = boards.agg(F.max("as_of")).first()[0]
    return boards.where(F.col("as_of") == newest).select(*BOARD_COLUMNS)


def run_ticker_board(spark: SparkSession, source: str, table: str, checkpoint: str, trigger: str = "available",
                     glob: str | None = None, max_files: int | None = None, fmt: str = "parquet",
                     topic: str = "trades") -> StreamRun | StreamingQuery:
    """Keep the price board at ``table`` up to date with the trade topic."""
    for schema, name in ((_TICK, "ticks"), (_SUMMARY, "slices")):
        spark.createDataFrame([], f"{schema}, batch long").write.mode("append").partitionBy("batch").parquet(f"{table}/{name}")
    ticks = tick_stream(read_topic(spark, source, fmt, topic, glob, max_files))
    w = ticks.writeStream.option("checkpointLocation", checkpoint)
    w = w.foreachBatch(lambda batch, batch_id: update_board(batch, batch_id, table))
    q = (w.trigger(availableNow=True) if trigger == "available" else w.trigger(processingTime=trigger)).start()
    return finish(q, table, checkpoint) if trigger == "available" else q
