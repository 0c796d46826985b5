"""Batch jobs that write their results: labelling, ingest, replay production and bar upserts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import MICROS_PER_SECOND, epoch_micros
from ..operators import anomalies as AN
from ..operators import bars as B
from ..operators import decode as D
from ..operators import frames as FR
from ..operators import placement as PL
from ..operators import replay as R
from ..operators import series as S
from ..operators import watchlist as WL
from ..schemas import BAR_COLUMNS, LABEL_COLUMNS, RECORD
from ..sources.csv import read_series_lines, write_series_csv
from ..sources.watchfile import read_watch_file
from ..sources.topic import SEQ_BITS, to_record_layout, write_records
from ..streaming.jobs import read_frames


@dataclass
class LabelledRun:
    series: str
    csv: str
    labels: str
    rejects: str


def targeted_injection_job(spark: SparkSession, series: DataFrame, specs: DataFrame, out: str) -> LabelledRun:
    """The labelling job: apply every valid spec in order and write the results.

    Writes ``out/rejected_specs`` (invalid specs with reasons), ``out/series``
    (the changed series, parquet), ``out/series_csv`` (headed CSV per symbol with
    the position first) and ``out/labels``.
    """
    checked = AN.checked_specs(series, specs).checkpoint(eager=True)
    AN.invalid_specs(checked).write.mode("overwrite").parquet(f"{out}/rejected_specs")
    geo = AN.geometry(checked.where(F.col("reason").isNull()))
    changed = AN.inject(series, geo)
    changed.write.mode("overwrite").parquet(f"{out}/series")
    written = spark.read.parquet(f"{out}/series")
    write_series_csv(written, f"{out}/series_csv")
    AN.labels(geo).select(*LABEL_COLUMNS).write.mode("overwrite").parquet(f"{out}/labels")
    return LabelledRun(f"{out}/series", f"{out}/series_csv", f"{out}/labels", f"{out}/rejected_specs")


def random_injection_job(spark: SparkSession, series: DataFrame, requests: DataFrame, out: str) -> tuple[str, str]:
    """Seeded random placement: writes ``out/series`` and ``out/labels`` (sorted by start)."""
    base = S.distinct_series(series)
    geo = PL.placed_geometry(base, requests)
    AN.inject(base, geo, distinct=False).write.mode("overwrite").parquet(f"{out}/series")
    AN.labels(geo).orderBy("symbol", "start_idx", "spec_id").write.mode("overwrite").parquet(f"{out}/labels")
    return f"{out}/series", f"{out}/labels"


def ingest_frames(frames: DataFrame, watch_lines: DataFrame, topic: str = "trades", partitions: int = 16) -> DataFrame:
    """Trade-topic records for the watchlist's ticks, in the record layout."""
    kept = FR.watchlist_frame_ticks(frames, WL.watchlist_symbols(watch_lines))
    seq = F.col("frame_id") * F.lit(1 << SEQ_BITS) + F.col("tick_pos")
    return to_record_layout(kept, topic, partitions, F.col("received_at"), seq)


def run_ingest(
    spark: SparkSession,
    frames_source: str,
    watch_lines: DataFrame | str,
    target: str,
    checkpoint: str,
    trigger: str = "available",
    glob: str | None = None,
    fmt: str = "parquet",
    topic: str = "trades",
):
    """The ingest job: frames in, one keyed record per watchlist tick out.

    ``watch_lines`` is the watchlist file's path or its lines as a table.

    Runs over a frame stream (``trigger`` a processing interval) or once over the
    stored frames (``"available"``); malformed frames are skipped. Output goes to
    a Kafka topic (``fmt="kafka"``, ``target`` = bootstrap servers) or to a
    parquet folder in the record layout. The checkpoint makes a restart neither
    repeat nor lose records.
    """
    if isinstance(watch_lines, str):
        # a stream may not carry the line numbering, so the small table is materialised
        watch_lines = read_watch_file(spark, watch_lines).checkpoint(eager=True)
    records = ingest_frames(read_frames(spark, frames_source, glob), watch_lines, topic)
    if fmt == "kafka":
        w = (
            records.select("key", "value").writeStream.format("kafka")
            .option("kafka.bootstrap.servers", target).option("topic", topic)
        )
    else:
        w = records.writeStream.format("parquet").option("path", target).outputMode("append")
    w = w.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if trigger == "available" else w.trigger(processingTime=trigger)
    q = w.start()
    if trigger == "available":
        q.awaitTermination()
    return q


def series_to_replay(series: DataFrame, topic: str = "series-replay", partitions: int = 4,
                     start: str = R.REPLAY_START, delay_seconds: float = 1.0) -> DataFrame:
    """The replay producer's records for a series table, in the record layout."""
    recs = R.series_records(series, start, delay_seconds)
    sent = R.series_ticks(series, start, delay_seconds)
    return to_record_layout(
        recs.join(sent.select("symbol", "idx", "timestamp"), ["symbol", "idx"]),
        topic, partitions, F.col("timestamp"), F.col("idx"), unique_order=False,
    )


def series_to_trade_records(series: DataFrame, topic: str = "trades", partitions: int = 16) -> DataFrame:
    """Series rows as trade-topic ticks one second apart (``s``, ``p``, ``t``, ``v`` payload)."""
    ticks = R.series_ticks(series)
    value = F.to_json(F.struct(
        F.col("symbol").alias("s"), F.col("price").alias("p"),
        F.floor(epoch_micros("timestamp") / 1000).alias("t"), F.col("volume").alias("v"),
    ))
    keyed = ticks.select(F.encode("symbol", "UTF-8").alias("key"), F.encode(value, "UTF-8").alias("value"), "idx", "timestamp")
    return to_record_layout(keyed, topic, partitions, F.col("timestamp"), F.col("idx"), unique_order=False)


# --- bar table upsert ---------------------------------------------------------------------


def _day_of(col):
    return F.floor(epoch_micros(col) / F.lit(86_400 * MICROS_PER_SECOND)).cast("long")


def write_bar_table(bars: DataFrame, path: str) -> None:
    """A bar table partitioned by UTC day number of the window start."""
    bars.withColumn("day_no", _day_of("window.start")).write.mode("overwrite").partitionBy("day_no").parquet(path)


def read_bar_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*BAR_COLUMNS)


def upsert_bars(
    spark: SparkSession,
    table: str,
    new_records: DataFrame,
    record_store: DataFrame,
    staging: str,
    width_seconds: int = 15,
) -> DataFrame:
    """Replace every bar a new record falls in by the bar of all its records, old and new.

    Only the day partitions holding touched windows are rewritten (dynamic
    partition overwrite), through ``staging`` because a table cannot be
    overwritten while it is read. The touched bars are recomputed from the records
    of their time range in ``record_store`` and ``new_records``, so running the same
    merge twice changes nothing. Without new records the table stays as it is.
    """
    w_us = width_seconds * MICROS_PER_SECOND
    new = D.decode_ticks(D.distinct_records(new_records))
    touched = new.select(
        "symbol", F.timestamp_micros(F.floor(epoch_micros("timestamp") / F.lit(w_us)) * F.lit(w_us)).alias("_ws")
    ).distinct().checkpoint(eager=True)
    lo, hi, days = touched.agg(
        F.min("_ws"), F.max("_ws") + F.make_dt_interval(secs=F.lit(width_seconds)), F.collect_set(_day_of("_ws"))
    ).first()
    if lo is None:
        return read_bar_table(spark, table)
    in_range = (F.col("timestamp") >= F.lit(lo)) & (F.col("timestamp") < F.lit(hi))
    everything = D.distinct_records(record_store.where(in_range).unionByName(new_records.where(in_range)))
    ticks = D.decode_ticks(everything).withColumn(
        "_ws", F.timestamp_micros(F.floor(epoch_micros("timestamp") / F.lit(w_us)) * F.lit(w_us))
    )
    hit = ticks.join(touched, [ticks["symbol"].eqNullSafe(touched["symbol"]), ticks["_ws"] == touched["_ws"]], "left_semi")
    fresh = B.time_bars(hit, "timestamp", width_seconds).withColumn("day_no", _day_of("window.start"))
    current = spark.read.parquet(table).where(F.col("day_no").isin(days))
    keep = current.join(
        touched, [current["symbol"].eqNullSafe(touched["symbol"]), current["window.start"] == touched["_ws"]], "left_anti"
    )
    merged = keep.select(*BAR_COLUMNS, "day_no").unionByName(fresh.select(*BAR_COLUMNS, "day_no"))
    merged.write.mode("overwrite").partitionBy("day_no").parquet(staging)
    (
        spark.read.parquet(staging)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day_no")
        .parquet(table)
    )
    return read_bar_table(spark, table)


def replay_job(series: DataFrame, target: str, fmt: str = "parquet", topic: str = "series-replay",
               start: str = R.REPLAY_START, delay_seconds: float = 1.0) -> None:
    """The replay producer: write a series table to the replay topic (or a folder in its layout)."""
    write_records(series_to_replay(series, topic, start=start, delay_seconds=delay_seconds), target, topic, fmt)


def csv_replay_job(spark: SparkSession, csv_folder: str, target: str, fmt: str = "parquet", topic: str = "series-replay") -> DataFrame:
    """Replay written series files line by line to the replay topic (or a folder in its layout).

    Returns the records with the symbol and line that each came from.
    """
    records = R.line_records(read_series_lines(spark, csv_folder))
    layout = records.withColumns({"topic": F.lit(topic), "timestampType": F.lit(0)}).select(*RECORD.fieldNames())
    write_records(layout, target, topic, fmt)
    return records.drop("timestamp")


def injected_ticks_job(spark: SparkSession, series: DataFrame, specs: DataFrame, target: str,
                       fmt: str = "parquet", topic: str = "trades") -> DataFrame:
    """Inject the specs and write the changed series as trade ticks one second apart.

    Returns the 15-second bars the bar job makes of those ticks.
    """
    changed = AN.inject(series, AN.valid_geometry(series, specs))
    write_records(series_to_trade_records(changed, topic), target, topic, fmt)
    return B.time_bars(R.series_ticks(changed), "timestamp", 15, order=("idx",)).select(*BAR_COLUMNS)


def validation_job(spark: SparkSession, frames: DataFrame, records: DataFrame, series: DataFrame,
                   specs: DataFrame, out: str) -> dict[str, str]:
    """Write the three quarantine tables: rejected frames, undecodable trade records
    and anomaly specs that cannot be applied, each with its reason."""
    paths = {
        "frame_rejects": f"{out}/frame_rejects",
        "decode_quarantine": f"{out}/decode_quarantine",
        "rejected_specs": f"{out}/rejected_specs",
    }
    FR.frame_rejects(frames).write.mode("overwrite").parquet(paths["frame_rejects"])
    D.quarantine(records).write.mode("overwrite").parquet(paths["decode_quarantine"])
    AN.invalid_specs(AN.checked_specs(series, specs)).write.mode("overwrite").parquet(paths["rejected_specs"])
    return paths
