"""Named queries over a folder of tables.

Each function takes a session and the folder holding the parquet tables and
returns the query's result as a DataFrame. Jobs that write outputs live in
``tickloom.plans.jobs`` and streaming jobs in ``tickloom.streaming``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import anomalies as AN
from ..operators import bars as B
from ..operators import decode as D
from ..operators import frames as FR
from ..operators import peers as PE
from ..operators import series as S
from ..operators import stats as ST
from ..schemas import BAR_COLUMNS, SERIES_COLUMNS, TICK_COLUMNS
from ..session import run_folder
from . import datasets as DS
from . import jobs as J
from . import kinds as K
from ..sources.csv import read_series_csv, write_series_csv
from ..sources.tables import load


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "tick_records")


def _bars(spark: SparkSession, tables_dir: str, cut=B.record_time_bars) -> DataFrame:
    """15-second bars of the trade topic. Counting its rows reads only the footers of its files."""
    records = _records(spark, tables_dir)
    return cut(records, 15, rows=records.count())


def _ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.tick_table(_records(spark, tables_dir))


def _series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.distinct_series(load(spark, tables_dir, "series_points"))


def _returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.distinct_series(load(spark, tables_dir, "return_paths"))


# --- decoding -----------------------------------------------------------------------------


def tick_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trade records decoded into flat ticks; undecodable records stay as nulls."""
    return _ticks(spark, tables_dir)


def decode_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trade records whose payload lacks a usable s, p, t or v."""
    return D.quarantine(_records(spark, tables_dir))


def key_ticker_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trade records whose key and payload symbol disagree."""
    return D.key_ticker_mismatch(_ticks(spark, tables_dir))


# --- time bars ----------------------------------------------------------------------------


def batch_time_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """15-second OHLCV bars per symbol on record time."""
    return _bars(spark, tables_dir).select(*BAR_COLUMNS)


def trade_time_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """15-second OHLCV bars per symbol on exchange trade time."""
    return _bars(spark, tables_dir, B.trade_time_bars).select(*BAR_COLUMNS)


def multi_width_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars of 15 s, 1 min, 1 h and 1 day in one table."""
    base = _bars(spark, tables_dir)
    return B.multi_width_bars(base, 15, [15, 60, 3600, 86400])


def bar_log_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Close-to-close log returns of 15-second bars."""
    return B.bar_log_returns(_bars(spark, tables_dir), 15)


def bar_gap_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """15-second bars on a regular grid per symbol and day, empty windows filled from the last close."""
    return B.gap_filled_bars(_bars(spark, tables_dir), 15)


def quiet_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Empty 15-second windows per symbol and day between first and last trade."""
    return B.quiet_windows(_ticks(spark, tables_dir), 15)


# --- audits and statistics ----------------------------------------------------------------


def ingest_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate trade-to-record delay percentiles per symbol."""
    return ST.ingest_lag_quantiles(_ticks(spark, tables_dir))


def distinct_symbols_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly record counts and approximate distinct symbols."""
    return ST.distinct_symbols_hourly(D.distinct_records(_records(spark, tables_dir)))


def price_quantiles_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate daily price percentiles per symbol."""
    return ST.price_quantiles_daily(_ticks(spark, tables_dir))


def session_vwap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily volume-weighted average price per symbol."""
    return ST.session_vwap(_ticks(spark, tables_dir))


def top_symbols_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten symbols of greatest volume per UTC day."""
    return ST.top_symbols_daily(_ticks(spark, tables_dir), 10)


def symbol_peers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol, the five symbols whose hourly returns move most closely with it."""
    return PE.symbol_peers(_ticks(spark, tables_dir))


# --- watchlist ----------------------------------------------------------------------------


# --- positional series --------------------------------------------------------------------


def series_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded ticks as dense positional series with session numbers."""
    return S.series_index(_ticks(spark, tables_dir))


def ticks_count_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars of every 60 consecutive ticks of a symbol."""
    indexed = S.series_index(_ticks(spark, tables_dir))
    return B.count_bars(indexed, 60, keep_times=True).select(
        "symbol", "bar_idx", "start_ts", "end_ts", "open", "high", "low", "close", "volume"
    )


def count_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """60-row bars of each positional series with sessions."""
    return B.count_bars(_series(spark, tables_dir), 60, 390).select(
        "symbol", "bar_idx", "day", "open", "high", "low", "close", "volume"
    )


def session_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last position of every session of every series."""
    return S.session_bounds(_series(spark, tables_dir))


def series_log_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row-over-row log returns of each series."""
    return S.log_returns(_series(spark, tables_dir))


def reanchor_tail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each series rescaled from its middle row on so that row takes the level 100."""
    series = _series(spark, tables_dir)
    anchors = S.series_length(series).select(
        "symbol", F.floor(F.col("n") / 2).cast("long").alias("k"), F.lit(100.0).alias("level")
    )
    return S.reanchor(series, anchors).select(*SERIES_COLUMNS)


def compound_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Path prices compounded from log returns."""
    return S.compound_returns(_returns(spark, tables_dir), load(spark, tables_dir, "path_params"))


def activity_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Path volumes spread by the size of each move."""
    return S.activity_volume(_returns(spark, tables_dir), load(spark, tables_dir, "path_params"))


def path_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full price and volume series per path."""
    return S.path_series(_returns(spark, tables_dir), load(spark, tables_dir, "path_params"))


def path_count_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """60-row bars of the simulated path series."""
    series = S.path_series(_returns(spark, tables_dir), load(spark, tables_dir, "path_params"))
    return B.count_bars(series, 60, 390).select(
        "symbol", "bar_idx", "day", "open", "high", "low", "close", "volume"
    )


# --- feed frames --------------------------------------------------------------------------


def frame_tick_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trade frame unnested into keyed tick records."""
    return FR.frame_ticks(load(spark, tables_dir, "feed_frames"))


def frame_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frames that yield no tick, with the reason."""
    return FR.frame_rejects(load(spark, tables_dir, "feed_frames"))


def feed_frame_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly frame counts by outcome and the ticks they carried."""
    return FR.frame_stats(load(spark, tables_dir, "feed_frames"))


# --- replay topic -------------------------------------------------------------------------


def series_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each series written as headed CSV per symbol, then read back as text."""
    path = run_folder(spark, "series-csv")
    write_series_csv(_series(spark, tables_dir), path)
    return read_series_csv(spark, path)


# --- derived data sets --------------------------------------------------------------------


def topic_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trade topic rebuilt for reprocessing: every usable record at its new place."""
    return DS.repair_topic_job(_records(spark, tables_dir), run_folder(spark, "repair")).rows


def injected_trade_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trade topic with known anomalies in its ticks, to test live jobs on real market data."""
    return DS.injected_topic_job(_records(spark, tables_dir), run_folder(spark, "injected-topic")).rows


def simulated_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A simulated series like each observed one, with random labelled anomalies, as training data."""
    return DS.simulated_training_job(_raw_series(spark, tables_dir), run_folder(spark, "simulated")).rows


def recorded_event_injection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every series with the ten sharpest falls of the trade topic replayed inside it."""
    return DS.recorded_events_job(_records(spark, tables_dir), _raw_series(spark, tables_dir), run_folder(spark, "recorded")).rows


# --- anomaly specs, labels and injection --------------------------------------------------


def _specs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "anomaly_specs")


def _raw_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "series_points")


def anomaly_spec_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Anomaly specs that cannot be applied, with the first reason."""
    checked = AN.checked_specs(_raw_series(spark, tables_dir), _specs(spark, tables_dir))
    return AN.invalid_specs(checked)


def _geometry(spark: SparkSession, tables_dir: str, kinds=None) -> DataFrame:
    return AN.valid_geometry(_raw_series(spark, tables_dir), _specs(spark, tables_dir), kinds)


def anomaly_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ground-truth label interval per valid spec."""
    return AN.labels(_geometry(spark, tables_dir))


def _inject_kind(spark: SparkSession, tables_dir: str, kind: str) -> DataFrame:
    series = _raw_series(spark, tables_dir)
    return AN.inject(series, AN.valid_geometry(series, _specs(spark, tables_dir), [kind]))


def inject_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series with their valid gap specs applied."""
    return _inject_kind(spark, tables_dir, "gap")


def inject_liquidity_halt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series with their valid liquidity halt specs applied."""
    return _inject_kind(spark, tables_dir, "liquidity_halt")


def inject_momentum_ignition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series with their valid momentum ignition specs applied."""
    return _inject_kind(spark, tables_dir, "momentum_ignition")


def inject_spoofing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series with their valid spoofing specs applied."""
    return _inject_kind(spark, tables_dir, "spoofing_oscillation")


def inject_closing_imbalance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series with their valid closing imbalance specs applied."""
    return _inject_kind(spark, tables_dir, "closing_imbalance")


def inject_flash_crash(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series with their valid flash crash specs applied."""
    return _inject_kind(spark, tables_dir, "flash_crash")


def inject_flash_spike(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series with their valid flash spike specs applied."""
    return _inject_kind(spark, tables_dir, "flash_spike")


def inject_fat_finger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series with their valid fat-finger specs applied."""
    return _inject_kind(spark, tables_dir, "fat_finger")


def targeted_run(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The changed series and label table of applying every valid spec in order."""
    series = _raw_series(spark, tables_dir)
    geo = AN.valid_geometry(series, _specs(spark, tables_dir)).checkpoint()
    return AN.inject(series, geo), AN.labels(geo)


def targeted_injection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series after applying every valid spec in spec order."""
    return targeted_run(spark, tables_dir)[0]


def csv_file_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The changed series written as CSV files, which are then replayed line by line to the replay topic."""
    root = run_folder(spark, "csv-replay")
    write_series_csv(targeted_injection(spark, tables_dir), f"{root}/csv")
    return J.csv_replay_job(spark, f"{root}/csv", f"{root}/topic")


# --- detectors ----------------------------------------------------------------------------


def anomaly_kind_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The kind of anomaly in every held-out block of the series, named by a classifier trained on the other blocks."""
    run = K.classify_kinds(spark, _series(spark, tables_dir), run_folder(spark, "anomaly-kinds"))
    return spark.read.parquet(run.predictions)
