"""Jobs that write outputs: labelling, ingest, record writers, and the replay rebuild."""

import json
import os
import tempfile

import pandas as pd
from pyspark.sql import functions as F

from tests.oracle import compare_rows
from tickloom.operators import bars as B
from tickloom.plans import jobs as JB
from tickloom.plans import queries as Q
from tickloom.sources.tables import load


def test_labelling_job_writes_every_output(spark, sf001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/labelled"
    run = JB.targeted_injection_job(spark, load(spark, sf001, "series_points"), load(spark, sf001, "anomaly_specs"), out)
    series = spark.read.parquet(run.series)
    compare_rows(series.collect(), Q.targeted_injection(spark, sf001).collect(), series.columns, ["symbol", "idx"])
    assert spark.read.parquet(run.labels).count() == Q.anomaly_labels(spark, sf001).count()
    assert spark.read.parquet(run.rejects).count() == Q.anomaly_spec_validation(spark, sf001).count()
    csv = spark.read.option("header", "true").csv(run.csv)
    assert csv.columns[:3] == ["_c0", "Price", "Volume"] and csv.count() == series.count()


def test_injected_ticks_job_round_trip(spark, sf001):
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/trades"
    bars = JB.injected_ticks_job(spark, load(spark, sf001, "series_points"), load(spark, sf001, "anomaly_specs"), target)
    again = B.record_time_bars(spark.read.parquet(target), 15).select(*bars.columns)
    compare_rows(again.collect(), bars.collect(), bars.columns, ["symbol", "window"])
    replay_to = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/replay"
    JB.replay_job(Q._series(spark, sf001), replay_to)
    assert spark.read.parquet(replay_to).count() == Q._series(spark, sf001).count()


def test_validation_job(spark, sf001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/quarantine"
    paths = JB.validation_job(spark, load(spark, sf001, "feed_frames"), load(spark, sf001, "tick_records"),
                              load(spark, sf001, "series_points"), load(spark, sf001, "anomaly_specs"), out)
    assert spark.read.parquet(paths["frame_rejects"]).count() == Q.frame_rejects(spark, sf001).count()
    assert spark.read.parquet(paths["decode_quarantine"]).count() == Q.decode_quarantine(spark, sf001).count()
    assert spark.read.parquet(paths["rejected_specs"]).count() == Q.anomaly_spec_validation(spark, sf001).count()


def test_files_are_replayed_line_by_line(spark, tmp_path):
    """Several files per symbol, read in blocks shorter than a file; positions need not start at 0."""
    lines = {"A": [7, 8, 9, 12, *range(100, 160)], "B": [3], "long name": list(range(90))}
    for symbol, positions in lines.items():
        (tmp_path / "csv" / f"symbol={symbol}").mkdir(parents=True)
        for k in range(0, len(positions), 40):
            rows = [f"{i},{i / 8},{'' if i % 5 == 0 else i}" for i in positions[k : k + 40]]
            (tmp_path / "csv" / f"symbol={symbol}" / f"part-{k:05d}.csv").write_text("\n".join([",Price,Volume", *rows, ""]))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "150b")
    try:
        got = JB.csv_replay_job(spark, f"{tmp_path}/csv", f"{tmp_path}/topic").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    for symbol, positions in lines.items():
        mine = sorted((r for r in got if r.symbol == symbol), key=lambda r: r.line_no)
        values = [json.loads(r.value) for r in mine]
        assert [r.line_no for r in mine] == list(range(len(positions)))
        assert [v[""] for v in values] == [str(i) for i in positions]
        assert [v["Volume"] for v in values] == ["" if i % 5 == 0 else str(i) for i in positions]
        assert values[-1]["timestamp"] == f"2026-06-01T00:{(len(positions) - 1) // 60:02d}:{(len(positions) - 1) % 60:02d}"
        assert len({r.partition for r in mine}) == 1 and [r.offset for r in mine] == sorted(r.offset for r in mine)
    topic = spark.read.parquet(f"{tmp_path}/topic")
    for r in topic.groupBy("partition").agg(F.sort_array(F.collect_list("offset")).alias("o")).collect():
        assert r.o == list(range(len(r.o)))


def test_upsert_without_new_records_changes_nothing(spark, sf0001):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    records = load(spark, sf0001, "tick_records")
    JB.write_bar_table(B.record_time_bars(records, 15), f"{root}/bars")
    before = JB.read_bar_table(spark, f"{root}/bars").collect()
    after = JB.upsert_bars(spark, f"{root}/bars", records.limit(0), records, f"{root}/staging")
    compare_rows(after.collect(), before, after.columns, ["symbol", "window"])
