"""Frames, payloads, watchlist lines and replay records on small hand-made rows."""

import json
from datetime import datetime

from pyspark.sql import functions as F

from tickloom.operators import bars as B
from tickloom.operators import decode as D
from tickloom.operators import frames as FR
from tickloom.schemas import RECORD
from tickloom.sources.csv import write_series_csv


def _frames(spark, values):
    return spark.createDataFrame(
        [(i, datetime(2026, 6, 1, 0, 0, i), v) for i, v in enumerate(values)], "frame_id long, received_at timestamp, value string"
    )


def test_frame_unnesting_and_rejects(spark):
    frames = _frames(spark, [
        '{"type":"trade","data":[{"s":"A","p":1.5,"t":5,"v":2,"c":["1"]},{"p":2}]}',
        '{"type":"ping"}',
        '{"data":[{"s":"A"}]}',
        '{"type":"trade","data":[]}',
        '{"type":"trade"}',
        "oops",
        '{"type":"Trade","data":[{"s":"A"}]}',
        '{"type":"trade","data":[5, "x", {"s":7}]}',
        '{"type":"trade","data":[1, 2]}',
    ])
    ticks = FR.frame_ticks(frames).orderBy("frame_id", "tick_pos").collect()
    assert [(r.frame_id, r.tick_pos) for r in ticks] == [(0, 0), (0, 1), (7, 2)]
    assert ticks[0].key == b"A" and ticks[1].key is None and ticks[2].key is None
    assert json.loads(ticks[0].value.decode()) == {"s": "A", "p": 1.5, "t": 5, "v": 2, "c": ["1"]}
    rejects = {r.frame_id: r.reason for r in FR.frame_rejects(frames).collect()}
    assert rejects == {1: "not_trade", 2: "not_trade", 3: "empty", 4: "no_data", 5: "malformed", 6: "not_trade", 8: "empty"}
    stats = {(r.outcome): (r.frames, r.ticks) for r in FR.frame_stats(frames).collect()}
    assert stats["ok"] == (2, 3) and stats["not_trade"] == (3, 0)


def test_payload_decoding(spark):
    values = [
        '{"s":"A","p":1.5,"t":5,"v":2,"c":null}',
        '{"s":"A","p":"1.5","t":5,"v":2}',
        '{"s":"A","p":1.5,"t":5.5,"v":2}',
        '{"s":"A"}',
        '{"S":"A","P":1}',
        "not json",
        '{"s":12,"p":1,"t":1,"v":1}',
    ]
    rows = [(b"k", v.encode(), "trades", 0, i, None, 0) for i, v in enumerate(values)]
    recs = spark.createDataFrame(rows, RECORD)
    got = [(r.ticker, r.price, r.unix_timestamp, r.volume) for r in D.tick_table(recs).orderBy("offset").collect()]
    assert got == [
        ("A", 1.5, 5, 2.0), ("A", None, 5, 2.0), ("A", 1.5, None, 2.0), ("A", None, None, None),
        (None, None, None, None), (None, None, None, None), (None, 1.0, 1, 1.0),
    ]
    q = {r.offset: r.missing for r in D.quarantine(recs).collect()}
    assert 0 not in q and q[1] == ["p"] and q[2] == ["t"] and q[3] == ["p", "t", "v"] and q[6] == ["s"]


def test_csv_round_trip(spark, sf001):
    from tickloom.plans import queries as Q

    back = Q.series_csv_export(spark, sf001)
    typed = back.select(
        "symbol", F.col("_c0").cast("long").alias("idx"), F.col("Price").cast("double").alias("price"),
        F.col("Volume").cast("double").alias("volume"),
    )
    base = Q._series(spark, sf001).select("symbol", "idx", "price", "volume")
    from tests.oracle import compare_rows

    compare_rows(typed.collect(), base.collect(), typed.columns, ["symbol", "idx"], rel=0.0)


def test_bad_values_do_not_become_ticks(spark):
    values = ['{"s":"A","p":1.5,"t":1,"v":2}', '{"s":"A","p":1.5} x', '{"s":"A"},{"s":"B"}', '{"s":"A","p":"NaN","v":"Infinity"}',
              '{"s":"A","p":1,"t":9223372036854775000,"v":1}']
    rows = [(b"A", v.encode(), "trades", 0, i, datetime(2026, 6, 1), 0) for i, v in enumerate(values)]
    records = spark.createDataFrame(rows, RECORD)
    got = {r.offset: (r.ticker, r.price, r.unix_timestamp, r.volume) for r in D.decode_ticks(records).collect()}
    assert got[0] == ("A", 1.5, 1, 2.0)
    assert got[1] == got[2] == (None,) * 4
    assert got[3] == ("A", None, None, None)
    assert B.trade_time_bars(records).count() >= 1
    frames = spark.createDataFrame([(i, datetime(2026, 6, 1), f) for i, f in enumerate(
        ['{"type":"trade","data":[{"s":"A"}]}', '{"type":"trade","data":[{"s":"A"}]} x'])],
        "frame_id long, received_at timestamp, value string")
    assert [(r.frame_id, r.reason) for r in FR.frame_rejects(frames).collect()] == [(1, "malformed")]


def test_series_csv_files_are_in_position_order(spark, tmp_path):
    series = spark.range(5000).selectExpr("'S' AS symbol", "4999 - id AS idx", "1.0D AS price", "2.0D AS volume")
    write_series_csv(series, f"{tmp_path}/csv")
    lines = [line for f in sorted((tmp_path / "csv" / "symbol=S").glob("*.csv")) for line in f.read_text().splitlines()[1:]]
    assert [int(line.split(",")[0]) for line in lines] == list(range(5000))
