"""Derived data sets: the repaired topic, the topic with anomalies, and simulated series."""

import json
import math
import statistics
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.oracle import compare_rows
from tickloom.operators import anomalies as AN
from tickloom.operators import decode as D
from tickloom.operators import series as S
from tickloom.plans import datasets as DS
from tickloom.sources.tables import load


def out_folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/out"


def plain_repair(records):
    """Places by symbol and value, and the old places in order for each new partition."""
    first = {}
    for r in records:
        first.setdefault((r.topic, r.partition, r.offset), r)
    usable, aside, new_keys = defaultdict(list), 0, 0
    for r in first.values():
        if r.missing:
            aside += 1
            continue
        key = r.ticker.encode()
        new_keys += r.key is None or bytes(r.key) != key
        usable[key, bytes(r.value)].append((r.timestamp, r.partition, r.offset))
    kept = {min(sent)[1:]: (key, value, min(sent)[0]) for (key, value), sent in usable.items()}
    return kept, (aside, new_keys, sum(map(len, usable.values())) - len(kept))


def test_repair_of_an_empty_topic(spark, sf0001):
    run = DS.repair_topic_job(load(spark, sf0001, "tick_records").limit(0), out_folder())
    assert run.rows.collect() == []


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_topic_with_anomalies(spark, folder, request):
    records, out = load(spark, request.getfixturevalue(folder), "tick_records"), out_folder()
    run = DS.injected_topic_job(records, out)
    rows = {(r.partition, r.offset): r for r in run.rows.collect()}
    old = {(r.partition, r.offset): r for r in D.decode_ticks(D.distinct_records(records), keep=("value",)).collect()}
    assert rows.keys() == old.keys()
    series = defaultdict(list)
    for place, r in old.items():
        if r.symbol is not None and (r.price or 0) > 0:
            series[r.symbol].append((r.timestamp, *place, r.price, r.volume))
    flat = [(s, i, 0, row[3], row[4]) for s, ticks in series.items() for i, row in enumerate(sorted(ticks, key=lambda t: t[:3]))]
    kinds = ["flash_crash", "flash_spike", "gap", "liquidity_halt", "momentum_ignition", "spoofing_oscillation", "fat_finger", "closing_imbalance"]
    specs = [(s, k, kind, None if k == 8 else k * len(t) // 9, k * len(t) // 9 if k == 8 else None, None, None, None, None)
             for s, t in series.items() if len(t) > 80 for k, kind in enumerate(kinds, 1)]
    assert specs
    table = spark.createDataFrame(flat, "symbol string, idx long, day long, price double, volume double")
    spec_table = spark.createDataFrame(specs, load(spark, request.getfixturevalue("sf0001"), "anomaly_specs").select(
        "symbol", "spec_id", "kind", "start_idx", "day_end", "duration", "magnitude", "recovery", "vol_mult").schema)
    want = {(r.symbol, r.idx): r for r in AN.inject(table, AN.valid_geometry(table, spec_table)).collect()}
    changed = 0
    for symbol, ticks in series.items():
        for i, (_, partition, offset, price, volume) in enumerate(sorted(ticks, key=lambda t: t[:3])):
            row, expected = rows.pop((partition, offset)), want[symbol, i]
            assert row.price == pytest.approx(expected.price, rel=1e-9)
            assert row.volume == (None if expected.volume is None else pytest.approx(expected.volume, rel=1e-9))
            before, after = json.loads(bytes(old[partition, offset].value)), json.loads(bytes(row.value))
            assert after.pop("p") == pytest.approx(row.price, rel=1e-9)
            if row.volume is not None:
                assert after.pop("v") == pytest.approx(row.volume, rel=1e-9)
                before.pop("v")
            before.pop("p")
            assert before == after
            changed += price != row.price
    assert changed
    for place, row in rows.items():  # outside all series
        assert bytes(row.value) == bytes(old[place].value) and row.types == [] and row.price == old[place].price
    assert {r.kind for r in spark.read.parquet(run.beside).collect()} <= set(kinds)
    assert D.decode_ticks(spark.read.parquet(run.main)).count() == len(old)


def test_simulated_series(spark, sf0001):
    series = load(spark, sf0001, "series_points")
    run = DS.simulated_training_job(series, out_folder())
    again = DS.simulated_training_job(series, out_folder())
    rows = run.rows.orderBy("symbol", "idx").collect()
    compare_rows(rows, again.rows.collect(), run.rows.columns, ["symbol", "idx"])
    first_label = {r.symbol: r.first for r in spark.read.parquet(run.beside).groupBy("symbol").agg(F.min("start_idx").alias("first")).collect()}
    observed = defaultdict(list)
    for r in S.log_returns(S.distinct_series(series)).where("log_return IS NOT NULL").collect():
        observed[r.symbol].append(r.log_return)
    sizes = {r.symbol: r["count"] for r in S.distinct_series(series).groupBy("symbol").count().collect()}
    made = defaultdict(list)
    for r in rows:
        made[r.symbol].append(r)
        if r.idx < first_label.get(r.symbol, math.inf):
            assert (r.price, r.volume, r.types) == (r.clean_price, r.clean_volume, [])
    assert made
    for symbol, simulated in made.items():
        assert [r.idx for r in simulated] == list(range(sizes[symbol]))
        if len(simulated) >= 1000:
            moves = [math.log(b.clean_price / a.clean_price) for a, b in zip(simulated, simulated[1:])]
            deviation = statistics.stdev(observed[symbol])
            assert statistics.stdev(moves) == pytest.approx(deviation, rel=0.15)
            assert abs(statistics.mean(moves) - statistics.mean(observed[symbol])) < 5 * deviation / math.sqrt(len(moves))


def plain_events(ticks, series):
    """The ten sharpest falls, applied one after the other to lists of prices."""
    by_symbol = defaultdict(list)
    for t in ticks:
        if t.symbol is not None and (t.price or 0) > 0:
            by_symbol[t.symbol].append((t.timestamp, t.partition, t.offset, t.price))
    falls = []
    for symbol, rows in by_symbol.items():
        prices = [row[3] for row in sorted(rows)]
        for k in range(len(prices) // 60):
            q = prices[60 * k : 60 * k + 60]
            if q[-1] / q[0] < 1:
                falls.append((q[-1] / q[0], symbol.encode(), k, q))
    out = {}
    for symbol, prices in series.items():
        n, prices, covering = len(prices), list(prices), [[] for _ in prices]
        for e, (_, _, _, q) in enumerate(sorted(falls)[:10], 1):
            s = e * n // 11
            r, b = min(s + 60, n), prices[s]
            if b == 0:
                continue
            for j in range(r - s):
                prices[s + j] = b * q[j] / q[0]
                covering[s + j].append(e)
            if r < n and prices[r] != 0:
                factor = b * q[r - s - 1] / q[0] / prices[r]
                prices[r:] = [p * factor for p in prices[r:]]
        out |= {(symbol, i): (p, c) for i, (p, c) in enumerate(zip(prices, covering))}
    return out


def test_recorded_events_in_series(spark, sf0001):
    records = load(spark, sf0001, "tick_records")
    # Series made up for the test: events apart, events that overlap, prices of 0, and very short ones.
    made = {"long": [100 + i % 7 for i in range(900)], "short": [50.0 + i % 5 for i in range(200)], "tiny": [3.0, 4.0, 5.0], "one": [2.0],
            "zeros": [0.0 if i % 81 in (0, 60) else 9.0 for i in range(900)]}
    rows = [(s, i, 0, float(p), 1.0) for s, prices in made.items() for i, p in enumerate(prices)]
    series = spark.createDataFrame(rows + rows[:5], "symbol string, idx long, day long, price double, volume double")
    run = DS.recorded_events_job(records, series, out_folder())
    found = {(r.symbol, r.idx): (r.price, r.events) for r in run.rows.collect()}
    want = plain_events(D.tick_table(records).collect(), made)
    assert found.keys() == want.keys()
    for place, (price, events) in want.items():
        assert found[place] == (pytest.approx(price, rel=1e-9), events)
    assert {e for _, events in want.values() for e in events} == {r.event for r in spark.read.parquet(run.beside).collect()} != set()
    calm = DS.recorded_events_job(records.limit(0), series, out_folder())
    assert calm.rows.where(F.size("events") > 0).count() == 0 and calm.rows.count() == len(rows)
