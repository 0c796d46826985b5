"""Approximate statistics checked against exact values, and label overlays against brute force."""

import json
import os

import numpy as np
import pandas as pd

from tickloom.plans import queries as Q


def _ticks(d):
    raw = pd.read_parquet(os.path.join(d, "tick_records.parquet")).drop_duplicates(["topic", "partition", "offset"])
    rows = []
    for r in raw.itertuples():
        try:
            v = json.loads(r.value.decode())
        except ValueError:
            v = None
        v = v if isinstance(v, dict) else {}
        p, t = v.get("p"), v.get("t")
        rows.append((
            r.key.decode() if r.key is not None else None,
            float(p) if isinstance(p, (int, float)) and not isinstance(p, bool) else None,
            t if isinstance(t, int) and not isinstance(t, bool) else None,
            r.timestamp,
        ))
    return pd.DataFrame(rows, columns=["symbol", "price", "t", "ts"])


def _rank_ok(values, v, q, n):
    values = np.asarray(values)
    return (values <= v).sum() >= (q - 0.01) * n and (values >= v).sum() >= (1 - q - 0.01) * n and v in set(values)


def test_lag_quantiles(spark, sf001):
    t = _ticks(sf001).dropna(subset=["symbol", "t"])
    t["lag"] = t["ts"].map(lambda x: int(x.timestamp() * 1_000_000) // 1000) - t["t"].astype("int64")
    groups = {k: g["lag"].to_numpy() for k, g in t.groupby("symbol")}
    got = Q.ingest_lag_quantiles(spark, sf001).collect()
    assert len(got) == len(groups)
    for r in got:
        vals = groups[r.symbol]
        assert r.n == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(vals, v, q, len(vals)), (r.symbol, q)


def test_price_quantiles(spark, sf001):
    t = _ticks(sf001).dropna(subset=["symbol", "price"])
    t["day"] = t["ts"].map(lambda x: pd.Timestamp(x).tz_convert("UTC").date())
    groups = {k: g["price"].to_numpy() for k, g in t.groupby(["symbol", "day"])}
    got = Q.price_quantiles_daily(spark, sf001).collect()
    assert len(got) == len(groups)
    for r in got:
        vals = groups[(r.symbol, r.day)]
        assert r.n == len(vals)
        for q, v in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            assert _rank_ok(vals, v, q, len(vals)), (r.symbol, r.day, q)


def test_distinct_symbols_hourly(spark, sf001):
    raw = pd.read_parquet(os.path.join(sf001, "tick_records.parquet")).drop_duplicates(["topic", "partition", "offset"])
    raw["hour"] = raw["timestamp"].dt.floor("h")
    exact = raw.groupby("hour").agg(ticks=("offset", "size"), symbols=("key", lambda k: k.dropna().nunique()))
    got = {pd.Timestamp(r.hour_start).tz_localize("UTC") if pd.Timestamp(r.hour_start).tzinfo is None else pd.Timestamp(r.hour_start): r
           for r in Q.distinct_symbols_hourly(spark, sf001).collect()}
    assert len(got) == len(exact)
    for hour, row in exact.iterrows():
        g = got[pd.Timestamp(hour).tz_convert("UTC")]
        assert g.ticks == row.ticks
        assert abs(g.symbols - row.symbols) <= round(0.05 * row.symbols)
