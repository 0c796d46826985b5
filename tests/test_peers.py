"""Peers by correlation against a loop over all pairs."""

import math
import random
from datetime import datetime, timedelta, timezone

import numpy as np

from tickloom.operators.peers import symbol_peers
from tickloom.plans import queries as Q

BEGIN = datetime(2026, 6, 1, tzinfo=timezone.utc)


def _ticks():
    """Forty symbols in three moods over 60 hours, with gaps, frozen prices, late ticks and rows that do not count."""
    rng, rows = random.Random(9), []
    moods = [[rng.gauss(0, 0.01) for _ in range(60)] for _ in range(3)]
    for s in range(40):
        name, price = f"{'Sé'[s % 2]}{s:02d}", 50.0 + s
        for hour in range(60):
            price *= math.exp(0 if s % 13 == 0 or (s % 11 == 0 and hour > 30) else moods[s % 3][hour] + rng.gauss(0, 0.004))
            if rng.random() < (0.02 if s < 30 else 0.3):
                continue
            for offset, minute, p in ((1, 10, 1.0), (3, 50, price), (2, 50, 7.0), (4, 20, 9.0)):
                rows.append((name, BEGIN + timedelta(hours=hour, minutes=minute), 0, 100 * hour + offset, p))
            rows += [(name, BEGIN + timedelta(hours=hour, minutes=55), 0, 100 * hour + 9, p) for p in (0.0, None)]
            rows.append((None, BEGIN + timedelta(hours=hour), 0, 100 * hour + 8, price))
    return rows


def _plain(rows):
    closes = {}
    for name, time, part, offset, price in sorted((r for r in rows if r[0] and r[4]), key=lambda r: r[:4]):
        closes.setdefault(name, {})[int(time.timestamp()) // 3600] = price
    returns = {s: {h: math.log(p / c[h - 1]) for h, p in c.items() if h - 1 in c} for s, c in closes.items()}
    out = {}
    for a in returns:
        found = []
        for b in returns:
            hours = sorted(returns[a].keys() & returns[b].keys())
            x, y = ([returns[s][h] for h in hours] for s in (a, b))
            if a != b and len(hours) >= 24 and len(set(x)) > 1 and len(set(y)) > 1:
                found.append((-np.corrcoef(x, y)[0, 1], b, len(hours)))
        out[a] = sorted(found)[:5]
    return {(a, i + 1): (b, n, -c) for a, best in out.items() for i, (c, b, n) in enumerate(best)}


def test_peers_equal_a_loop_over_all_pairs(spark):
    rows = _ticks()
    want = _plain(rows)
    ticks = spark.createDataFrame(rows, "symbol string, timestamp timestamp, partition int, offset long, price double")
    for block in (7, 256):
        got = {(r.symbol, r["rank"]): (r.peer, r.hours, r.correlation) for r in symbol_peers(ticks, block=block).collect()}
        assert got.keys() == want.keys() and len(got) > 100
        for key, (peer, hours, correlation) in want.items():
            assert got[key][:2] == (peer, hours) and math.isclose(got[key][2], correlation, abs_tol=1e-9)
    assert symbol_peers(ticks.limit(0)).count() == 0


def test_peers_on_the_trade_topic(spark, sf001):
    peers = Q.symbol_peers(spark, sf001)
    assert peers.columns == ["symbol", "rank", "peer", "hours", "correlation"]
    assert peers.where("hours < 24 OR abs(correlation) > 1 OR peer = symbol OR rank > 5").isEmpty()
