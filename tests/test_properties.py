"""Laws of the injection engine on random specs, and bar laws."""

import math
import random

import pytest
from pyspark.sql import functions as F

from tickloom.operators import anomalies as AN
from tickloom.operators import bars as B

KINDS = [
    "gap", "liquidity_halt", "momentum_ignition", "spoofing_oscillation",
    "closing_imbalance", "flash_crash", "flash_spike", "fat_finger",
]
SPEC_COLS = "symbol string, spec_id int, kind string, start_idx long, day_end long, duration int, magnitude double, recovery double, vol_mult double"
SERIES_COLS = "symbol string, idx long, day long, price double, volume double"


def _random_case(seed):
    """A series of 60 rows with zero prices and null volumes, and six specs that may overlap."""
    rng = random.Random(seed)
    series = [("H", i, i // 20, rng.choice([0.0, *[round(rng.uniform(1, 500), 2)] * 9]), rng.choice([None, 1.0, 5.0])) for i in range(60)]
    specs = []
    for i in range(6):
        kind, at = rng.choice(KINDS), rng.randint(3, 55)
        closing = kind == "closing_imbalance"
        specs.append(("H", i + 1, kind, None if closing else at, at if closing else None, rng.randint(1, 9),
                      rng.uniform(0.05, 0.6), rng.uniform(0.1, 1.0), rng.uniform(0.5, 9.0)))
    return series, specs


def _injected(spark, series, specs):
    rows = spark.createDataFrame(series, SERIES_COLS)
    geometry = AN.valid_geometry(rows, spark.createDataFrame(specs, SPEC_COLS))
    return sorted(tuple(r[c] for c in ("symbol", "idx", "day", "price", "volume")) for r in AN.inject(rows, geometry).collect())


def _same(a, b):
    return len(a) == len(b) and all(
        x[:3] == y[:3]
        and math.isclose(x[3], y[3], rel_tol=1e-9, abs_tol=1e-9)
        and (x[4] is y[4] or math.isclose(x[4], y[4], rel_tol=1e-9))
        for x, y in zip(a, b, strict=True)
    )


@pytest.mark.parametrize("seed", range(4))
def test_specs_together_equal_specs_in_turn(spark, seed):
    series, specs = _random_case(seed)
    in_turn = series
    for spec in specs:
        in_turn = _injected(spark, in_turn, [spec])
    together = _injected(spark, series, specs)
    assert _same(together, in_turn)
    first = min(min(x for x in (s[3], None if s[4] is None else s[4] - s[5]) if x is not None) for s in specs)
    assert _same(together[: max(0, first - 1)], sorted(series)[: max(0, first - 1)])


def test_disjoint_specs_commute_and_keep_later_returns(spark):
    series = [("H", i, 0, 100.0 + i % 7, 1.0) for i in range(60)]
    halt = ("H", 1, "liquidity_halt", 5, None, 4, None, None, None)
    crash = ("H", 2, "flash_crash", 20, None, 4, 0.4, 0.75, None)
    swapped = [(*halt[:1], 2, *halt[2:]), (*crash[:1], 1, *crash[2:])]
    out = _injected(spark, series, [halt, crash])
    assert _same(out, _injected(spark, series, swapped))
    for i in range(40, 60):
        assert math.isclose(out[i][3] / out[i - 1][3], series[i][3] / series[i - 1][3], rel_tol=1e-9)


def test_bars_laws_and_repartition(spark, sf001):
    from tickloom.sources.tables import load

    rec = load(spark, sf001, "tick_records")
    a = B.record_time_bars(rec, 3600)
    b = B.record_time_bars(rec.repartition(13, "offset").sortWithinPartitions(F.rand(7)), 3600)
    key = ["symbol", "window"]
    from tests.oracle import compare_rows

    compare_rows(a.collect(), b.select(*a.columns).collect(), a.columns, key)
    bad = a.where((F.col("low") > F.col("open")) | (F.col("open") > F.col("high"))
                  | (F.col("low") > F.col("close")) | (F.col("close") > F.col("high")))
    assert bad.count() == 0


def test_many_specs_on_one_series(spark):
    """Gaps that double and halve the price in turn, with overlapping halts between some of them."""
    n, every = 200_000, 20
    series = spark.range(n).select(
        F.lit("H").alias("symbol"), F.col("id").alias("idx"), F.lit(0).cast("long").alias("day"), F.lit(8.0).alias("price"), F.lit(1.0).alias("volume")
    )
    k = F.col("id")
    gaps = spark.range(n // every).select(
        F.lit("H").alias("symbol"), k.cast("int").alias("spec_id"), F.lit("gap").alias("kind"), (k * every + 5).alias("start_idx"),
        F.lit(None).cast("long").alias("day_end"), F.lit(None).cast("int").alias("duration"),
        F.when(k % 2 == 0, 1.0).otherwise(-0.5).alias("magnitude"), F.lit(None).cast("double").alias("recovery"), F.lit(None).cast("double").alias("vol_mult"),
    )
    halts = gaps.where("spec_id % 10 = 0").withColumns({
        "spec_id": F.col("spec_id") + n, "kind": F.lit("liquidity_halt"), "start_idx": F.col("start_idx") - 2, "duration": F.lit(4),
    })
    geo = AN.valid_geometry(series, gaps.unionByName(halts))
    assert AN.with_groups(geo).agg(F.max("group")).first()[0] == n // every
    number = F.floor((F.col("idx") - 5) / every)
    after = F.when((F.col("idx") >= 5) & (number % 2 == 0), 16.0).otherwise(8.0)
    halted = F.pmod(F.col("idx") - 3, F.lit(10 * every)) < 4
    wrong = AN.inject(series, geo, distinct=False).where(F.col("price") != F.when(halted, 8.0).otherwise(after))
    assert wrong.count() == 0
