"""Hand-derived injection results on a 12-row series with volume 10 on every row."""

import math

import pytest
from pyspark.sql import functions as F

from tickloom.operators import anomalies as AN

PRICES = [80, 90, 100, 125, 100, 80, 100, 125, 200, 100, 50, 100]

SPEC_COLS = "symbol string, spec_id int, kind string, start_idx long, day_end long, duration int, magnitude double, recovery double, vol_mult double"


def spec(i, kind, start=None, day_end=None, duration=None, magnitude=None, recovery=None, vol_mult=None):
    return ("G", i, kind, start, day_end, duration, magnitude, recovery, vol_mult)


CASES = [
    ([spec(1, "gap", 2)], [80, 90, 150, 187.5, 150, 120, 150, 187.5, 300, 150, 75, 150], {2: 80}, [(2, 3)]),
    ([spec(1, "liquidity_halt", 2, duration=3)], [80, 90, 100, 100, 100, 80, 100, 125, 200, 100, 50, 100], {2: 0.2, 3: 0.2, 4: 0.2}, [(2, 5)]),
    ([spec(1, "momentum_ignition", 2, duration=3, magnitude=0.1)], [80, 90, 100, 105, 110, 110, 106.25, 102.5, 102.5, 51.25, 25.625, 51.25], {2: 40, 3: 40, 4: 40}, [(2, 8)]),
    ([spec(1, "spoofing_oscillation", 2, duration=3)], [80, 90, 95, 105, 95, 100, 125, 156.25, 250, 125, 62.5, 125], {2: 50, 3: 50, 4: 50}, [(2, 5)]),
    ([spec(1, "closing_imbalance", day_end=5, duration=3)], [80, 90, 100, 102.5, 105, 105, 131.25, 164.0625, 262.5, 131.25, 65.625, 131.25], {2: 50, 3: 50, 4: 50}, [(2, 5)]),
    ([spec(1, "flash_crash", 2, duration=3, magnitude=0.4)], [80, 90, 100, 80, 60, 60, 75, 90, 90, 45, 22.5, 45], {i: 60 for i in range(2, 8)}, [(2, 8)]),
    ([spec(1, "flash_spike", 2, duration=3, magnitude=0.4)], [80, 90, 100, 120, 140, 140, 125, 110, 110, 55, 27.5, 55], {i: 60 for i in range(2, 8)}, [(2, 8)]),
    ([spec(1, "fat_finger", 2)], [80, 90, 85, 100, 80, 64, 80, 100, 160, 80, 40, 80], {2: 150}, [(2, 3)]),
    ([spec(1, "fat_finger", 3)], [80, 90, 100, 143.75, 125, 100, 125, 156.25, 250, 125, 62.5, 125], {3: 150}, [(3, 4)]),
    ([spec(1, "flash_crash", 8, duration=3, magnitude=0.4)], [80, 90, 100, 125, 100, 80, 100, 125, 200, 160, 120, 120], {i: 60 for i in range(8, 12)}, [(8, 12)]),
    ([spec(1, "flash_crash", 2, duration=1, magnitude=0.4)], [80, 90, 100, 60, 75, 90, 90, 112.5, 180, 90, 45, 90], {i: 60 for i in range(2, 6)}, [(2, 6)]),
    ([spec(1, "liquidity_halt", 10, duration=5)], [80, 90, 100, 125, 100, 80, 100, 125, 200, 100, 50, 50], {10: 0.2, 11: 0.2}, [(10, 15)]),
    ([spec(1, "gap", 1), spec(2, "spoofing_oscillation", 6, duration=2)], [80, 135, 150, 187.5, 150, 120, 142.5, 157.5, 150, 75, 37.5, 75], {1: 80, 6: 50, 7: 50}, [(1, 2), (6, 8)]),
    ([spec(2, "gap", 1), spec(1, "spoofing_oscillation", 6, duration=2)], [80, 135, 150, 187.5, 150, 120, 142.5, 157.5, 150, 75, 37.5, 75], {1: 80, 6: 50, 7: 50}, [(6, 8), (1, 2)]),
    ([spec(1, "flash_crash", 2, duration=3, magnitude=0.4), spec(2, "liquidity_halt", 3, duration=3)], [80, 90, 100, 80, 80, 80, 75, 90, 90, 45, 22.5, 45], {3: 1.2, 4: 1.2, 5: 1.2, 2: 60, 6: 60, 7: 60}, [(2, 8), (3, 6)]),
    ([spec(2, "flash_crash", 2, duration=3, magnitude=0.4), spec(1, "liquidity_halt", 3, duration=3)], [80, 90, 100, 80, 60, 60, 75, 90, 90, 45, 22.5, 45], {3: 1.2, 4: 1.2, 5: 1.2, 2: 60, 6: 60, 7: 60}, [(3, 6), (2, 8)]),
]


@pytest.fixture(scope="module")
def series(spark):
    rows = [("G", i, 0, float(p), 10.0) for i, p in enumerate(PRICES)]
    rows.append(("G", 4, 0, 100.0, 10.0))  # a repeated row, collapsed by the engine
    return spark.createDataFrame(rows, "symbol string, idx long, day long, price double, volume double")


@pytest.mark.parametrize("case", range(len(CASES)))
def test_golden(spark, series, case):
    specs, prices, vols, spans = CASES[case]
    spec_df = spark.createDataFrame(specs, SPEC_COLS)
    geo = AN.valid_geometry(series, spec_df)
    out = {r.idx: r for r in AN.inject(series, geo).collect()}
    assert sorted(out) == list(range(12))
    for i in range(12):
        assert math.isclose(out[i].price, prices[i], rel_tol=1e-12), (i, out[i].price, prices[i])
        assert math.isclose(out[i].volume, vols.get(i, 10.0), rel_tol=1e-12), (i, out[i].volume)
    got = [(r.start_idx, r.end_idx) for r in AN.labels(geo).orderBy("spec_id").collect()]
    assert got == spans


@pytest.mark.parametrize(
    "bad",
    [spec(1, "flash_crash", 10, duration=3), spec(1, "gap", 12), spec(1, "fat_finger", 12), spec(1, "liquidity_halt", 12)],
)
def test_rejected(spark, series, bad):
    checked = AN.checked_specs(series, spark.createDataFrame([bad], SPEC_COLS))
    assert [r.reason for r in AN.invalid_specs(checked).collect()] == ["bad_start"]


def test_custom_shapes_follow_the_callers_expressions(spark):
    """A curved shape, alone and where built-in anomalies start or end inside it."""
    arch = AN.CustomKind(
        "arch", "arch", shape=lambda j, length, m, q: 1 + m * j * (length - 1 - j), tail=lambda length, m, q: 1 + q,
        volume=lambda length, m, q: length * m, duration=5, magnitude=0.5, recovery=1.0,
    )
    echo = AN.CustomKind("echo", "echo", shape=lambda j, length, m, q: F.pow(F.lit(2.0), j), duration=3)
    flat = [("G", i, 0, 8.0, 10.0) for i in range(12)]
    rows = spark.createDataFrame(flat, "symbol string, idx long, day long, price double, volume double")

    def injected(*specs):
        geo = AN.valid_geometry(rows, spark.createDataFrame(list(specs), SPEC_COLS), custom=(arch, echo))
        out = AN.inject(rows, geo, custom=(arch, echo)).orderBy("idx").collect()
        return [r.price for r in out], [r.volume for r in out]

    assert injected(spec(1, "arch", 2)) == ([8, 8, 8, 20, 24, 20, 8, 16, 16, 16, 16, 16], [10, 10] + [25] * 5 + [10] * 5)
    assert injected(spec(1, "echo", 10))[0] == [8] * 10 + [8, 16]
    # The halt starts on the arch's second row and the gap on its last one.
    prices, _ = injected(spec(1, "arch", 2), spec(2, "liquidity_halt", 3, duration=2), spec(3, "gap", 6, magnitude=1.0))
    assert prices == [8, 8, 8, 20, 20, 20, 16, 32, 32, 32, 32, 32]
    prices, _ = injected(spec(1, "gap", 3, magnitude=1.0), spec(2, "arch", 2), spec(3, "echo", 4))
    assert prices == [8, 8, 8, 20, 24, 48, 96, 16, 16, 16, 16, 16]
