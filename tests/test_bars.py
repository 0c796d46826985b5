from pyspark.sql import functions as F

from tests.oracle import check
from tickloom.plans import queries as Q


def test_batch_time_bars_matches_sql(spark, sf001):
    check(Q.batch_time_bars(spark, sf001), "batch_time_bars", sf001, ["symbol", "window"])


def test_bar_laws(spark, sf001):
    bars = Q.batch_time_bars(spark, sf001)
    bad = bars.where((F.col("low") > F.col("open")) | (F.col("close") > F.col("high")))
    assert bad.count() == 0
    ticks = Q.tick_decode(spark, sf001)
    a = {r[0]: r[1] for r in bars.groupBy("symbol").agg(F.sum("volume")).collect()}
    b = {r[0]: r[1] for r in ticks.groupBy("symbol").agg(F.sum("volume")).collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert (a[k] is None and b[k] is None) or abs(a[k] - b[k]) <= 1e-9 * max(1.0, abs(b[k]))


def test_multi_width_rollup_equals_direct(spark, sf001):
    from tickloom.operators import bars as B
    from tickloom.sources.tables import load

    rec = load(spark, sf001, "tick_records")
    rolled = Q.multi_width_bars(spark, sf001).where("width_seconds = 3600")
    direct = B.record_time_bars(rec, 3600)
    direct = direct.select("symbol", F.col("window.start").alias("window_start"), "open", "high", "low", "close", "volume")
    rolled = rolled.select("symbol", "window_start", "open", "high", "low", "close", "volume")
    from tests.oracle import compare_rows

    compare_rows(rolled.collect(), direct.collect(), rolled.columns, ["symbol", "window_start"])
