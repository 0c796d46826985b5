"""Hand-derived results for bars, returns, volumes, re-anchoring and placement."""

import math

from pyspark.sql import functions as F

from tickloom.operators import bars as B
from tickloom.operators import series as S

PRICES = [80, 90, 100, 125, 100, 80, 100, 125, 200, 100, 50, 100]


def _series(spark):
    return spark.createDataFrame(
        [("G", i, 0, float(p), 10.0) for i, p in enumerate(PRICES)], "symbol string, idx long, day long, price double, volume double"
    )


def test_count_bars_five_rows(spark):
    got = [(r.open, r.high, r.low, r.close, r.volume) for r in B.count_bars(_series(spark), 5).orderBy("bar_idx").collect()]
    assert got == [(80, 125, 80, 100, 50), (80, 200, 80, 100, 50)]


def _returns(spark):
    ln2 = math.log(2)
    return spark.createDataFrame(
        [("P", 0, ln2), ("P", 1, 0.0), ("P", 2, -2 * ln2), ("P", 3, ln2)], "symbol string, idx long, log_return double"
    )


def test_compound_and_activity(spark):
    params = spark.createDataFrame([("P", 100.0, 1000.0)], "symbol string, start_price double, vol_level double")
    prices = [r.price for r in S.compound_returns(_returns(spark), params, chunk_size=2).orderBy("idx").collect()]
    assert all(math.isclose(a, b, rel_tol=1e-12) for a, b in zip(prices, [200, 200, 50, 100]))
    vols = [r.volume for r in S.activity_volume(_returns(spark), params).orderBy("idx").collect()]
    assert all(math.isclose(a, b, rel_tol=1e-12) for a, b in zip(vols, [1000, 400, 1600, 1000]))


def test_reanchor(spark):
    anchors = spark.createDataFrame([("G", 3, 100.0)], "symbol string, k long, level double")
    got = [r.price for r in S.reanchor(_series(spark), anchors).orderBy("idx").collect()]
    assert got == [80, 90, 100, 100, 80, 64, 80, 100, 160, 80, 40, 80]


def test_chunked_positions_match_plain_window(spark):
    from pyspark.sql import Window

    df = spark.range(0, 5000).select(
        F.when(F.col("id") % 3 == 0, "A").otherwise("B").alias("symbol"),
        (F.col("id") * 7919 % 5000).alias("t"),
    )
    from tickloom.functions.positional import dense_positions, previous_row

    mine = dense_positions(df, ["symbol"], [F.col("t")], F.floor(F.col("t") / 97))
    plain = df.withColumn("idx", F.row_number().over(Window.partitionBy("symbol").orderBy("t")) - 1)
    assert mine.exceptAll(plain.select(*mine.columns)).count() == 0
    series = df.select("symbol", F.col("t").alias("idx"), F.col("t").cast("double").alias("v"))
    prev = previous_row(series, ["symbol"], "idx", "v", "p", chunk_size=64)
    w = Window.partitionBy("symbol").orderBy("idx")
    ref = series.withColumn("p", F.when(F.lag("idx").over(w) == F.col("idx") - 1, F.lag("v").over(w)))
    assert prev.exceptAll(ref.select(*prev.columns)).count() == 0
