"""Replaying sharp falls seen in real trading inside other price series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from ..functions.positional import sorted_positions
from .series import series_length

#: Ticks of one recorded event.
STRETCH = 60
_APPLIED = "array<struct<event:int,s:bigint,r:bigint,b:double,shape:array<double>,scale:double>>"


def sharpest_falls(ticks: DataFrame, count: int = 10) -> list[Row]:
    """The ``count`` stretches of ticks with the least last price over first price: ``symbol, k, time, shape``.

    ``shape`` holds the stretch's prices as multiples of its first one. Stretches that do not
    fall are left out, so there may be fewer.
    """
    traded = ticks.where("symbol IS NOT NULL AND price > 0").select("symbol", "timestamp", "partition", "offset", "price")
    placed = sorted_positions(traded, ["symbol"], ["timestamp", "partition", "offset"], "idx").withColumn("k", F.floor(F.col("idx") / STRETCH))
    at = F.col("idx") % STRETCH
    ends = placed.groupBy("symbol", "k").agg(
        F.max(F.when(at == 0, F.col("price"))).alias("first"), F.max(F.when(at == STRETCH - 1, F.col("price"))).alias("last")
    )
    falls = ends.where("last / first < 1").orderBy(F.col("last") / F.col("first"), "symbol", "k").limit(count)
    return (
        placed.join(F.broadcast(falls), ["symbol", "k"]).groupBy("symbol", "k", "first", "last")
        .agg(F.min("timestamp").alias("time"), F.array_sort(F.collect_list(F.struct("idx", "price"))).alias("rows"))
        .orderBy(F.col("last") / F.col("first"), "symbol", "k")
        .select("symbol", "k", "time", F.transform("rows", lambda x: x["price"] / F.col("first")).alias("shape"))
        .collect()
    )


def placed_events(series: DataFrame, events: list[Row], slots: int = 11) -> DataFrame:
    """Per symbol the events it takes, in order: ``applied`` with rows ``[s, r)``, price ``b`` at ``s`` and the factor of later rows.

    Event ``e`` starts at ``e / slots`` of the series. Series need only a few of their prices for
    this, which are picked before anything is shuffled.
    """
    bounds = series_length(series)
    for e in range(1, len(events) + 1):
        start = F.floor(F.lit(e) * F.col("n") / slots)
        bounds = bounds.withColumns({f"s{e}": start, f"r{e}": F.least(start + STRETCH, "n")})
    places = [name for name in bounds.columns if name not in ("symbol", "n")]
    prices = series.join(bounds, "symbol").groupBy("symbol", *places).agg(
        *[F.max(F.when(F.col("idx") == F.col(name), F.col("price"))).alias(f"p_{name}") for name in places]
    )
    steps = F.array(*[
        F.struct(F.lit(e).alias("event"), F.col(f"s{e}").alias("s"), F.col(f"r{e}").alias("r"), F.col(f"p_s{e}").alias("p_s"),
                 F.col(f"p_r{e}").alias("p_r"), F.array(*map(F.lit, event["shape"])).alias("shape"))
        for e, event in enumerate(events, 1)
    ])

    def apply(done, x):
        last = F.get(done, F.size(done) - 1)
        scale = F.coalesce(last["scale"], F.lit(1.0))
        inside = last["b"] * F.get(last["shape"], (x["s"] - last["s"]).cast("int"))
        b = F.when(x["s"] < last["r"], inside).otherwise(x["p_s"] * scale)
        level = b * F.get(x["shape"], (x["r"] - x["s"] - 1).cast("int"))
        after = F.when(x["p_r"] * scale != 0, level / x["p_r"]).otherwise(scale)
        new = F.struct(x["event"].alias("event"), x["s"].alias("s"), x["r"].alias("r"), b.alias("b"), x["shape"].alias("shape"), after.alias("scale"))
        return F.when(b != 0, F.concat(done, F.array(new).cast(_APPLIED))).otherwise(done)

    applied = F.aggregate(steps, F.array().cast(_APPLIED), apply)
    return prices.select("symbol", F.transform(applied, lambda x: x.dropFields("shape")).alias("applied"))


def with_events(series: DataFrame, events: list[Row], placed: DataFrame) -> DataFrame:
    """``series`` with its events in the prices, and ``events``, the numbers of those that cover each row."""
    idx, shapes = F.col("idx"), F.array(*[F.array(*map(F.lit, event["shape"])) for event in events])
    begun = F.filter("applied", lambda x: x["s"] <= idx)
    last = F.get(begun, F.size(begun) - 1)
    shaped = last["b"] * F.get(F.get(shapes, last["event"] - 1), (idx - last["s"]).cast("int"))
    price = F.when(last.isNull(), F.col("price")).when(idx < last["r"], shaped).otherwise(F.col("price") * last["scale"])
    covering = F.transform(F.filter(begun, lambda x: idx < x["r"]), lambda x: x["event"])
    return series.join(placed, "symbol").select("symbol", "idx", "day", price.alias("price"), "volume", covering.alias("events"))
