"""Jobs that derive whole data sets: a repaired trade topic, one with known anomalies, and series for training and tests."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.json import utf8, with_variant
from ..functions.positional import sorted_positions
from ..operators import anomalies as AN
from ..operators import decode as D
from ..operators import overlay as OV
from ..operators import placement as PL
from ..operators import recorded as RC
from ..operators import repair as RP
from ..operators import series as S
from ..operators import simulate as SI
from ..schemas import RECORD
from ..sources.topic import write_records

#: Kinds in the order in which they are written into each symbol's ticks.
TICK_ANOMALIES = [
    "flash_crash", "flash_spike", "gap", "liquidity_halt", "momentum_ignition", "spoofing_oscillation", "fat_finger", "closing_imbalance",
]
#: Shorter series are left as they are.
LEAST_TICKS = 81


@dataclass
class Written:
    """The rows a job made, and the folders it wrote: its main output, and a table beside it."""

    rows: DataFrame
    main: str
    beside: str


def repair_topic_job(records: DataFrame, out: str, topic: str = "trades", fmt: str = "parquet", target: str | None = None) -> Written:
    """Rebuild a trade topic for reprocessing.

    Writes the repaired topic to ``target`` (``out/topic`` by default), records without a usable
    payload to ``out/set_aside`` with the fields they lack, and to ``out/report`` how many
    records were set aside, given a new key and removed as retries.
    """
    checked = RP.checked_records(records).checkpoint()
    usable = F.size("missing") == 0
    partitions = records.agg(F.max("partition") + 1).first()[0] or 1
    repaired = RP.repaired_records(checked, partitions)
    layout = repaired.withColumns({"topic": F.lit(topic), "timestampType": F.lit(0)}).select(*RECORD.fieldNames())
    write_records(layout, target or f"{out}/topic", topic, fmt)
    checked.where(~usable).select("partition", "offset", "key", "value", "timestamp", "missing").write.parquet(f"{out}/set_aside")
    counts = checked.agg(
        F.count_if(~usable).alias("set_aside"),
        F.count_if(usable & ~F.col("key").eqNullSafe(F.col("new_key"))).alias("new_keys"),
        (F.count_if(usable) - F.lit(repaired.count())).alias("retries"),
    )
    counts.write.parquet(f"{out}/report")
    return Written(repaired, target or f"{out}/topic", f"{out}/set_aside")


def tick_anomaly_specs(series: DataFrame) -> DataFrame:
    """One anomaly of each kind with default parameters, spread evenly over every series of enough ticks."""
    kind = F.posexplode(F.array(*map(F.lit, TICK_ANOMALIES))).alias("_pos", "kind")
    at, closing = F.floor(F.col("spec_id") * F.col("n") / (len(TICK_ANOMALIES) + 1)), F.col("kind") == "closing_imbalance"
    return (
        S.series_length(series).where(F.col("n") >= LEAST_TICKS).select("symbol", "n", kind).withColumn("spec_id", F.col("_pos") + 1)
        .select(
            "symbol", "spec_id", "kind", F.when(~closing, at).alias("start_idx"), F.when(closing, at).alias("day_end"),
            F.lit(None).cast("int").alias("duration"), *[F.lit(None).cast("double").alias(c) for c in ("magnitude", "recovery", "vol_mult")],
        )
    )


def _with_fields(records: DataFrame, changes: dict[str, str]) -> DataFrame:
    """``records`` with fields of the JSON object in ``value`` set to the numbers in other columns where those are not null."""
    parsed = with_variant(records.withColumn("_text", utf8("value")), "_text", "_v")
    fields = F.try_variant_get("_v", "$", "map<string,variant>")
    new = F.filter(
        F.array(*[F.struct(F.lit(name).alias("key"), F.col(column).cast("variant").alias("value")) for name, column in changes.items()]),
        lambda x: x["value"].isNotNull(),
    )
    kept = F.map_filter(fields, lambda name, _: ~F.exists(new, lambda x: x["key"] == name))
    text = F.to_json(F.map_concat(kept, F.map_from_entries(new)))
    return parsed.withColumn("value", F.when(F.size(new) > 0, F.coalesce(F.encode(text, "UTF-8"), F.col("value"))).otherwise(F.col("value"))).drop("_text", "_v")


def injected_topic_job(records: DataFrame, out: str) -> Written:
    """Copy a trade topic with known anomalies written into the prices and volumes of its ticks.

    Writes the records with keys and places unchanged to ``out/topic`` and the labels to
    ``out/labels``. Records without a symbol or a price above 0 stay as they are.
    """
    # Ticks move without their payloads. Payloads move once, by the columns that later join them with the changes.
    distinct = D.distinct_records(records.repartition("partition", "offset"))
    decoded = D.decode_ticks(records, keep=("topic",)).select("symbol", "timestamp", *D.RECORD_ID, "price", "volume")
    ticks = decoded.dropDuplicates(["symbol", *D.RECORD_ID]).where("symbol IS NOT NULL AND price > 0").drop("topic")
    placed = sorted_positions(ticks, ["symbol"], ["timestamp", "partition", "offset"], "idx")
    series = placed.withColumn("day", F.lit(0).cast("long"))
    geo = AN.valid_geometry(series, tick_anomaly_specs(series)).checkpoint()
    labels = AN.labels(geo)
    labels.write.parquet(f"{out}/labels")
    changed = OV.label_rows(AN.inject(series, geo, distinct=False), labels)
    new = changed.select("symbol", "idx", F.col("price").alias("_p"), F.col("volume").alias("_v2"), "types").join(
        placed.select("symbol", "idx", "partition", "offset"), ["symbol", "idx"]
    )
    keep = ("key", "value", "topic", "timestampType")
    rows = (
        D.decode_ticks(distinct, keep=keep).join(new.drop("symbol", "idx"), ["partition", "offset"], "left")
        .withColumn("new_price", F.when(F.col("_p") != F.col("price"), F.col("_p")))
        .withColumn("new_volume", F.when(F.col("_v2") != F.col("volume"), F.col("_v2")))
    )
    written = _with_fields(rows, {"p": "new_price", "v": "new_volume"}).select(
        *RECORD.fieldNames(), "symbol",
        F.coalesce("new_price", "price").alias("price"), F.coalesce("new_volume", "volume").alias("volume"),
        F.coalesce("types", F.array().cast("array<string>")).alias("types"),
    ).checkpoint()
    written.select(*RECORD.fieldNames()).write.parquet(f"{out}/topic")
    return Written(written.select("partition", "offset", "symbol", "timestamp", "value", "price", "volume", "types"), f"{out}/topic", f"{out}/labels")


def simulated_training_job(series: DataFrame, out: str, anomalies: int = 8, min_gap: int = 30, seed: int = 42) -> Written:
    """Simulate a series like each observed one and write random labelled anomalies into it.

    Writes the series with clean and changed values to ``out/series`` and the labels to ``out/labels``.
    """
    clean = SI.simulated_series(S.distinct_series(series), seed).checkpoint()
    requests = clean.select("symbol").distinct().select(
        "symbol", F.array(*map(F.lit, TICK_ANOMALIES)).alias("kinds"), F.lit(anomalies).alias("no_anomalies"),
        F.lit(min_gap).alias("min_gap"), F.lit(seed).alias("seed"),
    )
    geo = PL.placed_geometry(clean, requests)
    labels = AN.labels(geo)
    labels.write.parquet(f"{out}/labels")
    changed = OV.label_rows(AN.inject(clean, geo, distinct=False), labels)
    rows = clean.withColumnsRenamed({"price": "clean_price", "volume": "clean_volume"}).join(changed.drop("anomalous"), ["symbol", "idx"])
    rows.select("symbol", "idx", "day", "clean_price", "clean_volume", "price", "volume", "types").write.parquet(f"{out}/series")
    return Written(series.sparkSession.read.parquet(f"{out}/series"), f"{out}/series", f"{out}/labels")


def recorded_events_job(records: DataFrame, series: DataFrame, out: str) -> Written:
    """Replay the ten sharpest falls of a trade topic inside every series.

    Writes the changed series to ``out/series`` and to ``out/labels`` where each event lies, with the
    symbol and time that it was recorded at.
    """
    spark, base = series.sparkSession, S.distinct_series(series)
    events = RC.sharpest_falls(D.tick_table(records))
    if events:
        placed = RC.placed_events(base, events).checkpoint()
        changed = RC.with_events(base, events, placed)
    else:
        placed = spark.createDataFrame([], "symbol string, applied array<struct<event:int,s:bigint,r:bigint>>")
        changed = base.select("symbol", "idx", "day", "price", "volume", F.array().cast("array<int>").alias("events"))
    sources = spark.createDataFrame(
        [(e, event["symbol"], event["time"]) for e, event in enumerate(events, 1)], "event int, source_symbol string, source_time timestamp"
    )
    spans = placed.select("symbol", F.explode("applied").alias("a")).select(
        "symbol", "a.event", F.col("a.s").alias("start_idx"), F.col("a.r").alias("end_idx")
    )
    spans.join(F.broadcast(sources), "event").write.parquet(f"{out}/labels")
    changed.write.parquet(f"{out}/series")
    return Written(spark.read.parquet(f"{out}/series"), f"{out}/series", f"{out}/labels")
