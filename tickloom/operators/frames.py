"""Feed frames to keyed tick records: parsing, unnesting, rejects and monitoring.

A frame is JSON ``{"type": "trade", "data": [tick, ...]}``. Frames are parsed once
into Spark's variant type, so each tick keeps every field, unknown ones
included, without a fixed schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.json import variant_kind, variant_text, with_variant
from ..functions.time import floor_to

REJECT_REASONS = ("malformed", "not_trade", "no_data", "empty")


def parse_frames(frames: DataFrame) -> DataFrame:
    """Add ``_j`` (the parsed frame), ``_data`` (its tick array) and ``reason``.

    ``reason`` is null for a frame with at least one object tick, else the first
    of malformed, not_trade, no_data, empty that applies. Works on streams.
    """
    parsed = with_variant(frames, "value", "_j")
    is_obj = variant_kind(F.col("_j")) == "OBJECT"
    typ = variant_text(F.try_variant_get("_j", "$.type", "variant"))
    data = F.try_variant_get("_j", "$.data", "array<variant>")
    parsed = parsed.withColumn("_data", F.when(is_obj, data))
    n_obj = F.size(F.filter("_data", lambda e: variant_kind(e) == "OBJECT"))
    reason = (
        F.when(F.col("_j").isNull() | ~is_obj, F.lit("malformed"))
        .when(typ.isNull() | (typ != "trade"), F.lit("not_trade"))
        .when(F.col("_data").isNull(), F.lit("no_data"))
        .when(n_obj == 0, F.lit("empty"))
    )
    return parsed.withColumn("reason", reason).withColumn(
        "n_ticks", F.when(F.col("reason").isNull(), n_obj).otherwise(F.lit(0))
    )


def _tick_key(t: Column) -> Column:
    return F.encode(variant_text(F.try_variant_get(t, "$.s", "variant")), "UTF-8")


def frame_ticks(frames: DataFrame) -> DataFrame:
    """One keyed record per object tick of every trade frame, at its array position.

    ``key`` is the UTF-8 bytes of the tick's ``s`` when it is a JSON text, else
    null; ``value`` is the whole tick as JSON. Works on streams.
    """
    ok = parse_frames(frames).where(F.col("reason").isNull())
    exploded = ok.select("frame_id", "received_at", F.posexplode("_data").alias("tick_pos", "_t"))
    return exploded.where(variant_kind(F.col("_t")) == "OBJECT").select(
        "frame_id",
        F.col("tick_pos").cast("int").alias("tick_pos"),
        "received_at",
        _tick_key(F.col("_t")).alias("key"),
        F.encode(F.to_json("_t"), "UTF-8").alias("value"),
    )


def frame_rejects(frames: DataFrame) -> DataFrame:
    """Frames that yield no tick, with the reason they were skipped."""
    return (
        parse_frames(frames)
        .where(F.col("reason").isNotNull())
        .select("frame_id", "received_at", "reason")
    )


def frame_stats(frames: DataFrame) -> DataFrame:
    """Per UTC hour and outcome (ok or a reject reason): frames and ticks carried."""
    p = parse_frames(frames).select(
        floor_to("received_at", 3600).alias("hour_start"),
        F.coalesce("reason", F.lit("ok")).alias("outcome"),
        "n_ticks",
    )
    return p.groupBy("hour_start", "outcome").agg(
        F.count(F.lit(1)).alias("frames"), F.sum("n_ticks").cast("long").alias("ticks")
    )


def watchlist_frame_ticks(frames: DataFrame, symbols: DataFrame) -> DataFrame:
    """Frame tick records of watchlist symbols only: the ingest job's output rows."""
    follow = symbols.select(F.encode("symbol", "UTF-8").alias("key")).where("key IS NOT NULL").distinct()
    return frame_ticks(frames).join(follow, "key", "left_semi").select(
        "frame_id", "tick_pos", "received_at", "key", "value"
    )
