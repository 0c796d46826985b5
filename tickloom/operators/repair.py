"""Putting a trade topic in order: usable records only, right keys, no retries, one partition per symbol in time order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.positional import sorted_positions
from .decode import decode_ticks, distinct_records, missing_fields


def checked_records(records: DataFrame) -> DataFrame:
    """Distinct records with ``new_key``, the symbol of the payload, and ``missing``, the payload fields that lack."""
    ticks = decode_ticks(distinct_records(records), keep=("key", "value"))
    return ticks.select(
        "partition", "offset", "key", "value", "timestamp", F.encode("ticker", "UTF-8").alias("new_key"), missing_fields().alias("missing")
    )


def repaired_records(checked: DataFrame, partitions: int) -> DataFrame:
    """Usable records at their new places, next to ``source_partition`` and ``source_offset``.

    Of records with equal symbol and value the first sent one stays. Each symbol goes to one of
    ``partitions``, where offsets count up from 0 in time order.
    """
    sent = F.struct("timestamp", F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"))
    first = (
        checked.where(F.size("missing") == 0)
        .groupBy(F.col("new_key").alias("key"), "value").agg(F.min(sent).alias("sent"))
        .select("sent.*", "key", "value", F.pmod(F.xxhash64("key"), F.lit(partitions)).cast("int").alias("partition"))
    )
    placed = sorted_positions(first, ["partition"], ["timestamp", "source_partition", "source_offset"], "offset")
    return placed.select("source_partition", "source_offset", "key", "value", "timestamp", "partition", "offset")
