"""Topic records to ticks: deduplication, payload decoding and validation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.json import parse_object, utf8, variant_text
from ..schemas import TICK_COLUMNS, TICK_PAYLOAD_DDL

RECORD_ID = ["topic", "partition", "offset"]


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per record: re-read copies share topic, partition and offset.

    Copies are identical in every column, so keeping any one of them is exact.
    Retried sends carry new offsets and stay.
    """
    return records.dropDuplicates(RECORD_ID)


def decode_payload(value) -> "F.Column":
    """Parse a record value with the fixed tick schema (field-level nulls on bad input).

    Null unless the value is exactly one JSON object. ``NaN`` and the like are not numbers.
    """
    return parse_object(utf8(value), f"struct<{TICK_PAYLOAD_DDL}>")


def decode_ticks(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Flatten records into tick rows.

    ``symbol`` is the record key as text and ``ticker`` the payload's ``s``; the two
    may differ. A missing field, JSON null or a value of the wrong JSON type
    (quoted number, fractional trade time, non-text symbol) gives null for that
    field only; undecodable values give four nulls. No record is dropped.
    The payload is parsed once into a struct column and the fields are read from
    it. Works on streaming input.
    """
    parsed = records.select(
        "partition",
        "offset",
        utf8("key").alias("symbol"),
        decode_payload("value").alias("_d"),
        "timestamp",
        *keep,
    )
    return parsed.select(
        "partition",
        "offset",
        "symbol",
        F.col("_d.p").alias("price"),
        F.col("_d.v").alias("volume"),
        F.col("_d.t").alias("unix_timestamp"),
        variant_text(F.col("_d.s")).alias("ticker"),
        "timestamp",
        *keep,
    )


def tick_table(records: DataFrame) -> DataFrame:
    """Distinct records decoded into the tick table columns."""
    return decode_ticks(distinct_records(records)).select(*TICK_COLUMNS)


def missing_fields() -> "F.Column":
    """Names of the payload fields that decoded ticks lack, in the order s, p, t, v."""
    columns = {"s": "ticker", "p": "price", "t": "unix_timestamp", "v": "volume"}
    names = F.array(*[F.when(F.col(column).isNull(), F.lit(name)) for name, column in columns.items()])
    return F.filter(names, lambda x: x.isNotNull())


def quarantine(records: DataFrame) -> DataFrame:
    """Records whose payload lacks a usable symbol, price, trade time or volume.

    ``missing`` names the failed payload fields in the order s, p, t, v. Re-read copies
    are removed among the records found, so the others never move.
    """
    ticks = decode_ticks(records, keep=("topic", "value"))
    missing = missing_fields()
    # A plain filter would move down to the scan and parse every payload once per field.
    bad = ticks.select(
        *RECORD_ID, F.col("symbol").alias("key"), "value", F.explode(F.when(F.size(missing) > 0, F.array(missing))).alias("missing")
    )
    return distinct_records(bad).select("partition", "offset", "key", utf8("value").alias("value"), "missing")


def key_ticker_mismatch(ticks: DataFrame) -> DataFrame:
    """Ticks whose record key and payload symbol disagree (exactly one null counts)."""
    return ticks.where(~F.col("symbol").eqNullSafe(F.col("ticker"))).select(
        "partition", "offset", "symbol", "ticker"
    )
