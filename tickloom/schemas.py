"""Schemas of the tables the engine reads and writes."""

from pyspark.sql import types as T

# Kafka source record layout, used for both topics and for folder dumps of them.
RECORD = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Fixed payload schema of a trade tick: symbol, price, trade time (epoch ms), volume.
# The symbol is read as a variant so that only a JSON text counts as a symbol. ``seal`` serves the parser.
TICK_PAYLOAD_DDL = "s variant, p double, t long, v double, seal string"

FRAME = T.StructType(
    [
        T.StructField("frame_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

TICK_COLUMNS = [
    "partition",
    "offset",
    "symbol",
    "price",
    "volume",
    "unix_timestamp",
    "ticker",
    "timestamp",
]

BAR_COLUMNS = ["symbol", "window", "open", "high", "low", "close", "volume"]

SERIES_COLUMNS = ["symbol", "idx", "day", "price", "volume"]

SPEC_COLUMNS = [
    "symbol",
    "spec_id",
    "kind",
    "start_idx",
    "day_end",
    "duration",
    "magnitude",
    "recovery",
    "vol_mult",
]

LABEL_COLUMNS = ["symbol", "spec_id", "kind", "type", "start_idx", "end_idx"]
