"""Writing records to a topic, or to a folder in the topic's record layout."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import RECORD

# Offsets of records written to a folder: a record's sequence within its frame
# is packed under its frame id, so offsets grow in send order.
SEQ_BITS = 20


def to_record_layout(
    df: DataFrame,
    topic: str,
    partitions: int,
    time: Column,
    order: Column,
    unique_order: bool = True,
) -> DataFrame:
    """Records in the Kafka source layout from rows holding ``key`` and ``value``.

    The partition is a hash of the key (null keys go to partition 0). Offsets
    count up in send order within a partition. ``order`` is each record's send
    sequence; when it is unique across the whole output (``unique_order``) it is
    the offset itself. Otherwise it is unique only per key (a position within a
    series), and the keys sharing a partition are interleaved:
    ``offset = order * keys_in_partition + rank_of_key``. The key ranks come from
    the small table of distinct keys.
    """
    part = F.when(F.col("key").isNull(), F.lit(0)).otherwise(
        F.pmod(F.xxhash64("key"), F.lit(partitions))
    ).cast("int")
    staged = df.withColumn("partition", part).withColumn("_seq", order.cast("long"))
    if unique_order:
        offset = F.col("_seq")
    else:
        keys = staged.select("partition", "key").distinct()
        w = Window.partitionBy("partition").orderBy("key")
        keys = keys.withColumn("_rank", (F.row_number().over(w) - 1).cast("long")).withColumn(
            "_nkeys", F.count(F.lit(1)).over(Window.partitionBy("partition")).cast("long")
        )
        staged = staged.join(
            keys.withColumnRenamed("partition", "_p").withColumnRenamed("key", "_k"),
            (F.col("partition") == F.col("_p")) & F.col("key").eqNullSafe(F.col("_k")),
        )
        offset = F.col("_seq") * F.col("_nkeys") + F.col("_rank")
    return staged.select(
        "key",
        "value",
        F.lit(topic).alias("topic"),
        "partition",
        offset.alias("offset"),
        time.alias("timestamp"),
        F.lit(0).alias("timestampType"),
    ).select(*RECORD.fieldNames())


def write_records(df: DataFrame, target: str, topic: str, fmt: str = "parquet", options: dict | None = None) -> None:
    """Append records to a Kafka topic (``fmt="kafka"``, ``target`` = bootstrap servers)
    or to a parquet folder in the record layout."""
    if fmt == "kafka":
        w = df.select("key", "value").write.format("kafka").option("kafka.bootstrap.servers", target).option("topic", topic)
        for k, v in (options or {}).items():
            w = w.option(k, v)
        w.save()
        return
    df.write.mode("append").parquet(target)
