"""Ordered computations over long per-key sequences without one task per key.

A window partitioned only by symbol puts a hot symbol into one task. These helpers
cut each key's sequence into chunks, work inside ``(key, chunk)`` partitions and
carry what crosses chunk borders through small per-chunk tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK = 1 << 16


def dense_positions(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    chunk: Column,
    out: str = "idx",
    chunk_columns=None,
) -> DataFrame:
    """Number rows 0, 1, 2, ... per key in ``order``.

    ``chunk`` must be monotone in ``order`` within a key (for example an hour bucket
    of the time that leads the order). Rows are numbered inside ``(key, chunk)``;
    each chunk then gets the running count of the chunks before it.
    ``chunk_columns``, given the per-chunk table (keys, ``_chunk``), may add
    columns that every row of the chunk receives through the same join.
    """
    keys = list(keys)
    staged = df.withColumn("_chunk", chunk)
    counts = staged.groupBy(*keys, "_chunk").agg(F.count(F.lit(1)).alias("_n"))
    w_chunks = (
        Window.partitionBy(*keys)
        .orderBy("_chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = counts.withColumn(
        "_base", F.coalesce(F.sum("_n").over(w_chunks), F.lit(0)).cast("long")
    ).drop("_n")
    if chunk_columns is not None:
        offsets = chunk_columns(offsets)
    w_rows = Window.partitionBy(*keys, "_chunk").orderBy(*order)
    numbered = staged.withColumn("_rn", F.row_number().over(w_rows))
    return (
        numbered.join(offsets, [*keys, "_chunk"])
        .withColumn(out, (F.col("_base") + F.col("_rn") - 1).cast("long"))
        .drop("_chunk", "_base", "_rn")
    )


def sorted_positions(df: DataFrame, keys: Sequence[str], order: Sequence[str], out: str) -> DataFrame:
    """Number rows 0, 1, 2, ... per key in ``order``, whatever a key's share of the rows.

    Rows are sorted over all tasks by ranges of equal size and kept in the shared checkpoint
    folder. A small table of how many rows each key has per range turns places into numbers.
    Keys must not be null.
    """
    placed = (
        df.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)
        .withColumn("_at", F.monotonically_increasing_id())  # the range in the upper bits, the row below
        .checkpoint()
        .withColumn("_range", F.shiftright("_at", 33))
    )
    along = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy(*keys, "_range").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n")).select(
        *keys, "_range", (F.coalesce(F.sum("_n").over(along), F.lit(0)) - F.col("_first")).alias("_shift")
    )
    return placed.join(parts, [*keys, "_range"]).withColumn(out, F.col("_at") + F.col("_shift")).drop("_at", "_range", "_shift")


def running_sum(
    df: DataFrame,
    keys: Sequence[str],
    pos: str,
    value: Column,
    out: str,
    chunk_size: int = DEFAULT_CHUNK,
) -> DataFrame:
    """Inclusive running sum of ``value`` per key in ascending ``pos``."""
    keys = list(keys)
    staged = df.withColumn("_chunk", F.floor(F.col(pos) / chunk_size)).withColumn(
        "_v", value
    )
    totals = staged.groupBy(*keys, "_chunk").agg(F.sum("_v").alias("_t"))
    w_chunks = (
        Window.partitionBy(*keys)
        .orderBy("_chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bases = totals.withColumn(
        "_base", F.coalesce(F.sum("_t").over(w_chunks), F.lit(0.0))
    ).drop("_t")
    w = (
        Window.partitionBy(*keys, "_chunk")
        .orderBy(pos)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        staged.withColumn("_in", F.sum("_v").over(w))
        .join(bases, [*keys, "_chunk"])
        .withColumn(out, F.col("_base") + F.col("_in"))
        .drop("_chunk", "_v", "_in", "_base")
    )


def with_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    pos: str,
    columns: Sequence[str],
    before: int,
    after: int,
    chunk_size: int = DEFAULT_CHUNK,
) -> DataFrame:
    """Stage ``df`` so that windows over ``[pos - before, pos + after]`` rows work per chunk.

    Returns rows partitioned by ``(keys, _chunk)`` where each chunk also holds
    ghost copies of the ``before`` rows ahead of it and the ``after`` rows behind
    it (``_ghost`` true). Compute row windows over
    ``Window.partitionBy(*keys, "_chunk").orderBy(pos)`` and then drop ghosts.
    ``chunk_size`` must exceed ``before`` and ``after``.
    """
    if chunk_size <= max(before, after):
        raise ValueError("chunk_size must exceed the window reach")
    keys = list(keys)
    base = df.select(*keys, pos, *columns)
    home = F.floor(F.col(pos) / chunk_size)
    offs = F.col(pos) - home * chunk_size
    copies = F.array(
        F.struct(home.alias("c"), F.lit(False).alias("g")),
        F.when(
            offs >= chunk_size - before, F.struct((home + 1).alias("c"), F.lit(True).alias("g"))
        ),
        F.when(offs < after, F.struct((home - 1).alias("c"), F.lit(True).alias("g"))),
    )
    return (
        base.withColumn("_cp", F.explode(F.filter(copies, lambda x: x.isNotNull())))
        .withColumn("_chunk", F.col("_cp.c"))
        .withColumn("_ghost", F.col("_cp.g"))
        .drop("_cp")
    )


def previous_row(
    df: DataFrame,
    keys: Sequence[str],
    pos: str,
    value: str,
    out: str,
    chunk_size: int = DEFAULT_CHUNK,
) -> DataFrame:
    """Attach ``value`` of the row at ``pos - 1`` of the same key (null if absent)."""
    keys = list(keys)
    other = [c for c in df.columns if c not in (*keys, pos)]
    staged = with_neighbours(df, keys, pos, other, before=1, after=0, chunk_size=chunk_size)
    w = Window.partitionBy(*keys, "_chunk").orderBy(pos)
    prev_pos = F.lag(pos).over(w)
    prev_val = F.lag(value).over(w)
    return (
        staged.withColumn(
            out, F.when(prev_pos == F.col(pos) - 1, prev_val)
        )
        .where(~F.col("_ghost"))
        .drop("_chunk", "_ghost")
    )
