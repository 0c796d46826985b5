"""Exact deduplication of whole texts with a separate path for very frequent texts.

Texts are compared by SHA-256. A Misra-Gries summary (``freqItems``) names every
digest that may hold more than ``support`` of all rows. Those digests are counted
exactly, and since there are at most ``1 / support`` of them, their groups are
broadcast: their rows never enter the shuffle. All other digests, none of them
frequent, are grouped by an ordinary shuffle of ids and digests, without texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.common import checkpointed


def _digest(text_col: str):
    return F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256)


def copy_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", support: float = 0.002
) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, digest``.

    Equal texts form a group; null counts as the empty text. The largest id of a
    group stays. Rows that repeat both id and text get the same answer and each
    count in ``group_size``. A null id stays only if its whole group has none.
    An empty table gives an empty result.
    """
    rows = checkpointed(docs.select(F.col(id_col).alias("doc_id"), _digest(text_col).alias("digest")))
    size, keep = F.count(F.lit(1)).alias("group_size"), F.max("doc_id").alias("keep_id")
    suspects = rows.stat.freqItems(["digest"], support).select(F.explode("digest_freqItems").alias("digest"))
    frequent = F.broadcast(
        rows.join(F.broadcast(suspects), "digest", "left_semi")
        .groupBy("digest")
        .agg(size, keep)
        .where(F.col("group_size") > 1)
    )
    same = Window.partitionBy("digest")
    rest = rows.join(frequent.select("digest"), "digest", "left_anti").select(
        "*", F.count(F.lit(1)).over(same).alias("group_size"), F.max("doc_id").over(same).alias("keep_id")
    )
    return (
        rows.join(frequent, "digest")
        .unionByName(rest)
        .select(
            "doc_id",
            "keep_id",
            "group_size",
            F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            "digest",
        )
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows of ``docs`` with all columns, one for each different text.

    Where the row that stays is itself repeated (same id, same text), one of the
    repeats is returned.
    """
    groups = checkpointed(
        copy_groups(docs, id_col, text_col)
        .where("group_size > 1")
        .groupBy(F.col("doc_id").alias("_id"), F.col("digest").alias("_digest"), F.col("kept").alias("_kept"))
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    dropped = groups.where("not _kept")
    repeated = groups.where("_kept and _rows > 1")

    def matches(some: DataFrame):
        return docs[id_col].eqNullSafe(some["_id"]) & (_digest(text_col) == some["_digest"])

    once = docs.join(dropped.unionByName(repeated), matches(groups), "left_anti")
    one_of_each = docs.join(repeated, matches(groups), "left_semi").dropDuplicates([id_col, text_col])
    return once.unionByName(one_of_each)
