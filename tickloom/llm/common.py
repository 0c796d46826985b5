"""Helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.session import stored


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder, so later steps do not recompute it."""
    return df.checkpoint()


def without_ids(docs: DataFrame, ids: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Rows of ``docs`` whose id is not in the single column of ``ids``; a null id matches null."""
    gone = ids.select(F.col(ids.columns[0]).alias("_gone_id")).distinct()
    return docs.join(gone, docs[id_col].eqNullSafe(gone["_gone_id"]), "left_anti")


def text_sample(rows: DataFrame, size: int, label_col: str) -> DataFrame:
    """``size`` rows of ``text`` and a label, those with the smallest text hashes; fewer if there are fewer.

    Rows of one text and label count once, so a text with many copies weighs no more
    than others, and the same rows come out on every run.
    """
    hashed = rows.select(F.xxhash64("text").alias("_hash"), "text", label_col)
    chosen = hashed.select("_hash", label_col).distinct().orderBy("_hash", label_col).limit(size)
    return (
        hashed.join(F.broadcast(chosen), ["_hash", label_col])
        .groupBy("_hash", label_col)
        .agg(F.min("text").alias("text"))
        .select("text", label_col)
    )
