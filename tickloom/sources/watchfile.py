"""The watchlist file: headerless ``display name, feed symbol`` text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_watch_file(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a watchlist text file as (line_no, line).

    Line numbers are ordinals from 1 in file order; they are dense for a file
    read as one split, which a watchlist (a short, fixed list) always is.
    """
    return spark.read.option("lineSep", "\n").text(path).select(
        (F.monotonically_increasing_id() + 1).alias("line_no"), F.col("value").alias("line")
    )
