"""Series as headed CSV files: header ``,Price,Volume`` with the position first."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.positional import dense_positions

CSV_TEXT_SCHEMA = "_c0 string, Price string, Volume string, symbol string"


def write_series_csv(series: DataFrame, path: str) -> None:
    """Write one headed CSV folder per symbol (``symbol=<name>/``), rows in position order.

    Positions are dealt out in ranges, so a long series fills several files, which
    follow each other by name.
    Values are written as text that parses back to exactly the stored doubles; a
    null volume is an empty field.
    """
    ordered = series.repartitionByRange("symbol", "idx").sortWithinPartitions("symbol", "idx")
    out = ordered.select(
        "symbol",
        F.col("idx").cast("string").alias(""),
        F.col("price").cast("string").alias("Price"),
        F.col("volume").cast("string").alias("Volume"),
    )
    (
        out.write.mode("errorifexists")
        .partitionBy("symbol")
        .option("header", "true")
        .option("emptyValue", "")
        .csv(path)
    )


def read_series_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read series CSV folders back with every value as text (empty fields as null)."""
    return (
        spark.read.schema(CSV_TEXT_SCHEMA)
        .option("header", "true")
        .csv(path)
        .select("symbol", "_c0", "Price", "Volume")
    )


def read_series_lines(spark: SparkSession, path: str) -> DataFrame:
    """The data lines of series CSV folders as text, with ``line_no``: their number within the symbol, from 0.

    A symbol's files follow each other by name and are read top to bottom. Spark reads long
    files in blocks; each block is numbered on its own and moved on by the lines of the blocks before it.
    """
    lines = (
        spark.read.schema(CSV_TEXT_SCHEMA).option("header", "true").csv(path)
        .select("symbol", "_c0", "Price", "Volume", F.col("_metadata.file_name").alias("_file"),
                F.col("_metadata.file_block_start").alias("_start"), F.monotonically_increasing_id().alias("_row"))
    )
    block = F.struct("_file", "_start")
    return dense_positions(lines, ["symbol"], [F.col("_row")], block, "line_no").drop("_file", "_start", "_row")


def stream_series_csv(spark: SparkSession, folder: str, max_files: int | None = 1) -> DataFrame:
    """Headed series CSV files arriving in ``folder`` as a stream of all-text rows.

    The header of the first file names the columns (a blank first name becomes
    ``_c0``); ``max_files`` paces the stream file by file.
    """
    first = spark.read.option("header", "true").csv(folder)
    reader = spark.readStream.schema(first.schema).option("header", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    return reader.csv(folder)
