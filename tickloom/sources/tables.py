"""Parquet tables in a folder, one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


def stream_path(tables_dir: str, name: str) -> str:
    """Where a file stream finds table ``name``, be it a plain file or a folder of part files.

    It is a pattern that matches the table alone, since Spark streams a plain file only through a pattern.
    """
    return f"{tables_dir.rstrip('/')}/{name}.{{parquet}}"


def stream(spark: SparkSession, tables_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read table ``name`` of ``tables_dir`` as a file stream.

    The table is a plain file or a folder of part files; new part files join the stream.
    """
    reader = spark.readStream.schema(load(spark, tables_dir, name).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    return reader.parquet(stream_path(tables_dir, name))


def stream_folder(spark: SparkSession, folder: str, like: DataFrame, max_files: int | None = None) -> DataFrame:
    """Read every parquet file arriving in ``folder`` as a stream with ``like``'s schema."""
    reader = spark.readStream.schema(like.schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    return reader.parquet(folder)
