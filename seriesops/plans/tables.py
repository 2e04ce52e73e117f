"""Table locations inside a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(path(data_dir, name))


def stream_path(data_dir: str, name: str) -> str:
    """A file-stream source for a table: a glob, which works whether the table is one file or a folder."""
    return path(data_dir, name) + "*"
