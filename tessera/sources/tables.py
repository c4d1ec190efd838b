"""Reading the Parquet tables the jobs start from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table stored as ``<root>/<name>.parquet`` (a file or a folder)."""
    return spark.read.parquet(table_path(root, name))


def stored(df: DataFrame, folder: str) -> DataFrame:
    """Write a table and read it back: it is computed once, and Spark knows its size."""
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)
