"""Reading a stored table as a stream of appended rows."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tessera.sources.tables import table_path


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def table_stream(spark: SparkSession, root: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of table ``name`` below ``root``: a folder of Parquet
    files (each new file is new input) or a single ``<name>.parquet`` file.
    The schema is taken from the stored files' footers."""
    path = table_path(root, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(root)


def folder_stream(spark: SparkSession, folder: str, schema,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream every Parquet file that lands in ``folder``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def topic_stream(spark: SparkSession, topic: str, *, bootstrap_servers: str | None = None,
                 folder: str | None = None, starting_offsets: str = "latest",
                 options: dict[str, str] | None = None) -> DataFrame:
    """Messages of a topic as a stream of UTF-8 ``value`` text (plus offsets).

    With ``bootstrap_servers`` this reads Kafka (the connector jar must be on
    the classpath; broker errors are left to the connector's retry policy).
    With ``folder`` it reads the Parquet topic folders written by the relay's
    offline topic sink, which carry the same ``key`` and ``value`` columns.
    """
    if bootstrap_servers:
        reader = (spark.readStream.format("kafka")
                  .option("kafka.bootstrap.servers", bootstrap_servers)
                  .option("subscribe", topic).option("startingOffsets", starting_offsets))
        for key, value in (options or {}).items():
            reader = reader.option(key, value)
        return reader.load().selectExpr("CAST(key AS STRING) AS key",
                                        "CAST(value AS STRING) AS value",
                                        "partition", "offset", "timestamp")
    if folder is None:
        raise ValueError("give bootstrap_servers or folder")
    schema = "key string, value string, batch_id long"
    return spark.readStream.schema(schema).parquet(f"{folder.rstrip('/')}")
