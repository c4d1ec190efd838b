"""Making written folders queryable by table name."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tessera.session import shared_dir


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def ensure_database(spark: SparkSession, database: str) -> None:
    """Create the database if absent, its folder on the shared storage rather
    than in the process's working directory."""
    if spark.catalog.databaseExists(database):
        return
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` "
              f"LOCATION '{shared_dir(spark)}/catalog/{database}.db'")


def register_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet",
                   partitioned: bool = False, options: dict[str, str] | None = None) -> str:
    """Create (or re-point) an external catalog table over ``path``.

    ``name`` may be ``database.table``; the database is created if absent.
    Partition folders are discovered with ``recoverPartitions``, without which
    a partitioned table would read as empty.
    """
    if "." in name:
        ensure_database(spark, name.split(".")[0])
    opts = ""
    if options:
        opts = " OPTIONS (" + ", ".join(f"'{k}' '{v}'" for k, v in options.items()) + ")"
    spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")
    spark.sql(f"CREATE TABLE {_quote(name)} USING {fmt}{opts} LOCATION '{path}'")
    if partitioned:
        spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)
    return name


def read_fresh(spark: SparkSession, name: str):
    """Read a catalog table after refreshing its cached metadata and files,
    so the latest commit is seen."""
    spark.catalog.refreshTable(name)
    return spark.table(name)
