"""Session settings and the shared working folder used by jobs that write.

Every job that writes intermediate or output tables takes its folder from the
cluster's ``spark.checkpoint.dir`` setting, so that it lives on shared storage
that survives the loss of an executor.  Only a local session without that
setting gets a private folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a job of this library expects; each one is applied only when the
# session does not already carry a value of its own.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(
    app_name: str = "tessera",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with adaptive execution and UTC time."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        **RECOMMENDED_CONF,
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    On a local session without ``spark.checkpoint.dir`` a private folder is
    made and registered as the checkpoint folder; a cluster session without
    the setting is an error, because a machine-local folder would not survive
    the loss of the machine.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir")
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder before running jobs"
        )
    root = tempfile.mkdtemp(prefix="tessera-")
    sc.setCheckpointDir(root)
    return (sc.getCheckpointDir() or root).rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def with_dynamic_overwrite(spark: SparkSession):
    """Context manager: dynamic partition overwrite for the writes inside it."""
    return _ConfScope(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic")


def with_small_batches(spark: SparkSession, rows: int):
    """Context manager: Python steps run inside it get at most ``rows`` rows at a time.  For
    rows that hold whole files, so that a worker keeps a few in memory, not thousands."""
    return _ConfScope(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))


def with_single_row_batches(spark: SparkSession):
    """Context manager: Python steps run inside it get one row at a time."""
    return with_small_batches(spark, 1)


class _ConfScope:
    def __init__(self, spark: SparkSession, key: str, value: str):
        self.spark, self.key, self.value = spark, key, value
        self.previous: str | None = None

    def __enter__(self):
        self.previous = self.spark.conf.get(self.key, None)
        self.spark.conf.set(self.key, self.value)
        return self

    def __exit__(self, *exc):
        if self.previous is None:
            self.spark.conf.unset(self.key)
        else:
            self.spark.conf.set(self.key, self.previous)
        return False


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of every executor.

    Steps that run Python on executors (pandas UDFs, ``mapInPandas``, Python
    data sources) call this first.  Where the package is installed on the
    cluster nothing is needed; otherwise a zip of it is built once per
    application beside the driver, which serves it to them (``addPyFile``).
    """
    import os
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    local_dir = tempfile.mkdtemp(prefix="tessera-pkg-")
    archive = os.path.join(local_dir, "tessera.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _dirs, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(app)
