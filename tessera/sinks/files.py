"""File outputs: headed CSV folders, single named CSV files and copies."""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

# Options that write text values exactly: no trimming, quotes doubled rather
# than backslash-escaped, empty strings kept distinct from nulls.
EXACT_CSV = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quote": '"',
    "escape": '"',
    "emptyValue": '""',
}


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def write_csv_folder(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with a headed CSV folder written in parallel."""
    df.write.mode("overwrite").options(**EXACT_CSV).csv(path)


def write_single_csv(df: DataFrame, path: str,
                     order_by: Sequence[Column | str] | None = None) -> str:
    """Write ``df`` as one headed CSV file at ``path``, replacing an earlier file.

    On a file system that is mounted on every machine (``file:`` paths), tasks
    write parts of the file beside the target and then copy each part to its place
    in the whole, so no task handles all rows.  Other stores can't be written at a
    position; there the file is written by a single task.  The finished file is
    moved into place.  For large tables there, use ``write_csv_folder``.
    """
    spark = df.sparkSession
    staging = f"{path}-{uuid.uuid4().hex[:12]}.writing"
    staged = df.orderBy(*order_by) if order_by else df
    fs, folder = _fs(spark, staging)
    target = _fs(spark, path)[1]
    if fs.getUri().getScheme() == "file":
        staged.write.options(**{**EXACT_CSV, "header": "false"}).csv(f"{staging}/rows")
        spark.createDataFrame([], df.schema).coalesce(1).write.options(**EXACT_CSV).csv(f"{staging}/header")
        whole = _joined(spark, [*_parts(spark, f"{staging}/header"), *_parts(spark, f"{staging}/rows")],
                        f"{staging}/whole")
        old = target.toUri().getPath()
        if os.path.exists(f"{os.path.dirname(old)}/.{os.path.basename(old)}.crc"):
            # an empty checksum file, which readers ignore, takes the place of the earlier file's
            open(f"{os.path.dirname(whole.toUri().getPath())}/.whole.crc", "wb").close()
    else:
        staged.coalesce(1).write.options(**EXACT_CSV).csv(staging)
        produced = _parts(spark, staging)
        if len(produced) != 1:
            raise RuntimeError(f"expected one CSV part for {path}, found {len(produced)}")
        whole = produced[0].getPath()
    jvm = spark.sparkContext._jvm
    renames = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    replace = spark.sparkContext._gateway.new_array(renames, 1)
    replace[0] = renames.OVERWRITE
    qualified = fs.makeQualified(folder)
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        qualified.toUri(), spark.sparkContext._jsc.hadoopConfiguration()).rename(
        fs.makeQualified(whole), fs.makeQualified(target), replace)
    fs.delete(folder, True)
    return target.toString()


def _parts(spark: SparkSession, folder: str) -> list:
    """The files that Spark's tasks wrote into ``folder``, in the order of the rows."""
    fs, base = _fs(spark, folder)
    found = [s for s in fs.listStatus(base) if s.getPath().getName().startswith("part-")]
    return sorted(found, key=lambda s: (len(s.getPath().getName()), s.getPath().getName()))


def _joined(spark: SparkSession, parts: list, path: str):
    """One file at ``path`` of the bytes of all ``parts``, each copied by its own task."""
    whole = _fs(spark, path)[1]
    local = whole.toUri().getPath()
    pieces, size = [], 0
    for part in parts:
        if part.getLen():
            pieces.append((part.getPath().toUri().getPath(), size))
            size += part.getLen()
    with open(local, "wb") as out:
        out.truncate(size)

    def copy(piece) -> None:
        import shutil

        source, start = piece
        with open(source, "rb") as rows, open(local, "r+b") as out:
            out.seek(start)
            shutil.copyfileobj(rows, out, 1 << 20)

    if pieces:
        spark.sparkContext.parallelize(pieces, len(pieces)).foreach(copy)
    return whole


def copy_file(spark: SparkSession, source: str, target: str) -> str:
    """Copy one file to another file system location (e.g. object storage),
    replacing an existing copy."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    src_fs, src = _fs(spark, source)
    dst_fs, dst = _fs(spark, target)
    if not jvm.org.apache.hadoop.fs.FileUtil.copy(src_fs, src, dst_fs, dst, False, True, conf):
        raise RuntimeError(f"copy of {source} to {target} failed")
    return dst.toString()
