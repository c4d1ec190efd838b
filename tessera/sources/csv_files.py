"""Reading a folder of headed CSV files whose columns differ.

Spark's CSV reader applies one header to every file of a read, which would
silently misalign files whose columns are in another order.  The files are
therefore grouped by their header line (only the first line of each file is
read for that, in parallel on the executors), each group is read with its own
column names, and the groups are stacked by column name; a column a file lacks
is null there.  Every value is kept as text.  Several tasks share a large file,
unless a quoted field in it may hold a line break.  Only the file list and the
header lines pass through the driver.
"""

from __future__ import annotations

import csv
import io
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def list_files(spark: SparkSession, folder: str, suffix: str = ".csv") -> list[str]:
    """Paths of the files directly in ``folder`` whose name ends with
    ``suffix``, in name order."""
    fs, base = _fs(spark, folder)
    names = [s.getPath().toString() for s in fs.listStatus(base)
             if s.isFile() and s.getPath().getName().endswith(suffix)]
    return sorted(names)


def read_header(spark: SparkSession, path: str, encoding: str = "utf-8") -> list[str]:
    """Column names from the first line of one file."""
    fs, hpath = _fs(spark, path)
    stream = fs.open(hpath)
    try:
        jvm = spark.sparkContext._jvm
        reader = jvm.java.io.BufferedReader(
            jvm.java.io.InputStreamReader(stream, encoding))
        line = reader.readLine() or ""
    finally:
        stream.close()
    return next(csv.reader(io.StringIO(line.lstrip("﻿"))), [])


def _first_line_arrow(path: str) -> str | None:
    """First line of a file through Arrow's file systems (local, HDFS, S3
    where configured); None when the scheme is not available there."""
    try:
        from pyarrow import fs as pafs
    except ImportError:
        return None
    try:
        filesystem, inner = pafs.FileSystem.from_uri(path)
    except Exception:
        if path.startswith("file:"):
            filesystem, inner = pafs.LocalFileSystem(), path.split(":", 1)[1]
        else:
            return None
    try:
        with filesystem.open_input_stream(inner) as stream:
            head = b""
            while b"\n" not in head:
                chunk = stream.read(1 << 16)
                if not chunk:
                    break
                head += chunk
    except Exception:
        return None
    return head.split(b"\n", 1)[0].rstrip(b"\r").decode("utf-8", errors="replace")


def read_headers(spark: SparkSession, paths: list[str]) -> dict[str, list[str]]:
    """Header columns of many files, read in parallel on the executors (one
    short read per file); a file Arrow cannot open is read on the driver."""
    from tessera.session import ship_package

    if not paths:
        return {}
    ship_package(spark)
    listing = spark.createDataFrame([(p,) for p in paths], "path string")
    listing = listing.repartition(max(1, min(len(paths), spark.sparkContext.defaultParallelism * 4)))

    def heads(frames):
        import pandas as pd
        for frame in frames:
            yield pd.DataFrame({"path": frame["path"],
                                "line": [_first_line_arrow(p) for p in frame["path"]]})

    lines = {r.path: r.line for r in listing.mapInPandas(heads, "path string, line string")
             .collect()}
    out = {}
    for path in paths:
        line = lines.get(path)
        if line is None:
            out[path] = read_header(spark, path)
        else:
            out[path] = next(csv.reader(io.StringIO(line.lstrip("\ufeff"))), [])
    return out


# Where a row stands; names that a CSV header is unlikely to hold.
POSITION = ["__source_file", "__split_start", "__split_row"]


def plain(name: str) -> Column:
    """A field of a row's ``_metadata`` that names its file, without URL escapes."""
    return F.url_decode(F.replace(F.col(f"_metadata.{name}"), F.lit("+"), F.lit("%2B")))


def unsplittable_files(spark: SparkSession, paths: list[str]) -> set[str]:
    """Those of ``paths`` that must be read whole, because a quoted field may hold a
    line break.

    Where such a field begins, a line has an odd number of quotes.  So has a line
    with a stray quote; its file is read whole as well, which is slower but right.
    The same goes for files with lines of white space only, which a reader of
    single lines would skip.  The lines are counted where they are read.
    """
    line = F.col("value")
    quotes = F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"'), F.lit("")))
    whole = (quotes % 2 == 1) | line.rlike(r"^[\x00-\x20]+$")
    files = spark.read.text(paths).where(whole).select(plain("file_path").alias("path")).distinct()
    return {r.path for r in files.collect()}


def scan_parts(spark: SparkSession, paths: list[str], schema: StructType, **options: str) -> list[DataFrame]:
    """One scan of the headed files that several tasks can share, and one of those
    that each need a task of their own."""
    whole = unsplittable_files(spark, paths) if ascii_quotes(options.get("encoding", "utf-8")) else set(paths)
    parts = [("false", [p for p in paths if p not in whole]), ("true", [p for p in paths if p in whole])]
    return [spark.read.schema(schema).options(header="true", enforceSchema="true", escape='"', multiLine=multi_line, **options)
            .csv(part) for multi_line, part in parts if part]


def ascii_quotes(encoding: str) -> bool:
    """Whether quotes and line breaks are single bytes, as in ASCII."""
    return '"\n'.encode(encoding) == b'"\n'


def csv_folder_scan(spark: SparkSession, folder: str, suffix: str = ".csv") -> DataFrame:
    """All rows of all ``suffix`` files in ``folder``, aligned by column name.

    The last three columns, ``POSITION``, are the file name, the start of the
    file split and a number that increases within a split; together they give
    each row's position in file-name and file order.
    """
    groups: dict[tuple[str, ...], list[str]] = {}
    paths = list_files(spark, folder, suffix)
    for path, header in read_headers(spark, paths).items():
        if header:
            groups.setdefault(tuple(header), []).append(path)
    frames = []
    for header, paths in groups.items():
        schema = StructType([StructField(n, StringType()) for n in header])
        frames += [part.select("*", plain("file_name").alias(POSITION[0]),
                               F.col("_metadata.file_block_start").alias(POSITION[1]),
                               F.monotonically_increasing_id().alias(POSITION[2]))
                   for part in scan_parts(spark, paths, schema)]
    if not frames:
        return spark.createDataFrame([], f"`{POSITION[0]}` string, `{POSITION[1]}` long, `{POSITION[2]}` long")
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    first_seen: list[str] = []
    for header in groups:
        first_seen.extend(c for c in header if c not in first_seen)
    return out.select(*["`" + c.replace("`", "``") + "`" for c in first_seen], *POSITION)


def ordinal_csv_scan(spark: SparkSession, path: str, fields: dict[int, str],
                     encoding: str = "utf-8") -> DataFrame:
    """Headed, quoted CSV read by field position: ``fields`` maps 0-based
    positions to output names, every value stays text and nulls become ''.
    The header line is skipped, not used for names, so files whose header
    spelling varies still line up.  ``path`` is a file or a folder of files."""
    schema = (spark.read.options(header="true", escape='"', encoding=encoding, multiLine="true").csv(path)).schema
    files = [r.path for r in spark.read.format("binaryFile").load(path).select("path").collect()]
    parts = [part.select(*[F.coalesce(F.col(f"`{schema[i].name}`"), F.lit("")).alias(name)
                           for i, name in sorted(fields.items())])
             for part in scan_parts(spark, files, schema, encoding=encoding)]
    return reduce(DataFrame.unionAll, parts)
