"""Posting JSON records to an HTTP endpoint from the executors.

Records are serialised on the JVM side (``to_json``), grouped into bounded
batches inside each partition and posted from that partition's task, so no
record passes through the driver.  A retried task posts its batches again:
delivery is at least once.

Besides ``http://`` and ``https://`` endpoints, a folder in shared storage
stores each batch body as a file named by its content digest (so a repeated
delivery overwrites itself) and answers 200; it serves offline runs and tests.
"""

from __future__ import annotations

import hashlib
import urllib.error
import urllib.request
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import ship_package
from tessera.sinks.objects import write_object

RESULT_SCHEMA = "partition int, batch int, rows bigint, status int, body_digest string"


def post_body(url: str, body: bytes, timeout: float = 30.0) -> int:
    """POST one JSON body and return the response status (0 when the
    endpoint cannot be reached)."""
    if not url.startswith(("http://", "https://")):
        write_object(url, hashlib.sha256(body).hexdigest() + ".json", body)
        return 200
    req = urllib.request.Request(url, data=body, method="POST",
                                 headers={"Content-Type": "application/json"})
    try:
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            return int(resp.status)
    except urllib.error.HTTPError as err:
        return int(err.code)
    except (urllib.error.URLError, OSError):
        return 0


def json_array(lines: list[str]) -> bytes:
    return ("[" + ",".join(lines) + "]").encode("utf-8")


def post_json_batches(df: DataFrame, url: str, batch_size: int = 500,
                      timeout: float = 30.0) -> DataFrame:
    """Post ``df``'s rows as JSON arrays of at most ``batch_size`` objects.
    Returns one row per posted batch: partition, batch number, rows, status
    and the body's digest."""
    if batch_size < 1:
        raise ValueError("batch_size must be positive")
    ship_package(df.sparkSession)
    lines = df.select(F.to_json(F.struct(*df.columns)).alias("json"),
                      F.spark_partition_id().alias("pid"))

    def post(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pending: list[str] = []
        pid, batch, out = -1, 0, []

        def flush():
            nonlocal batch, pending
            body = json_array(pending)
            out.append((pid, batch, len(pending), post_body(url, body, timeout),
                        hashlib.sha256(body).hexdigest()))
            batch += 1
            pending = []

        for frame in frames:
            for p, text in zip(frame["pid"], frame["json"]):
                pid = int(p)
                pending.append(text)
                if len(pending) == batch_size:
                    flush()
        if pending:
            flush()
        yield pd.DataFrame(out, columns=["partition", "batch", "rows", "status", "body_digest"])

    return lines.mapInPandas(post, RESULT_SCHEMA)
