"""Event relay: keep server-sent events of type ``message`` whose data is one
valid JSON value, publish them, and store them as documents.

Acceptance follows the JSON grammar as Python's ``json`` module reads it:
exactly one value with optional surrounding white space; ``NaN``,
``Infinity`` and ``-Infinity`` count as numbers and repeated object keys are
allowed (the last one wins); empty, broken or trailing text is rejected.
Spark's own parsers differ on exactly these points, so the check is an
Arrow-batched pandas UDF, and it only sees rows whose event type already
passed the JVM-side filter.
"""

from __future__ import annotations

import json
import sys

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from tessera.session import ship_package
from tessera.sources.tables import read_table

INT64_MIN, INT64_MAX = -(2 ** 63), 2 ** 63 - 1
DOC_INFO = StructType([
    StructField("valid", BooleanType()),
    StructField("doc_id", LongType()),
    StructField("user", StringType()),
    StructField("namespace", LongType()),
])


def _integer(digits: str) -> int | float:
    """An integral number; one far beyond 64 bits needs no exact value."""
    return int(digits) if len(digits) < 100 else float("inf")


def _value(text: str) -> object:
    """The JSON value of a text, however deeply nested."""
    try:
        return json.loads(text, parse_int=_integer)
    except RecursionError:
        # the decoder's Python version, which is only bound by the recursion limit
        decoder = json.JSONDecoder(parse_int=_integer)
        decoder.parse_object, decoder.parse_array = json.decoder.JSONObject, json.decoder.JSONArray
        decoder.scan_once = json.scanner.py_make_scanner(decoder)
        limit = sys.getrecursionlimit()
        sys.setrecursionlimit(limit + 3 * len(text))
        try:
            return decoder.decode(text)
        finally:
            sys.setrecursionlimit(limit)


def _long(value: object) -> int | None:
    """An integral JSON number that fits 64 bits, else None."""
    fits = isinstance(value, int) and not isinstance(value, bool) and INT64_MIN <= value <= INT64_MAX
    return value if fits else None


def _info(text: str | None) -> tuple[bool, int | None, str | None, int | None]:
    if text is None:
        return False, None, None, None
    try:
        value = _value(text)
    except ValueError:
        return False, None, None, None
    if not isinstance(value, dict):
        return True, None, None, None
    user = value.get("user")
    return (True, _long(value.get("id")), user if isinstance(user, str) else None,
            _long(value.get("namespace")))


@F.pandas_udf(DOC_INFO)
def json_document_info(texts: pd.Series) -> pd.DataFrame:
    """Per text: whether it is one JSON value, its top-level integral ``id`` and
    ``namespace`` and its top-level string ``user``."""
    rows = [_info(t) for t in texts]
    return pd.DataFrame({"valid": [r[0] for r in rows],
                         "doc_id": pd.array([r[1] for r in rows], dtype="Int64"),
                         "user": pd.array([r[2] for r in rows], dtype=object),
                         "namespace": pd.array([r[3] for r in rows], dtype="Int64")})


@F.pandas_udf(StringType())
def json_title(texts: pd.Series) -> pd.Series:
    """The top-level string ``title`` of each text; null without one."""
    def title(text: str | None) -> str | None:
        try:
            value = _value(text) if text is not None else None
        except ValueError:
            return None
        found = value.get("title") if isinstance(value, dict) else None
        return found if isinstance(found, str) else None
    return pd.Series([title(t) for t in texts], dtype=object)


def with_acceptance(events: DataFrame) -> DataFrame:
    """Adds ``is_message`` and ``info`` (null for non-message events, whose
    data is never parsed)."""
    ship_package(events.sparkSession)
    is_message = F.col("event").eqNullSafe(F.lit("message"))
    info = F.when(is_message, json_document_info(F.col("data")))
    return events.withColumn("is_message", is_message).withColumn("info", info)


def valid_events(events: DataFrame) -> DataFrame:
    """Accepted events: seq and data unchanged."""
    return accepted(with_acceptance(events))


def accepted(judged: DataFrame) -> DataFrame:
    """The accepted ones of events that ``with_acceptance`` has judged."""
    return judged.where(F.col("is_message") & F.col("info.valid")).select("seq", "data")


def documents(events: DataFrame) -> DataFrame:
    """Accepted events as documents: seq, top-level id and user, and the data."""
    a = with_acceptance(events)
    return a.where(F.col("is_message") & F.col("info.valid")).select(
        "seq", F.col("info.doc_id").alias("doc_id"), F.col("info.user").alias("user"),
        F.col("data").alias("doc"))


def user_activity(events: DataFrame) -> DataFrame:
    """Accepted events per user, namespace and UTC hour of receipt; events whose
    data names no user are left out, a missing namespace is a group of its own."""
    a = with_acceptance(events).where(F.col("is_message") & F.col("info.valid") & F.col("info.user").isNotNull())
    return (a.groupBy("info.user", "info.namespace", F.date_trunc("hour", "recv_ts").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("events")))


def reject_counts(events: DataFrame) -> DataFrame:
    """Events dropped because they are not messages or their data is not
    valid JSON; both reasons are always listed."""
    return count_rejected(with_acceptance(events))


def count_rejected(judged: DataFrame) -> DataFrame:
    """``reject_counts`` of events that ``with_acceptance`` has judged."""
    counted = judged.agg(
        F.count_if(~F.col("is_message")).alias("not_message"),
        F.count_if(F.col("is_message") & ~F.col("info.valid")).alias("invalid_data"))
    return counted.select(F.explode(F.array(
        F.struct(F.lit("not_message").alias("reason"), F.col("not_message").alias("events")),
        F.struct(F.lit("invalid_data").alias("reason"), F.col("invalid_data").alias("events")),
    )).alias("r")).select("r.reason", "r.events")


def valid_events_report(spark: SparkSession, root: str) -> DataFrame:
    return valid_events(read_table(spark, root, "relay_events"))


def user_activity_report(spark: SparkSession, root: str) -> DataFrame:
    return user_activity(read_table(spark, root, "relay_events"))


def reject_counts_report(spark: SparkSession, root: str) -> DataFrame:
    return reject_counts(read_table(spark, root, "relay_events"))
