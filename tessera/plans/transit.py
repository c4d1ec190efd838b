"""Vehicle status change feed: unwrap change envelopes, quarantine the ones
without an after-image, and derive latest-state, history and route views.

Each feed row is one message of the change topic of the ``bus_status``
source table: ``msg_offset``, ``msg_partition``, ``msg_ts``, ``msg_key`` and
``value``, the JSON change envelope ``{"schema", "payload": {"before",
"after", "source", "op", "ts_ms", "transaction"}}``.  Envelopes are parsed
with a declared schema that names only ``payload.after`` and ``payload.op``,
so the JSON reader skips everything else.  A source row is one report, not
one vehicle, so deletes remove nothing from the latest-state views.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, VariantType

from tessera.functions import epoch_millis_floor, framed_json, is_json
from tessera.operators.components import connected_components
from tessera.operators.latest import latest_per_key
from tessera.schemas import BUS_COLUMNS, BUS_ROW

# directionId keeps its JSON type, so that only a JSON string counts as one
AFTER_IMAGE = StructType([StructField("directionId", VariantType()) if f.name == "directionId" else f
                          for f in BUS_ROW.fields])
ENVELOPE = StructType([
    StructField("payload", StructType([
        StructField("after", AFTER_IMAGE),
        StructField("op", StringType()),
    ])),
])

VEHICLE_KEY = ["routeId", "id"]
NEWEST_EVENT = ["event_time", "record_id", "msg_offset"]
LAST_ARRIVAL = ["msg_offset"]
UPSERT_OPS = ["c", "r", "u"]
EARTH_RADIUS_KM = 6371.0


def parse_envelopes(feed: DataFrame) -> DataFrame:
    """Feed rows with ``env`` (the parsed envelope) and ``parsed`` (true when
    the value is one valid JSON value).  The typed parse returns partial results,
    so a field of the wrong type becomes null without losing the rest."""
    framed = feed.withColumn("env", framed_json("value", ENVELOPE))
    return (framed.withColumn("parsed", is_json("value", F.col("env")))
            .withColumn("env", F.col("env.value")))


def unwrap_parsed(p: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """``cdc_unwrap`` over rows already passed through ``parse_envelopes``, with
    the columns ``keep`` carried along."""
    fields = {c: F.col(f"env.payload.after.{c}") for c in BUS_COLUMNS}
    direction = fields["directionId"]
    fields["directionId"] = F.when(F.schema_of_variant(direction) == "STRING",
                                   F.variant_get(direction, "$", "string"))
    return p.where(F.col("parsed") & F.col("env.payload.after").isNotNull()).select(
        "msg_offset", F.col("env.payload.op").alias("op"),
        *[value.alias(c) for c, value in fields.items()], *keep)


def cdc_unwrap(feed: DataFrame) -> DataFrame:
    """One row per message whose ``payload.after`` is an object: the message
    offset, the operation and the after-image as typed columns.  A field that
    is missing, null or of another type is null.  Nothing is deduplicated."""
    return unwrap_parsed(parse_envelopes(feed))


def quarantine_parsed(p: DataFrame, columns: list[str]) -> DataFrame:
    """``quarantine_rows`` over rows already passed through ``parse_envelopes``."""
    reason = (
        F.when(F.col("value").isNull(), F.lit("tombstone"))
        .when(~F.col("parsed"), F.lit("unparseable"))
        .when(F.col("env.payload.after").isNotNull(), None)
        .when(F.col("env.payload.op") == F.lit("d"), F.lit("delete"))
        .otherwise(F.lit("no_after"))
    )
    return p.select(*columns, reason.alias("reason")).where(F.col("reason").isNotNull())


def quarantine_rows(feed: DataFrame) -> DataFrame:
    """Feed messages without a usable after-image, whole, with the first
    reason that applies: tombstone, unparseable, delete or no_after."""
    return quarantine_parsed(parse_envelopes(feed), feed.columns)


def feed_rejects(feed: DataFrame) -> DataFrame:
    """Offset and reason of each message without a usable after-image."""
    return quarantine_rows(feed).select("msg_offset", "reason")


def upsert_rows(unwrapped: DataFrame) -> DataFrame:
    """After-images of creates, snapshot reads and updates with a known
    route and vehicle: the rows latest-state views are built from."""
    return unwrapped.where(F.col("op").isin(*UPSERT_OPS) & F.col("routeId").isNotNull()
                           & F.col("id").isNotNull())


def latest_positions(unwrapped: DataFrame, policy: str = "event_time") -> DataFrame:
    """One row per (routeId, id).  ``event_time``: the newest report wins,
    ties to the greater record_id, then the later message.  ``arrival``: the
    message that arrived last wins, so a late report can replace a newer one."""
    order = NEWEST_EVENT if policy == "event_time" else LAST_ARRIVAL
    return latest_per_key(upsert_rows(unwrapped), VEHICLE_KEY, order,
                          BUS_COLUMNS).select(*BUS_COLUMNS)


def route_changes(unwrapped: DataFrame) -> DataFrame:
    """Per vehicle and route: distinct reports and first and last report time."""
    return (
        unwrapped.where(F.col("id").isNotNull() & F.col("routeId").isNotNull())
        .groupBy("id", "routeId")
        .agg(F.count_distinct("record_id").alias("reports"),
             F.min("event_time").alias("first_event_time"),
             F.max("event_time").alias("last_event_time"))
    )


def vehicle_history(feed: DataFrame) -> DataFrame:
    """Every reported state once: messages with byte-identical values (replays)
    collapse to the one with the smallest offset, then are unwrapped."""
    first_copies = feed.groupBy("value").agg(F.min("msg_offset").alias("msg_offset"))
    return cdc_unwrap(first_copies).select(
        "msg_offset", "op", "record_id", "id", "routeId", "event_time", "lat", "lon", "kph")


def active_vehicles_approx(unwrapped: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct vehicles per route and UTC hour."""
    return (
        unwrapped.where(F.col("routeId").isNotNull() & F.col("id").isNotNull()
                        & F.col("event_time").isNotNull())
        .groupBy("routeId", epoch_millis_floor("event_time", 3_600_000).alias("hour_start"))
        .agg(F.approx_count_distinct("id", rsd).alias("vehicles_approx"))
    )


def convoy_groups(spark: SparkSession, latest: DataFrame) -> DataFrame:
    """Vehicles linked through their leading vehicle, grouped into connected
    components: each vehicle gets the smallest id of its group and its size."""
    edges = latest.where(F.col("leadingVehicleId").isNotNull()
                         & (F.col("leadingVehicleId") != F.col("id"))) \
        .select(F.col("id").alias("src"), F.col("leadingVehicleId").alias("dst"))
    comps = connected_components(spark, edges)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return comps.join(sizes, "component").select(
        F.col("vertex").cast("int").alias("id"),
        F.col("component").cast("int").alias("group_id"), "group_size")


def window_counts(records: DataFrame, window_millis: int = 600_000) -> DataFrame:
    """Tumbling event-time windows per route: records and mean speed."""
    return (
        records.where(F.col("event_time").isNotNull())
        .groupBy("routeId", epoch_millis_floor("event_time", window_millis).alias("window_start"))
        .agg(F.count(F.lit(1)).alias("reports"), F.avg("kph").alias("avg_kph"))
    )


def records_latest_by_arrival(unwrapped: DataFrame) -> DataFrame:
    """Each record_id once, with the after-image of its last message among
    creates, snapshot reads and updates."""
    rows = unwrapped.where(F.col("op").isin(*UPSERT_OPS) & F.col("record_id").isNotNull())
    return latest_per_key(rows, ["record_id"], ["msg_offset"], ["msg_offset", *BUS_COLUMNS])


def with_previous(reports: DataFrame, group: list[str], order: list[str],
                  columns: list[str]) -> DataFrame:
    """Add ``previous``: ``columns`` of the report before in ``order`` within the
    group, null for its first one.

    The ordering window runs per group and UTC day of ``event_time``, which must
    come first in ``order``, so a busy group is spread over its days instead of
    one task.  The first report of a day takes its predecessor from a table of
    last reports (one row per group and day).
    """
    value = F.struct(*columns)
    rows = reports.withColumn("day", F.floor(F.col("event_time") / F.lit(86_400_000)))
    last = rows.groupBy(*group, "day").agg(F.max_by(value, F.struct(*order)).alias("last"))
    days = Window.partitionBy(*group).orderBy("day")
    carried = last.select(*group, "day", F.lag("last").over(days).alias("carried"))
    within = Window.partitionBy(*group, "day").orderBy(*order)
    return (rows.withColumn("in_day", F.lag(value).over(within))
            .join(carried, [*group, "day"], "left")
            .withColumn("previous", F.coalesce("in_day", "carried"))
            .drop("day", "in_day", "carried"))


def report_gaps(unwrapped: DataFrame) -> DataFrame:
    """Per report, the milliseconds since the previous report on the same
    route and direction (ordered by event time, then record id); null for a
    route's first report.  Each record counts once, in its last version."""
    records = records_latest_by_arrival(unwrapped).dropna(
        subset=["routeId", "directionId", "event_time"])
    return with_previous(records, ["routeId", "directionId"], ["event_time", "record_id"],
                         ["event_time"]).select(
        "routeId", "directionId", "record_id", "id", "event_time",
        (F.col("event_time") - F.col("previous.event_time")).alias("gap_ms"))


def route_headways(unwrapped: DataFrame) -> DataFrame:
    """Time between the passes of successive different vehicles on each route
    and direction.

    A pass is a run of successive reports by one vehicle and starts with its
    first report.  Each row gives a pass, the vehicle before and the milliseconds
    between the two starts; the first pass of a route and direction has no row.
    """
    line, order = ["routeId", "directionId"], ["event_time", "id"]
    reports = records_latest_by_arrival(unwrapped).select(*line, *order).dropna()
    vehicle_before = F.col("previous.id")
    starts = (with_previous(reports, line, order, ["id"])
              .where(vehicle_before.isNull() | (vehicle_before != F.col("id"))).drop("previous"))
    return with_previous(starts, line, order, order).where(vehicle_before.isNotNull()).select(
        *line, "id", F.col("event_time").alias("pass_start"), vehicle_before.alias("previous_id"),
        (F.col("event_time") - F.col("previous.event_time")).alias("headway_ms"))


def distance_km(a: Column, b: Column) -> Column:
    """Great-circle distance of two (lat, lon) structs in degrees, on a sphere."""
    lat_a, lat_b = F.radians(a["lat"]), F.radians(b["lat"])
    half_lat, half_lon = (lat_b - lat_a) / 2, F.radians(b["lon"] - a["lon"]) / 2
    chord = F.sin(half_lat) ** 2 + F.cos(lat_a) * F.cos(lat_b) * F.sin(half_lon) ** 2
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def close_vehicles(unwrapped: DataFrame, metres: float = 1000.0) -> DataFrame:
    """Pairs of vehicles that report within ``metres`` of each other in one minute, with
    their smallest distance then.  Each record counts once, in its last version.

    Positions are points in space, dealt to cubes of that edge.  A straight line is
    never longer than the way over ground, so partners lie in the same cube or one
    of the 26 around it, also at the poles and on either side of the date line.
    """
    reports = (records_latest_by_arrival(unwrapped).dropna(subset=["id", "event_time", "lat", "lon"])
               .where(F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180))
               .select(F.floor(F.col("event_time") / 60_000).alias("minute"), "id", F.struct("lat", "lon").alias("at")).distinct())
    lat, lon = F.radians("at.lat"), F.radians("at.lon")
    point = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    placed = reports.withColumns({axis: F.floor(v * (EARTH_RADIUS_KM * 1000 / metres)) for axis, v in point.items()})
    around = placed.withColumnsRenamed({"id": "id_a", "at": "at_a"})
    for axis in point:
        around = around.withColumn(axis, F.explode(F.array(*[F.col(axis) + step for step in (-1, 0, 1)])))
    distance = distance_km(F.col("at_a"), F.col("at")) * 1000
    return (around.join(placed, ["minute", *point]).where((F.col("id_a") < F.col("id")) & (distance <= metres))
            .groupBy("minute", "id_a", F.col("id").alias("id_b")).agg(F.min(distance).alias("distance_m"))
            .select(F.timestamp_millis(F.col("minute") * 60_000).alias("minute_start"), "id_a", "id_b", "distance_m"))


def vehicle_trips(unwrapped: DataFrame, pause_minutes: int = 30) -> DataFrame:
    """Each vehicle's trips: successive reports on one route without a pause of
    more than ``pause_minutes``, with their number and the distance driven.

    Reports without a position count, but don't change the distance.  A trip is
    known by its first report, which each later report finds by looking back.
    """
    order = ["event_time", "routeId", "record_id"]
    reports = (records_latest_by_arrival(unwrapped).dropna(subset=["id", *order])
               .select("id", *order, "lat", "lon"))
    before = F.col("previous")
    starts = (before.isNull() | (before["routeId"] != F.col("routeId"))
              | (F.col("event_time") - before["event_time"] > pause_minutes * 60_000))
    marked = with_previous(reports, ["id"], order, order).withColumn("starts", starts)
    day = F.floor(F.col("event_time") / F.lit(86_400_000))
    marked = marked.withColumn("day", day).drop("previous")
    # trips are numbered per vehicle: those begun on earlier days, then within the day
    earlier = Window.partitionBy("id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    begun = (marked.groupBy("id", "day").agg(F.count_if("starts").alias("begun"))
             .select("id", "day", F.coalesce(F.sum("begun").over(earlier), F.lit(0)).alias("begun")))
    today = Window.partitionBy("id", "day").orderBy(*order)
    trips = (marked.withColumn("today", F.sum(F.col("starts").cast("long")).over(today))
             .join(begun, ["id", "day"]).withColumn("trip", F.col("begun") + F.col("today")))
    position = F.when(F.col("lat").isNotNull() & F.col("lon").isNotNull(), F.struct("lat", "lon"))
    so_far = Window.partitionBy("id", "trip").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    moved = (trips.withColumn("position", position)
             .withColumn("from", F.last("position", ignorenulls=True).over(so_far)))
    return (moved.groupBy("id", "trip", "routeId")
            .agg(F.min("event_time").alias("trip_start"), F.max("event_time").alias("trip_end"),
                 F.count("*").alias("reports"),
                 F.coalesce(F.sum(distance_km(F.col("from"), F.col("position"))), F.lit(0.0))
                 .alias("distance_km"))
            .select("id", "routeId", "trip_start", "trip_end", "reports", "distance_km"))


def sample_message(feed: DataFrame) -> DataFrame:
    """The create message with the smallest offset whose value parses."""
    p = parse_envelopes(feed).where(F.col("parsed") & (F.col("env.payload.op") == "c"))
    return p.agg(F.min_by("value", "msg_offset").alias("value"))


def leaf_fields(schema: StructType, prefix: str = "") -> list[tuple[str, str]]:
    """Dot-joined paths and type names of a schema's leaves; structs are
    descended, not listed."""
    out: list[tuple[str, str]] = []
    for f in schema.fields:
        path = f"{prefix}{f.name}"
        if isinstance(f.dataType, StructType):
            out.extend(leaf_fields(f.dataType, path + "."))
        else:
            out.append((path, f.dataType.simpleString()))
    return out
