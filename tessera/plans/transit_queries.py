"""Change-feed queries over a folder holding the ``bus_change_feed`` table.

Functions take a session and the tables folder and return DataFrames; jobs
that keep tables write them below a fresh folder of the shared checkpoint
location.  The SQL constants state the same results for the checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators.upsert import table_exists
from tessera.plans import transit
from tessera.schemas import BUS_COLUMNS
from tessera.sinks.catalog import read_fresh, register_table
from tessera.sources.streams import table_stream
from tessera.sources.tables import read_table
from tessera.streaming import transit as transit_stream
from tessera.session import new_work_dir

FEED = "bus_change_feed"
POSITIONS_TABLE = "transit.bus_positions"


def _feed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, FEED)


def cdc_unwrap_report(spark: SparkSession, root: str) -> DataFrame:
    return transit.cdc_unwrap(_feed(spark, root))


def feed_rejects_report(spark: SparkSession, root: str) -> DataFrame:
    """Rejected messages, written to a quarantine table and read back."""
    path = new_work_dir(spark, "bus-quarantine")
    transit.quarantine_rows(_feed(spark, root)).write.parquet(path)
    return spark.read.parquet(path).select("msg_offset", "reason")


def latest_per_key_report(spark: SparkSession, root: str) -> DataFrame:
    return transit.latest_positions(transit.cdc_unwrap(_feed(spark, root)), "event_time")


def latest_by_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    return transit.latest_positions(transit.cdc_unwrap(_feed(spark, root)), "arrival")


def route_changes_report(spark: SparkSession, root: str) -> DataFrame:
    return transit.route_changes(transit.cdc_unwrap(_feed(spark, root)))


def vehicle_history_report(spark: SparkSession, root: str) -> DataFrame:
    """Run the history stream over the whole feed and return the appended
    history (the same rows as ``transit.vehicle_history`` on the feed)."""
    work = new_work_dir(spark, "bus-history")
    transit_stream.start_vehicle_history(
        table_stream(spark, root, FEED), f"{work}/history", f"{work}/checkpoint",
        available_now=True).awaitTermination()
    if not table_exists(spark, f"{work}/history"):
        return spark.createDataFrame([], "msg_offset bigint, op string, record_id bigint, "
                                         "id int, routeId int, event_time bigint, lat double, "
                                         "lon double, kph int")
    return transit_stream.read_vehicle_history(spark, f"{work}/history")


def active_vehicles_approx_report(spark: SparkSession, root: str) -> DataFrame:
    return transit.active_vehicles_approx(transit.cdc_unwrap(_feed(spark, root)))


def close_vehicles_report(spark: SparkSession, root: str) -> DataFrame:
    return transit.close_vehicles(transit.cdc_unwrap(_feed(spark, root)))


def report_gaps_report(spark: SparkSession, root: str) -> DataFrame:
    return transit.report_gaps(transit.cdc_unwrap(_feed(spark, root)))


def route_headways_report(spark: SparkSession, root: str) -> DataFrame:
    return transit.route_headways(transit.cdc_unwrap(_feed(spark, root)))


def vehicle_trips_report(spark: SparkSession, root: str) -> DataFrame:
    return transit.vehicle_trips(transit.cdc_unwrap(_feed(spark, root)))


def convoy_groups_report(spark: SparkSession, root: str) -> DataFrame:
    return transit.convoy_groups(spark, latest_per_key_report(spark, root))


def feed_schema_infer_report(spark: SparkSession, root: str) -> DataFrame:
    """Infer the parse schema from the first create message with Spark's JSON
    schema inference, and list its leaf fields."""
    path = new_work_dir(spark, "bus-sample")
    transit.sample_message(_feed(spark, root)).where("value IS NOT NULL") \
        .coalesce(1).write.text(path)
    schema = spark.read.json(path, multiLine=True).schema
    return spark.createDataFrame(transit.leaf_fields(schema), "field string, data_type string")


def run_position_upsert(spark: SparkSession, root: str) -> tuple[str, str]:
    """Run the upsert stream over the whole feed and register its table.
    Returns the table path and the reject-count path."""
    work = new_work_dir(spark, "bus-positions")
    table, rejects = f"{work}/table", f"{work}/rejects"
    query = transit_stream.start_position_upsert(
        table_stream(spark, root, FEED), table, rejects, f"{work}/checkpoint",
        available_now=True)
    query.awaitTermination()
    register_table(spark, POSITIONS_TABLE, table, partitioned=True)
    return table, rejects


def position_upsert_stream_report(spark: SparkSession, root: str) -> DataFrame:
    run_position_upsert(spark, root)
    return read_fresh(spark, POSITIONS_TABLE).select(*BUS_COLUMNS)


def current_positions_report(spark: SparkSession, root: str) -> DataFrame:
    run_position_upsert(spark, root)
    return read_fresh(spark, POSITIONS_TABLE).select(
        "routeId", "id", "lat", "lon", "event_time")


def route_speed_windows_report(spark: SparkSession, root: str) -> DataFrame:
    work = new_work_dir(spark, "bus-speed")
    query = transit_stream.start_route_speed(
        table_stream(spark, root, FEED), f"{work}/records", f"{work}/rejects",
        f"{work}/checkpoint", available_now=True)
    query.awaitTermination()
    return transit_stream.route_speed_windows(spark, f"{work}/records")


# --- SQL statements of the same results --------------------------------------

def _typed(field: str, sql_type: str, json_types: str) -> str:
    return (f"CASE WHEN json_type(af, '$.{field}') IN ({json_types}) "
            f"THEN TRY_CAST(af->>'$.{field}' AS {sql_type}) END AS \"{field}\"")


_INT = "'BIGINT', 'UBIGINT'"
_NUM = "'BIGINT', 'UBIGINT', 'DOUBLE'"
_UNWRAP_CTE = f"""
parsed AS (
  SELECT msg_offset, value,
    CASE WHEN json_valid(value) THEN value::JSON END AS j
  FROM bus_change_feed
),
unwrapped AS (
  SELECT msg_offset, j->>'$.payload.op' AS op, af.*
  FROM (SELECT msg_offset, j, j->'$.payload.after' AS af FROM parsed
        WHERE j IS NOT NULL AND json_type(j, '$.payload.after') = 'OBJECT') x,
  LATERAL (SELECT
    {_typed('record_id', 'BIGINT', _INT)},
    {_typed('id', 'INTEGER', _INT)},
    {_typed('routeId', 'INTEGER', _INT)},
    CASE WHEN json_type(af, '$.directionId') = 'VARCHAR'
         THEN af->>'$.directionId' END AS "directionId",
    {_typed('predictable', 'SMALLINT', _INT)},
    {_typed('secsSinceReport', 'INTEGER', _INT)},
    {_typed('kph', 'INTEGER', _INT)},
    {_typed('heading', 'INTEGER', _INT)},
    {_typed('lat', 'DOUBLE', _NUM)},
    {_typed('lon', 'DOUBLE', _NUM)},
    {_typed('leadingVehicleId', 'INTEGER', _INT)},
    {_typed('event_time', 'BIGINT', _INT)}
  ) af
)"""

_COLS = ", ".join(f'"{c}"' for c in BUS_COLUMNS)

CDC_UNWRAP_SQL = f"WITH {_UNWRAP_CTE} SELECT msg_offset, op, {_COLS} FROM unwrapped"

FEED_REJECTS_SQL = """
WITH parsed AS (
  SELECT msg_offset, value, CASE WHEN json_valid(value) THEN value::JSON END AS j
  FROM bus_change_feed
)
SELECT msg_offset, CASE
    WHEN value IS NULL THEN 'tombstone'
    WHEN j IS NULL THEN 'unparseable'
    WHEN j->>'$.payload.op' = 'd' THEN 'delete'
    WHEN coalesce(json_type(j, '$.payload.after'), 'NULL') <> 'OBJECT' THEN 'no_after'
  END AS reason
FROM parsed
WHERE value IS NULL OR j IS NULL OR j->>'$.payload.op' = 'd'
   OR coalesce(json_type(j, '$.payload.after'), 'NULL') <> 'OBJECT'"""

LATEST_PER_KEY_SQL = f"""WITH {_UNWRAP_CTE}
SELECT {_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY "routeId", id
    ORDER BY event_time DESC NULLS LAST, record_id DESC NULLS LAST, msg_offset DESC) AS rn
  FROM unwrapped WHERE op IN ('c', 'r', 'u') AND "routeId" IS NOT NULL AND id IS NOT NULL
) WHERE rn = 1"""

LATEST_BY_ARRIVAL_SQL = f"""WITH {_UNWRAP_CTE}
SELECT {_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY "routeId", id ORDER BY msg_offset DESC) AS rn
  FROM unwrapped WHERE op IN ('c', 'r', 'u') AND "routeId" IS NOT NULL AND id IS NOT NULL
) WHERE rn = 1"""

ROUTE_CHANGES_SQL = f"""WITH {_UNWRAP_CTE}
SELECT id, "routeId", count(DISTINCT record_id)::BIGINT AS reports,
  min(event_time) AS first_event_time, max(event_time) AS last_event_time
FROM unwrapped WHERE id IS NOT NULL AND "routeId" IS NOT NULL GROUP BY ALL"""

VEHICLE_HISTORY_SQL = f"""WITH {_UNWRAP_CTE}
SELECT u.msg_offset, op, record_id, id, "routeId", event_time, lat, lon, kph
FROM unwrapped u JOIN (SELECT min(msg_offset) AS msg_offset FROM bus_change_feed
                       GROUP BY value) f ON u.msg_offset = f.msg_offset"""

CURRENT_POSITIONS_SQL = f"""WITH {_UNWRAP_CTE}
SELECT "routeId", id, lat, lon, event_time FROM (
  SELECT *, row_number() OVER (PARTITION BY "routeId", id
    ORDER BY event_time DESC NULLS LAST, record_id DESC NULLS LAST, msg_offset DESC) AS rn
  FROM unwrapped WHERE op IN ('c', 'r', 'u') AND "routeId" IS NOT NULL AND id IS NOT NULL
) WHERE rn = 1"""

ROUTE_SPEED_WINDOWS_SQL = f"""WITH {_UNWRAP_CTE},
records AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY msg_offset DESC) AS rn
    FROM unwrapped WHERE op IN ('c', 'r', 'u') AND record_id IS NOT NULL
  ) WHERE rn = 1 AND event_time IS NOT NULL
)
SELECT "routeId", make_timestamp((event_time - event_time % 600000) * 1000) AS window_start,
  count(*)::BIGINT AS reports, avg(kph)::DOUBLE AS avg_kph
FROM records GROUP BY ALL"""

REPORT_GAPS_SQL = f"""WITH {_UNWRAP_CTE},
records AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY msg_offset DESC) AS rn
    FROM unwrapped WHERE op IN ('c', 'r', 'u') AND record_id IS NOT NULL
  ) WHERE rn = 1 AND "routeId" IS NOT NULL AND "directionId" IS NOT NULL
    AND event_time IS NOT NULL
)
SELECT "routeId", "directionId", record_id, id, event_time,
  event_time - lag(event_time) OVER (PARTITION BY "routeId", "directionId"
                                     ORDER BY event_time, record_id) AS gap_ms
FROM records"""

_LAST_VERSIONS_CTE = f"""{_UNWRAP_CTE},
versions AS (
  SELECT * FROM unwrapped WHERE op IN ('c', 'r', 'u') AND record_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY msg_offset DESC) = 1
)"""

ROUTE_HEADWAYS_SQL = f"""WITH {_LAST_VERSIONS_CTE},
passes AS (
  SELECT "routeId", "directionId", id, event_time FROM versions
  WHERE id IS NOT NULL AND "routeId" IS NOT NULL AND "directionId" IS NOT NULL
    AND event_time IS NOT NULL
  QUALIFY id IS DISTINCT FROM lag(id) OVER (PARTITION BY "routeId", "directionId"
                                            ORDER BY event_time, id)
)
SELECT "routeId", "directionId", id, event_time AS pass_start,
  lag(id) OVER line AS previous_id, event_time - lag(event_time) OVER line AS headway_ms
FROM passes
WINDOW line AS (PARTITION BY "routeId", "directionId" ORDER BY event_time, id)
QUALIFY previous_id IS NOT NULL"""

VEHICLE_TRIPS_SQL = f"""WITH {_LAST_VERSIONS_CTE},
marked AS (
  SELECT *, coalesce("routeId" <> lag("routeId") OVER vehicle
    OR event_time - lag(event_time) OVER vehicle > 1800000, true)::INTEGER AS starts
  FROM versions WHERE id IS NOT NULL AND "routeId" IS NOT NULL AND event_time IS NOT NULL
  WINDOW vehicle AS (PARTITION BY id ORDER BY event_time, "routeId", record_id)
),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY id ORDER BY event_time, "routeId", record_id) AS trip
  FROM marked
),
steps AS (
  SELECT id, trip, 2 * 6371 * asin(sqrt(least(1, pow(sin(radians(lat - lag(lat) OVER t) / 2), 2)
    + cos(radians(lat)) * cos(radians(lag(lat) OVER t))
      * pow(sin(radians(lon - lag(lon) OVER t) / 2), 2)))) AS km
  FROM numbered WHERE lat IS NOT NULL AND lon IS NOT NULL
  WINDOW t AS (PARTITION BY id, trip ORDER BY event_time, "routeId", record_id)
)
SELECT n.id, "routeId", trip_start, trip_end, reports, coalesce(km, 0)::DOUBLE AS distance_km
FROM (SELECT id, trip, "routeId", min(event_time) AS trip_start, max(event_time) AS trip_end,
             count(*) AS reports FROM numbered GROUP BY ALL) n
LEFT JOIN (SELECT id, trip, sum(km) AS km FROM steps GROUP BY ALL) s
  ON n.id = s.id AND n.trip = s.trip"""

CONVOY_GROUPS_SQL = f"""WITH RECURSIVE {_UNWRAP_CTE},
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY "routeId", id
      ORDER BY event_time DESC NULLS LAST, record_id DESC NULLS LAST, msg_offset DESC) AS rn
    FROM unwrapped WHERE op IN ('c', 'r', 'u') AND "routeId" IS NOT NULL AND id IS NOT NULL
  ) WHERE rn = 1
),
edges AS (
  SELECT id AS a, "leadingVehicleId" AS b FROM latest
  WHERE "leadingVehicleId" IS NOT NULL AND "leadingVehicleId" <> id
  UNION SELECT "leadingVehicleId", id FROM latest
  WHERE "leadingVehicleId" IS NOT NULL AND "leadingVehicleId" <> id
),
reach(v, r) AS (
  SELECT a, a FROM edges
  UNION
  SELECT e.b, reach.r FROM reach JOIN edges e ON e.a = reach.v
),
groups AS (SELECT v AS id, min(r) AS group_id FROM reach GROUP BY v)
SELECT id::INTEGER AS id, group_id::INTEGER AS group_id,
  (count(*) OVER (PARTITION BY group_id))::BIGINT AS group_size
FROM groups"""

CLOSE_VEHICLES_SQL = f"""WITH {_LAST_VERSIONS_CTE},
r AS (SELECT DISTINCT event_time // 60000 AS minute, id, lat, lon FROM versions
      WHERE id IS NOT NULL AND event_time IS NOT NULL AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180),
pairs AS (
  SELECT a.minute, a.id AS id_a, b.id AS id_b, 2 * 6371000 * asin(sqrt(least(1, sin(radians(b.lat - a.lat) / 2) ** 2
    + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2))) AS distance
  FROM r a JOIN r b ON a.minute = b.minute AND a.id < b.id)
SELECT make_timestamp(minute * 60000000) AS minute_start, id_a, id_b, min(distance) AS distance_m
FROM pairs WHERE distance <= 1000 GROUP BY ALL"""
