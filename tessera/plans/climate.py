"""Daily climate rows: a table keyed by (year, date), range exports with a row
index, typed per-station daily temperatures, combining CSV files whose
columns differ, and downloading the source files.

``climate_rows`` holds the fields of daily climate CSV files as text:
``source_file, lon, lat, station_name, climate_id, date_time, year, month,
day, data_quality, max_temp, max_temp_flag, min_temp, min_temp_flag,
mean_temp, mean_temp_flag, heat_deg_days, total_precip``.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tessera.operators.ordinal import with_row_ordinal
from tessera.operators.upsert import merge_latest, table_exists
from tessera.session import new_work_dir
from tessera.sinks.files import copy_file, write_single_csv
from tessera.sources.csv_files import POSITION, csv_folder_scan
from tessera.sources.tables import read_table

# Columns of the keyed table: key first, then the kept fields, all text.
KEYED_COLUMNS = ["year", "date", "lon", "lat", "station_name", "climateid", "month", "day",
                 "max_temp", "min_temp", "mean_temp"]
KEYED_SCHEMA = StructType([StructField(c, StringType()) for c in KEYED_COLUMNS]
                          + [StructField("_load_seq", StringType())])
# Source field of each kept column.
KEPT_FIELDS = {"lon": "lon", "lat": "lat", "station_name": "station_name",
               "climateid": "climate_id", "date": "date_time", "year": "year",
               "month": "month", "day": "day", "max_temp": "max_temp",
               "min_temp": "min_temp", "mean_temp": "mean_temp"}
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
# Positions (0-based) of the kept fields in a daily climate CSV file, as the
# archive lays them out: longitude, latitude, station name, climate id, date,
# year, month, day, then max, min and mean temperature.
CSV_FIELDS = {0: "lon", 1: "lat", 2: "station_name", 3: "climateid", 4: "date", 5: "year",
              6: "month", 7: "day", 9: "max_temp", 11: "min_temp", 13: "mean_temp"}


def year_rows(rows: DataFrame, year: str) -> DataFrame:
    """Rows whose year field contains ``year`` as a substring, kept fields
    renamed, nulls made empty strings."""
    return rows.where(F.col("year").contains(year)).select(
        *[F.coalesce(F.col(src), F.lit("")).alias(dst) for dst, src in KEPT_FIELDS.items()])


def keyed_load(spark: SparkSession, rows: DataFrame, table_path: str, year: str,
               load_seq: str | None = None) -> None:
    """Put one year's rows into the table keyed by (year, date), partitioned
    by year and sorted by date.  A later load replaces rows with equal keys;
    within a load, the row with the greatest field values wins.  Errors
    propagate to the caller."""
    seq = load_seq or f"{time.time_ns():020d}"
    incoming = year_rows(rows, year).withColumn("_load_seq", F.lit(seq))
    order = ["_load_seq", *[c for c in KEYED_COLUMNS if c not in ("year", "date")]]
    merge_latest(spark, incoming.select(*KEYED_COLUMNS, "_load_seq"), table_path,
                 ["year", "date"], order, ["year"], sort_within=["date"])


def keyed_load_from_csv(spark: SparkSession, csv_path: str, table_path: str, year: str,
                        load_seq: str | None = None) -> None:
    """The keyed load straight from daily climate CSV files: fields are taken
    by position (the header is skipped), kept as text, nulls made ''."""
    from tessera.sources.csv_files import ordinal_csv_scan

    rows = ordinal_csv_scan(spark, csv_path, CSV_FIELDS)
    seq = load_seq or f"{time.time_ns():020d}"
    incoming = rows.where(F.col("year").contains(year)).select(
        *KEYED_COLUMNS, F.lit(seq).alias("_load_seq"))
    order = ["_load_seq", *[c for c in KEYED_COLUMNS if c not in ("year", "date")]]
    merge_latest(spark, incoming, table_path, ["year", "date"], order, ["year"],
                 sort_within=["date"])


def read_keyed(spark: SparkSession, table_path: str) -> DataFrame:
    """The keyed table with every column as text (no partition type guessing)."""
    return spark.read.schema(KEYED_SCHEMA).parquet(table_path).select(*KEYED_COLUMNS)


def range_query(table: DataFrame, year: str, start_date: str, end_date: str) -> DataFrame:
    """Rows of one year (exact match, a partition filter) with start <= date
    <= end in text order, numbered 0.. by date."""
    hit = table.where((F.col("year") == year) & (F.col("date") >= start_date)
                      & (F.col("date") <= end_date))
    return with_row_ordinal(hit, ["date"], "index").select("index", *KEYED_COLUMNS)


def export_with_index(df: DataFrame, path: str, copy_to: str | None = None) -> str:
    """One CSV whose first column is the unnamed row index, in index order."""
    part = write_single_csv(df.orderBy("index").withColumnRenamed("index", ""), path)
    if copy_to:
        copy_file(df.sparkSession, part, copy_to)
    return part


def _temperature(c: str) -> Column:
    text = F.trim(F.col(c))
    return F.when(text.rlike(DECIMAL_TEXT), text.cast("double"))


def station_daily(rows: DataFrame) -> DataFrame:
    """Per station and date: repeated rows collapsed, temperatures typed."""
    ok = (F.col("climate_id").isNotNull() & (F.length("climate_id") > 0)
          & F.col("date_time").isNotNull() & (F.length("date_time") > 0))
    return (rows.where(ok)
            .groupBy("climate_id", "date_time")
            .agg(F.max("station_name").alias("station_name"),
                 F.count(F.lit(1)).alias("rows"),
                 F.max(_temperature("max_temp")).alias("max_temp"),
                 F.min(_temperature("min_temp")).alias("min_temp"),
                 F.avg(_temperature("mean_temp")).alias("mean_temp")))


def monthly_anomalies(daily: DataFrame) -> DataFrame:
    """How far each month's mean temperature at a station lies from that of the same
    calendar month over all its years, each year counting once."""
    days = (daily.dropna(subset=["mean_temp"]).where(F.col("date_time").rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"))
            .withColumn("day", F.expr("try_cast(date_time AS date)")).dropna(subset=["day"]))
    months = (days.groupBy("climate_id", F.year("day").alias("year"), F.month("day").alias("month"))
              .agg(F.count(F.lit(1)).alias("days"), F.avg("mean_temp").alias("avg_temp")))
    years = Window.partitionBy("climate_id", "month")
    normal = F.avg("avg_temp").over(years)
    return months.select("climate_id", "year", "month", "days", F.round("avg_temp", 6).alias("avg_temp"),
                         F.round(normal, 6).alias("normal_temp"), F.round(F.col("avg_temp") - normal, 6).alias("anomaly"),
                         F.count(F.lit(1)).over(years).alias("years"))


def combine_csv_folder(spark: SparkSession, folder: str, output: str,
                       copy_to: str | None = None) -> DataFrame:
    """Stack every headed CSV file of ``folder`` by column name, number the
    rows 0..n-1 in file-name and file order, store them at ``output``/rows and
    write them as one CSV with a leading unnamed index column (copied to
    ``copy_to``).  Empty fields become null; values stay text."""
    rows = csv_folder_scan(spark, folder)
    cols = rows.columns[:-len(POSITION)]
    quoted = [F.col("`" + c.replace("`", "``") + "`") for c in cols]
    cleaned = rows.select(*[F.when(c == "", None).otherwise(c).alias(n)
                            for c, n in zip(quoted, cols)], *POSITION)
    numbered = with_row_ordinal(cleaned, POSITION, "row_index")
    numbered.select("row_index", *quoted).write.mode("overwrite").parquet(f"{output}/rows")
    stored = spark.read.parquet(f"{output}/rows")
    export_with_index(stored.withColumnRenamed("row_index", "index"),
                      f"{output}/combined.csv", copy_to)
    return stored


def download_requests(rows: DataFrame, url_template: str) -> DataFrame:
    """One download request per station, year and month present in the rows:
    ``url_template`` is formatted with climate_id, year and month."""
    keys = rows.select(F.trim("climate_id").alias("climate_id"), F.trim("year").alias("year"),
                       F.trim("month").alias("month")).where(
        F.col("climate_id").isNotNull() & F.col("year").isNotNull()
        & F.col("month").isNotNull()).distinct()
    return keys.withColumn("url", F.format_string(
        url_template.replace("{climate_id}", "%1$s").replace("{year}", "%2$s")
        .replace("{month}", "%3$s"), "climate_id", "year", "month"))


# --- queries over a tables folder -------------------------------------------

YEAR, START, END = "2021", "2021-03-01", "2021-05-31"


def keyed_load_report(spark: SparkSession, root: str) -> DataFrame:
    path = f"{new_work_dir(spark, 'climate')}/keyed"
    keyed_load(spark, read_table(spark, root, "climate_rows"), path, YEAR)
    return read_keyed(spark, path)


def range_export_report(spark: SparkSession, root: str) -> DataFrame:
    work = new_work_dir(spark, "climate")
    keyed_load(spark, read_table(spark, root, "climate_rows"), f"{work}/keyed", YEAR)
    if not table_exists(spark, f"{work}/keyed"):
        raise RuntimeError("the keyed climate table was not written")
    ranged = range_query(read_keyed(spark, f"{work}/keyed"), YEAR, START, END)
    ranged.write.parquet(f"{work}/range")
    stored = spark.read.parquet(f"{work}/range")
    export_with_index(stored, f"{work}/export.csv", f"{work}/bucket/climate_{YEAR}.csv")
    return stored


def station_daily_report(spark: SparkSession, root: str) -> DataFrame:
    return station_daily(read_table(spark, root, "climate_rows"))


def monthly_anomalies_report(spark: SparkSession, root: str) -> DataFrame:
    return monthly_anomalies(station_daily_report(spark, root))


# --- SQL statements of the same results --------------------------------------

STATION_DAILY_SQL = r"""
WITH t AS (
  SELECT climate_id, date_time, station_name,
    CASE WHEN regexp_full_match(trim(max_temp), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
         THEN trim(max_temp)::DOUBLE END AS mx,
    CASE WHEN regexp_full_match(trim(min_temp), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
         THEN trim(min_temp)::DOUBLE END AS mn,
    CASE WHEN regexp_full_match(trim(mean_temp), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
         THEN trim(mean_temp)::DOUBLE END AS me
  FROM climate_rows
  WHERE climate_id IS NOT NULL AND length(climate_id) > 0
    AND date_time IS NOT NULL AND length(date_time) > 0
)
SELECT climate_id, date_time, max(station_name) AS station_name, count(*)::BIGINT AS rows,
  max(mx) AS max_temp, min(mn) AS min_temp, avg(me) AS mean_temp
FROM t GROUP BY climate_id, date_time"""


MONTHLY_ANOMALIES_SQL = f"""
WITH daily AS ({STATION_DAILY_SQL}),
days AS (SELECT climate_id, mean_temp, try_strptime(date_time, '%Y-%m-%d')::DATE AS day FROM daily
         WHERE mean_temp IS NOT NULL AND regexp_full_match(date_time, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')),
months AS (SELECT climate_id, year(day)::INTEGER AS year, month(day)::INTEGER AS month, count(*) AS days, avg(mean_temp) AS avg_temp
           FROM days WHERE day IS NOT NULL GROUP BY ALL),
normals AS (SELECT climate_id, month, avg(avg_temp) AS normal_temp, count(*) AS years FROM months GROUP BY ALL)
SELECT climate_id, year, month, days, round(avg_temp, 6) AS avg_temp, round(normal_temp, 6) AS normal_temp,
  round(avg_temp - normal_temp, 6) AS anomaly, years
FROM months JOIN normals USING (climate_id, month)"""
