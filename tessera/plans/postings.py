"""Job postings: flatten fetched API pages into rows, list every location,
find pages to fetch again and keep one row per distinct posting.

Input ``job_pages``: ``page_no``, ``fetched_at``, ``http_status`` and
``body``, the page's JSON text ``{"page", "page_count", "items_per_page",
"results": [...]}``.  Bodies are parsed once with a declared schema holding
only the fields used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, LongType, StringType, StructField,
                               StructType)

from tessera.functions import (before_first_comma, between_first_and_second_comma,
                               date_prefix, framed_json, is_json)
from tessera.functions.columns import STRICT_JSON
from tessera.operators.edit_distance import similar_texts
from tessera.session import new_work_dir
from tessera.sinks.files import copy_file, write_single_csv
from tessera.sources.tables import read_table

NAMED = StructType([StructField("name", StringType())])
POSTING = StructType([
    StructField("id", LongType()),
    StructField("name", StringType()),
    StructField("type", StringType()),
    StructField("publication_date", StringType()),
    StructField("company", StructType([StructField("name", StringType())])),
    StructField("locations", ArrayType(NAMED)),
])
# each result keeps its own text, so that one of another type costs no other posting
PAGE = StructType([StructField("results", ArrayType(StringType()))])
# text nested over a thousand levels deep can't be copied, only read past
DEEP_PAGE = StructType([StructField("results", ArrayType(POSTING))])
FLAT_COLUMNS = ["publication_date", "job_type", "job", "company", "city", "country"]


def parse_pages(pages: DataFrame) -> DataFrame:
    """Pages with ``doc`` (parsed body), ``json_ok`` (the body is JSON) and
    ``usable`` (status 200 and a results array)."""
    deep = F.from_json("body", DEEP_PAGE, STRICT_JSON)["results"]
    parsed = (pages.withColumn("doc", framed_json("body", PAGE))
              .withColumn("json_ok", is_json("body", F.col("doc")))
              .withColumn("doc", F.struct(F.coalesce("doc.value.results", F.transform(deep, lambda r: F.to_json(r))).alias("results"))))
    usable = (F.col("http_status") == 200) & F.col("json_ok") & F.col("doc.results").isNotNull()
    return parsed.withColumn("usable", usable)


def results(pages: DataFrame) -> DataFrame:
    """One row per result element of usable pages, with its 0-based position."""
    return (parse_pages(pages).where("usable")
            .select("page_no", "fetched_at", F.posexplode("doc.results").alias("position", "r"))
            .withColumn("position", F.col("position").cast("int"))
            .withColumn("r", F.from_json("r", POSTING, STRICT_JSON)))


def _city_country(name: Column) -> list[Column]:
    return [before_first_comma(name).alias("city"),
            between_first_and_second_comma(name).alias("country")]


def flatten_postings(pages: DataFrame) -> DataFrame:
    """Date, type, title, company, city and country of every posting; the
    location parts come from the first location only."""
    r = results(pages)
    first = F.get(F.col("r.locations"), 0)["name"]
    return r.select(
        "page_no", "position",
        date_prefix("r.publication_date").alias("publication_date"),
        F.col("r.type").alias("job_type"), F.col("r.name").alias("job"),
        F.col("r.company.name").alias("company"), *_city_country(first))


def posting_locations(pages: DataFrame) -> DataFrame:
    """Every location of every posting split into city and country."""
    r = results(pages)
    return r.select("page_no", "position",
                    F.posexplode("r.locations").alias("loc_index", "loc")).select(
        "page_no", "position", F.col("loc_index").cast("int").alias("loc_index"),
        F.col("loc.name").alias("name"), *_city_country(F.col("loc.name")))


def fetch_errors(pages: DataFrame) -> DataFrame:
    """Pages that yield no postings, with the first reason that applies."""
    p = parse_pages(pages)
    reason = (F.when(F.col("http_status") != 200, F.lit("http_status"))
              .when(F.col("body").isNull(), F.lit("no_body"))
              .when(~F.col("json_ok"), F.lit("bad_json"))
              .when(F.col("doc.results").isNull(), F.lit("no_results")))
    return p.select("page_no", "http_status", reason.alias("reason")) \
        .where(F.col("reason").isNotNull())


def dedup_postings(pages: DataFrame) -> DataFrame:
    """One row per posting id: how often it occurs and its latest fetch
    (ties to the greater page number, then the first position on the page).
    ``max_by`` keeps the aggregation partial, so a posting repeated on many
    pages never gathers in one task."""
    r = results(pages).where(F.col("r.id").isNotNull())
    pick = F.max_by(F.struct(F.col("page_no"), F.col("r.name").alias("job"),
                             F.col("r.company.name").alias("company")),
                    F.struct("fetched_at", "page_no", (-F.col("position")).alias("neg_pos")))
    return (r.groupBy(F.col("r.id").alias("id"))
            .agg(F.count(F.lit(1)).alias("occurrences"), pick.alias("p"))
            .select("id", "occurrences", "p.page_no", "p.job", "p.company"))


def company_counts(pages: DataFrame) -> DataFrame:
    """Distinct postings per company and job type, each posting counted once
    (in the version of its latest fetch)."""
    r = results(pages).where(F.col("r.id").isNotNull())
    latest = r.groupBy(F.col("r.id").alias("id")).agg(F.max_by(
        F.struct(F.col("r.company.name").alias("company"), F.col("r.type").alias("job_type")),
        F.struct("fetched_at", "page_no", (-F.col("position")).alias("neg_pos"))).alias("p"))
    return latest.groupBy("p.company", "p.job_type").agg(F.count(F.lit(1)).alias("postings"))


def title_variants(pages: DataFrame, max_edits: int = 2) -> DataFrame:
    """Job titles that differ by a few characters, with the number of postings under
    each; every posting counts once, in the version of its latest fetch."""
    titles = dedup_postings(pages).where(F.col("job").isNotNull()).groupBy("job").agg(F.count(F.lit(1)).alias("postings"))
    return (similar_texts(titles, "job", max_edits)
            .join(titles.toDF("a", "postings_a"), "a").join(titles.toDF("b", "postings_b"), "b")
            .select(F.col("a").alias("title_a"), F.col("b").alias("title_b"), "distance", "postings_a", "postings_b"))


def export_postings(flat: DataFrame, path: str, copy_to: str | None = None) -> str:
    """Write the flat postings as one headed CSV (no index column, spaces
    kept) in page and position order, and copy it to ``copy_to``."""
    ordered = flat.orderBy("page_no", "position").select(*FLAT_COLUMNS)
    part = write_single_csv(ordered, path)
    if copy_to:
        copy_file(flat.sparkSession, part, copy_to)
    return part


# --- queries over a tables folder -------------------------------------------

def _pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "job_pages")


def flatten_report(spark: SparkSession, root: str) -> DataFrame:
    """Flat postings; also written as ``jobs.csv`` and copied to a bucket folder."""
    work = new_work_dir(spark, "postings")
    flat = flatten_postings(_pages(spark, root))
    flat.write.parquet(f"{work}/flat")
    stored = spark.read.parquet(f"{work}/flat")
    export_postings(stored, f"{work}/jobs.csv", f"{work}/bucket/jobs.csv")
    return stored


def locations_report(spark: SparkSession, root: str) -> DataFrame:
    return posting_locations(_pages(spark, root))


def fetch_errors_report(spark: SparkSession, root: str) -> DataFrame:
    return fetch_errors(_pages(spark, root))


def dedup_report(spark: SparkSession, root: str) -> DataFrame:
    return dedup_postings(_pages(spark, root))


def title_variants_report(spark: SparkSession, root: str) -> DataFrame:
    return title_variants(_pages(spark, root))


def company_counts_report(spark: SparkSession, root: str) -> DataFrame:
    return company_counts(_pages(spark, root))


# --- SQL statements of the same results --------------------------------------

_RESULTS_CTE = """
pages AS (
  SELECT page_no, fetched_at, http_status, body,
    CASE WHEN json_valid(body) THEN body::JSON END AS j FROM job_pages
),
usable AS (
  SELECT * FROM pages WHERE http_status = 200 AND json_type(j, '$.results') = 'ARRAY'
),
res AS (
  SELECT page_no, fetched_at, (g.i - 1)::INTEGER AS position,
    j->('$.results[' || (g.i - 1) || ']') AS r
  FROM usable, LATERAL generate_series(1, json_array_length(j, '$.results')::BIGINT) g(i)
)"""

_CITY = "split_part({n}, ',', 1)"
_COUNTRY = ("CASE WHEN strpos({n}, ',') > 0 THEN "
            "split_part(substr({n}, strpos({n}, ',') + 1), ',', 1) END")

FLATTEN_SQL = f"""WITH {_RESULTS_CTE}
SELECT page_no, position, substr(r->>'$.publication_date', 1, 10) AS publication_date,
  r->>'$.type' AS job_type, r->>'$.name' AS job, r->>'$.company.name' AS company,
  {_CITY.format(n="(r->>'$.locations[0].name')")} AS city,
  {_COUNTRY.format(n="(r->>'$.locations[0].name')")} AS country
FROM res"""

LOCATIONS_SQL = f"""WITH {_RESULTS_CTE},
locs AS (
  SELECT page_no, position, (g.k - 1)::INTEGER AS loc_index,
    r->>('$.locations[' || (g.k - 1) || '].name') AS name
  FROM res, LATERAL generate_series(1, coalesce(json_array_length(r, '$.locations'), 0)::BIGINT) g(k)
)
SELECT page_no, position, loc_index, name,
  {_CITY.format(n='name')} AS city, {_COUNTRY.format(n='name')} AS country
FROM locs"""

FETCH_ERRORS_SQL = """
WITH pages AS (SELECT page_no, http_status, body,
                 CASE WHEN json_valid(body) THEN body::JSON END AS j FROM job_pages)
SELECT page_no, http_status, CASE
    WHEN http_status <> 200 THEN 'http_status'
    WHEN body IS NULL THEN 'no_body'
    WHEN j IS NULL THEN 'bad_json'
    ELSE 'no_results' END AS reason
FROM pages
WHERE http_status <> 200 OR body IS NULL OR j IS NULL
   OR coalesce(json_type(j, '$.results'), 'NULL') <> 'ARRAY'"""

DEDUP_SQL = f"""WITH {_RESULTS_CTE},
ids AS (SELECT (r->>'$.id')::BIGINT AS id, page_no, fetched_at, position,
          r->>'$.name' AS job, r->>'$.company.name' AS company FROM res
        WHERE r->>'$.id' IS NOT NULL)
SELECT id, occurrences, page_no, job, company FROM (
  SELECT *, count(*) OVER (PARTITION BY id)::BIGINT AS occurrences,
    row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, page_no DESC, position) AS rn
  FROM ids) WHERE rn = 1"""

COMPANY_COUNTS_SQL = f"""WITH {_RESULTS_CTE},
ids AS (SELECT (r->>'$.id')::BIGINT AS id, page_no, fetched_at, position,
          r->>'$.company.name' AS company, r->>'$.type' AS job_type FROM res
        WHERE r->>'$.id' IS NOT NULL),
latest AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, page_no DESC,
                                 position) AS rn FROM ids) WHERE rn = 1)
SELECT company, job_type, count(*)::BIGINT AS postings FROM latest GROUP BY ALL"""
