"""Shop customers: sales per customer, the top ten, their names, and the
daily payload posted to the customer API.

Inputs are ``shop_orders`` (orderID, customerID, sales, orderDate) and
``shop_customers`` (customerID, CustomerName).  Ranking breaks ties by the
smaller customer ID; the top-k step is a ``TakeOrderedAndProject`` (a bounded
heap per partition), and the ID list it yields has at most k rows, which
Spark's size check broadcasts to the lookup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import zero_if_null
from tessera.operators.ordinal import with_competition_rank
from tessera.session import new_work_dir, ship_package
from tessera.sinks.http import json_array, post_body, post_json_batches
from tessera.sources.tables import read_table

TOP_K = 10
RUN_DATE = "2024-01-02"


def customer_sales(orders: DataFrame) -> DataFrame:
    """Total sales per customer (null customer is one group)."""
    return orders.groupBy("customerID").agg(F.sum("sales").alias("sum_sales"))


def ranked_totals(orders: DataFrame) -> DataFrame:
    return customer_sales(orders).where(
        F.col("customerID").isNotNull() & F.col("sum_sales").isNotNull())


def top_customers(orders: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k customers with the largest totals, ties to the smaller ID."""
    order = [F.col("sum_sales").desc(), F.col("customerID").asc()]
    top = ranked_totals(orders).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "customerID", "sum_sales")


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Per month of first order and months since: how many of those customers order
    then, and for how much.  Refunds, and orders without customer or date, are left out."""
    month = F.trunc("orderDate", "month")
    monthly = (orders.where("sales >= 0 OR sales IS NULL").dropna(subset=["customerID", "orderDate"])
               .groupBy("customerID", month.alias("month")).agg(F.sum("sales").alias("sales")))
    first = F.min("month").over(Window.partitionBy("customerID"))
    since = F.months_between("month", "cohort_month").cast("int")
    cohorts = (monthly.withColumn("cohort_month", first).groupBy("cohort_month", since.alias("months_since"))
               .agg(F.count(F.lit(1)).alias("customers"), F.sum("sales").alias("sales")))
    # all of a cohort order in its first month
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return cohorts.withColumn("cohort_size", size).select(
        "cohort_month", "months_since", "customers", "cohort_size", (F.col("customers") / F.col("cohort_size")).alias("retention"),
        zero_if_null("sales").cast("decimal(38,2)").alias("sales"))


def customer_sales_rank(orders: DataFrame) -> DataFrame:
    """Every customer ranked by total; ties share a rank."""
    ranked = with_competition_rank(ranked_totals(orders), "sum_sales", True, "sales_rank")
    return ranked.select("customerID", "sum_sales", "sales_rank")


def customer_lookup(customers: DataFrame, ids: DataFrame) -> DataFrame:
    """Customers whose ID is in ``ids``, names as stored.  No broadcast hint:
    a top-k list carries its row bound in the plan, so Spark's size check
    broadcasts it, while a long list falls back to a shuffle semi-join."""
    return customers.join(ids.select("customerID").distinct(), "customerID",
                          "left_semi").select("customerID", "CustomerName")


def unknown_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders whose customer is null or absent from the customer table."""
    known = customers.select("customerID", F.lit(True).alias("_known"))
    joined = orders.join(known, "customerID", "left")
    reason = (F.when(F.col("customerID").isNull(), F.lit("null_customer"))
              .when(F.col("_known").isNull(), F.lit("unknown_customer")))
    return joined.select("orderID", "customerID", "sales", reason.alias("reason")) \
        .where(F.col("reason").isNotNull())


def dated_records(customers: DataFrame, run_date: str) -> DataFrame:
    """{id, name, date} records stamped with the run date."""
    return customers.select(F.col("customerID").alias("id"),
                            F.col("CustomerName").alias("name"),
                            F.lit(run_date).alias("date"))


def id_document(top: DataFrame, column: str = "customerID") -> DataFrame:
    """One row whose ``json`` is ``{column: {"0": id, "1": id, ...}}`` in rank
    order.  ``top`` is bounded (the top k), so collecting it into one array
    is safe."""
    entries = F.array_sort(F.collect_list(F.struct(F.col("rank"), F.col(column))))
    as_map = F.map_from_entries(F.transform(
        entries, lambda e: F.struct((e["rank"] - 1).cast("string"), e[column])))
    return top.agg(F.to_json(F.struct(as_map.alias(column))).alias("json"))


def write_id_document(top: DataFrame, path: str) -> None:
    id_document(top).coalesce(1).write.mode("overwrite").text(path)


def read_id_document(spark: SparkSession, path: str, column: str = "customerID") -> DataFrame:
    """Rows ``(position, column)`` of a column-oriented ID document."""
    doc = spark.read.schema(f"{column} map<string, bigint>").json(path)
    return doc.select(F.explode(column).alias("pos", column)).select(
        F.col("pos").cast("int").alias("position"), column)


# --- queries over a tables folder -------------------------------------------

def _orders(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "shop_orders")


def _customers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "shop_customers")


def customer_sales_report(spark: SparkSession, root: str) -> DataFrame:
    return customer_sales(_orders(spark, root))


def top_customers_report(spark: SparkSession, root: str) -> DataFrame:
    return top_customers(_orders(spark, root))


def cohort_retention_report(spark: SparkSession, root: str) -> DataFrame:
    return cohort_retention(_orders(spark, root))


def customer_sales_rank_report(spark: SparkSession, root: str) -> DataFrame:
    return customer_sales_rank(_orders(spark, root))


def customer_lookup_report(spark: SparkSession, root: str) -> DataFrame:
    return customer_lookup(_customers(spark, root), top_customers(_orders(spark, root)))


def unknown_customers_report(spark: SparkSession, root: str) -> DataFrame:
    return unknown_customers(_orders(spark, root), _customers(spark, root))


def id_file_report(spark: SparkSession, root: str) -> DataFrame:
    """Write the ranked ID document as one text file and read it back."""
    path = new_work_dir(spark, "customer-ids")
    write_id_document(top_customers(_orders(spark, root)), path)
    return spark.read.text(path).select(F.col("value").alias("json"))


def id_file_read_report(spark: SparkSession, root: str) -> DataFrame:
    path = new_work_dir(spark, "customer-ids")
    write_id_document(top_customers(_orders(spark, root)), path)
    return read_id_document(spark, path)


def top_customer_payload(spark: SparkSession, orders: DataFrame, customers: DataFrame,
                         run_date: str, endpoint: str, work: str) -> DataFrame:
    """Daily job: top ten → names → dated records; writes the ID file, posts
    the records as one JSON array and records the response status.
    Returns the records."""
    ship_package(spark)
    top = top_customers(orders).persist()
    write_id_document(top, f"{work}/ids")
    records = dated_records(customer_lookup(customers, top), run_date)
    records.write.mode("overwrite").parquet(f"{work}/records")
    stored = spark.read.parquet(f"{work}/records")
    # The top ten fit one bounded array; it is built and posted in one task.
    body = stored.agg(F.array_sort(F.collect_list(F.to_json(F.struct("id", "name", "date"))))
                      .alias("lines"))

    def post(frames):
        import pandas as pd
        for frame in frames:
            for lines in frame["lines"]:
                yield pd.DataFrame({"status": [post_body(endpoint, json_array(list(lines)))]})

    body.mapInPandas(post, "status int").write.mode("overwrite").parquet(f"{work}/status")
    top.unpersist()
    return stored


def top_customer_payload_report(spark: SparkSession, root: str,
                                run_date: str = RUN_DATE) -> DataFrame:
    work = new_work_dir(spark, "customer-payload")
    return top_customer_payload(spark, _orders(spark, root), _customers(spark, root),
                                run_date, f"{work}/endpoint", work)


def payload_post_report(spark: SparkSession, root: str, run_date: str = RUN_DATE,
                        batch_size: int = 100) -> DataFrame:
    """Post every customer's dated record in bounded batches; one status row
    per batch, written once so the posts are not repeated on later reads."""
    work = new_work_dir(spark, "customer-post")
    records = dated_records(_customers(spark, root), run_date)
    post_json_batches(records, f"{work}/endpoint", batch_size) \
        .write.parquet(f"{work}/status")
    return spark.read.parquet(f"{work}/status")


# --- SQL statements of the same results --------------------------------------

CUSTOMER_SALES_SQL = """
SELECT customerID, sum(sales)::DECIMAL(38,2) AS sum_sales FROM shop_orders GROUP BY customerID"""

_TOTALS = """(SELECT customerID, sum(sales)::DECIMAL(38,2) AS sum_sales FROM shop_orders
  WHERE customerID IS NOT NULL GROUP BY customerID HAVING sum(sales) IS NOT NULL)"""

TOP_CUSTOMERS_SQL = f"""
SELECT row_number() OVER (ORDER BY sum_sales DESC, customerID)::INTEGER AS rank,
  customerID, sum_sales
FROM {_TOTALS} t ORDER BY sum_sales DESC, customerID LIMIT 10"""

CUSTOMER_SALES_RANK_SQL = f"""
SELECT customerID, sum_sales, rank() OVER (ORDER BY sum_sales DESC)::BIGINT AS sales_rank
FROM {_TOTALS} t"""

CUSTOMER_LOOKUP_SQL = f"""
SELECT c.customerID, c.CustomerName FROM shop_customers c
WHERE c.customerID IN (SELECT customerID FROM {_TOTALS} t
                       ORDER BY sum_sales DESC, customerID LIMIT 10)"""

UNKNOWN_CUSTOMERS_SQL = """
SELECT o.orderID, o.customerID, o.sales,
  CASE WHEN o.customerID IS NULL THEN 'null_customer' ELSE 'unknown_customer' END AS reason
FROM shop_orders o
WHERE o.customerID IS NULL
   OR o.customerID NOT IN (SELECT customerID FROM shop_customers)"""

ID_FILE_READ_SQL = f"""
SELECT (row_number() OVER (ORDER BY sum_sales DESC, customerID) - 1)::INTEGER AS position,
  customerID
FROM {_TOTALS} t ORDER BY sum_sales DESC, customerID LIMIT 10"""

TOP_CUSTOMER_PAYLOAD_SQL = f"""
SELECT c.customerID AS id, c.CustomerName AS name, '{RUN_DATE}' AS date FROM shop_customers c
WHERE c.customerID IN (SELECT customerID FROM {_TOTALS} t
                       ORDER BY sum_sales DESC, customerID LIMIT 10)"""

ID_FILE_SQL = f"""
WITH top AS (
  SELECT row_number() OVER (ORDER BY sum_sales DESC, customerID) - 1 AS position, customerID
  FROM {_TOTALS} t ORDER BY sum_sales DESC, customerID LIMIT 10
)
SELECT '{{"customerID":{{' || coalesce(string_agg('"' || position || '":' || customerID, ','
                                                  ORDER BY position), '') || '}}}}' AS json
FROM top"""

COHORT_RETENTION_SQL = """
WITH o AS (SELECT customerID, date_trunc('month', orderDate)::DATE AS month, sales FROM shop_orders
           WHERE customerID IS NOT NULL AND orderDate IS NOT NULL AND (sales IS NULL OR sales >= 0)),
c AS (SELECT customerID, min(month) AS cohort_month FROM o GROUP BY ALL),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, month)::INTEGER AS months_since, count(DISTINCT customerID) AS customers,
  cohort_size, count(DISTINCT customerID) / cohort_size AS retention, coalesce(sum(sales), 0)::DECIMAL(38,2) AS sales
FROM o JOIN c USING (customerID) JOIN sizes USING (cohort_month) GROUP BY cohort_month, month, cohort_size"""
