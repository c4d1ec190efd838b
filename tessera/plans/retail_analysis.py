"""Analyses of store sales and stock: stock at the time of each sale, order
proposals, promotions that ran out, baskets and dashboard totals.

The ``*_report`` functions read their tables from a folder.  The SQL constants state
the same results for tables of those names.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import product as product_of
from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import zero_if_null
from tessera.session import new_work_dir, with_dynamic_overwrite
from tessera.sources.tables import read_table

ITEM = ["store_key", "prod_key"]
PLAN_DATE = "2024-06-30"


def stock_days(stock: DataFrame, **measures: Column) -> DataFrame:
    """One row per date, store and product with a snapshot, none of them null."""
    return stock.dropna(subset=["cal_dt", *ITEM]).groupBy("cal_dt", *ITEM).agg(
        *[value.alias(name) for name, value in measures.items()])


def sales_with_last_stock(txn: DataFrame, stock: DataFrame) -> DataFrame:
    """Every sales line with the date of the last snapshot of its store and product
    up to that day, and the smallest stock counted then.

    The snapshot is looked up once per store, product and day, not per line: such a
    timeline has no more rows than there are days, however often a product sells.
    """
    counted = stock_days(stock, on_hand=F.min("inventory_on_hand_qty"))
    sold = txn.select(F.col("trans_dt").alias("cal_dt"), *ITEM).dropna().distinct()
    days = counted.withColumn("stock", F.struct(F.col("cal_dt").alias("stock_dt"), "on_hand")).drop("on_hand")
    timeline = days.unionByName(sold.withColumn("asked", F.lit(True)), allowMissingColumns=True)
    # a snapshot of the same day comes first
    upto = Window.partitionBy(*ITEM).orderBy("cal_dt", F.col("asked").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, 0)
    last = (timeline.withColumn("stock", F.last("stock", ignorenulls=True).over(upto)).where("asked")
            .select(F.col("cal_dt").alias("trans_dt"), *ITEM, "stock"))
    return txn.join(last, ["trans_dt", *ITEM], "left").select(
        "trans_id", *ITEM, "trans_dt", "sales_qty", "stock.stock_dt", F.col("stock.on_hand").alias("stock_on_hand_qty"))


def reorder_plan(txn: DataFrame, stock: DataFrame, store: DataFrame, product: DataFrame, as_of: str,
                 weeks: int = 2) -> DataFrame:
    """How much of each product a store must order on a day to hold the sales of the
    coming ``weeks``, at the pace of the last 28 days.  Only known stores and products
    count, and only rows up to that day."""
    day = F.lit(as_of).cast("date")
    recent = F.col("trans_dt").between(F.date_sub(day, 27), day)
    sold = txn.where(recent).groupBy(*ITEM).agg(F.sum("sales_qty").alias("sold"))
    last = (stock_days(stock.where(F.col("cal_dt") <= day), on_hand=F.min("inventory_on_hand_qty"),
                       on_order=F.min("inventory_on_order_qty"))
            .groupBy(*ITEM).agg(F.max(F.struct("cal_dt", "on_hand", "on_order")).alias("last")))
    quantity = {"avg_week_qty": (zero_if_null("sold") * F.expr("0.25")).cast("decimal(38,4)"),
                "on_hand_qty": zero_if_null("last.on_hand"), "on_order_qty": zero_if_null("last.on_order")}
    known = (last.join(sold, ITEM, "full").join(store.select("store_key"), "store_key", "left_semi")
             .join(product.select("prod_key"), "prod_key", "left_semi"))
    need = F.col("avg_week_qty") * F.lit(weeks) - F.col("on_hand_qty") - F.col("on_order_qty")
    return (known.select(*ITEM, F.col("last.cal_dt").alias("stock_dt"), *[v.alias(k) for k, v in quantity.items()])
            .select(*ITEM, "stock_dt", "on_hand_qty", "on_order_qty", "avg_week_qty",
                    need.cast("decimal(38,4)").alias("order_qty")).where("order_qty > 0"))


def publish_plan(plan: DataFrame, folder: str, as_of: str) -> DataFrame:
    """Write a plan to the folder of its day, in place of an earlier one, and read it back."""
    spark = plan.sparkSession
    with with_dynamic_overwrite(spark):
        plan.withColumn("as_of", F.lit(as_of)).write.mode("overwrite").partitionBy("as_of").parquet(folder)
    return spark.read.schema(plan.schema).parquet(f"{folder}/as_of={as_of}")


def promotion_stockouts(stock: DataFrame) -> DataFrame:
    """Promotions and out-of-stock periods of a store's product that share days.

    Both are runs of successive snapshot days.  Within a run of promoted days the
    number of other days so far stays the same, which names the run.
    """
    days = stock_days(stock, promo=F.coalesce(F.max("promotion_flg"), F.lit(False)),
                      out=F.coalesce(F.max(F.col("out_of_stock_flg") == 1), F.lit(False)))
    so_far = Window.partitionBy(*ITEM).orderBy("cal_dt")
    runs = days.withColumns({f"{kind}_run": F.count_if(~F.col(kind)).over(so_far) for kind in ("promo", "out")})
    edges = {f"{name}_{edge}": pick(F.when(F.col(kind), F.col("cal_dt"))).over(Window.partitionBy(*ITEM, f"{kind}_run"))
             for kind, name in (("promo", "promo"), ("out", "stockout")) for edge, pick in (("start", F.min), ("end", F.max))}
    return runs.withColumns(edges).where("promo AND out").groupBy(*ITEM, *edges).agg(
        F.count(F.lit(1)).alias("shared_days"))


def basket_rules(txn: DataFrame, least_share: str = "0.0005") -> DataFrame:
    """For products often bought together: how much more likely each is in a basket
    that holds the others.  A set of products counts when at least ``least_share`` of
    all baskets hold it.  Returned lines are left out."""
    baskets = (txn.where("sales_qty > 0 AND trans_id IS NOT NULL AND prod_key IS NOT NULL")
               .groupBy("trans_id").agg(F.collect_set("prod_key").alias("items")))
    n = baskets.count()
    least = max(1, ceil(n * Fraction(least_share)))
    # half a basket less, so that rounding can't raise the number of baskets asked for
    frequent = FPGrowth(itemsCol="items", minSupport=(least - 0.5) / max(n, 1)).fit(baskets).freqItemsets
    sets = frequent.select(F.sort_array("items").alias("items"), F.col("freq").alias("baskets"))
    rules = (sets.where(F.size("items") > 1).select("*", F.explode("items").alias("consequent"))
             .withColumn("antecedent", F.array_remove("items", F.col("consequent"))))
    single = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("baskets").alias("alone"))
    confidence = F.col("baskets") / F.col("without")
    return (rules.join(sets.select(F.col("items").alias("antecedent"), F.col("baskets").alias("without")), "antecedent")
            .join(single, "consequent")
            .select("antecedent", "consequent", "baskets", confidence.alias("confidence"),
                    (confidence * n / F.col("alone")).alias("lift")))


def sales_subtotals(txn: DataFrame, calendar: DataFrame, store: DataFrame, product: DataFrame) -> DataFrame:
    """Sales and transactions by quarter, region and category, with all subtotals.

    Each transaction lists the groups and subtotals it belongs to, so that counting them
    needs no memory of the transactions seen in each."""
    by = ["yr_qtr_num", "region", "category_key"]
    flags = ["all_quarters", "all_regions", "all_categories"]
    lines = (txn.join(calendar.select(F.col("cal_dt").alias("trans_dt"), "yr_qtr_num"), "trans_dt")
             .join(store.select("store_key", "region"), "store_key", "left")
             .join(product.select("prod_key", "category_key"), "prod_key", "left"))
    single = lines.groupBy(*by).agg(F.sum("sales_qty").alias("qty"), F.sum("sales_amt").alias("amt"))
    sums = single.cube(*by).agg(*[(F.grouping(c) == 1).alias(flag) for c, flag in zip(by, flags)],
                               F.sum("qty").alias("qty"), F.sum("amt").alias("amt"), F.lit(0).cast("long").alias("n"))

    def totals_of(group: Column) -> Column:
        """The group itself and its seven subtotals."""
        return F.array(*[F.struct(*[F.lit(f).alias(flag) for f, flag in zip(over_all, flags)],
                                  *[F.when(F.lit(not f), group[c]).alias(c) for f, c in zip(over_all, by)])
                         for over_all in product_of([False, True], repeat=3)])

    groups = lines.where("trans_id IS NOT NULL").repartition("trans_id").groupBy("trans_id").agg(F.array_sort(F.collect_set(F.struct(*by))).alias("groups"))
    alike = groups.groupBy("groups").agg(F.count(F.lit(1)).alias("n"))
    counts = alike.select("n", F.explode(F.array_distinct(F.flatten(F.transform("groups", totals_of)))).alias("g")).select("g.*", "n")
    columns = [c for pair in zip(flags, by) for c in pair]
    return sums.unionByName(counts, allowMissingColumns=True).groupBy(*columns).agg(
        zero_if_null(F.sum("qty")).cast("decimal(38,2)").alias("sales_qty"),
        zero_if_null(F.sum("amt")).cast("decimal(38,2)").alias("sales_amt"), F.sum("n").alias("transactions"))


# --- queries over a tables folder ---------------------------------------------

def _tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, f"retail_{name}") for name in names]


def last_stock_report(spark: SparkSession, root: str) -> DataFrame:
    return sales_with_last_stock(*_tables(spark, root, "txn", "stock"))


def reorder_plan_report(spark: SparkSession, root: str, as_of: str = PLAN_DATE) -> DataFrame:
    plan = reorder_plan(*_tables(spark, root, "txn", "stock", "store", "product"), as_of)
    return publish_plan(plan, f"{new_work_dir(spark, 'reorder')}/plans", as_of)


def promotion_stockouts_report(spark: SparkSession, root: str) -> DataFrame:
    return promotion_stockouts(*_tables(spark, root, "stock"))


def basket_rules_report(spark: SparkSession, root: str) -> DataFrame:
    return basket_rules(*_tables(spark, root, "txn"))


def sales_subtotals_report(spark: SparkSession, root: str) -> DataFrame:
    return sales_subtotals(*_tables(spark, root, "txn", "calendar", "store", "product"))


# --- SQL statements of the same results ----------------------------------------

LAST_STOCK_SQL = """
WITH counted AS (SELECT cal_dt, store_key, prod_key, min(inventory_on_hand_qty) AS qty FROM retail_stock GROUP BY ALL)
SELECT trans_id, t.store_key, t.prod_key, trans_dt, sales_qty, s.cal_dt AS stock_dt, s.qty AS stock_on_hand_qty
FROM retail_txn t ASOF LEFT JOIN counted s
  ON t.store_key = s.store_key AND t.prod_key = s.prod_key AND t.trans_dt >= s.cal_dt"""

REORDER_PLAN_SQL = f"""
WITH last_stock AS (
  SELECT store_key, prod_key, cal_dt AS stock_dt, min(inventory_on_hand_qty) AS on_hand, min(inventory_on_order_qty) AS on_order
  FROM retail_stock WHERE cal_dt <= DATE '{PLAN_DATE}' GROUP BY store_key, prod_key, cal_dt
  QUALIFY row_number() OVER (PARTITION BY store_key, prod_key ORDER BY cal_dt DESC) = 1),
sold AS (
  SELECT store_key, prod_key, sum(sales_qty) AS qty FROM retail_txn
  WHERE trans_dt > DATE '{PLAN_DATE}' - 28 AND trans_dt <= DATE '{PLAN_DATE}' GROUP BY ALL),
plan AS (
  SELECT store_key, prod_key, stock_dt, coalesce(on_hand, 0)::DECIMAL(38,2) AS on_hand_qty,
    coalesce(on_order, 0)::DECIMAL(38,2) AS on_order_qty, (coalesce(qty, 0)::DECIMAL(30,2) * 0.25)::DECIMAL(38,4) AS avg_week_qty
  FROM last_stock FULL JOIN sold USING (store_key, prod_key)
  WHERE store_key IN (SELECT store_key FROM retail_store) AND prod_key IN (SELECT prod_key FROM retail_product))
SELECT *, (2 * avg_week_qty - on_hand_qty - on_order_qty)::DECIMAL(38,4) AS order_qty FROM plan
WHERE 2 * avg_week_qty - on_hand_qty - on_order_qty > 0"""

PROMOTION_STOCKOUTS_SQL = """
WITH flags AS (
  SELECT store_key, prod_key, cal_dt, coalesce(bool_or(promotion_flg), false) AS promo,
    coalesce(bool_or(out_of_stock_flg = 1), false) AS out
  FROM retail_stock WHERE cal_dt IS NOT NULL AND store_key IS NOT NULL AND prod_key IS NOT NULL GROUP BY ALL),
days AS (SELECT *, row_number() OVER (PARTITION BY store_key, prod_key ORDER BY cal_dt) AS n FROM flags),
promoted AS (SELECT *, n - row_number() OVER (PARTITION BY store_key, prod_key ORDER BY n) AS run FROM days WHERE promo),
missing AS (SELECT *, n - row_number() OVER (PARTITION BY store_key, prod_key ORDER BY n) AS run FROM days WHERE out),
promotions AS (SELECT store_key, prod_key, min(n) AS a, max(n) AS b, min(cal_dt) AS promo_start, max(cal_dt) AS promo_end
               FROM promoted GROUP BY store_key, prod_key, run),
stockouts AS (SELECT store_key, prod_key, min(n) AS c, max(n) AS d, min(cal_dt) AS stockout_start, max(cal_dt) AS stockout_end
              FROM missing GROUP BY store_key, prod_key, run)
SELECT store_key, prod_key, promo_start, promo_end, stockout_start, stockout_end, least(b, d) - greatest(a, c) + 1 AS shared_days
FROM promotions JOIN stockouts USING (store_key, prod_key) WHERE a <= d AND c <= b"""

SALES_SUBTOTALS_SQL = """
SELECT grouping(yr_qtr_num) = 1 AS all_quarters, yr_qtr_num, grouping(region) = 1 AS all_regions, region,
  grouping(category_key) = 1 AS all_categories, category_key, coalesce(sum(sales_qty), 0)::DECIMAL(38,2) AS sales_qty,
  coalesce(sum(sales_amt), 0)::DECIMAL(38,2) AS sales_amt, count(DISTINCT trans_id) AS transactions
FROM retail_txn JOIN retail_calendar ON cal_dt = trans_dt
LEFT JOIN retail_store USING (store_key) LEFT JOIN retail_product USING (prod_key)
GROUP BY CUBE (yr_qtr_num, region, category_key)"""
