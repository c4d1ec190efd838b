"""Retail queries over a folder of input tables.

Each function takes a session and the folder holding the raw tables
(``retail_txn``, ``retail_stock``, ``retail_calendar``, ``retail_store``,
``retail_product``) and returns a lazy DataFrame.  The SQL constants beside
them state the same results in plain SQL over tables of those names; they
serve as independent checks of the DataFrame plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.plans import retail
from tessera.sources.tables import read_table

AS_OF = "2023-06-30"


def _inputs(spark: SparkSession, root: str):
    return tuple(read_table(spark, root, n) for n in
                 ("retail_txn", "retail_stock", "retail_calendar"))


def daily_sales_report(spark: SparkSession, root: str) -> DataFrame:
    return retail.daily_sales(read_table(spark, root, "retail_txn"))


def daily_fact_report(spark: SparkSession, root: str) -> DataFrame:
    txn, stock, _ = _inputs(spark, root)
    return retail.daily_fact(txn, stock)


def weekly_fact_report(spark: SparkSession, root: str) -> DataFrame:
    txn, stock, cal = _inputs(spark, root)
    return retail.weekly_fact_from_inputs(txn, stock, cal)


def weekly_fact_as_of_report(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    txn, stock, cal = _inputs(spark, root)
    txn, stock = retail.as_of_inputs(txn, stock, as_of)
    return retail.weekly_fact_from_inputs(txn, stock, cal)


def store_year_report(spark: SparkSession, root: str) -> DataFrame:
    return retail.store_year_report(weekly_fact_report(spark, root),
                                    read_table(spark, root, "retail_store"))


def store_week_sales_report(spark: SparkSession, root: str) -> DataFrame:
    return retail.store_week_sales(weekly_fact_report(spark, root),
                                   read_table(spark, root, "retail_store"))


def category_week_sales_report(spark: SparkSession, root: str) -> DataFrame:
    return retail.category_week_sales(weekly_fact_report(spark, root),
                                      read_table(spark, root, "retail_product"))


def stock_coverage_report(spark: SparkSession, root: str) -> DataFrame:
    return retail.stock_coverage(*_inputs(spark, root))


def key_validation_report(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine rows with bad keys into a table, pass the other rows on to
    clean tables unchanged, and return the quarantine table."""
    from tessera.session import new_work_dir

    work = new_work_dir(spark, "retail-keys")
    txn, stock, cal = _inputs(spark, root)
    quarantine, clean_txn, clean_stock = retail.key_validation(
        txn, stock, cal, read_table(spark, root, "retail_store"),
        read_table(spark, root, "retail_product"))
    quarantine.write.parquet(f"{work}/quarantine")
    clean_txn.write.parquet(f"{work}/clean_txn")
    clean_stock.write.parquet(f"{work}/clean_stock")
    return spark.read.parquet(f"{work}/quarantine")


def distinct_products_approx_report(spark: SparkSession, root: str) -> DataFrame:
    return retail.distinct_products_approx(read_table(spark, root, "retail_txn"),
                                           read_table(spark, root, "retail_calendar"))


def sales_quantiles_approx_report(spark: SparkSession, root: str) -> DataFrame:
    return retail.sales_quantiles_approx(read_table(spark, root, "retail_txn"))


def week_over_week_report(spark: SparkSession, root: str) -> DataFrame:
    return retail.week_over_week(weekly_fact_report(spark, root),
                                 read_table(spark, root, "retail_calendar"))


def demand_forecast_report(spark: SparkSession, root: str) -> DataFrame:
    return retail.demand_forecast(weekly_fact_report(spark, root),
                                  read_table(spark, root, "retail_calendar"))


def promotion_lift_report(spark: SparkSession, root: str) -> DataFrame:
    txn, stock, _ = _inputs(spark, root)
    return retail.promotion_lift(txn, stock)


def waste_report(spark: SparkSession, root: str) -> DataFrame:
    _, stock, cal = _inputs(spark, root)
    return retail.weekly_waste(stock, cal, read_table(spark, root, "retail_product"))


def basket_pairs_report(spark: SparkSession, root: str) -> DataFrame:
    return retail.basket_pairs(read_table(spark, root, "retail_txn"))


# --- SQL statements of the same results --------------------------------------
# Decimal means are computed on integers (hundredths and millionths) and
# rounded half away from zero, as Spark rounds decimal division.

def _half_up(num: str, den: str) -> str:
    """SQL for round-half-up of num/den on integers, any signs."""
    return (f"(sign({num}) * sign({den}) * "
            f"((2 * abs({num}) + abs({den})) // (2 * abs({den}))))")


_DAILY_SALES_CTE = f"""
daily_sales AS (
  SELECT trans_dt AS cal_dt, store_key, prod_key,
    sum(sales_qty)::DECIMAL(38,2) AS sales_qty,
    CASE WHEN count(sales_price) > 0 THEN
      {_half_up('sum(CAST(sales_price * 100 AS HUGEINT)) * 10000', 'count(sales_price)')}
      ::DECIMAL(38,0) * 0.000001::DECIMAL(38,6) END AS sales_price,
    sum(sales_amt)::DECIMAL(38,2) AS sales_amt,
    CASE WHEN count(discount) > 0 THEN
      {_half_up('sum(CAST(discount * 100 AS HUGEINT)) * 10000', 'count(discount)')}
      ::DECIMAL(38,0) * 0.000001::DECIMAL(38,6) END AS discount,
    sum(sales_cost)::DECIMAL(38,2) AS sales_cost,
    sum(sales_mgrn)::DECIMAL(38,2) AS sales_mgrn,
    sum(ship_cost)::DECIMAL(38,2) AS ship_cost
  FROM retail_txn GROUP BY ALL
)"""

DAILY_SALES_SQL = f"WITH {_DAILY_SALES_CTE} SELECT * FROM daily_sales"

_DAILY_FACT_CTE = f"""{_DAILY_SALES_CTE},
daily_fact AS (
  SELECT coalesce(s.cal_dt, i.cal_dt) AS cal_dt,
    coalesce(s.store_key, i.store_key) AS store_key,
    coalesce(s.prod_key, i.prod_key) AS prod_key,
    coalesce(s.sales_qty, 0)::DECIMAL(38,2) AS sales_qty,
    coalesce(s.sales_price, 0)::DECIMAL(38,6) AS sales_price,
    coalesce(s.sales_amt, 0)::DECIMAL(38,2) AS sales_amt,
    coalesce(s.discount, 0)::DECIMAL(38,6) AS discount,
    coalesce(s.sales_cost, 0)::DECIMAL(38,2) AS sales_cost,
    coalesce(s.sales_mgrn, 0)::DECIMAL(38,2) AS sales_mgrn,
    coalesce(i.inventory_on_hand_qty, 0)::DECIMAL(38,2) AS stock_on_hand_qty,
    coalesce(i.inventory_on_order_qty, 0)::DECIMAL(38,2) AS ordered_stock_qty,
    coalesce(i.out_of_stock_flg = 1, false) AS out_of_stock_flg,
    NOT coalesce(i.out_of_stock_flg = 1, false) AS in_stock_flg,
    coalesce(i.inventory_on_hand_qty, 0) < coalesce(s.sales_qty, 0) AS low_stock_flg
  FROM daily_sales s FULL OUTER JOIN retail_stock i
    ON s.cal_dt = i.cal_dt AND s.store_key = i.store_key AND s.prod_key = i.prod_key
)"""

DAILY_FACT_SQL = f"WITH {_DAILY_FACT_CTE} SELECT * FROM daily_fact"

_WEEKLY_FACT_CTE = f"""{_DAILY_FACT_CTE},
weekly_raw AS (
  SELECT c.yr_num, c.wk_num, d.store_key, d.prod_key,
    sum(sales_qty) AS wk_sales_qty, sum(sales_amt) AS wk_sales_amt,
    sum(CAST(sales_price * 1000000 AS HUGEINT)) AS price_units, count(*) AS n,
    sum(CASE WHEN c.day_of_wk_num = 6 THEN stock_on_hand_qty ELSE 0 END) AS eop_on_hand,
    sum(CASE WHEN c.day_of_wk_num = 6 THEN ordered_stock_qty ELSE 0 END) AS eop_on_order,
    sum(sales_cost) AS wk_sales_cost,
    sum(CASE WHEN low_stock_flg THEN sales_amt - stock_on_hand_qty ELSE 0 END) AS pls,
    sum(CASE WHEN out_of_stock_flg THEN sales_amt ELSE 0 END) AS nsi,
    count(*) FILTER (WHERE low_stock_flg) AS low_stock_times,
    count(*) FILTER (WHERE out_of_stock_flg) AS out_of_stock_times,
    sum(discount) AS wk_discount, sum(sales_mgrn) AS wk_sales_mgrn,
    count(*) FILTER (WHERE in_stock_flg) AS in_stock_times
  FROM daily_fact d JOIN retail_calendar c ON d.cal_dt = c.cal_dt
  GROUP BY ALL
),
weekly_fact AS (
  SELECT yr_num::INTEGER AS yr_num, wk_num::INTEGER AS wk_num, store_key, prod_key,
    wk_sales_qty::DECIMAL(38,2) AS wk_sales_qty,
    wk_sales_amt::DECIMAL(38,2) AS wk_sales_amt,
    {_half_up('price_units * 10000', 'n')}::DECIMAL(38,0)
      * 0.0000000001::DECIMAL(38,10) AS avg_sales_price,
    eop_on_hand::DECIMAL(38,2) AS eop_stock_on_hand_qty,
    eop_on_order::DECIMAL(38,2) AS eop_ordered_stock_qty,
    wk_sales_cost::DECIMAL(38,2) AS wk_sales_cost,
    pls::DECIMAL(38,2) AS potential_low_stock_impact,
    nsi::DECIMAL(38,2) AS no_stock_impact,
    low_stock_times::BIGINT AS low_stock_times,
    out_of_stock_times::BIGINT AS out_of_stock_times,
    wk_discount::DECIMAL(38,6) AS wk_discount,
    wk_sales_mgrn::DECIMAL(38,2) AS wk_sales_mgrn,
    in_stock_times::BIGINT AS in_stock_times,
    1.0::DOUBLE - out_of_stock_times::DOUBLE / 7.0 AS in_stock_percentage,
    (out_of_stock_times + low_stock_times)::BIGINT AS low_stock_impact,
    CASE WHEN wk_sales_qty <> 0 THEN
      {_half_up('CAST(eop_on_hand * 100 AS HUGEINT) * 1000000',
                'CAST(wk_sales_qty * 100 AS HUGEINT)')}::DECIMAL(38,0)
      * 0.000001::DECIMAL(38,6) END AS weeks_to_supply
  FROM weekly_raw
)"""

WEEKLY_FACT_SQL = f"WITH {_WEEKLY_FACT_CTE} SELECT * FROM weekly_fact"

WEEKLY_FACT_AS_OF_SQL = (
    f"WITH {_WEEKLY_FACT_CTE} SELECT * FROM weekly_fact"
    .replace("FROM retail_txn GROUP BY ALL",
             f"FROM retail_txn WHERE trans_dt <= DATE '{AS_OF}' GROUP BY ALL")
    .replace("FULL OUTER JOIN retail_stock i",
             f"FULL OUTER JOIN (SELECT * FROM retail_stock WHERE cal_dt <= DATE '{AS_OF}') i")
)

STORE_YEAR_REPORT_SQL = f"""WITH {_WEEKLY_FACT_CTE}
SELECT f.yr_num, f.store_key,
  sum(f.potential_low_stock_impact)::DECIMAL(38,2) AS potential_low_stock_impact
FROM weekly_fact f JOIN retail_store s ON f.store_key = s.store_key
GROUP BY f.yr_num, f.store_key ORDER BY f.yr_num, f.store_key LIMIT 100"""

STORE_WEEK_SALES_SQL = f"""WITH {_WEEKLY_FACT_CTE},
per_store AS (
  SELECT yr_num, wk_num, store_key,
    sum(wk_sales_qty)::DECIMAL(38,2) AS wk_sales_qty,
    sum(wk_sales_amt)::DECIMAL(38,2) AS wk_sales_amt,
    sum(wk_sales_mgrn)::DECIMAL(38,2) AS wk_sales_mgrn,
    sum(out_of_stock_times)::BIGINT AS out_of_stock_times,
    count(*)::BIGINT AS products
  FROM weekly_fact GROUP BY ALL
)
SELECT p.yr_num, p.wk_num, p.store_key, s.region, p.wk_sales_qty, p.wk_sales_amt,
  p.wk_sales_mgrn, p.out_of_stock_times, p.products
FROM per_store p LEFT JOIN retail_store s ON p.store_key = s.store_key"""

CATEGORY_WEEK_SALES_SQL = f"""WITH {_WEEKLY_FACT_CTE}
SELECT f.yr_num, f.wk_num, p.category_key, max(p.category_name) AS category_name,
  sum(f.wk_sales_qty)::DECIMAL(38,2) AS wk_sales_qty,
  sum(f.wk_sales_amt)::DECIMAL(38,2) AS wk_sales_amt
FROM weekly_fact f JOIN retail_product p ON f.prod_key = p.prod_key
GROUP BY f.yr_num, f.wk_num, p.category_key"""

STOCK_COVERAGE_SQL = """
WITH s AS (SELECT DISTINCT trans_dt AS d, store_key, prod_key FROM retail_txn
           WHERE trans_dt IS NOT NULL AND store_key IS NOT NULL AND prod_key IS NOT NULL),
     i AS (SELECT DISTINCT cal_dt AS d, store_key, prod_key FROM retail_stock
           WHERE cal_dt IS NOT NULL AND store_key IS NOT NULL AND prod_key IS NOT NULL),
     k AS (SELECT coalesce(s.d, i.d) AS d, coalesce(s.store_key, i.store_key) AS store_key,
             s.d IS NOT NULL AS in_s, i.d IS NOT NULL AS in_i
           FROM s FULL OUTER JOIN i
             ON s.d = i.d AND s.store_key = i.store_key AND s.prod_key = i.prod_key)
SELECT c.yr_num, c.wk_num, k.store_key,
  count(*) FILTER (WHERE in_s AND in_i)::BIGINT AS matched,
  count(*) FILTER (WHERE in_s AND NOT in_i)::BIGINT AS sales_only,
  count(*) FILTER (WHERE in_i AND NOT in_s)::BIGINT AS stock_only
FROM k JOIN retail_calendar c ON k.d = c.cal_dt
GROUP BY ALL"""

KEY_VALIDATION_SQL = """
WITH rows AS (
  SELECT 'retail_txn' AS source, trans_dt AS row_dt, store_key, prod_key FROM retail_txn
  UNION ALL
  SELECT 'retail_stock', cal_dt, store_key, prod_key FROM retail_stock
), flagged AS (
  SELECT r.source, r.row_dt, r.store_key, r.prod_key,
    list_filter([
      CASE WHEN r.row_dt IS NULL THEN 'null_date' END,
      CASE WHEN r.row_dt IS NOT NULL AND r.row_dt NOT IN (SELECT cal_dt FROM retail_calendar)
           THEN 'date_not_in_calendar' END,
      CASE WHEN r.store_key IS NULL THEN 'null_store' END,
      CASE WHEN r.store_key IS NOT NULL AND r.store_key NOT IN (SELECT store_key FROM retail_store)
           THEN 'unknown_store' END,
      CASE WHEN r.prod_key IS NULL THEN 'null_product' END,
      CASE WHEN r.prod_key IS NOT NULL AND r.prod_key NOT IN (SELECT prod_key FROM retail_product)
           THEN 'unknown_product' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM rows r
)
SELECT * FROM flagged WHERE len(reasons) > 0"""

WEEK_OVER_WEEK_SQL = f"""WITH {_WEEKLY_FACT_CTE},
starts AS (SELECT yr_num, wk_num, date_trunc('week', min(cal_dt))::DATE AS week_start FROM retail_calendar GROUP BY ALL),
per_store AS (
  SELECT f.yr_num, f.wk_num, f.store_key, s.week_start,
    sum(f.wk_sales_amt)::DECIMAL(38,2) AS amt, sum(f.wk_sales_qty)::DECIMAL(38,2) AS qty
  FROM weekly_fact f JOIN starts s ON f.yr_num = s.yr_num AND f.wk_num = s.wk_num
  GROUP BY ALL
)
SELECT c.yr_num, c.wk_num, c.store_key, c.week_start, c.amt AS wk_sales_amt,
  p.amt AS prev_wk_sales_amt, (c.amt - p.amt)::DECIMAL(38,2) AS amt_change,
  CASE WHEN p.amt <> 0 THEN (c.amt - p.amt)::DOUBLE / p.amt::DOUBLE END AS amt_change_pct,
  c.qty AS wk_sales_qty, p.qty AS prev_wk_sales_qty, (c.qty - p.qty)::DECIMAL(38,2) AS qty_change
FROM per_store c LEFT JOIN per_store p
  ON p.week_start + INTERVAL 7 DAY = c.week_start AND c.store_key IS NOT DISTINCT FROM p.store_key"""

DEMAND_FORECAST_SQL = f"""WITH {_WEEKLY_FACT_CTE},
starts AS (SELECT yr_num, wk_num, date_trunc('week', min(cal_dt))::DATE AS week_start FROM retail_calendar GROUP BY ALL),
series AS (
  SELECT f.store_key, f.prod_key, s.week_start, f.wk_sales_qty::DOUBLE AS qty,
    floor((s.week_start - DATE '1970-01-01') / 7)::BIGINT AS t
  FROM weekly_fact f JOIN starts s ON f.yr_num = s.yr_num AND f.wk_num = s.wk_num
),
span AS (
  SELECT store_key, prod_key, min(t) AS t_lo, (SELECT max(week_start) FROM starts) AS last_week,
    floor(((SELECT max(week_start) FROM starts) - DATE '1970-01-01') / 7)::BIGINT AS t_last
  FROM series GROUP BY ALL
),
fit AS (
  SELECT p.store_key, p.prod_key, p.last_week, (p.t_last - p.t_lo + 1)::DOUBLE AS n,
    sum(s.qty) AS sy, sum((s.t - p.t_lo)::DOUBLE * s.qty) AS sxy,
    count(*)::BIGINT AS weeks_with_rows
  FROM series s JOIN span p ON s.store_key IS NOT DISTINCT FROM p.store_key
    AND s.prod_key IS NOT DISTINCT FROM p.prod_key
  WHERE s.t >= p.t_lo
  GROUP BY ALL
),
line AS (
  SELECT *, n * (n - 1) / 2 AS sx, (n - 1) * n * (2 * n - 1) / 6 AS sxx FROM fit
),
coef AS (
  SELECT *, CASE WHEN n * sxx - sx * sx > 0
                 THEN (n * sxy - sx * sy) / (n * sxx - sx * sx) ELSE 0.0 END AS slope
  FROM line
)
SELECT store_key, prod_key, k::INTEGER AS weeks_ahead,
  (last_week + INTERVAL 7 DAY * k)::DATE AS week_start,
  greatest((sy - slope * sx) / n + slope * (n - 1 + k), 0.0) AS forecast_qty,
  n::BIGINT AS history_weeks, weeks_with_rows
FROM coef, range(1, 5) r(k)"""


PROMOTION_LIFT_SQL = """
WITH days AS (
  SELECT cal_dt, store_key, prod_key, bool_or(promotion_flg) AS promo FROM retail_stock
  WHERE cal_dt IS NOT NULL AND store_key IS NOT NULL AND prod_key IS NOT NULL
  GROUP BY ALL HAVING bool_or(promotion_flg) IS NOT NULL
), sold AS (
  SELECT trans_dt, store_key, prod_key, sum(sales_qty) AS qty FROM retail_txn GROUP BY ALL
), t AS (
  SELECT d.store_key, d.prod_key, count(*) FILTER (promo) AS np, count(*) FILTER (NOT promo) AS no,
    sum(coalesce(qty, 0)) FILTER (promo)::DOUBLE AS qp, sum(coalesce(qty, 0)) FILTER (NOT promo)::DOUBLE AS qo
  FROM days d LEFT JOIN sold s
    ON d.cal_dt = s.trans_dt AND d.store_key = s.store_key AND d.prod_key = s.prod_key
  GROUP BY ALL
)
SELECT store_key, prod_key, np AS promo_days, no AS other_days, qp / np AS promo_avg_qty,
  qo / no AS other_avg_qty, (qp / np) / nullif(qo / no, 0) AS lift
FROM t"""

WASTE_SQL = """
SELECT c.yr_num, c.wk_num, s.store_key, p.category_key,
  coalesce(sum(s.waste_qty), 0)::DECIMAL(38,2) AS waste_qty
FROM retail_stock s JOIN retail_calendar c ON s.cal_dt = c.cal_dt
LEFT JOIN retail_product p ON s.prod_key = p.prod_key
GROUP BY ALL"""

BASKET_PAIRS_SQL = """
WITH items AS (SELECT DISTINCT trans_id, prod_key FROM retail_txn
               WHERE sales_qty > 0 AND trans_id IS NOT NULL AND prod_key IS NOT NULL),
     single AS (SELECT prod_key, count(*) AS n FROM items GROUP BY ALL),
     pairs AS (SELECT a.prod_key AS prod_a, b.prod_key AS prod_b, count(*) AS n
               FROM items a JOIN items b ON a.trans_id = b.trans_id AND a.prod_key < b.prod_key GROUP BY ALL)
SELECT prod_a, prod_b, p.n AS baskets_both, a.n AS baskets_a, b.n AS baskets_b,
  p.n * (SELECT count(DISTINCT trans_id) FROM items)::DOUBLE / (a.n::DOUBLE * b.n) AS lift
FROM pairs p JOIN single a ON prod_a = a.prod_key JOIN single b ON prod_b = b.prod_key"""
