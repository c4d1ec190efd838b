"""Retail star schema: daily and weekly store/product facts and the reports
built on them.

Sales lines (``retail_txn``) are summed per day, store and product, joined in
full to the daily inventory snapshots (``retail_stock``), zero-filled and
flagged, then rolled up into sixteen weekly measures per ISO year, week,
store and product using the calendar.  The business formulas are kept exactly
as the retail team defined them, including their quirks:

* a day with sales but no snapshot has zero stock, so it counts as both in
  stock and low on stock;
* the weekly average price is the mean of daily means, zero-filled days
  included;
* closing stock is the sum over rows of the closing weekday, not the last
  known value;
* ``in_stock_percentage`` is a fraction over a fixed seven days;
* ``weeks_to_supply`` is null when nothing sold in the week.

Plan shape: one partial aggregation per day (map-side combine keeps a hot
store cheap); the full join of daily sales (one row per key) and snapshots
(keys may repeat) built from a left join and a join of unique keys, in a fixed
number of tasks, so that each needs little memory; a calendar join that
Spark broadcasts when the calendar is under the size threshold; and one weekly
aggregation holding all sixteen measures.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, LongType

from tessera.functions import flag_is_one, zero_if_null
from tessera.operators.joins import full_outer_join_unique

MONEY = DecimalType(38, 2)
MEAN6 = DecimalType(38, 6)

DAILY_KEYS = ["cal_dt", "store_key", "prod_key"]
WEEK_KEYS = ["yr_num", "wk_num", "store_key", "prod_key"]
DAILY_MEASURES = ["sales_qty", "sales_price", "sales_amt", "discount", "sales_cost", "sales_mgrn",
                  "stock_on_hand_qty", "ordered_stock_qty"]

WEEKLY_COLUMNS = [
    "yr_num", "wk_num", "store_key", "prod_key", "wk_sales_qty", "wk_sales_amt",
    "avg_sales_price", "eop_stock_on_hand_qty", "eop_ordered_stock_qty", "wk_sales_cost",
    "potential_low_stock_impact", "no_stock_impact", "low_stock_times", "out_of_stock_times",
    "wk_discount", "wk_sales_mgrn", "in_stock_times", "in_stock_percentage",
    "low_stock_impact", "weeks_to_supply",
]
DAILY_FACT_COLUMNS = [
    "cal_dt", "store_key", "prod_key", "sales_qty", "sales_price", "sales_amt", "discount",
    "sales_cost", "sales_mgrn", "stock_on_hand_qty", "ordered_stock_qty", "out_of_stock_flg",
    "in_stock_flg", "low_stock_flg",
]


def daily_sales(txn: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sales lines summed per date, store and product (null keys form their
    own groups); prices and discounts are unweighted means of the lines,
    rounded half up to 6 places.

    Here and below, ``by`` names columns that keep independent inputs apart,
    such as the snapshots of several nights in one table."""
    return txn.groupBy(*by, F.col("trans_dt").alias("cal_dt"), "store_key", "prod_key").agg(
        F.sum("sales_qty").alias("sales_qty"), F.avg("sales_price").alias("sales_price"),
        F.sum("sales_amt").alias("sales_amt"), F.avg("discount").alias("discount"),
        F.sum("sales_cost").alias("sales_cost"), F.sum("sales_mgrn").alias("sales_mgrn"),
        F.sum("ship_cost").alias("ship_cost"))


def stock_snapshots(stock: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Inventory rows renamed to the daily fact's names, flag made boolean.
    Rows are not deduplicated: a repeated key repeats the sales it meets."""
    return stock.select(
        *by, "cal_dt", "store_key", "prod_key",
        F.col("inventory_on_hand_qty").alias("stock_on_hand_qty"),
        F.col("inventory_on_order_qty").alias("ordered_stock_qty"),
        flag_is_one("out_of_stock_flg").alias("out_of_stock_flg"),
    )


def daily_fact(txn: DataFrame, stock: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Daily sales joined in full to inventory snapshots, zero-filled, flagged."""
    joined = full_outer_join_unique(stock_snapshots(stock, by),
                                    daily_sales(txn, by).drop("ship_cost"), [*by, *DAILY_KEYS])
    types = {"sales_price": MEAN6, "discount": MEAN6}
    filled = {c: zero_if_null(c, types.get(c, MONEY)) for c in DAILY_MEASURES}
    out_of_stock = F.coalesce("out_of_stock_flg", F.lit(False))
    return joined.withColumns({**filled, "out_of_stock_flg": out_of_stock}).select(
        *by, *DAILY_FACT_COLUMNS[:-2], (~F.col("out_of_stock_flg")).alias("in_stock_flg"),
        (F.col("stock_on_hand_qty") < F.col("sales_qty")).alias("low_stock_flg"))


def weekly_fact(daily: DataFrame, calendar: DataFrame, closing_day: int = 6,
                by: Sequence[str] = ()) -> DataFrame:
    """Sixteen weekly measures per ISO year, week, store and product, from
    the daily fact.

    Daily rows whose date is not in the calendar are dropped.  All measures
    come from one aggregation, so Spark plans one partial and one final pass.
    """
    cal = calendar.select(*by, "cal_dt", "yr_num", "wk_num", "day_of_wk_num")
    closing = F.col("day_of_wk_num") == F.lit(closing_day)
    low, out = F.col("low_stock_flg"), F.col("out_of_stock_flg")

    def sum_when(cond: Column, value: Column) -> Column:
        return F.sum(F.when(cond, value).otherwise(F.lit(0)).cast(MONEY))

    weekly = (
        daily.join(cal, [*by, "cal_dt"], "inner")
        .groupBy(*by, *WEEK_KEYS)
        .agg(
            F.sum("sales_qty").alias("wk_sales_qty"), F.sum("sales_amt").alias("wk_sales_amt"),
            F.avg("sales_price").alias("avg_sales_price"),
            sum_when(closing, F.col("stock_on_hand_qty")).alias("eop_stock_on_hand_qty"),
            sum_when(closing, F.col("ordered_stock_qty")).alias("eop_ordered_stock_qty"),
            F.sum("sales_cost").alias("wk_sales_cost"),
            sum_when(low, F.col("sales_amt") - F.col("stock_on_hand_qty"))
            .alias("potential_low_stock_impact"),
            sum_when(out, F.col("sales_amt")).alias("no_stock_impact"),
            F.count_if(low).alias("low_stock_times"),
            F.count_if(out).alias("out_of_stock_times"),
            F.sum("discount").alias("wk_discount"), F.sum("sales_mgrn").alias("wk_sales_mgrn"),
            F.count_if(F.col("in_stock_flg")).alias("in_stock_times"),
        )
    )
    return weekly.withColumns({
        "in_stock_percentage":
            F.lit(1.0) - F.col("out_of_stock_times").cast(DoubleType()) / F.lit(7.0),
        "low_stock_impact":
            (F.col("out_of_stock_times") + F.col("low_stock_times")).cast(LongType()),
        "weeks_to_supply":
            F.try_divide(F.col("eop_stock_on_hand_qty"), F.col("wk_sales_qty")).cast(MEAN6),
    }).select(*by, *WEEKLY_COLUMNS)


def sort_by_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Ascending global sort by the table's keys (range partitioning, so the
    sort runs in parallel and each output file covers one key range)."""
    return df.orderBy(*keys)


def weekly_fact_from_inputs(
    txn: DataFrame, stock: DataFrame, calendar: DataFrame, closing_day: int = 6,
    by: Sequence[str] = ()
) -> DataFrame:
    return weekly_fact(daily_fact(txn, stock, by), calendar, closing_day, by)


def as_of_inputs(
    txn: DataFrame, stock: DataFrame, as_of: dt.date | str
) -> tuple[DataFrame, DataFrame]:
    """Fact rows dated on or before ``as_of``; rows without a date drop out.
    The filters reach the Parquet scan as pushed predicates."""
    day = F.lit(as_of).cast("date")
    return txn.where(F.col("trans_dt") <= day), stock.where(F.col("cal_dt") <= day)


def store_year_report(fact: DataFrame, store: DataFrame, limit: int = 100) -> DataFrame:
    """Yearly potential low-stock impact per known store, first ``limit``
    rows in year and store order."""
    known = fact.join(store.select("store_key"), "store_key", "left_semi")
    return (
        known.groupBy("yr_num", "store_key")
        .agg(F.sum("potential_low_stock_impact").alias("potential_low_stock_impact"))
        .orderBy("yr_num", "store_key")
        .limit(limit)
    )


def store_week_sales(fact: DataFrame, store: DataFrame) -> DataFrame:
    """Weekly sales, margin and stock-out days per store with its region."""
    per_store = fact.groupBy("yr_num", "wk_num", "store_key").agg(
        F.sum("wk_sales_qty").alias("wk_sales_qty"),
        F.sum("wk_sales_amt").alias("wk_sales_amt"),
        F.sum("wk_sales_mgrn").alias("wk_sales_mgrn"),
        F.sum("out_of_stock_times").cast(LongType()).alias("out_of_stock_times"),
        F.count(F.lit(1)).alias("products"),
    )
    regions = store.select("store_key", "region")
    return per_store.join(regions, "store_key", "left").select(
        "yr_num", "wk_num", "store_key", "region", "wk_sales_qty", "wk_sales_amt",
        "wk_sales_mgrn", "out_of_stock_times", "products",
    )


def category_week_sales(fact: DataFrame, product: DataFrame) -> DataFrame:
    """Weekly sales amount and quantity per product category."""
    categories = product.select("prod_key", "category_key", "category_name")
    return (
        fact.join(categories, "prod_key", "inner")
        .groupBy("yr_num", "wk_num", "category_key")
        .agg(
            F.max("category_name").alias("category_name"),
            F.sum("wk_sales_qty").alias("wk_sales_qty"),
            F.sum("wk_sales_amt").alias("wk_sales_amt"),
        )
    )


def stock_coverage(txn: DataFrame, stock: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per store and ISO week, daily keys with sales only, stock only or both."""
    def keys(df: DataFrame, date_col: str, side: str) -> DataFrame:
        return (
            df.select(F.col(date_col).alias("cal_dt"), "store_key", "prod_key")
            .where(F.col("cal_dt").isNotNull() & F.col("store_key").isNotNull()
                   & F.col("prod_key").isNotNull())
            .distinct()
            .withColumn(side, F.lit(True))
        )

    both = keys(txn, "trans_dt", "in_sales").join(keys(stock, "cal_dt", "in_stock"),
                                                  DAILY_KEYS, "full")
    weeks = calendar.select("cal_dt", "yr_num", "wk_num")
    in_sales = F.col("in_sales").isNotNull()
    in_stock = F.col("in_stock").isNotNull()
    return (
        both.join(weeks, "cal_dt", "inner")
        .groupBy("yr_num", "wk_num", "store_key")
        .agg(
            F.count_if(in_sales & in_stock).alias("matched"),
            F.count_if(in_sales & ~in_stock).alias("sales_only"),
            F.count_if(~in_sales & in_stock).alias("stock_only"),
        )
    )


KEY_REASONS = [
    "null_date", "date_not_in_calendar", "null_store", "unknown_store",
    "null_product", "unknown_product",
]


def _flag_keys(df: DataFrame, date_col: str, calendar: DataFrame, store: DataFrame,
               product: DataFrame) -> DataFrame:
    """Adds ``reasons`` (in the order of KEY_REASONS) to every row.  The
    dimension lookups are left joins on unique keys, so each input row is
    kept exactly once."""
    cal = calendar.select(F.col("cal_dt").alias("_cal_key"), F.lit(True).alias("_cal_ok"))
    sto = store.select(F.col("store_key").alias("_store_key"), F.lit(True).alias("_store_ok"))
    pro = product.select(F.col("prod_key").alias("_prod_key"), F.lit(True).alias("_prod_ok"))
    joined = (
        df.join(cal, F.col(date_col) == F.col("_cal_key"), "left")
        .join(sto, F.col("store_key") == F.col("_store_key"), "left")
        .join(pro, F.col("prod_key") == F.col("_prod_key"), "left")
    )
    checks = [
        (F.col(date_col).isNull(), "null_date"),
        (F.col(date_col).isNotNull() & F.col("_cal_ok").isNull(), "date_not_in_calendar"),
        (F.col("store_key").isNull(), "null_store"),
        (F.col("store_key").isNotNull() & F.col("_store_ok").isNull(), "unknown_store"),
        (F.col("prod_key").isNull(), "null_product"),
        (F.col("prod_key").isNotNull() & F.col("_prod_ok").isNull(), "unknown_product"),
    ]
    reasons = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for cond, name in checks]),
        lambda r: r.isNotNull(),
    )
    return joined.withColumn("reasons", reasons).drop(
        "_cal_key", "_cal_ok", "_store_key", "_store_ok", "_prod_key", "_prod_ok")


def key_validation(txn: DataFrame, stock: DataFrame, calendar: DataFrame,
                   store: DataFrame, product: DataFrame
                   ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split sales and stock rows into quarantined rows and clean rows.

    Returns ``(quarantine, clean_txn, clean_stock)``.  Quarantine rows carry
    the source table, the row's date and keys, and every reason that applies;
    clean rows are the input rows unchanged.
    """
    t = _flag_keys(txn, "trans_dt", calendar, store, product)
    s = _flag_keys(stock, "cal_dt", calendar, store, product)
    bad = F.size("reasons") > 0

    def quarantine(df: DataFrame, source: str, date_col: str) -> DataFrame:
        return df.where(bad).select(
            F.lit(source).alias("source"), F.col(date_col).alias("row_dt"),
            "store_key", "prod_key", "reasons")

    q = quarantine(t, "retail_txn", "trans_dt").unionByName(
        quarantine(s, "retail_stock", "cal_dt"))
    return q, t.where(~bad).drop("reasons"), s.where(~bad).drop("reasons")


def distinct_products_approx(txn: DataFrame, calendar: DataFrame,
                             rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct products per store and ISO week."""
    weeks = calendar.select(F.col("cal_dt").alias("trans_dt"), "yr_num", "wk_num")
    return (
        txn.where(F.col("prod_key").isNotNull())
        .join(weeks, "trans_dt", "inner")
        .groupBy("yr_num", "wk_num", "store_key")
        .agg(F.approx_count_distinct("prod_key", rsd).alias("products_approx"))
    )


def sales_quantiles_approx(txn: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of line sales amount per store.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so a
    hot store is summarised map-side instead of being sorted in one task.
    """
    q = F.percentile_approx("sales_amt", [0.5, 0.9], accuracy)
    return (
        txn.where(F.col("sales_amt").isNotNull())
        .groupBy("store_key")
        .agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
        .select(
            "store_key", "lines",
            F.col("_q")[0].cast(MONEY).alias("p50_sales_amt"),
            F.col("_q")[1].cast(MONEY).alias("p90_sales_amt"),
        )
    )


def week_starts(calendar: DataFrame) -> DataFrame:
    """The Monday of every ISO week in the calendar, also where the calendar
    begins in the middle of it."""
    monday = F.date_trunc("week", F.min("cal_dt")).cast("date")
    return calendar.groupBy("yr_num", "wk_num").agg(monday.alias("week_start"))


def week_over_week(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Sales per store and ISO week next to the same store's previous week.

    The previous week is found by an equi-join on week start minus seven
    days, not by a window, so no store's history has to sit in one task.
    Changes are null when there is no previous week; the percentage is also
    null when the previous amount is zero.
    """
    starts = week_starts(calendar)
    per_store = (fact.groupBy("yr_num", "wk_num", "store_key")
                 .agg(F.sum("wk_sales_amt").alias("wk_sales_amt"),
                      F.sum("wk_sales_qty").alias("wk_sales_qty"))
                 .join(starts, ["yr_num", "wk_num"], "inner"))
    prev = per_store.select(
        F.date_add("week_start", 7).alias("next_week_start"),
        F.col("store_key").alias("prev_store_key"),
        F.col("wk_sales_amt").alias("prev_wk_sales_amt"),
        F.col("wk_sales_qty").alias("prev_wk_sales_qty"))
    joined = per_store.join(prev, (F.col("week_start") == F.col("next_week_start"))
                            & F.col("store_key").eqNullSafe(F.col("prev_store_key")), "left")
    change = F.col("wk_sales_amt") - F.col("prev_wk_sales_amt")
    return joined.select(
        "yr_num", "wk_num", "store_key", "week_start", "wk_sales_amt",
        "prev_wk_sales_amt", change.alias("amt_change"),
        F.when(F.col("prev_wk_sales_amt") != 0,
               change.cast(DoubleType()) / F.col("prev_wk_sales_amt").cast(DoubleType()))
        .alias("amt_change_pct"),
        "wk_sales_qty", "prev_wk_sales_qty",
        (F.col("wk_sales_qty") - F.col("prev_wk_sales_qty")).alias("qty_change"))


def demand_forecast(fact: DataFrame, calendar: DataFrame, horizon: int = 4,
                    history_weeks: int | None = None) -> DataFrame:
    """Forecast weekly sales quantity for the next ``horizon`` weeks per store
    and product.

    Each series is fitted with a least-squares line from its first week to the
    calendar's last week, or over the last ``history_weeks`` weeks only; a week
    without a fact row counts as zero demand.  Forecasts start after the
    calendar's last week.  The fit uses closed-form sums computed by one
    aggregation per series, so no series is ever collected.  Forecasts below
    zero are clipped to zero.
    """
    starts = week_starts(calendar)
    last_week = F.lit(starts.agg(F.max("week_start")).first()[0]).cast("date")
    weeks_ago = F.floor(F.unix_date(last_week) / F.lit(7)) - F.floor(F.unix_date("week_start") / F.lit(7))
    series = fact.join(starts, ["yr_num", "wk_num"], "inner").select(
        "store_key", "prod_key", zero_if_null("wk_sales_qty").cast(DoubleType()).alias("qty"),
        weeks_ago.alias("ago"))
    recent = F.lit(True) if history_weeks is None else F.col("ago") < history_weeks
    sums = series.groupBy("store_key", "prod_key").agg(
        (F.max("ago") + 1).alias("weeks"), F.count_if(recent).alias("weeks_with_rows"),
        F.sum(F.when(recent, F.col("qty")).otherwise(0.0)).alias("sy"),
        F.sum(F.when(recent, F.col("ago") * F.col("qty")).otherwise(0.0)).alias("s_ago"))
    weeks = F.col("weeks") if history_weeks is None else F.least("weeks", F.lit(history_weeks))
    # x counts weeks from the first one, so it is n - 1 less the weeks ago
    sums = sums.withColumn("n", weeks.cast(DoubleType())).withColumn(
        "sxy", (F.col("n") - 1) * F.col("sy") - F.col("s_ago")).withColumn("last_week", last_week)
    n = F.col("n")
    sx = n * (n - 1) / 2            # sum of x over 0..n-1, missing weeks included
    sxx = (n - 1) * n * (2 * n - 1) / 6
    denom = n * sxx - sx * sx
    slope = F.when(denom > 0, (n * F.col("sxy") - sx * F.col("sy")) / denom).otherwise(0.0)
    fit = sums.withColumn("slope", slope)
    fit = fit.withColumn("intercept",
                         (F.col("sy") - F.col("slope") * (F.col("n") * (F.col("n") - 1) / 2))
                         / F.col("n"))
    steps = F.explode(F.sequence(F.lit(1), F.lit(horizon)))
    out = fit.select("*", steps.alias("weeks_ahead"))
    x_next = F.col("n") - 1 + F.col("weeks_ahead")
    return out.select(
        "store_key", "prod_key", "weeks_ahead",
        F.date_add("last_week", F.col("weeks_ahead") * 7).alias("week_start"),
        F.greatest(F.col("intercept") + F.col("slope") * x_next, F.lit(0.0))
        .alias("forecast_qty"),
        F.col("n").cast(LongType()).alias("history_weeks"), "weeks_with_rows",
    )


def promotion_lift(txn: DataFrame, stock: DataFrame) -> DataFrame:
    """Mean daily sales quantity on promotion days against other days, per store
    and product.  The days are those with a stock snapshot that says whether there
    was a promotion; a day without sales counts as zero."""
    days = (stock.dropna(subset=DAILY_KEYS).groupBy(*DAILY_KEYS)
            .agg(F.max("promotion_flg").alias("promo")).where("promo IS NOT NULL"))
    sold = txn.groupBy(F.col("trans_dt").alias("cal_dt"), "store_key", "prod_key").agg(
        F.sum("sales_qty").alias("qty"))
    promo, qty = F.col("promo"), zero_if_null("qty")
    totals = days.join(sold, DAILY_KEYS, "left").groupBy("store_key", "prod_key").agg(
        F.count_if(promo).alias("promo_days"), F.count_if(~promo).alias("other_days"),
        F.sum(F.when(promo, qty)).cast("double").alias("promo_qty"),
        F.sum(F.when(~promo, qty)).cast("double").alias("other_qty"))
    means = totals.select("store_key", "prod_key", "promo_days", "other_days",
                          F.try_divide("promo_qty", "promo_days").alias("promo_avg_qty"),
                          F.try_divide("other_qty", "other_days").alias("other_avg_qty"))
    return means.withColumn("lift", F.try_divide("promo_avg_qty", "other_avg_qty"))


def weekly_waste(stock: DataFrame, calendar: DataFrame, product: DataFrame) -> DataFrame:
    """Waste quantity per ISO week, store and product category.  Unknown products
    fall into the null category, so no waste is lost."""
    return (stock.join(calendar.select("cal_dt", "yr_num", "wk_num"), "cal_dt")
            .join(product.select("prod_key", "category_key"), "prod_key", "left")
            .groupBy("yr_num", "wk_num", "store_key", "category_key")
            .agg(zero_if_null(F.sum("waste_qty")).alias("waste_qty")))


def basket_pairs(txn: DataFrame) -> DataFrame:
    """Products bought in one transaction: per pair, the baskets with both, with
    either, and how much more often they meet than by chance (``lift``).  Returned
    lines are left out."""
    items = txn.where("sales_qty > 0 AND trans_id IS NOT NULL AND prod_key IS NOT NULL").select(
        "trans_id", "prod_key").distinct()
    baskets = items.agg(F.count_distinct("trans_id")).first()[0]
    single = items.groupBy("prod_key").agg(F.count(F.lit(1)).alias("n"))
    a, b = items.withColumnRenamed("prod_key", "prod_a"), items.withColumnRenamed("prod_key", "prod_b")
    pairs = (a.join(b, "trans_id").where("prod_a < prod_b").groupBy("prod_a", "prod_b")
             .agg(F.count(F.lit(1)).alias("baskets_both")))
    counted = (pairs.join(single.toDF("prod_a", "baskets_a"), "prod_a")
               .join(single.toDF("prod_b", "baskets_b"), "prod_b"))
    by_chance = F.col("baskets_a").cast("double") * F.col("baskets_b")
    return counted.select("prod_a", "prod_b", "baskets_both", "baskets_a", "baskets_b",
                          (F.col("baskets_both") * F.lit(float(baskets)) / by_chance).alias("lift"))
