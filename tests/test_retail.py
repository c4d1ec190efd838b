import datetime as dt
from decimal import Decimal

import pytest

from helpers import assert_same_rows, duck
from tessera import schemas
from tessera.plans import retail
from tessera.plans import retail_queries as rq

CASES = [
    (rq.daily_sales_report, rq.DAILY_SALES_SQL),
    (rq.daily_fact_report, rq.DAILY_FACT_SQL),
    (rq.weekly_fact_report, rq.WEEKLY_FACT_SQL),
    (rq.weekly_fact_as_of_report, rq.WEEKLY_FACT_AS_OF_SQL),
    (rq.store_year_report, rq.STORE_YEAR_REPORT_SQL),
    (rq.store_week_sales_report, rq.STORE_WEEK_SALES_SQL),
    (rq.category_week_sales_report, rq.CATEGORY_WEEK_SALES_SQL),
    (rq.stock_coverage_report, rq.STOCK_COVERAGE_SQL),
    (rq.key_validation_report, rq.KEY_VALIDATION_SQL),
    (rq.week_over_week_report, rq.WEEK_OVER_WEEK_SQL),
    (rq.demand_forecast_report, rq.DEMAND_FORECAST_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, request, which, query, sql):
    root = request.getfixturevalue(which)
    assert assert_same_rows(query(spark, root), sql, root) > 0


def _d(s):
    return dt.date.fromisoformat(s)


def _calendar(spark, start, days):
    rows = []
    for i in range(days):
        d = _d(start) + dt.timedelta(days=i)
        iso = d.isocalendar()
        rows.append((d, "REG", d.weekday(), d.strftime("%a"), iso[0], iso[1], iso[0] * 100 + iso[1],
                     d.month, d.year * 100 + d.month, (d.month - 1) // 3 + 1,
                     d.year * 10 + (d.month - 1) // 3 + 1))
    return spark.createDataFrame(rows, schemas.CALENDAR)


def _money(x):
    return Decimal(str(x)).quantize(Decimal("0.01"))


def test_hand_worked_week(spark):
    # One store, one week: 2001-01-01 is a Monday, 2001-01-07 its closing day 6.
    cal = _calendar(spark, "2001-01-01", 7)
    sales_rows = [
        (1, 1, 1, "2001-01-01", 1, 2, 10, 20, 0.10, 12, 8, 1),
        (2, 1, 1, "2001-01-01", 2, 3, 20, 60, 0.30, 36, 24, 1),
        (3, 1, 1, "2001-01-02", 1, 4, 10, 40, 0, 24, 16, 1),
        (4, 1, 1, "2001-01-03", 1, 1, 10, 10, 0, 6, 4, 1),
        (5, 1, 1, "2002-01-01", 1, 9, 10, 90, 0, 54, 36, 1),  # not in the calendar
    ]
    sales = spark.createDataFrame(
        [(t, p, s, _d(d), tm, *[_money(v) for v in rest]) for t, p, s, d, tm, *rest in sales_rows],
        schemas.SALES)
    stock_rows = [("2001-01-01", 1, 4, 0, 0), ("2001-01-03", 1, 0, 5, 1),
                  ("2001-01-07", 1, 25, 7, 0), ("2001-01-07", 2, 8, 0, 2)]
    stock = spark.createDataFrame(
        [(_d(d), 1, p, _money(h), _money(o), f, _money(0), False, None)
         for d, p, h, o, f in stock_rows], schemas.INVENTORY)
    rows = {r.prod_key: r for r in retail.weekly_fact_from_inputs(sales, stock, cal).collect()}
    assert set(rows) == {1, 2}
    p1, p2 = rows[1], rows[2]
    assert (p1.wk_sales_qty, p1.wk_sales_amt, p1.wk_sales_cost, p1.wk_sales_mgrn) == \
        (Decimal("10.00"), Decimal("130.00"), Decimal("78.00"), Decimal("52.00"))
    assert p1.avg_sales_price == Decimal("8.75")
    assert (p1.eop_stock_on_hand_qty, p1.eop_ordered_stock_qty) == (Decimal("25"), Decimal("7"))
    assert p1.potential_low_stock_impact == Decimal("126") and p1.no_stock_impact == Decimal("10")
    assert (p1.low_stock_times, p1.out_of_stock_times, p1.in_stock_times) == (3, 1, 3)
    assert p1.wk_discount == Decimal("0.2") and p1.low_stock_impact == 4
    assert p1.in_stock_percentage == pytest.approx(1 - 1 / 7)
    assert p1.weeks_to_supply == Decimal("2.5")
    assert p2.wk_sales_qty == 0 and p2.eop_stock_on_hand_qty == Decimal("8")
    assert p2.in_stock_times == 1 and p2.in_stock_percentage == 1.0
    assert p2.weeks_to_supply is None and p2.avg_sales_price == 0


def test_null_keys_and_repeated_stock(spark):
    # A repeated stock key repeats the sales row it meets; a null key never matches.
    sales = spark.createDataFrame([
        (1, 7, 3, _d("2001-01-02"), 1, *[_money(v) for v in (1, 5, 5, 0, 3, 2, 0)]),
        (2, None, 3, _d("2001-01-02"), 1, *[_money(v) for v in (1, 5, 5, 0, 3, 2, 0)]),
    ], schemas.SALES)
    stock = spark.createDataFrame([
        (_d("2001-01-02"), 3, 7, _money(1), _money(0), None, None, None, None),
        (_d("2001-01-02"), 3, 7, _money(1), _money(0), 2, None, None, None),
        (_d("2001-01-02"), 3, None, _money(1), _money(0), 1, None, None, None),
    ], schemas.INVENTORY)
    daily = retail.daily_fact(sales, stock).collect()
    assert len(daily) == 4
    assert sum(1 for r in daily if r.prod_key == 7) == 2
    assert all(r.out_of_stock_flg is False for r in daily if r.prod_key == 7)
    nulls = [r for r in daily if r.prod_key is None]
    assert len(nulls) == 2 and sorted(r.out_of_stock_flg for r in nulls) == [False, True]


def test_distinct_products_within_five_percent(spark, medium):
    got = rq.distinct_products_approx_report(spark, medium).collect()
    exact = dict(((r[0], r[1], r[2]), r[3]) for r in duck(medium).execute("""
        SELECT c.yr_num, c.wk_num, t.store_key, count(DISTINCT t.prod_key)
        FROM retail_txn t JOIN retail_calendar c ON t.trans_dt = c.cal_dt
        WHERE t.prod_key IS NOT NULL GROUP BY ALL""").fetchall())
    assert len(got) == len(exact)
    for r in got:
        want = exact[(r.yr_num, r.wk_num, r.store_key)]
        assert abs(r.products_approx - want) <= 0.05 * want


def test_quantiles_rank_within_one_percent(spark, medium):
    got = rq.sales_quantiles_approx_report(spark, medium).collect()
    con = duck(medium)
    for r in got:
        key = "store_key IS NULL" if r.store_key is None else f"store_key = {r.store_key}"
        amounts = sorted(v[0] for v in con.execute(
            f"SELECT sales_amt FROM retail_txn WHERE sales_amt IS NOT NULL AND {key}").fetchall())
        assert r.lines == len(amounts)
        for q, value in ((0.5, r.p50_sales_amt), (0.9, r.p90_sales_amt)):
            target = -(-q * len(amounts) // 1)
            lo = sum(1 for a in amounts if a < value) + 1
            hi = sum(1 for a in amounts if a <= value)
            tol = 0.01 * len(amounts)
            assert lo - tol <= target <= hi + tol


def test_demand_forecast_follows_a_line(spark):
    cal = _calendar(spark, "2001-01-01", 7 * 8)
    rows = []
    for week in range(8):  # one sale a week, quantity growing by 2 each week
        day = _d("2001-01-01") + dt.timedelta(days=7 * week)
        rows.append((week, 1, 1, day, 1, _money(10 + 2 * week), *[_money(1)] * 6))
    sales = spark.createDataFrame(rows, schemas.SALES)
    stock = spark.createDataFrame([], schemas.INVENTORY)
    fact = retail.weekly_fact_from_inputs(sales, stock, cal)
    out = {r.weeks_ahead: r.forecast_qty for r in retail.demand_forecast(fact, cal, 2).collect()}
    assert out[1] == pytest.approx(26.0) and out[2] == pytest.approx(28.0)


def test_demand_forecast_counts_missing_weeks_as_zero(spark):
    cal = _calendar(spark, "2001-01-01", 7 * 4)
    # sales of 8, nothing, 8 and 4 in four consecutive weeks; week 1 has no row
    rows = [(w, 1, 1, _d("2001-01-01") + dt.timedelta(days=7 * w), 1, _money(q), *[_money(1)] * 6)
            for w, q in ((0, 8), (2, 8), (3, 4))]
    fact = retail.weekly_fact_from_inputs(spark.createDataFrame(rows, schemas.SALES),
                                          spark.createDataFrame([], schemas.INVENTORY), cal)
    got = retail.demand_forecast(fact, cal, 1).first()
    # points (0, 8), (1, 0), (2, 8), (3, 4): slope -0.4, intercept 5.6, next x = 4
    assert got.history_weeks == 4 and got.weeks_with_rows == 3
    assert got.forecast_qty == pytest.approx(5.6 - 0.4 * 4)


def test_plan_pushes_as_of_filter_and_stays_in_jvm(spark, small):
    df = rq.weekly_fact_as_of_report(spark, small)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(trans_dt), LessThanOrEqual(trans_dt" in plan
    assert "Python" not in plan and "BatchEvalPython" not in plan
    scans = [line for line in plan.splitlines() if "retail_txn" in line and "ReadSchema" in line]
    assert scans and all("trans_id" not in s for s in scans)  # pruned column


def test_stock_equal_to_sales_and_as_of_boundary(spark):
    cal = _calendar(spark, "2001-01-01", 7)
    sales = spark.createDataFrame([
        (1, 1, 1, _d("2001-01-02"), 1, *[_money(v) for v in (5, 2, 10, 0, 6, 4, 0)]),
        (2, 1, 1, _d("2001-01-03"), 1, *[_money(v) for v in (5, 2, 10, 0, 6, 4, 0)]),
    ], schemas.SALES)
    stock = spark.createDataFrame([
        (_d("2001-01-02"), 1, 1, _money(5), _money(0), None, None, None, None),  # null flag
        (_d("2001-01-03"), 1, 1, _money(4), _money(0), 0, None, None, None),
    ], schemas.INVENTORY)
    daily = {r.cal_dt: r for r in retail.daily_fact(sales, stock).collect()}
    assert daily[_d("2001-01-02")].low_stock_flg is False      # equal is not low
    assert daily[_d("2001-01-02")].out_of_stock_flg is False   # null flag is false
    assert daily[_d("2001-01-03")].low_stock_flg is True
    txn, snaps = retail.as_of_inputs(sales, stock, "2001-01-02")
    assert txn.count() == 1 and snaps.count() == 1              # the as-of day is kept
    week = retail.weekly_fact_from_inputs(txn, snaps, cal).first()
    assert week.wk_sales_qty == Decimal("5.00") and week.low_stock_times == 0


def test_snapshots_are_left_joined_to_daily_sales(spark, small):
    # Snapshots reach the daily sales through a left join, not a full outer join.
    plan = rq.daily_fact_report(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "LeftOuter" in plan


def test_weekly_fact_keeps_its_number_of_tasks(spark, small):
    # Adaptive execution may not merge the tasks that join snapshots to daily sales:
    # it goes by compressed size, and decimals take many times that in memory.
    plan = rq.weekly_fact_report(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("REPARTITION_BY_NUM") >= 2


def test_forecast_computes_the_weekly_fact_once(spark, small):
    def scans(df):
        plan = df._jdf.queryExecution().executedPlan().toString()
        return sum("FileScan" in line and "retail_txn" in line for line in plan.splitlines())
    assert 0 < scans(rq.demand_forecast_report(spark, small)) <= scans(rq.weekly_fact_report(spark, small))
