"""Declared schemas of the inputs and outputs."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
)

MONEY = DecimalType(38, 2)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


# Retail inputs, in their declared column order.
SALES = _struct(
    ("trans_id", LongType()), ("prod_key", LongType()), ("store_key", LongType()),
    ("trans_dt", DateType()), ("trans_time", IntegerType()),
    ("sales_qty", MONEY), ("sales_price", MONEY), ("sales_amt", MONEY),
    ("discount", MONEY), ("sales_cost", MONEY), ("sales_mgrn", MONEY),
    ("ship_cost", MONEY),
)
INVENTORY = _struct(
    ("cal_dt", DateType()), ("store_key", LongType()), ("prod_key", LongType()),
    ("inventory_on_hand_qty", MONEY), ("inventory_on_order_qty", MONEY),
    ("out_of_stock_flg", IntegerType()), ("waste_qty", MONEY),
    ("promotion_flg", BooleanType()), ("next_delivery_dt", DateType()),
)
CALENDAR = _struct(
    ("cal_dt", DateType()), ("cal_type_desc", StringType()),
    ("day_of_wk_num", IntegerType()), ("day_of_wk_desc", StringType()),
    ("yr_num", IntegerType()), ("wk_num", IntegerType()), ("yr_wk_num", IntegerType()),
    ("mnth_num", IntegerType()), ("yr_mnth_num", IntegerType()),
    ("qtr_num", IntegerType()), ("yr_qtr_num", IntegerType()),
)
STORE = _struct(
    ("store_key", LongType()), ("store_num", StringType()), ("store_desc", StringType()),
    ("addr", StringType()), ("city", StringType()), ("region", StringType()),
    ("cntry_cd", StringType()), ("cntry_nm", StringType()), ("postal_zip_cd", StringType()),
    ("prov_state_desc", StringType()), ("prov_state_cd", StringType()),
    ("store_type_cd", StringType()), ("store_type_desc", StringType()),
    ("frnchs_flg", BooleanType()), ("store_size", DecimalType(19, 3)),
    ("market_key", IntegerType()), ("market_name", StringType()),
    ("submarket_key", IntegerType()), ("submarket_name", StringType()),
    ("latitude", DecimalType(19, 6)), ("longitude", DecimalType(19, 6)),
)
PRODUCT = _struct(
    ("prod_key", LongType()), ("prod_name", StringType()), ("vol", MONEY), ("wgt", MONEY),
    ("brand_name", StringType()), ("status_code", IntegerType()),
    ("status_code_name", StringType()), ("category_key", IntegerType()),
    ("category_name", StringType()), ("subcategory_key", IntegerType()),
    ("subcategory_name", StringType()),
)

# Name of each retail input as the nightly job receives it.
RETAIL_INPUTS = {
    "sales": SALES,
    "inventory": INVENTORY,
    "calendar": CALENDAR,
    "store": STORE,
    "product": PRODUCT,
}

WEEKLY_FACT = StructType([
    StructField("yr_num", IntegerType()), StructField("wk_num", IntegerType()),
    StructField("store_key", LongType()), StructField("prod_key", LongType()),
    StructField("wk_sales_qty", MONEY), StructField("wk_sales_amt", MONEY),
    StructField("avg_sales_price", DecimalType(38, 10)),
    StructField("eop_stock_on_hand_qty", MONEY), StructField("eop_ordered_stock_qty", MONEY),
    StructField("wk_sales_cost", MONEY), StructField("potential_low_stock_impact", MONEY),
    StructField("no_stock_impact", MONEY), StructField("low_stock_times", LongType()),
    StructField("out_of_stock_times", LongType()), StructField("wk_discount", DecimalType(38, 6)),
    StructField("wk_sales_mgrn", MONEY), StructField("in_stock_times", LongType()),
    StructField("in_stock_percentage", DoubleType()), StructField("low_stock_impact", LongType()),
    StructField("weeks_to_supply", DecimalType(38, 6)),
])

# One row image of the vehicle status table carried by the change feed.
BUS_ROW = _struct(
    ("record_id", LongType()), ("id", IntegerType()), ("routeId", IntegerType()),
    ("directionId", StringType()), ("predictable", ShortType()),
    ("secsSinceReport", IntegerType()), ("kph", IntegerType()), ("heading", IntegerType()),
    ("lat", DoubleType()), ("lon", DoubleType()), ("leadingVehicleId", IntegerType()),
    ("event_time", LongType()),
)
BUS_COLUMNS = [f.name for f in BUS_ROW.fields]
