"""Declared schemas and rules of the warehouse tables.

Column names and spellings follow the warehouse's own DDL (``revizion`` is a
stock-take, ``employers`` are employees, ``departament`` is kept as spelled).
Lengths are the declared ``varchar(n)`` limits, checked in code points.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

L = T.LongType()
S = T.StringType()

SHOPS = T.StructType([
    T.StructField("id", L), T.StructField("market_name", S),
    T.StructField("square", T.FloatType()), T.StructField("city", S)])

EMPLOYERS = T.StructType([
    T.StructField("id", L), T.StructField("name", S), T.StructField("shop_id", L),
    T.StructField("salary", T.DoubleType()), T.StructField("years_exp", T.IntegerType()),
    T.StructField("departament", S)])

PRODUCT = T.StructType([
    T.StructField("id", L), T.StructField("product_name", S), T.StructField("shop_id", L),
    T.StructField("revizion_date", T.DateType()), T.StructField("count", L),
    T.StructField("price_sale_out", T.DoubleType()), T.StructField("base_size", T.FloatType())])

PRODUCT_DELIV = T.StructType([
    T.StructField("product_id", L), T.StructField("vendor_id", L), T.StructField("shop_id", L),
    T.StructField("delivery_day", T.DateType()), T.StructField("price_sale_in", T.DoubleType()),
    T.StructField("count", L)])

VISITS = T.StructType([
    T.StructField("id", L), T.StructField("product_id", L), T.StructField("visit_date", T.DateType()),
    T.StructField("line_size", T.DoubleType()), T.StructField("employer_id", L),
    T.StructField("shop_id", L)])

VISIT_FIELDS = ["product_id", "visit_date", "line_size", "employer_id", "shop_id"]

VENDORS = T.StructType([
    T.StructField("id", L), T.StructField("name", S), T.StructField("country", S),
    T.StructField("employers_count", T.IntegerType())])

MARKET_SIZE = T.StructType([
    T.StructField("size_name", S), T.StructField("min_square", T.IntegerType())])

MARKET_BOARD = T.StructType([
    T.StructField("size_name", S), T.StructField("count_employers", T.IntegerType()),
    T.StructField("base_cost", T.DecimalType(19, 2))])

DAY_GEN_VISITS_CONFIG = T.StructType([
    T.StructField("id", L), T.StructField("launched", T.BooleanType()),
    T.StructField("source_schema", S), T.StructField("gen_store_schema", S),
    T.StructField("day_gen_store", S), T.StructField("external_day_gen_store", S),
    T.StructField("source_tables", S),
    T.StructField("extra_columns_length_limit", T.ShortType()),
    T.StructField("gen_records", T.ShortType()), T.StructField("dt", T.TimestampType())])

CONFIG_PATCHES = T.StructType([
    T.StructField("patch_id", L), T.StructField("received_at", T.TimestampType()),
    T.StructField("gen_records_params", S)])

VISIT_PAYLOADS = T.StructType([
    T.StructField("payload_id", L), T.StructField("received_at", T.TimestampType()),
    T.StructField("action", S), T.StructField("visits_data", S)])

LOOKUP_REQUESTS = T.StructType([
    T.StructField("request_id", L), T.StructField("received_at", T.TimestampType()),
    T.StructField("products_text", S), T.StructField("start_date", S),
    T.StructField("end_date", S)])

VISIT_INCR_LINES = T.StructType([
    T.StructField("file_name", S), T.StructField("arrived_at", T.TimestampType()),
    T.StructField("line_no", T.IntegerType()), T.StructField("line", S)])

DM_REVIZION = T.StructType([
    T.StructField("shop_id", L), T.StructField("product_name", S),
    T.StructField("revizion_date", T.DateType()), T.StructField("total_count", L),
    T.StructField("total_value", L), T.StructField("nearest_price", L)])

DM_MONTH_PROFIT = T.StructType([
    T.StructField("shop_id", L), T.StructField("product_name", S),
    T.StructField("revizion_month", T.DateType()), T.StructField("month_profit", T.FloatType()),
    T.StructField("info", S)])

SCHEMAS: dict[str, T.StructType] = {
    "shops": SHOPS, "employers": EMPLOYERS, "product": PRODUCT,
    "product_deliv": PRODUCT_DELIV, "visits": VISITS, "vendors": VENDORS,
    "market_size": MARKET_SIZE, "market_board": MARKET_BOARD,
    "day_gen_visits_config": DAY_GEN_VISITS_CONFIG, "config_patches": CONFIG_PATCHES,
    "visit_payloads": VISIT_PAYLOADS, "lookup_requests": LOOKUP_REQUESTS,
    "visit_incr_lines": VISIT_INCR_LINES, "dm_revizion": DM_REVIZION,
    "dm_month_profit": DM_MONTH_PROFIT,
}


@dataclass(frozen=True)
class TableRules:
    """Declared key, required columns and varchar limits of a base table."""

    key: tuple[str, ...]
    required: tuple[str, ...] = ()
    max_length: dict[str, int] = field(default_factory=dict)


# Declared rules of the five base tables (primary keys, NOT NULL columns and
# varchar lengths of the warehouse DDL).
BASE_RULES: dict[str, TableRules] = {
    "shops": TableRules(("id",), (), {"market_name": 50, "city": 50}),
    "employers": TableRules(("id",), ("name",), {"name": 100, "departament": 50}),
    "product": TableRules(("id",), (), {"product_name": 50}),
    "product_deliv": TableRules(("product_id", "vendor_id", "shop_id", "delivery_day")),
    "visits": TableRules(("id",)),
}

PRODUCT_NAME_MAX = 50

# Seed rows of the two store-size lookup tables, as the warehouse DDL inserts
# them: (size_name, min_square) and (size_name, count_employers, base_cost).
MARKET_SIZE_ROWS = [
    ("Ларек", 0), ("Минимаркет", 50), ("Магазин у дома", 250),
    ("Супермаркет", 1000), ("Гипермаркет", 3000)]
MARKET_BOARD_ROWS = [
    ("Ларек", 1, 15000), ("Минимаркет", 5, 20000), ("Магазин у дома", 10, 22000),
    ("Супермаркет", 40, 30000), ("Гипермаркет", 100, 45000)]
