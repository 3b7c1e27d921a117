"""Purchasing reports: what shops should reorder, what their stock cost, and what vendors charge above the best price."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.scalars import exact_worth, month_start
from tillroll.plans.catalog import product_catalog

ITEM = ["shop_id", "product"]


def named_products(product: DataFrame) -> DataFrame:
    """Stock-takes with a usable name, and the catalog's ``product`` for it."""
    return product.join(product_catalog(product).select("product_name", "product"), "product_name")


def replenishment_plan(product: DataFrame, deliv: DataFrame, day: _dt.date, horizon: int) -> DataFrame:
    """What each shop should order on ``day`` so that every item lasts for ``horizon`` days.

    shop_id, product, last_day (of a stock-take), stock, daily_use and order_qty for each item with a
    stock-take up to ``day``.  Use is what was counted first and delivered since, less what was counted
    last.  An item with one stock-take day has no known use.  Deliveries are added up by day before
    they meet their item, and the order is rounded up in whole numbers.
    """
    named = named_products(product)
    takes = (named.filter((F.col("revizion_date") <= F.lit(day)) & F.col("count").isNotNull() & F.col("shop_id").isNotNull())
             .groupBy(*ITEM, "revizion_date").agg(F.sum("count").alias("n")))
    items = takes.groupBy(*ITEM).agg(
        F.min(F.struct("revizion_date", "n")).alias("first"), F.max(F.struct("revizion_date", "n")).alias("last"))
    arrived = (deliv.select(F.col("product_id").alias("id"), "shop_id", "delivery_day", "count")
               .join(named.select("id", "shop_id", "product"), ["id", "shop_id"])
               .groupBy(*ITEM, "delivery_day").agg(F.sum(F.coalesce("count", F.lit(0))).alias("units")))
    first, last, on = F.col("first.revizion_date"), F.col("last.revizion_date"), F.col("delivery_day")
    sums = items.join(arrived, ITEM, "left").groupBy(*ITEM, "first", "last").agg(
        F.coalesce(F.sum(F.when((on >= first) & (on < last), F.col("units"))), F.lit(0)).alias("between"),
        F.coalesce(F.sum(F.when((on >= last) & (on <= F.lit(day)), F.col("units"))), F.lit(0)).alias("since"))
    days = F.date_diff(last, first)
    counted = sums.select(*ITEM, last.alias("last_day"), (F.col("last.n") + F.col("since")).alias("stock"), F.when(days > 0, days).alias("days"),
                          F.greatest(F.col("first.n") + F.col("between") - F.col("last.n"), F.lit(0)).alias("used"))
    needed = F.expr(f"({int(horizon)} * used + days - 1) div days")
    return counted.select(*ITEM, "last_day", "stock", (F.col("used") / F.col("days")).alias("daily_use"),
                          F.when(F.col("days").isNotNull(), F.greatest(needed - F.col("stock"), F.lit(0))).cast("long").alias("order_qty"))


def vendor_overspend(product: DataFrame, deliv: DataFrame) -> DataFrame:
    """Per vendor and month: deliveries, units, spend, and how much of it exceeds the month's lowest price.

    The best price of a product is the lowest that any vendor charged any shop for it in the month.  Spending
    is added up per vendor, product and month first; only these sums meet the best prices, so a
    product that everyone orders spreads over all tasks.
    """
    named = named_products(product).select(F.col("id").alias("product_id"), "product")
    priced = deliv.filter(F.col("price_sale_in").isNotNull() & F.col("count").isNotNull()).join(named, "product_id")
    parts = priced.groupBy("vendor_id", "product", month_start("delivery_day").alias("delivery_month")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("count").alias("u"), F.sum(exact_worth("price_sale_in", "count")).alias("paid"), F.min("price_sale_in").alias("lowest"))
    best = parts.groupBy("product", "delivery_month").agg(F.min("lowest").alias("best"))
    return parts.join(best, ["product", "delivery_month"]).groupBy("vendor_id", "delivery_month").agg(
        F.sum("n").alias("deliveries"), F.sum("u").alias("units"), F.sum("paid").cast("double").alias("spend"),
        F.sum(F.col("paid") - exact_worth("best", "u")).cast("double").alias("overspend"))


def stock_at_cost(product: DataFrame, deliv: DataFrame) -> DataFrame:
    """What the units found at each stock-take cost to buy, if the oldest are sold first.

    shop_id, product, revizion_date, units, costed_units (those that deliveries cover) and cost.  An item's
    deliveries of one day are one lot at their average price.  Lots lie end to end on a line of units
    delivered; the stock found is a stretch of it that ends with the last lot up to that day.
    So only the lot where the stretch begins has to be found, and no stock-take
    meets all lots before it.
    """
    named = named_products(product)
    takes = (named.filter(F.col("shop_id").isNotNull() & F.col("revizion_date").isNotNull() & F.col("count").isNotNull())
             .groupBy(*ITEM, F.col("revizion_date").alias("day")).agg(F.sum("count").alias("units")))
    # deliveries are added up by day before they meet their item
    lots = (deliv.filter(F.col("price_sale_in").isNotNull() & (F.col("count") >= 1))
            .groupBy(F.col("product_id").alias("id"), "shop_id", F.col("delivery_day").alias("day"))
            .agg(F.sum("count").alias("bought"), F.sum(exact_worth("price_sale_in", "count")).alias("paid"))
            .join(named.select("id", "shop_id", "product"), ["id", "shop_id"])
            .groupBy(*ITEM, "day").agg(F.sum("bought").alias("bought"), F.sum("paid").alias("paid")))
    days = takes.unionByName(lots, allowMissingColumns=True).groupBy(*ITEM, "day").agg(
        F.max("units").alias("units"), F.max("bought").alias("bought"), F.max("paid").alias("paid"))
    so_far = Window.partitionBy(*ITEM).orderBy("day")
    sums = days.withColumns({"total": F.coalesce(F.sum("bought").over(so_far), F.lit(0)), "worth": F.sum("paid").over(so_far)})
    costed = F.greatest(F.least("units", "total"), F.lit(0))
    # where each lot and each stretch of stock begins; a lot comes before a stretch that begins with it
    begins = F.explode(F.filter(F.array(
        F.when(F.col("bought").isNotNull(), F.struct((F.col("total") - F.col("bought")).alias("place"), F.lit(False).alias("stock"))),
        F.when(F.col("units").isNotNull(), F.struct((F.col("total") - costed).alias("place"), F.lit(True).alias("stock")))), lambda b: b.isNotNull()))
    line = sums.withColumn("begin", begins).select("*", costed.alias("costed_units"), "begin.place", "begin.stock")
    before = Window.partitionBy(*ITEM).orderBy("place", "stock").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lot = F.last(F.when(~F.col("stock"), F.struct("bought", "paid", "total", "worth")), ignorenulls=True).over(before)
    first_lot = F.col("lot.paid").cast("double") * (F.col("lot.total") - F.col("place")) / F.col("lot.bought")
    cost = F.when(F.col("costed_units") > 0, (F.col("worth") - F.col("lot.worth")).cast("double") + first_lot).otherwise(0.0)
    return line.withColumn("lot", lot).filter("stock").select(*ITEM, F.col("day").alias("revizion_date"), "units", "costed_units", cost.alias("cost"))


# -- runnable jobs --------------------------------------------------------------

# Day and days ahead of the standing reorder report.
PLAN_DAY = _dt.date(2024, 6, 30)
HORIZON = 14


def run_replenishment_plan(spark, root: str) -> DataFrame:
    from tillroll.plans.common import job_warehouse, source
    job_warehouse(spark)
    return replenishment_plan(source(spark, root, "product"), source(spark, root, "product_deliv"), PLAN_DAY, HORIZON)


def run_vendor_overspend(spark, root: str) -> DataFrame:
    from tillroll.plans.common import job_warehouse, source
    job_warehouse(spark)
    return vendor_overspend(source(spark, root, "product"), source(spark, root, "product_deliv"))


def run_stock_at_cost(spark, root: str) -> DataFrame:
    from tillroll.plans.common import job_warehouse, source
    job_warehouse(spark)
    return stock_at_cost(source(spark, root, "product"), source(spark, root, "product_deliv"))
