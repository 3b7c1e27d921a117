"""Stock mart (``dm_revizion``) and monthly profit mart (``dm_month_profit``).

Both marts are rebuilt in full from stock-takes (``product``, one row per
counted item) and deliveries (``product_deliv``).  The warehouse definitions
are kept exactly, including their quirks:

* the stock mart pairs a stock-take with *every* earlier delivery of it, so
  its count and value are multiplied by the number of such deliveries, and
  its "nearest" price is the highest earlier purchase price;
* the profit mart looks for the next stock-take inside a window keyed by
  ``(shop_id, revizion_date, id)``, which never finds one, so every month is
  reported as -1 / "No information about next revision".

Corrected variants (one count per stock-take and the latest price; profit
over closed intervals between consecutive stock-takes) are separate plans.

Money is summed as exact decimals and rounded half to even, as the
warehouse's implicit casts to ``int8`` do.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.scalars import (
    OPEN_END_DATE, WORTH, exact_price, exact_worth, fill_open_end, month_start, round_half_even_long)
from tillroll.operators.windows import next_in_group
from tillroll.schemas import PRODUCT_NAME_MAX

NO_INFO = "No information about next revision"
OK = "Ok"
WAREHOUSE_REVISION_KEYS = ("shop_id", "revizion_date", "id")
ITEM_KEYS = ("shop_id", "product_name")


@dataclass
class MartResult:
    """A rebuilt mart plus the stock-takes it had to leave out."""

    mart: DataFrame
    rejected: DataFrame


def split_long_names(product: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stock-takes whose name fits ``varchar(50)`` (or is NULL), and the rest."""
    too_long = F.length("product_name") > PRODUCT_NAME_MAX
    kept = product.filter(~too_long | F.col("product_name").isNull())
    rejected = product.filter(too_long).withColumn("reason", F.lit("product_name_too_long"))
    return kept, rejected


def _deliveries(deliv: DataFrame) -> DataFrame:
    return deliv.select(
        F.col("product_id").alias("d_product_id"), F.col("vendor_id"),
        F.col("shop_id").alias("d_shop_id"), F.col("delivery_day"),
        F.col("price_sale_in"), F.col("count").alias("deliv_count"))


def _prior_cond(p: DataFrame, d: DataFrame) -> Column:
    return ((p["id"] == d["d_product_id"]) & (p["shop_id"] == d["d_shop_id"])
            & (d["delivery_day"] <= p["revizion_date"]))


def prior_deliveries(product: DataFrame, deliv: DataFrame) -> DataFrame:
    """Each stock-take paired with every delivery of it in its shop on or before it.

    An equi-join on (id, shop) with the date as a residual predicate, so
    Spark plans a hash or sort-merge join, never a nested loop.
    """
    p = product.select("id", "shop_id", "product_name", "revizion_date", "count", "price_sale_out")
    d = _deliveries(deliv)
    pairs = p.join(d, _prior_cond(p, d), "inner")
    return pairs.select("id", "shop_id", "product_name", "revizion_date", "count",
                        "price_sale_out", "vendor_id", "delivery_day", "price_sale_in",
                        "deliv_count")


def _per_take(product: DataFrame, deliv: DataFrame) -> DataFrame:
    """Pairs reduced to one row per stock-take, inside the join's partitioning.

    Deliveries are first reduced to one row per (product id, shop, day), so
    a stock-take meets at most one row a day however often it was delivered.
    The join hashes on (id, shop_id); grouping by the stock-take's columns
    (which include both) needs no further shuffle.
    """
    p = product.select("id", "shop_id", "product_name", "revizion_date", "count", "price_sale_out")
    d = deliv.groupBy(F.col("product_id").alias("d_product_id"), F.col("shop_id").alias("d_shop_id"), "delivery_day") \
        .agg(F.count(F.lit(1)).alias("d_rows"), F.max("price_sale_in").alias("day_price"))
    pairs = p.join(d, _prior_cond(p, d), "inner")
    priced_day = F.when(F.col("day_price").isNotNull(), F.col("delivery_day"))
    return pairs.groupBy("id", "shop_id", "product_name", "revizion_date", "count", "price_sale_out") \
        .agg(F.sum("d_rows").alias("n_pairs"),
             F.max("day_price").alias("max_in"),
             F.max(priced_day).alias("latest_day"),
             F.max_by("day_price", priced_day).alias("latest_in"))


def _stock_groups(per_take: DataFrame) -> DataFrame:
    """Both stock-mart modes from one aggregation per (shop, name, date)."""
    times = F.col("count") * F.col("n_pairs")
    latest = F.when(F.col("latest_day").isNotNull(),
                    F.struct(F.col("latest_day").alias("day"), F.col("latest_in").alias("price")))
    return per_take.groupBy("shop_id", "product_name", "revizion_date").agg(
        F.sum(times).alias("total_count"),
        round_half_even_long(F.sum(exact_worth("price_sale_out", times))).alias("total_value"),
        round_half_even_long(exact_price(F.max("max_in"))).alias("nearest_price"),
        F.sum("count").alias("total_count_corrected"),
        round_half_even_long(F.sum(exact_worth("price_sale_out", "count"))).alias("total_value_corrected"),
        round_half_even_long(exact_price(F.max(latest)["price"])).alias("nearest_price_corrected"),
    )


MART_COLUMNS = ["shop_id", "product_name", "revizion_date", "total_count", "total_value",
                "nearest_price"]


def build_dm_revizion(product: DataFrame, deliv: DataFrame) -> MartResult:
    """Stock mart exactly as the warehouse defines it, plus rejected names.

    One aggregation straight over the pairs: partial sums are formed in the
    join's stage and only they are shuffled to the (shop, name, date) groups.
    """
    kept, rejected = split_long_names(product)
    pairs = prior_deliveries(kept, deliv)
    mart = pairs.groupBy("shop_id", "product_name", "revizion_date").agg(
        F.sum("count").alias("total_count"),
        round_half_even_long(F.sum(exact_worth("price_sale_out", "count"))).alias("total_value"),
        round_half_even_long(exact_price(F.max("price_sale_in"))).alias("nearest_price"))
    return MartResult(mart, rejected)


def dm_revizion(product: DataFrame, deliv: DataFrame) -> DataFrame:
    """Stock count, value and purchase price per shop, name and stock-take date."""
    return build_dm_revizion(product, deliv).mart


def dm_revizion_corrected(product: DataFrame, deliv: DataFrame) -> DataFrame:
    """Stock mart counting each stock-take once, priced by its latest earlier delivery."""
    kept, _ = split_long_names(product)
    g = _stock_groups(_per_take(kept, deliv))
    return g.select("shop_id", "product_name", "revizion_date",
                    F.col("total_count_corrected").alias("total_count"),
                    F.col("total_value_corrected").alias("total_value"),
                    F.col("nearest_price_corrected").alias("nearest_price"))


def dm_revizion_mode_diff(product: DataFrame, deliv: DataFrame) -> DataFrame:
    """Mart rows where the warehouse's and the corrected stock marts disagree.

    Both modes come from the same single aggregation, so the comparison
    costs no join.
    """
    kept, _ = split_long_names(product)
    g = _stock_groups(_per_take(kept, deliv))
    differs = None
    for c in ("total_count", "total_value", "nearest_price"):
        d = ~F.col(c).eqNullSafe(F.col(c + "_corrected"))
        differs = d if differs is None else differs | d
    return g.filter(differs).select(
        "shop_id", "product_name", "revizion_date", "total_count", "total_count_corrected",
        "total_value", "total_value_corrected", "nearest_price", "nearest_price_corrected")


def revisions_without_delivery(product: DataFrame, deliv: DataFrame) -> DataFrame:
    """Stock-takes that drop out of the stock mart: no earlier delivery in their shop."""
    p = product.select("id", "shop_id", "product_name", "revizion_date")
    d = _deliveries(deliv).select("d_product_id", "d_shop_id", "delivery_day")
    return p.join(d, _prior_cond(p, d), "left_anti")


def unmatched_deliveries(product: DataFrame, deliv: DataFrame) -> DataFrame:
    """Deliveries that pair with no stock-take, with the reason."""
    p = product.select(F.col("id").alias("p_id"), F.col("shop_id").alias("p_shop_id"),
                       "revizion_date")
    d = deliv.select("product_id", "vendor_id", "shop_id", "delivery_day")
    j = d.join(p, d["product_id"] == p["p_id"], "left")
    reason = (F.when(F.col("p_id").isNull(), "unknown_product")
              .when(F.col("p_shop_id").isNull() | (F.col("p_shop_id") != F.col("shop_id")), "other_shop")
              .when(F.col("revizion_date").isNull() | (F.col("delivery_day") > F.col("revizion_date")),
                    "after_stock_take"))
    return j.withColumn("reason", reason).filter(F.col("reason").isNotNull()) \
        .select("product_id", "vendor_id", "shop_id", "delivery_day", "reason")


def _month_index(c: str) -> Column:
    return (F.year(c) * 12 + F.month(c) - 1).cast("long")


def _revision_bucket(date_col: str, id_col: str) -> Column:
    """Month of the date; undated rows last, spread by id so no bucket grows unbounded."""
    return F.when(F.col(date_col).isNotNull(), _month_index(date_col)) \
        .otherwise(F.lit(10 ** 9) + F.floor(F.col(id_col) / 65536)).cast("long")


def next_revision(product: DataFrame) -> DataFrame:
    """Date and count of the same shop and product's next stock-take.

    Order within (shop_id, product_name): revizion_date with NULLs last,
    then id.  Without a next stock-take the date is 2099-01-01 and the count
    NULL.
    """
    p = product.select("id", "shop_id", "product_name", "revizion_date", "count")
    n = next_in_group(p, list(ITEM_KEYS), ["revizion_date", "id"],
                      _revision_bucket("revizion_date", "id"),
                      {"_next_date": "revizion_date", "_next_count": "count", "_next_id": "id"})
    return n.select("id", "shop_id", "product_name", "revizion_date",
                    F.when(F.col("_next_id").isNull(), F.lit(OPEN_END_DATE))
                    .otherwise(F.col("_next_date")).alias("next_revizion_date"),
                    F.col("_next_count").alias("next_revizion_count"))


def _with_next(product: DataFrame, revision_keys: tuple[str, ...]) -> DataFrame:
    """Stock-takes with their next stock-take's date (defaulted) and count."""
    p = product.select("id", "shop_id", "product_name", "revizion_date", "count", "price_sale_out")
    if tuple(revision_keys) == ITEM_KEYS:
        n = next_in_group(p, list(ITEM_KEYS), ["revizion_date", "id"],
                          _revision_bucket("revizion_date", "id"),
                          {"_next_date": "revizion_date", "_next_count": "count", "_next_id": "id"})
        return n.withColumn("next_revizion_date",
                            F.when(F.col("_next_id").isNull(), F.lit(OPEN_END_DATE))
                            .otherwise(F.col("_next_date"))) \
            .withColumnRenamed("_next_count", "next_revizion_count").drop("_next_date", "_next_id")
    from pyspark.sql import Window
    w = Window.partitionBy(*revision_keys).orderBy(F.col("revizion_date").asc_nulls_last(), "id")
    return p.withColumn("next_revizion_date", fill_open_end(F.lead("revizion_date").over(w))) \
        .withColumn("next_revizion_count", F.lead("count").over(w))


def interval_deliveries(product: DataFrame, deliv: DataFrame,
                        revision_keys: tuple[str, ...] = ITEM_KEYS) -> DataFrame:
    """Each stock-take left-paired with its deliveries up to the next stock-take.

    Deliveries dated from the stock-take to the next one, both ends
    included; ``total_profit`` is the warehouse's per-row profit, -1 when
    there is no next count.
    """
    p = _with_next(product, revision_keys)
    d = _deliveries(deliv).select("d_product_id", "d_shop_id", "vendor_id", "delivery_day",
                                  "deliv_count")

    def in_interval(other: DataFrame) -> Column:
        return ((p["id"] == other["d_product_id"]) & (p["shop_id"] == other["d_shop_id"])
                & other["delivery_day"].between(p["revizion_date"], p["next_revizion_date"]))

    # an inner join, whose skewed partitions adaptive execution may split on
    # either side, plus the stock-takes without a delivery in their interval,
    # found against distinct delivery days (copies of a delivery count once)
    matched = p.join(d, in_interval(d), "inner")
    days = d.select("d_product_id", "d_shop_id", "delivery_day").distinct()
    alone = p.join(days, in_interval(days), "left_anti")
    for c in ("d_product_id", "d_shop_id", "vendor_id", "delivery_day", "deliv_count"):
        alone = alone.withColumn(c, F.lit(None).cast(d.schema[c].dataType))
    j = matched.unionByName(alone).withColumn("after_deliv_count", F.coalesce("deliv_count", F.lit(0)))
    stock_change = F.col("count") + F.col("after_deliv_count") - F.col("next_revizion_count")
    return j.select(
        "id", "shop_id", "product_name", "revizion_date",
        month_start("revizion_date").alias("revizion_month"), "vendor_id", "delivery_day",
        F.col("after_deliv_count").cast("long").alias("after_deliv_count"),
        F.when(F.col("next_revizion_count").isNull(), F.lit(-1.0))
        .otherwise(stock_change * F.col("price_sale_out")).alias("total_profit"),
        # exact twin of total_profit for the monthly sums
        F.when(F.col("next_revizion_count").isNull(), F.lit(-1).cast(WORTH))
        .otherwise(exact_worth("price_sale_out", stock_change))
        .alias("_profit_exact"))


PROFIT_COLUMNS = ["shop_id", "product_name", "revizion_month", "month_profit", "info"]


def _status_columns(total: Column) -> list[Column]:
    return [F.when(total < 0, F.lit(-1.0)).otherwise(total).cast("float").alias("month_profit"),
            F.when(total < 0, F.lit(NO_INFO)).otherwise(F.lit(OK)).alias("info")]


def build_month_profit(product: DataFrame, deliv: DataFrame,
                       revision_keys: tuple[str, ...] = WAREHOUSE_REVISION_KEYS) -> MartResult:
    """Monthly profit mart with the warehouse's formula and a choice of window keys.

    With the warehouse's keys, which include the unique stock-take ``id``, the
    window never finds a next stock-take: every joined row scores -1, so
    every month sums below zero and becomes -1 / "No information".  That
    outcome is known without the interval join, so the plan skips it and
    only groups the stock-takes.  Otherwise the interval join meets
    deliveries already reduced to one row per (product id, shop, day), and
    sums the same per-row profit as ``interval_deliveries`` would pair by pair.
    """
    kept, rejected = split_long_names(product)
    if "id" in revision_keys:
        mart = kept.select("shop_id", "product_name",
                           month_start("revizion_date").alias("revizion_month")).distinct() \
            .select("shop_id", "product_name", "revizion_month", *_status_columns(F.lit(-1)))
        return MartResult(mart, rejected)
    total = F.sum(_interval_profit())
    p = _with_next(kept, revision_keys)
    d = _delivery_days(deliv)
    cond = ((p["id"] == d["d_product_id"]) & (p["shop_id"] == d["d_shop_id"])
            & d["delivery_day"].between(p["revizion_date"], p["next_revizion_date"]))
    j = p.join(d, cond, "left")
    mart = j.groupBy("shop_id", "product_name", month_start("revizion_date").alias("revizion_month")) \
        .agg(total.alias("_s")) \
        .select("shop_id", "product_name", "revizion_month", *_status_columns(F.col("_s")))
    return MartResult(mart, rejected)


def _delivery_days(deliv: DataFrame) -> DataFrame:
    """Deliveries reduced to one row per (product id, shop, day): how many
    rows and how much they delivered.  Copies of a delivery collapse in the
    map-side partial aggregation, before any shuffle."""
    return deliv.groupBy(F.col("product_id").alias("d_product_id"), F.col("shop_id").alias("d_shop_id"),
                         "delivery_day").agg(F.count(F.lit(1)).alias("d_rows"),
                                             F.sum(F.coalesce("count", F.lit(0))).alias("d_sum"))


def _interval_profit() -> Column:
    """Exact profit of one stock-take joined to one delivery day: the sum of
    the warehouse's per-row profit over that day's delivery rows (one row
    with nothing delivered when no delivery joined)."""
    rows = F.coalesce(F.col("d_rows"), F.lit(1))
    delivered = F.coalesce(F.col("d_sum"), F.lit(0))
    change = rows * (F.col("count") - F.col("next_revizion_count")) + delivered
    return (F.when(F.col("next_revizion_count").isNull(), (-rows).cast(WORTH))
            .otherwise(exact_worth("price_sale_out", change)))


def dm_month_profit(product: DataFrame, deliv: DataFrame) -> DataFrame:
    """Monthly profit mart exactly as the warehouse defines it."""
    return build_month_profit(product, deliv, WAREHOUSE_REVISION_KEYS).mart


def dm_month_profit_rekeyed(product: DataFrame, deliv: DataFrame) -> DataFrame:
    """The warehouse's profit formula with the next stock-take found per (shop, product name)."""
    return build_month_profit(product, deliv, ITEM_KEYS).mart


def dm_month_profit_corrected(product: DataFrame, deliv: DataFrame) -> DataFrame:
    """Monthly profit over closed intervals between consecutive revisions.

    An item is (shop_id, product_name); same-day stock-takes merge into one
    revision.  Each delivery counts once, toward the revision r of its item
    with r <= delivery_day < next.  The interval join is bucketed by month,
    so a hot item's deliveries spread over many join keys.
    """
    kept, _ = split_long_names(product)
    kept = kept.filter(F.col("shop_id").isNotNull() & F.col("product_name").isNotNull()
                       & F.col("revizion_date").isNotNull())
    revisions = kept.groupBy("shop_id", "product_name", "revizion_date").agg(
        F.sum("count").alias("count"), F.max("price_sale_out").alias("price"))
    nxt = next_in_group(revisions, list(ITEM_KEYS), ["revizion_date"], _month_index("revizion_date"),
                        {"next_date": "revizion_date", "next_count": "count"})
    # each revision once, per month of its interval; an open revision keeps
    # one row with no month, so it joins no delivery but stays in the mart
    months = F.when(F.col("next_date").isNotNull(),
                    F.sequence(month_start("revizion_date"), month_start(F.date_sub("next_date", 1)),
                               F.expr("interval 1 month")))
    spans = nxt.select(
        F.col("shop_id").alias("s_shop"), F.col("product_name").alias("s_name"),
        F.col("revizion_date").alias("s_rev"), F.col("next_date").alias("s_next"),
        "count", "next_count", "price", F.explode_outer(months).alias("s_month"))
    items = kept.select(F.col("id").alias("i_id"), F.col("shop_id").alias("i_shop"),
                        F.col("product_name").alias("i_name"))
    d = deliv.select("product_id", "shop_id", "delivery_day", F.col("count").alias("dcount"))
    owned = d.join(items, (d["product_id"] == items["i_id"]) & (d["shop_id"] == items["i_shop"]))
    # one row per item and day, so no revision meets more rows than its interval has days
    owned = owned.groupBy("i_shop", "i_name", "delivery_day").agg(F.sum("dcount").alias("dcount")) \
        .withColumn("d_month", month_start("delivery_day"))
    hits = spans.join(owned, (owned["i_shop"] == spans["s_shop"]) & (owned["i_name"] == spans["s_name"])
                      & (owned["d_month"] == spans["s_month"])
                      & (owned["delivery_day"] >= spans["s_rev"]) & (owned["delivery_day"] < spans["s_next"]),
                      "left")
    # count, next date, next count and price depend on the revision alone
    r = hits.groupBy(F.col("s_shop").alias("shop_id"), F.col("s_name").alias("product_name"),
                     F.col("s_rev").alias("revizion_date")).agg(
        F.sum(F.coalesce("dcount", F.lit(0))).alias("delivered"),
        F.max("count").alias("count"), F.max("next_count").alias("next_count"),
        F.max("price").alias("price"), F.max("s_next").alias("next_date"))
    closed_flag = F.col("next_date").isNotNull()
    change = F.col("count") + F.coalesce("delivered", F.lit(0)) - F.col("next_count")
    profit = F.when(closed_flag, exact_worth("price", change))
    monthly = r.select("shop_id", "product_name", month_start("revizion_date").alias("revizion_month"),
                       profit.alias("profit"), closed_flag.alias("closed"))
    return monthly.groupBy("shop_id", "product_name", "revizion_month").agg(
        F.sum("profit").cast("float").alias("month_profit"),
        F.when(F.bool_and("closed"), F.lit(OK)).otherwise(F.lit(NO_INFO)).alias("info"))


# -- runnable jobs: read a folder of tables, publish the mart, return it ------

def _publish_mart(spark, root: str, name: str, result: MartResult, warehouse: str | None):
    from tillroll.plans.common import job_warehouse
    wh = job_warehouse(spark, warehouse)
    # name/date order inside files keeps row-group statistics narrow for lookups
    wh.publish(name, result.mart.sortWithinPartitions(*result.mart.columns[1:3]))
    wh.publish(name + "_rejected", result.rejected)
    return wh.read(name)


def _inputs(spark, root: str):
    from tillroll.plans.common import source
    return source(spark, root, "product"), source(spark, root, "product_deliv")


def run_dm_revizion(spark, root: str, warehouse: str | None = None) -> DataFrame:
    """Rebuild and publish the stock mart from the tables in ``root``."""
    return _publish_mart(spark, root, "dm_revizion", build_dm_revizion(*_inputs(spark, root)), warehouse)


def run_dm_revizion_corrected(spark, root: str, warehouse: str | None = None) -> DataFrame:
    p, d = _inputs(spark, root)
    kept, rejected = split_long_names(p)
    return _publish_mart(spark, root, "dm_revizion_corrected",
                         MartResult(dm_revizion_corrected(p, d), rejected), warehouse)


def run_dm_month_profit(spark, root: str, warehouse: str | None = None) -> DataFrame:
    return _publish_mart(spark, root, "dm_month_profit",
                         build_month_profit(*_inputs(spark, root)), warehouse)


def run_dm_month_profit_rekeyed(spark, root: str, warehouse: str | None = None) -> DataFrame:
    p, d = _inputs(spark, root)
    return _publish_mart(spark, root, "dm_month_profit_rekeyed",
                         build_month_profit(p, d, ITEM_KEYS), warehouse)


def run_dm_month_profit_corrected(spark, root: str, warehouse: str | None = None) -> DataFrame:
    p, d = _inputs(spark, root)
    _, rejected = split_long_names(p)
    return _publish_mart(spark, root, "dm_month_profit_corrected",
                         MartResult(dm_month_profit_corrected(p, d), rejected), warehouse)


def run_dm_revizion_mode_diff(spark, root: str) -> DataFrame:
    return dm_revizion_mode_diff(*_inputs(spark, root))


def run_prior_deliveries(spark, root: str) -> DataFrame:
    return prior_deliveries(*_inputs(spark, root))


def run_next_revision(spark, root: str) -> DataFrame:
    return next_revision(_inputs(spark, root)[0])


def run_interval_deliveries(spark, root: str) -> DataFrame:
    return interval_deliveries(*_inputs(spark, root)).drop("_profit_exact")


def run_revisions_without_delivery(spark, root: str) -> DataFrame:
    return revisions_without_delivery(*_inputs(spark, root))


def run_unmatched_deliveries(spark, root: str) -> DataFrame:
    return unmatched_deliveries(*_inputs(spark, root))
