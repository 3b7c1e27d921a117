"""Demand reports: what each city's customers visit most, and the visits that shops can expect."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.scalars import month_start
from tillroll.plans.catalog import product_catalog, tidy_name
from tillroll.session import ensure_checkpoint_dir

#: Days of the recent and of the long mean that a forecast lies between, both whole weeks.
RECENT, LONG = 28, 364
#: Earlier forecasts that show how much the recent mean counts.
TRIALS = 3
#: Visits added to each weekday, so that a small table shows no strong weekdays by chance.
WEEKDAY_PRIOR = 100


def tidy_city(city: Column) -> Column:
    """One spelling of a city's name: composed, in lower case, with single blanks and without a leading 'г.'."""
    return F.regexp_replace(F.lower(tidy_name(city)), r"^г\. *", "")


def city_top_products(visits: DataFrame, shops: DataFrame, product: DataFrame, k: int) -> DataFrame:
    """(city, visit_month, product, visits, rank, prev_rank): each city's ``k`` most visited products by month.

    Products with equal visits share a rank, and all of them are given.  ``prev_rank`` is the rank in
    the month before, however low.  Visits are added up per shop and product first,
    so a busy city spreads over many tasks; a ranking holds one row per product.
    """
    cities = shops.select(F.col("id").alias("shop_id"), tidy_city(F.col("city")).alias("city")).filter(F.col("city") != "")
    names = product.join(product_catalog(product), "product_name").select(F.col("id").alias("product_id"), "product")
    sums = (visits.filter(F.col("visit_date").isNotNull()).groupBy("shop_id", "product_id", month_start("visit_date").alias("visit_month"))
            .agg(F.count(F.lit(1)).alias("n")))
    monthly = sums.join(cities, "shop_id").join(names, "product_id").groupBy("city", "visit_month", "product").agg(F.sum("n").alias("visits"))
    ranked = monthly.withColumn("rank", F.rank().over(Window.partitionBy("city", "visit_month").orderBy(F.desc("visits"))))
    earlier = Window.partitionBy("city", "product").orderBy("visit_month")
    follows = F.lag("visit_month").over(earlier) == F.add_months("visit_month", -1)
    return ranked.withColumn("prev_rank", F.when(follows, F.lag("rank").over(earlier))).filter(F.col("rank") <= k)


def visits_forecast(visits: DataFrame, day: _dt.date, horizon: int) -> DataFrame:
    """(shop_id, visit_date, expected_visits) for every shop seen up to ``day`` and each of the ``horizon`` days after it.

    A shop's level lies between its mean of the last four weeks and that of the last year.  Where it
    lies is learned from earlier forecasts: the weight with the least squared error over the last
    ``TRIALS`` horizons.  Weekdays differ from the level as they did over all shops in the last year.
    Later visits are never read.
    """
    ensure_checkpoint_dir(visits.sparkSession)
    daily = (visits.filter(F.col("shop_id").isNotNull() & (F.col("visit_date") <= F.lit(day)))
             .groupBy("shop_id", "visit_date").agg(F.count(F.lit(1)).alias("n")).checkpoint(eager=True))
    starts = F.array(*[F.lit(day - _dt.timedelta(days=horizon * i)) for i in range(TRIALS + 1)])
    seen = daily.withColumn("start", F.explode(starts)).filter("visit_date <= start")
    age = F.date_diff("start", "visit_date")

    def mean(days: int) -> Column:
        known = F.least(F.max(age) + 1, F.lit(days))
        return F.coalesce(F.sum(F.when(age < days, F.col("n"))), F.lit(0)) / known

    levels = seen.groupBy("start", "shop_id").agg(mean(RECENT).alias("recent"), mean(LONG).alias("long"))
    by_weekday = seen.filter(age < LONG).groupBy("start", F.weekday("visit_date").alias("weekday")).agg(F.sum("n").alias("n"))
    # at most seven rows for each start
    total = F.sum("n").over(Window.partitionBy("start"))
    weekdays = by_weekday.select("start", "weekday", ((F.col("n") + WEEKDAY_PRIOR) / (total / 7 + WEEKDAY_PRIOR)).alias("factor"))
    ahead = levels.withColumn("visit_date", F.explode(F.sequence(F.date_add("start", 1), F.date_add("start", horizon))))
    days = (ahead.withColumn("weekday", F.weekday("visit_date")).join(F.broadcast(weekdays), ["start", "weekday"], "left")
            .withColumn("factor", F.coalesce("factor", F.lit(1.0))))

    moved = F.col("factor") * (F.col("recent") - F.col("long"))
    missed = F.coalesce("n", F.lit(0)) - F.col("factor") * F.col("long")
    trials = days.filter(F.col("start") < F.lit(day)).join(daily, ["shop_id", "visit_date"], "left")
    best = trials.agg(F.try_divide(F.sum(moved * missed), F.sum(moved * moved)).alias("weight")).first()["weight"]
    # rounded, as the last digits of a sum depend on the order of its rows
    weight = 1.0 if best is None else round(min(max(best, 0.0), 1.0), 3)
    return days.filter(F.col("start") == F.lit(day)).select(
        "shop_id", "visit_date", (F.col("factor") * (F.col("long") + weight * (F.col("recent") - F.col("long")))).alias("expected_visits"))


# -- runnable jobs --------------------------------------------------------------

# Products in each city's monthly ranking; day and days ahead of the standing forecast.
TOP = 10
FORECAST_DAY = _dt.date(2024, 6, 30)
HORIZON = 28


def run_city_top_products(spark, root: str) -> DataFrame:
    from tillroll.plans.common import job_warehouse, source
    job_warehouse(spark)
    return city_top_products(source(spark, root, "visits"), source(spark, root, "shops"), source(spark, root, "product"), TOP)


def run_visits_forecast(spark, root: str) -> DataFrame:
    from tillroll.plans.common import job_warehouse, source
    job_warehouse(spark)
    return visits_forecast(source(spark, root, "visits"), FORECAST_DAY, HORIZON)
