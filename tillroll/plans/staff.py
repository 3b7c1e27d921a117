"""Reports on shops and their staff: monthly visits, and staffing by store size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.plans.common import job_warehouse, source
from tillroll.schemas import MARKET_BOARD_ROWS, MARKET_SIZE_ROWS

MONTH_VISITS = "dm_month_visits"


def month_visits(visits: DataFrame, employers: DataFrame) -> DataFrame:
    """Visits, staff and guest visits of each shop and month; visits without shop or date are left out.

    A guest visit is one by an employee whose own shop is known and another.
    Visits are added up per employee first, so a busy shop spreads over many
    tasks and the join with the employees carries few rows.
    """
    month = F.trunc("visit_date", "month")
    by_person = (visits.filter(F.col("shop_id").isNotNull() & F.col("visit_date").isNotNull())
                 .groupBy("shop_id", month.alias("visit_month"), "employer_id")
                 .agg(F.count(F.lit(1)).alias("n"), F.sum("line_size").alias("total"), F.count("line_size").alias("sized")))
    home = employers.select(F.col("id").alias("employer_id"), F.col("shop_id").alias("home"))
    monthly = by_person.join(home, "employer_id", "left").groupBy("shop_id", "visit_month").agg(
        F.sum("n").alias("visits"), F.count("employer_id").alias("staff"),
        F.coalesce(F.sum(F.when(F.col("home") != F.col("shop_id"), F.col("n"))), F.lit(0)).alias("guest_visits"),
        F.try_divide(F.sum("total"), F.sum("sized")).alias("mean_line_size"))
    earlier = Window.partitionBy("shop_id").orderBy("visit_month")
    follows = F.lag("visit_month").over(earlier) == F.add_months("visit_month", -1)
    return monthly.withColumn("prev_visits", F.when(follows, F.lag("visits").over(earlier)).otherwise(0))


def shop_staffing(shops: DataFrame, employers: DataFrame) -> DataFrame:
    """Each shop's size class with its staff and mean salary beside the class's planned figures.

    The class is the one with the greatest minimum floor area not above the
    shop's; without a usable area there is none.
    """
    area, size = F.col("square"), F.lit(None).cast("string")
    for name, least in MARKET_SIZE_ROWS:  # from the smallest class up
        size = F.when(area >= least, F.lit(name)).otherwise(size)
    size = F.when(~F.isnan(area), size)
    planned, cost = F.lit(None).cast("int"), F.lit(None).cast("decimal(19,2)")
    for name, staff, base in MARKET_BOARD_ROWS:
        here = F.col("size_name") == name
        planned = F.when(here, F.lit(staff)).otherwise(planned)
        cost = F.when(here, F.lit(base).cast("decimal(19,2)")).otherwise(cost)
    people = employers.groupBy("shop_id").agg(F.count(F.lit(1)).alias("n"), F.avg("salary").alias("mean_salary"))
    joined = shops.select("id", size.alias("size_name")).join(people, F.col("id") == F.col("shop_id"), "left")
    return joined.select(F.col("id").alias("shop_id"), "size_name", F.coalesce("n", F.lit(0)).alias("staff"),
                         planned.alias("planned_staff"), "mean_salary", cost.alias("base_cost"))


# -- runnable jobs ------------------------------------------------------------

def run_dm_month_visits(spark, root: str) -> DataFrame:
    """Replace the monthly visits mart; the previous one stays until the new one is complete."""
    wh = job_warehouse(spark)
    wh.publish(MONTH_VISITS, month_visits(source(spark, root, "visits"), source(spark, root, "employers")))
    return wh.read(MONTH_VISITS)


def run_shop_staffing(spark, root: str) -> DataFrame:
    job_warehouse(spark)
    return shop_staffing(source(spark, root, "shops"), source(spark, root, "employers"))
