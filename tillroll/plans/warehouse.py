"""Bulk loading with declared rules, constraint reports and the scheduled mart refresh."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillroll.plans.visits import VISITS, init_visits
from tillroll.schemas import BASE_RULES, TableRules
from tillroll.session import ensure_checkpoint_dir
from tillroll.storage import WRITER_WAIT

RULES = ("primary_key", "not_null", "too_long")
BASE_TABLES = ("shops", "employers", "product", "product_deliv", "visits")


def _any(conds: list[Column]) -> Column:
    out = F.lit(False)
    for c in conds:
        out = out | c
    return out


def _null_cond(rules: TableRules) -> Column:
    return _any([F.col(c).isNull() for c in (*rules.key, *rules.required)])


def _long_cond(rules: TableRules) -> Column:
    return _any([F.coalesce(F.length(c) > n, F.lit(False)) for c, n in rules.max_length.items()])


def _duplicate_keys(df: DataFrame, rules: TableRules) -> DataFrame:
    """Key values held by more than one row (NULL-free keys only)."""
    keyed = df.filter(~_any([F.col(c).isNull() for c in rules.key]))
    return keyed.groupBy(*rules.key).agg(F.count(F.lit(1)).alias("_rows")).filter(F.col("_rows") > 1)


def check_table(name: str, df: DataFrame, rules: TableRules) -> DataFrame:
    """Violation counts of one table: one row per rule."""
    dup = _duplicate_keys(df, rules).agg(F.coalesce(F.sum("_rows"), F.lit(0)).alias("v"))
    flags = df.agg(F.count(F.when(_null_cond(rules), 1)).alias("nn"),
                   F.count(F.when(_long_cond(rules), 1)).alias("tl"))
    both = dup.crossJoin(flags)  # two one-row aggregates
    return both.select(F.lit(name).alias("table_name"), F.explode(F.array(
        F.struct(F.lit("primary_key").alias("rule"), F.col("v").cast("long").alias("violations")),
        F.struct(F.lit("not_null").alias("rule"), F.col("nn").cast("long").alias("violations")),
        F.struct(F.lit("too_long").alias("rule"), F.col("tl").cast("long").alias("violations")),
    )).alias("r")).select("table_name", "r.rule", "r.violations")


def check_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """Violations of declared keys, required columns and lengths in the base tables."""
    out = None
    for name in BASE_TABLES:
        part = check_table(name, tables[name], BASE_RULES[name])
        out = part if out is None else out.unionByName(part)
    return out


def split_by_rules(df: DataFrame, rules: TableRules) -> tuple[DataFrame, DataFrame]:
    """(rows keeping every rule, rows breaking one or more with ``broken_rules``).

    The repeated keys are found once, for both; they are few, so the rows need no shuffle to meet them.
    """
    ensure_checkpoint_dir(df.sparkSession)
    dups = _duplicate_keys(df, rules).select(*[F.col(k).alias("_d_" + k) for k in rules.key],
                                             F.lit(True).alias("_dup")).checkpoint(eager=True)
    cond = None
    for k in rules.key:
        c = df[k] == dups["_d_" + k]
        cond = c if cond is None else cond & c
    j = df.join(dups, cond, "left")
    broken = F.filter(F.array(F.when(F.col("_dup"), F.lit("primary_key")),
                              F.when(_null_cond(rules), F.lit("not_null")),
                              F.when(_long_cond(rules), F.lit("too_long"))), lambda x: x.isNotNull())
    tagged = j.withColumn("broken_rules", broken).drop("_dup", *["_d_" + k for k in rules.key])
    ok = tagged.filter(F.size("broken_rules") == 0).drop("broken_rules")
    bad = tagged.filter(F.size("broken_rules") > 0)
    return ok, bad


def load_warehouse_job(wh, tables: dict[str, DataFrame]) -> DataFrame:
    """Write each base table's valid rows, quarantine the rest, report the counts.

    Each table and its quarantine are published as new versions, so readers
    switch atomically and a rerun produces the same tables.  Rows are counted while they are written.
    The visits are stored as the visit jobs need them.
    """
    spark = next(iter(tables.values())).sparkSession
    rows = []
    for name in BASE_TABLES:
        ok, bad = split_by_rules(tables[name], BASE_RULES[name])
        loaded, quarantined = Observation(), Observation()
        if name == VISITS:
            init_visits(wh, ok, loaded)
        else:
            with wh.lock(name, WRITER_WAIT):
                wh.publish(name, ok.observe(loaded, F.count(F.lit(1)).alias("n")))
        with wh.lock(name + "_quarantine", WRITER_WAIT):
            wh.publish(name + "_quarantine", bad.observe(quarantined, F.count(F.lit(1)).alias("n")))
        rows.append((name, loaded.get["n"] + quarantined.get["n"], loaded.get["n"], quarantined.get["n"]))
    return spark.createDataFrame(rows, "table_name string, rows_in bigint, rows_loaded bigint, "
                                       "rows_quarantined bigint")


def refresh_marts_job(wh, product: DataFrame, deliv: DataFrame) -> DataFrame:
    """Rebuild both marts from one snapshot of the inputs and publish each when complete.

    The inputs are tables read from files.  Spark lists a table's files when
    it is opened, so both marts see the same rows without a copy, each
    reading only its columns.  A mart becomes visible only after it is fully written, and a failure
    leaves that mart's previous version in place.  A lock keeps one active
    run at a time.
    """
    from tillroll.plans.marts import build_dm_revizion, build_month_profit
    spark = product.sparkSession
    with wh.lock("dm_refresh"):
        counts = []
        for name, result in (("dm_revizion", build_dm_revizion(product, deliv)),
                             ("dm_month_profit", build_month_profit(product, deliv))):
            wh.publish(name, result.mart)
            wh.publish(name + "_rejected", result.rejected)
            counts.append((name, wh.read(name).count()))
    return spark.createDataFrame(counts, "mart string, rows bigint")


# -- runnable jobs ------------------------------------------------------------

def _base_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    from tillroll.plans.common import source
    return {n: source(spark, root, n) for n in BASE_TABLES}


def run_check_constraints(spark, root: str) -> DataFrame:
    from tillroll.plans.common import job_warehouse
    job_warehouse(spark)
    return check_constraints(_base_tables(spark, root))


def run_load_warehouse(spark, root: str) -> DataFrame:
    from tillroll.plans.common import job_warehouse
    wh = job_warehouse(spark)
    return load_warehouse_job(wh, _base_tables(spark, root))


def run_refresh_marts(spark, root: str) -> DataFrame:
    from tillroll.plans.common import job_warehouse, source
    wh = job_warehouse(spark)
    return refresh_marts_job(wh, source(spark, root, "product"), source(spark, root, "product_deliv"))
