"""The warehouse's request service: settings, visits and stock lookups answered from one warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.plans.config import CONFIG, config_patch_job, init_config_log, validate_config_patches
from tillroll.plans.lookup import count_matches, validate_lookups
from tillroll.plans.visits import apply_job, payload_counts, validate_visit_payloads
from tillroll.plans.warehouse import BASE_TABLES, load_warehouse_job, refresh_marts_job

CONFIG_REQUEST, LOOKUP_REQUEST = "config", "lookup"


def open_service(wh, tables: dict[str, DataFrame], log: DataFrame) -> None:
    """Fill a warehouse for the service: base tables, the config log, and both marts from the loaded tables."""
    load_warehouse_job(wh, tables)
    init_config_log(wh, log)
    refresh_marts_job(wh, wh.read("product"), wh.read("product_deliv"))


def _answers(kind, status: DataFrame, key: str, rows: DataFrame) -> DataFrame:
    """One row per request of ``status``; ``rows`` holds what some of them did."""
    return status.join(rows, key, "left").select(
        kind.alias("kind"), F.col(key).alias("request_id"), "status", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))


def serve_requests_job(wh, patches: DataFrame, payloads: DataFrame, lookups: DataFrame) -> DataFrame:
    """(kind, request_id, status, rows): run all requests against the warehouse and say what each did.

    ``rows`` counts the config versions appended, the visits written or deleted, or the mart rows found.
    Repeated rows are one request.  A patch or payload that an earlier run has applied is
    not applied again and has 0 rows; lookups change nothing and are answered each time.
    """
    versions = config_patch_job(wh, patches).groupBy("patch_id").agg(F.count(F.lit(1)).alias("rows"))
    changed = payload_counts(apply_job(wh, payloads)).select("payload_id", (F.col("rows_written") + F.col("rows_deleted")).alias("rows"))
    found = count_matches(wh.read("dm_revizion"), lookups)
    return (_answers(F.lit(CONFIG_REQUEST), validate_config_patches(patches), "patch_id", versions)
            .unionByName(_answers(F.col("action"), validate_visit_payloads(payloads), "payload_id", changed))
            .unionByName(_answers(F.lit(LOOKUP_REQUEST), validate_lookups(lookups), "request_id", found)))


# -- runnable jobs --------------------------------------------------------------

def run_serve_requests(spark, root: str) -> DataFrame:
    from tillroll.plans.common import job_warehouse, source
    wh = job_warehouse(spark)
    open_service(wh, {name: source(spark, root, name) for name in BASE_TABLES}, source(spark, root, CONFIG))
    return serve_requests_job(wh, *(source(spark, root, name) for name in ("config_patches", "visit_payloads", "lookup_requests")))
