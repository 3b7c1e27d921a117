"""Helpers shared by the runnable jobs: reading a source folder, the job's warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.session import apply_job_conf, scratch_path
from tillroll.sources.tables import load_table, table_file
from tillroll.storage import Warehouse


def source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` of a folder of Parquet tables, with its declared schema."""
    return load_table(spark, table_file(root, name), name)


def job_warehouse(spark: SparkSession, warehouse: str | None = None) -> Warehouse:
    """The warehouse a job writes to: the given root, or a fresh one under the checkpoint root."""
    apply_job_conf(spark)
    return Warehouse(spark, warehouse or scratch_path(spark, "warehouse"))
