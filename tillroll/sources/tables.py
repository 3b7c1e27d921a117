"""Bulk loading of warehouse tables under their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.schemas import SCHEMAS


def load_table(spark: SparkSession, location: str, name: str, fmt: str = "parquet",
               options: dict[str, str] | None = None) -> DataFrame:
    """Read table ``name`` with its declared schema, never inferring one.

    ``location`` is a folder or file for ``parquet``/``csv``/``orc``; for
    ``jdbc`` it is the connection URL and ``name`` the table.  A column whose
    stored type differs from the declared one fails the read.
    """
    schema = SCHEMAS[name]
    opts = dict(options or {})
    if fmt == "jdbc":
        df = spark.read.format("jdbc").option("url", location).option("dbtable", name) \
            .options(**opts).load()
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema])
    if fmt in ("parquet", "orc"):
        check_columns(spark.read.format(fmt).options(**opts).load(location).schema, name)
    reader = spark.read.schema(schema).options(**opts)
    if fmt == "csv":
        reader = reader.option("header", opts.get("header", "true")).option("mode", "FAILFAST")
    return reader.format(fmt).load(location).select(*[f.name for f in schema])


def check_columns(stored: T.StructType, name: str) -> None:
    """Fail unless every declared column is stored, and with its declared type."""
    types = {f.name: f.dataType.simpleString().replace("timestamp_ntz", "timestamp") for f in stored}
    wrong = [f"{f.name} {f.dataType.simpleString()} (stored: {types.get(f.name, 'missing')})"
             for f in SCHEMAS[name] if types.get(f.name) != f.dataType.simpleString()]
    if wrong:
        raise ValueError(f"columns of {name} differ from their declaration: {', '.join(wrong)}")


def table_file(root: str, name: str) -> str:
    """Location of one table stored as ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"
