"""Reading the corpus tables, and tables written once so that later steps reread them."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import scratch_path


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``<folder>/<name>.parquet`` by Spark's own reader, so any store that Spark knows will do."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet below the shared checkpoint folder and read back.

    It cuts the lineage: the rows survive lost executors and are computed once however often
    they are used.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tokenizer_folder(folder: str | None = None) -> str:
    """The folder of tokenizer files: the argument, else the environment's ``TOKENIZER_DIR``."""
    return folder or os.environ["TOKENIZER_DIR"]


def held_out(doc_id: Column) -> Column:
    """Whether a row is kept out of learning: a fifth of all, by the CRC of its id as text."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(True))


def example_labels(labels: DataFrame, label: str, most: int) -> DataFrame:
    """(doc_id, label) of at most ``most`` labelled rows outside the held-out part.

    Rows without id or label are left out; an id labelled more than once has its greatest label.
    """
    known = labels.where(F.col(label).isNotNull() & ~held_out(F.col("doc_id")))
    return (known.groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))


def unused(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
