"""Surrogate ids assigned in parallel.

An unpartitioned ``row_number()`` runs in a single task.  Instead rows are
range-partitioned on the ordering columns and sorted within partitions;
``monotonically_increasing_id`` then encodes (partition, position).  The
per-partition row counts -- one row per partition, so their size is bounded
by the partition count -- give each partition its offset, and every row gets
``start + offset + position + 1``: dense, distinct ids increasing with the
ordering, computed without funnelling rows through one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import ensure_checkpoint_dir

_LOW_BITS = (1 << 33) - 1


def max_id(df: DataFrame, col: str = "id") -> int:
    """Highest id of a table, 0 when empty (a one-row aggregate)."""
    row = df.agg(F.max(col).alias("m")).first()
    return int(row["m"]) if row is not None and row["m"] is not None else 0


def assign_ids(df: DataFrame, order: list[str | Column], start: int = 0,
               id_col: str = "id", partitions: int | None = None) -> DataFrame:
    """Add ``id_col`` = start + 1, start + 2, ... following ``order``.

    Ties in ``order`` are broken arbitrarily, so callers pass a unique
    ordering.  The numbered frame is checkpointed, so a retried task cannot
    renumber rows.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = df.repartitionByRange(max(1, n), *cols).sortWithinPartitions(*cols)
    tagged = ranged.withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    pid = F.shiftright(F.col("_mid"), 33)
    counts = tagged.groupBy(pid.alias("_pid")).agg(F.count(F.lit(1)).alias("_n"))
    # one row per partition: a window over it is tiny by construction
    offsets = counts.withColumn(
        "_off", F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
    offsets = offsets.select("_pid", F.coalesce("_off", F.lit(0)).alias("_off"))
    out = tagged.join(F.broadcast(offsets), pid == offsets["_pid"], "inner")
    new_id = (F.lit(start) + F.col("_off") + F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)) + 1).cast("long")
    return out.withColumn(id_col, new_id).drop("_mid", "_pid", "_off")
