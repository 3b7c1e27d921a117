"""CSV visit increments: files of ``product_id,visit_date,line_size,employer_id,shop_id``.

A folder of increment files is read as *lines* -- (file_name, arrived_at,
line_no, line) -- so that a file can be judged whole: line 1 is the header,
every other line must parse, and one bad line rejects the file.  Each file
is read as one value (``wholetext``) and split into numbered lines; a file
is the unit of loading, so one file per task is the natural grain.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.schemas import VISIT_FIELDS, VISITS

HEADER = ",".join(VISIT_FIELDS)
INCREMENT_SCHEMA = T.StructType([f for f in VISITS.fields if f.name in VISIT_FIELDS])


#: Whole files kept by arrival, in folders ``arrived_at=.../file_name=.../``: a name can come twice.
ARRIVALS = "value string, arrived_at timestamp, file_name string"


def lines_of_files(files: DataFrame, root: str) -> DataFrame:
    """Numbered lines of whole-text file rows.

    Rows have ``value`` and either ``arrived_at`` and ``file_name`` or the
    file's ``_metadata``, whose path below ``root`` is then the name.
    """
    by_arrival = "file_name" in files.columns
    rel = F.col("file_name") if by_arrival else \
        F.regexp_extract(F.col("_metadata.file_path"), re.escape(root.rstrip("/")) + "/(.*)$", 1)
    arrived = F.col("arrived_at") if by_arrival else F.col("_metadata.file_modification_time")
    parts = F.split(F.col("value"), "\n", -1)
    # a final newline ends the last line; it does not start another one
    parts = F.when(F.element_at(parts, -1) == "", F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)
    with_meta = files.select(rel.alias("file_name"),
                             arrived.alias("arrived_at"),
                             F.posexplode(parts).alias("pos", "line"))
    return with_meta.select("file_name", "arrived_at", (F.col("pos") + 1).cast("int").alias("line_no"),
                            "line")


def read_increment_folder(spark: SparkSession, root: str) -> DataFrame:
    """All increment files below ``root`` as numbered lines."""
    files = spark.read.option("recursiveFileLookup", "true").text(root, wholetext=True) \
        .select("value", "_metadata")
    return lines_of_files(files, root)


def export_csv(batch: DataFrame, path: str) -> None:
    """Write a batch of visits as CSV with a header and without ids into a new folder."""
    batch.select(*VISIT_FIELDS).write.mode("errorifexists").option("header", "true") \
        .option("dateFormat", "yyyy-MM-dd").csv(path)


def read_csv_increment(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported increment back with the declared schema, failing on a bad line."""
    return spark.read.schema(INCREMENT_SCHEMA).option("header", "true").option("mode", "FAILFAST") \
        .option("dateFormat", "yyyy-MM-dd").csv(path)
