"""Loading CSV visit increments into the visits table, each file whole or not at all.

Files are identified by name; only a name's earliest arrival counts, later
arrivals are repeats and skipped.  A data line must hold exactly five
comma-separated fields (empty means NULL): integer ids, a real
'YYYY-MM-DD' date and a number.  A file with any failing line is set aside
with its first bad line number.  Loaded rows get new ids increasing with
(arrived_at, file_name, line_no); the file names go into the visits table's
ledger in the same commit, so a rerun loads no file twice.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.scalars import integer_text, number_text, strict_iso_date
from tillroll.operators.ids import assign_ids, max_id
from tillroll.schemas import VISIT_FIELDS

LOADED = "loaded"
REJECTED = "rejected"
REPEAT = "repeat"

_PARSERS = [integer_text, strict_iso_date, number_text, integer_text, integer_text]


def parse_lines(lines: DataFrame) -> DataFrame:
    """Every line with typed fields and a ``bad`` flag (the header is never bad).

    The split is evaluated once per line: its fields are read with ``get``
    inside one projection, which Spark computes without re-splitting.
    """
    text = F.regexp_replace("line", "\r$", "")
    f = F.split(text, ",", -1)
    raw = [F.when(F.get(f, i) != "", F.get(f, i)) for i in range(5)]
    typed = [p(r) for p, r in zip(_PARSERS, raw)]
    bad = F.size(f) != 5
    for r, t in zip(raw, typed):
        bad = bad | (r.isNotNull() & t.isNull())
    data = F.col("line_no") > 1
    return lines.select("file_name", "arrived_at", "line_no",
                        *[F.when(data, t).alias(n) for t, n in zip(typed, VISIT_FIELDS)],
                        (data & bad).alias("bad"))


def file_status(lines: DataFrame) -> DataFrame:
    """Per (file_name, arrived_at): loaded, rejected or repeat, data lines, first bad line.

    One aggregation over the parsed lines gives each arrival's line count
    and first bad line; the earliest arrival of a name comes from a window
    over those per-arrival rows, which are few per name.
    """
    parsed = parse_lines(lines)
    per_file = parsed.groupBy("file_name", "arrived_at").agg(
        F.count(F.when(F.col("line_no") > 1, F.lit(1))).alias("data_lines"),
        F.min(F.when(F.col("bad"), F.col("line_no"))).alias("bad_line"))
    first = F.min("arrived_at").over(Window.partitionBy("file_name"))
    status = (F.when(F.col("arrived_at") > first, REPEAT)
              .when(F.col("bad_line").isNotNull(), REJECTED).otherwise(LOADED))
    return per_file.select("file_name", "arrived_at", status.alias("status"),
                           F.col("data_lines").cast("long").alias("data_lines"),
                           F.when(status == REJECTED, F.col("bad_line")).cast("int").alias("bad_line"))


def loadable_rows(lines: DataFrame, status: DataFrame, start_id: int) -> DataFrame:
    """Typed data lines of loaded files, with new ids above ``start_id``."""
    ok = status.filter(F.col("status") == LOADED).select("file_name", "arrived_at")
    rows = parse_lines(lines).filter(F.col("line_no") > 1) \
        .join(ok, ["file_name", "arrived_at"], "left_semi").drop("bad")
    numbered = assign_ids(rows, ["arrived_at", "file_name", "line_no"], start_id)
    return numbered.select("file_name", "arrived_at", "line_no", "id", *VISIT_FIELDS)


def rejected_files(wh) -> DataFrame | None:
    """Every file set aside, with its first bad line; None before the first run."""
    from tillroll.plans.visits import VISITS
    return wh.read(VISITS, "rejected_files")


def csv_append_job(wh, lines: DataFrame) -> DataFrame:
    """Append every new, valid increment file to the warehouse's visits table.

    Returns one row per loaded data line.  File names judged before, loaded
    or rejected, are skipped, as only a name's earliest arrival counts.
    Rows, file names and rejected files are committed together.
    """
    from tillroll.plans.visits import VISITS, change_visits, current_visits, fingerprint, writing_visits
    with writing_visits(wh):
        done = wh.read(VISITS, "files", ["file_name"])
        if done is not None:
            lines = lines.join(done, "file_name", "left_anti")
        status = file_status(lines).checkpoint(eager=True)
        rows = loadable_rows(lines, status, max_id(current_visits(wh)))
        judged = status.filter(F.col("status") != REPEAT).select("file_name", "arrived_at")
        if not judged.isEmpty():
            change_visits(wh, "f" + fingerprint(judged, "file_name"),
                          {"files": judged, "lines": rows.select("file_name", "line_no", "id"),
                           "rejected_files": status.filter(F.col("status") == REJECTED)}, new=rows)
        return rows.drop("arrived_at")


def csv_export_job(spark, visits: DataFrame, day: _dt.date, folder: str) -> DataFrame:
    """Export the visits of one day as a CSV increment, and read it back."""
    from tillroll.sources.increments import export_csv, read_csv_increment
    export_csv(visits.filter(F.col("visit_date") == F.lit(day)), folder)
    return read_csv_increment(spark, folder)


# -- runnable jobs ------------------------------------------------------------

def run_increment_file_status(spark, root: str) -> DataFrame:
    from tillroll.plans.common import job_warehouse, source
    job_warehouse(spark)
    return file_status(source(spark, root, "visit_incr_lines"))


def run_csv_append(spark, root: str) -> DataFrame:
    from tillroll.plans.common import job_warehouse, source
    from tillroll.plans.visits import init_visits
    wh = job_warehouse(spark)
    init_visits(wh, source(spark, root, "visits"))
    return csv_append_job(wh, source(spark, root, "visit_incr_lines"))


# Day exported by the standing export job.
EXPORT_DAY = _dt.date(2022, 6, 15)


def run_csv_export(spark, root: str) -> DataFrame:
    from tillroll.plans.common import job_warehouse, source
    from tillroll.session import scratch_path
    job_warehouse(spark)
    return csv_export_job(spark, source(spark, root, "visits"), EXPORT_DAY, scratch_path(spark, "export"))
