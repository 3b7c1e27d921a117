"""Visit mutations from JSON payloads.

Payloads arrive as raw rows (``payload_id``, ``action``, ``visits_data``);
a payload delivered twice is one payload.  Accepted payloads take effect in
``payload_id`` order: a write appends its records as new visits, a delete
removes every visit present at that moment that equals one of its records
on all five fields (``line_size`` exactly; a NULL never matches).

The ordered application is computed without replaying payloads one by one:

* an original visit is removed by the *first* delete payload that matches
  it, i.e. the minimum matching delete id -- a pre-aggregation of the delete
  records per five-field key;
* a written visit with payload id p is removed by the first matching delete
  q > p -- found over the (key, payload) events split into payload-id
  buckets, so a record named by a large share of all payloads is spread over
  many tasks (``first_following``).

New ids come from ``assign_ids``: dense, above the current maximum, and
increasing with (payload_id, record_no).
"""

from __future__ import annotations

import contextlib
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tillroll.functions.scalars import month_start
from tillroll.operators.ids import assign_ids, max_id
from tillroll.operators.windows import first_following
from tillroll.schemas import VISIT_FIELDS
from tillroll.sources.payloads import STATUS_OK, classify_payloads, payload_records
from tillroll.storage import WRITER_WAIT

WRITE = "write"
DELETE = "delete"
KEY = VISIT_FIELDS
# Width, in payload ids, of the buckets that split one record's payload events;
# a (record, bucket) frame holds at most this many events.
PAYLOAD_BUCKET = 4096
# Slots that tell which of a day's visits a delete can name: 4 kB for each day, however many deletes there are.
DAY_SLOTS = 1 << 15


def distinct_payloads(payloads: DataFrame) -> DataFrame:
    """Rows repeating a payload_id are identical copies; keep one."""
    return payloads.dropDuplicates(["payload_id"])


def validate_visit_payloads(payloads: DataFrame) -> DataFrame:
    """Status and record count of each distinct payload."""
    c = classify_payloads(distinct_payloads(payloads))
    return c.select("payload_id", "action", "status", "rows_in")


def visit_payload_records(payloads: DataFrame) -> DataFrame:
    """Typed records of every accepted payload, write or delete."""
    return payload_records(classify_payloads(distinct_payloads(payloads)))


def _complete(df: DataFrame) -> DataFrame:
    cond = None
    for f in KEY:
        c = F.col(f).isNotNull()
        cond = c if cond is None else cond & c
    return df.filter(cond)


def _delete_keys(records: DataFrame) -> DataFrame:
    """Distinct (five fields, payload_id) of accepted delete records; NULL-free only."""
    d = records.filter(F.col("action") == DELETE)
    return _complete(d).select(*KEY, "payload_id").distinct()


def written_rows(records: DataFrame, start_id: int) -> DataFrame:
    """Records of accepted writes with new ids above ``start_id``."""
    w = records.filter(F.col("action") == WRITE).select("payload_id", "record_no", *KEY)
    return assign_ids(w, ["payload_id", "record_no"], start_id)


def match_visits(visits: DataFrame, payloads: DataFrame) -> DataFrame:
    """(payload_id, id) for each accepted delete payload and each visit it would remove."""
    keys = _delete_keys(visit_payload_records(payloads))
    return visits.select("id", *KEY).join(keys, KEY, "inner").select("payload_id", "id")


def _slot() -> Column:
    return F.pmod(F.xxhash64("product_id", "employer_id", "shop_id"), F.lit(DAY_SLOTS))


def _named_slots(keys: DataFrame) -> DataFrame:
    """For each day that ``keys`` name, the slots that their records fall into, as bits of an array of numbers."""
    slots = keys.select("visit_date", _slot().alias("slot"))
    words = slots.groupBy("visit_date", F.expr("slot div 64").alias("word")).agg(F.expr("bit_or(shiftleft(1L, cast(slot % 64 as int)))").alias("bits"))
    days = words.groupBy("visit_date").agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("bits"))
    every = F.sequence(F.lit(0).cast("long"), F.lit(DAY_SLOTS // 64 - 1).cast("long"))
    return days.select("visit_date", F.transform(every, lambda w: F.coalesce(F.try_element_at("bits", w), F.lit(0).cast("long"))).alias("named"))


def tell_named(visits: DataFrame, keys: DataFrame) -> DataFrame:
    """Visits with ``named``: false only if none of ``keys`` equals the visit.

    The slots are looked up in a broadcast table with one row a day, so no visit is shuffled.
    """
    slotted = visits.join(F.broadcast(_named_slots(keys)), "visit_date", "left")
    bits = F.get("named", F.floor(_slot() / 64).cast("int"))
    return slotted.withColumn("named", F.coalesce(F.getbit(bits, F.pmod(_slot(), F.lit(64)).cast("int")) == 1, F.lit(False)))


def mark_removals(visits: DataFrame, records: DataFrame) -> DataFrame:
    """Visits with ``removed_by``: the first delete payload matching them, or NULL.

    The delete keys are reduced to one row per five-field key before the
    join, so the visits side is never multiplied.  Only visits that a delete may name
    are joined; most are not, and stay where they are.
    """
    keys = _delete_keys(records).groupBy(*KEY).agg(F.min("payload_id").alias("removed_by"))
    told = tell_named(visits, keys)
    others = told.filter(~F.col("named")).drop("named").withColumn("removed_by", F.lit(None).cast("long"))
    return told.filter("named").drop("named").join(keys, KEY, "left").unionByName(others)


def _written_deaths(written: DataFrame, records: DataFrame) -> DataFrame:
    """For written rows (key, payload p): the first matching delete q > p, if any."""
    w_ev = _complete(written).select(*KEY, "payload_id").distinct().withColumn("_w", F.lit(True))
    d_ev = _delete_keys(records).withColumn("_w", F.lit(False))
    ev = w_ev.unionByName(d_ev).withColumn("_q", F.when(~F.col("_w"), F.col("payload_id")))
    bucket = F.floor(F.col("payload_id") / F.lit(PAYLOAD_BUCKET)).cast("long")
    return first_following(ev, list(KEY), ["payload_id"], bucket, "_q", "removed_by") \
        .filter(F.col("_w")).select(*KEY, "payload_id", "removed_by")


@dataclass
class AppliedPayloads:
    """Outcome of applying payloads in order."""

    visits: DataFrame      # surviving visits: id, five fields, payload_id, record_no
    written: DataFrame     # every written row with its id and the payload that removed it
    removed: DataFrame     # original visits removed: id, payload_id (remover)
    status: DataFrame      # payload_id, action, status, rows_in


def apply_visit_payloads(visits: DataFrame, payloads: DataFrame) -> AppliedPayloads:
    """Apply all accepted write and delete payloads in payload_id order."""
    classified = classify_payloads(distinct_payloads(payloads))
    return apply_classified(visits, classified)


def apply_classified(visits: DataFrame, classified: DataFrame) -> AppliedPayloads:
    """``apply_visit_payloads`` on payloads already classified.

    Visits keep any ``payload_id``/``record_no`` they carry (rows written by
    earlier runs); rows present at the start otherwise get NULL.
    """
    records = payload_records(classified)
    written = written_rows(records, max_id(visits))
    deaths = _written_deaths(written, records)
    written = written.join(deaths, [*KEY, "payload_id"], "left")
    originals = visits
    for c, t in (("payload_id", "long"), ("record_no", "int")):
        if c not in originals.columns:
            originals = originals.withColumn(c, F.lit(None).cast(t))
    marked = mark_removals(originals.select("id", *KEY, "payload_id", "record_no"), records)
    removed = marked.filter(F.col("removed_by").isNotNull()).select("id", F.col("removed_by").alias("payload_id"))
    kept_orig = marked.filter(F.col("removed_by").isNull()).drop("removed_by")
    kept_new = written.filter(F.col("removed_by").isNull()).select("id", *KEY, "payload_id", "record_no")
    surviving = kept_orig.unionByName(kept_new)
    status = classified.select("payload_id", "action", "status", "rows_in")
    return AppliedPayloads(surviving, written, removed, status)


def payload_counts(applied: AppliedPayloads) -> DataFrame:
    """Per payload: records carried, visits written, visits deleted at its turn."""
    wrote = applied.written.groupBy("payload_id").agg(F.count(F.lit(1)).alias("rows_written"))
    del_new = applied.written.filter(F.col("removed_by").isNotNull()) \
        .select(F.col("removed_by").alias("payload_id"))
    dels = applied.removed.select("payload_id").unionByName(del_new) \
        .groupBy("payload_id").agg(F.count(F.lit(1)).alias("rows_deleted"))
    s = applied.status.join(wrote, "payload_id", "left").join(dels, "payload_id", "left")
    ok = F.col("status") == STATUS_OK
    return s.select(
        "payload_id", "action", "status", "rows_in",
        F.when(ok & (F.col("action") == WRITE), F.coalesce("rows_written", F.lit(0)))
        .otherwise(F.lit(0)).cast("long").alias("rows_written"),
        F.when(ok & (F.col("action") == DELETE), F.coalesce("rows_deleted", F.lit(0)))
        .otherwise(F.lit(0)).cast("long").alias("rows_deleted"))


def visit_duplicates(visits: DataFrame) -> DataFrame:
    """Sets of two or more visits equal on all five fields (no NULLs), with copies and first id."""
    return _complete(visits).groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("copies"), F.min("id").alias("first_id")).filter(F.col("copies") >= 2)


def column_range(visits: DataFrame, column: str = "line_size") -> DataFrame:
    """Global minimum and maximum of a column (NULLs skipped)."""
    return visits.agg(F.min(column).alias("lo"), F.max(column).alias("hi"))


# -- the visits table in a warehouse ---
#
# Parts: ``rows``; ``applied``, the ledger of judged payloads, accepted or not;
# ``rejected``, the report of those not accepted.  Rows are partitioned by the month of the visit
# and the batch that wrote them.  An insert adds partitions of its own, and a
# delete rewrites only the partitions that lose visits.  Either counts once its ledger is
# committed: rows of a batch without a committed ledger are not read, and a rewrite that broke off
# after the commit is done again by the next writer.  Readers may have to be run again when a
# delete replaces the files under them.

VISITS = "visits"
REJECTED = "rejected"
ROWS = "rows"
APPLIED = "applied"
#: The visits of the months that a delete names, with the payload that removes each.
LEFT = "left"
ROW_COLUMNS = ["id", *KEY, "payload_id", "record_no"]
PARTITION = ["visit_month", "batch"]
_STORED = ("id long, product_id long, visit_date date, line_size double, employer_id long, shop_id long, "
           "payload_id long, record_no int, visit_month date, batch string")


def fingerprint(df: DataFrame, col: str) -> str:
    """A short, order-free digest of a column's values (a one-row aggregate)."""
    row = df.agg(F.count(F.lit(1)).alias("n"),
                 F.sum(F.xxhash64(col).cast("decimal(38,0)")).alias("h")).first()
    return f"{row['n']}-{abs(int(row['h'] or 0)) % (1 << 61):x}"


def _stored(rows: DataFrame, batch: str) -> DataFrame:
    """Rows with all columns and partitions of the table; those of payloads keep their place in it."""
    for c, kind in (("payload_id", "long"), ("record_no", "int")):
        if c not in rows.columns:
            rows = rows.withColumn(c, F.lit(None).cast(kind))
    return rows.select(*ROW_COLUMNS).withColumns({"visit_month": month_start("visit_date"), "batch": F.lit(batch)})


def init_visits(wh, visits: DataFrame, observed: Observation | None = None) -> None:
    """Load the visits table into a warehouse (no payload applied yet), in place of any earlier contents.

    ``observed`` counts the rows as ``n`` while they are written.
    """
    # ranges of dates spread a large month over several tasks
    rows = _stored(visits.repartitionByRange("visit_date", "id"), "load")
    if observed is not None:
        rows = rows.observe(observed, F.count(F.lit(1)).alias("n"))
    ledger = visits.sparkSession.createDataFrame([], "payload_id bigint, action string")
    with wh.lock(VISITS, WRITER_WAIT):
        wh.publish(VISITS, {ROWS: rows, APPLIED: ledger}, partition_by=PARTITION)


def stored_visits(wh) -> DataFrame:
    """The table's rows with their partitions."""
    rows = wh.spark.read.schema(_STORED).parquet(wh.part_path(VISITS, ROWS)).filter(F.col("id").isNotNull())
    unfinished = [key for key in wh.begun(VISITS) if not wh.has_append(VISITS, key)]
    return rows.filter(~F.col("batch").isin(unfinished)) if unfinished else rows


def current_visits(wh) -> DataFrame:
    return stored_visits(wh).select(*ROW_COLUMNS)


def _finish_change(wh, key: str) -> None:
    left = wh.read_append(VISITS, key, LEFT)
    if left is not None and "removed_by" in left.columns:
        left = _staying(left)
    if left is not None:
        wh.replace_partitions(VISITS, ROWS, left, PARTITION)
    wh.end(VISITS, key)


@contextlib.contextmanager
def writing_visits(wh) -> Iterator[None]:
    """Hold the table's lock; first finishes changes that broke off after their commit."""
    with wh.lock(VISITS, WRITER_WAIT):
        for key in wh.begun(VISITS):
            if wh.has_append(VISITS, key):
                wh.begin(VISITS, key)
                _finish_change(wh, key)
        yield


def batch_key(wh, key: str) -> str:
    """``key`` for the contents that the table was last loaded with."""
    return f"{wh.snapshot_number(VISITS)}-{key}"


def change_visits(wh, key: str, ledgers: dict[str, DataFrame], new: DataFrame | None = None, left: DataFrame | None = None) -> None:
    """Add ``new`` rows and put ``left`` in place of its partitions, together with the ledgers.

    If ``left`` says by which payload rows are removed, only partitions that lose rows are replaced.
    The caller holds the lock.  A key that is done changes nothing.
    """
    key = batch_key(wh, key)
    if wh.has_append(VISITS, key):
        return
    wh.begin(VISITS, key)
    if new is not None:
        wh.replace_partitions(VISITS, ROWS, _stored(new, key), PARTITION)
    wh.append(VISITS, ledgers if left is None else {**ledgers, LEFT: left}, key)
    _finish_change(wh, key)


def applied_ledger(wh) -> DataFrame:
    return wh.read(VISITS, APPLIED, ["payload_id", "action"])


def _new_payloads(wh, payloads: DataFrame, action: str | None) -> DataFrame:
    """Accepted-or-not payloads that the warehouse has not applied yet."""
    p = distinct_payloads(payloads)
    if action:
        p = p.filter(F.col("action") == action)
    return p.join(applied_ledger(wh).select("payload_id"), "payload_id", "left_anti")


def rejected_payloads(wh) -> DataFrame | None:
    """Every payload that was not accepted, with its status; None before the first run."""
    return wh.read(VISITS, REJECTED)


def _judged(classified: DataFrame) -> dict[str, DataFrame]:
    """The ledger and the report of a batch of payloads."""
    rejected = classified.filter(F.col("status") != STATUS_OK)
    return {APPLIED: classified.select("payload_id", "action"),
            REJECTED: rejected.select("payload_id", "action", "status", "rows_in")}


def _marked(wh, records: DataFrame) -> DataFrame | None:
    """The table's visits in the months that ``records`` delete from, with the first payload that removes each.

    Records name exact dates, so only their months are read; None if there are none.
    """
    months = [r[0] for r in _delete_keys(records).select(month_start("visit_date")).distinct().collect()]
    if not months:
        return None
    rows = stored_visits(wh).filter(F.col("visit_month").isin(months))
    return mark_removals(rows, records).select(*ROW_COLUMNS, *PARTITION, "removed_by")


def _staying(marked: DataFrame) -> DataFrame | None:
    """What stays of the partitions that lose visits; None if none does.

    Spark replaces only partitions that it writes, so each also gets one row without id, which is never read.
    """
    removed = marked.filter(F.col("removed_by").isNotNull())
    if removed.isEmpty():
        return None
    touched = F.broadcast(removed.select(*PARTITION).distinct())
    kept = marked.filter(F.col("removed_by").isNull()).drop("removed_by").join(touched, PARTITION, "left_semi")
    return kept.unionByName(touched, allowMissingColumns=True)


def _removed(wh, key: str) -> DataFrame:
    """The visits that the change ``key`` took out, each with the first payload that did."""
    marked = wh.read_append(VISITS, batch_key(wh, key), LEFT)
    if marked is None:
        marked = stored_visits(wh).withColumn("removed_by", F.lit(None).cast("long"))
    return marked.filter(F.col("removed_by").isNotNull()).select("id", *KEY, F.col("removed_by").alias("payload_id"))


def insert_job(wh, payloads: DataFrame) -> DataFrame:
    """Append the records of every new accepted write payload to the visits table.

    Returns the appended rows.  A rerun on the same payloads appends and
    reports nothing more: judged payload ids are kept in the table's ledger,
    written together with the rows and the rejected payloads.
    """
    with writing_visits(wh):
        classified = classify_payloads(_new_payloads(wh, payloads, WRITE)).checkpoint(eager=True)
        written = written_rows(payload_records(classified), max_id(current_visits(wh)))
        if not classified.isEmpty():
            change_visits(wh, "w" + fingerprint(classified, "payload_id"), _judged(classified), new=written)
        return written.select("payload_id", "record_no", "id", *KEY)


def delete_job(wh, payloads: DataFrame) -> DataFrame:
    """Take the visits matched by new delete payloads out of the visits table.

    Only the months that lose visits are rewritten.
    Returns the removed visits with the first payload that removed each.
    When nothing matches, the stored months keep their files.
    """
    with writing_visits(wh):
        classified = classify_payloads(_new_payloads(wh, payloads, DELETE)).checkpoint(eager=True)
        key = "d" + fingerprint(classified, "payload_id")
        if not classified.isEmpty():
            change_visits(wh, key, _judged(classified), left=_marked(wh, payload_records(classified)))
        return _removed(wh, key)


def apply_job(wh, payloads: DataFrame) -> AppliedPayloads:
    """Apply every new accepted payload in order and publish the resulting table.

    Surviving new rows are added, and only the months that lose visits are rewritten.
    """
    with writing_visits(wh):
        classified = classify_payloads(_new_payloads(wh, payloads, None)).checkpoint(eager=True)
        applied = apply_classified(current_visits(wh), classified)
        key = "a" + fingerprint(classified, "payload_id")
        if not classified.isEmpty():
            change_visits(wh, key, _judged(classified), new=applied.written.filter(F.col("removed_by").isNull()),
                          left=_marked(wh, payload_records(classified)))
        return AppliedPayloads(current_visits(wh), applied.written, _removed(wh, key).select("id", "payload_id"), applied.status)


def month_partitions_job(wh, payloads: DataFrame) -> DataFrame:
    """Apply all new delete payloads and report every month: its visits before, deleted and left, and whether it was rewritten."""
    before = current_visits(wh).groupBy(month_start("visit_date").alias("visit_month")).agg(F.count(F.lit(1)).alias("rows_before")).checkpoint(eager=True)
    deleted = delete_job(wh, payloads).groupBy(month_start("visit_date").alias("deleted_month")).agg(F.count(F.lit(1)).alias("deleted"))
    after = current_visits(wh).groupBy(month_start("visit_date").alias("left_month")).agg(F.count(F.lit(1)).alias("left"))
    joined = (before.join(deleted, F.col("visit_month") == F.col("deleted_month"), "left")
              .join(after, F.col("visit_month").eqNullSafe(F.col("left_month")), "left"))
    rows_deleted = F.coalesce("deleted", F.lit(0).cast("long"))
    return joined.select("visit_month", "rows_before", rows_deleted.alias("rows_deleted"),
                         F.coalesce("left", F.lit(0).cast("long")).alias("rows_after"), (rows_deleted > 0).alias("rewritten"))


# -- runnable jobs ------------------------------------------------------------

def _warehouse_with_visits(spark, root: str):
    from tillroll.plans.common import job_warehouse, source
    wh = job_warehouse(spark)
    init_visits(wh, source(spark, root, "visits"))
    return wh, source(spark, root, "visit_payloads")


def run_insert_visits(spark, root: str) -> DataFrame:
    wh, payloads = _warehouse_with_visits(spark, root)
    return insert_job(wh, payloads)


def run_delete_visits(spark, root: str) -> DataFrame:
    wh, payloads = _warehouse_with_visits(spark, root)
    return delete_job(wh, payloads)


def run_visit_month_partitions(spark, root: str) -> DataFrame:
    wh, payloads = _warehouse_with_visits(spark, root)
    return month_partitions_job(wh, payloads)


def run_apply_visit_payloads(spark, root: str) -> DataFrame:
    wh, payloads = _warehouse_with_visits(spark, root)
    return apply_job(wh, payloads).visits


def run_payload_counts(spark, root: str) -> DataFrame:
    from tillroll.plans.common import job_warehouse, source
    job_warehouse(spark)
    return payload_counts(apply_visit_payloads(source(spark, root, "visits"),
                                               source(spark, root, "visit_payloads")))


def run_match_visits(spark, root: str) -> DataFrame:
    from tillroll.plans.common import job_warehouse, source
    job_warehouse(spark)
    return match_visits(source(spark, root, "visits"), source(spark, root, "visit_payloads"))


def run_validate_visit_payloads(spark, root: str) -> DataFrame:
    from tillroll.plans.common import job_warehouse, source
    job_warehouse(spark)
    return validate_visit_payloads(source(spark, root, "visit_payloads"))


def run_visit_payload_records(spark, root: str) -> DataFrame:
    from tillroll.plans.common import job_warehouse, source
    job_warehouse(spark)
    return visit_payload_records(source(spark, root, "visit_payloads"))


def run_visit_duplicates(spark, root: str) -> DataFrame:
    from tillroll.plans.common import job_warehouse, source
    job_warehouse(spark)
    return visit_duplicates(source(spark, root, "visits"))


def run_column_range(spark, root: str) -> DataFrame:
    from tillroll.plans.common import job_warehouse, source
    job_warehouse(spark)
    return column_range(source(spark, root, "visits"))
