import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests import brute
from tillroll import schemas
from tillroll.plans import visits as V
from tillroll.sources.tables import load_table
from tillroll.storage import Warehouse

D = dt.date
TS = dt.datetime(2024, 1, 1)


def _payloads(spark, rows):
    return spark.createDataFrame([(pid, TS, a, t) for pid, a, t in rows], schemas.VISIT_PAYLOADS)


def _visits(spark, rows):
    return spark.createDataFrame(rows, schemas.VISITS)


# made-up payload texts covering the accepted and rejected shapes
ODD_TEXTS = [
    "  [{'product_id':71,'visit_date':'2023-04-09','line_size':12.5,'employer_id':23,'shop_id':6}]\n ",
    '[{"product_id":"2","visit_date":"2022-11-02","line_size":"5","employer_id":1,"shop_id":1,"x":1}]',
    '[{"product_id":2.5,"visit_date":"2022-11-02","line_size":1,"employer_id":1,"shop_id":1}]',
    '[{"product_id":1,"visit_date":"2022-13-01","line_size":1,"employer_id":1,"shop_id":1}]',
    '[{"product_id":1,"visit_date":"2022-11-01","line_size":true,"employer_id":1,"shop_id":1}]',
    "{'product_id':1}",
    "[1, 2]",
    "[{'product_id':1",
    "not json at all",
    "[]",
    None,
    "",
    '[{"product_id":null,"visit_date":"2022-11-01"}]',
    '[{"product_id":1,"visit_date":"2022-11-01","line_size":1,"employer_id":1,"shop_id":99999999999999999999}]',
]


def test_numbers_beyond_a_double(spark):
    """NaN is no JSON; a number too large for a double is no value, quoted or not."""
    texts = ['[{"line_size":NaN}]', '[{"line_size":"1e999"}]', '[{"line_size":1e999}]', '[{"line_size":"1e99"}]']
    got = V.validate_visit_payloads(_payloads(spark, [(i, "write", t) for i, t in enumerate(texts)])).collect()
    assert [r.status for r in sorted(got)] == ["not_json", "bad_value", "bad_value", "ok"]


def test_classification_matches_plain_rules(spark):
    rows = [(i + 1, "write", t) for i, t in enumerate(ODD_TEXTS)]
    got = {r.payload_id: (r.status, r.rows_in) for r in V.validate_visit_payloads(_payloads(spark, rows)).collect()}
    want = {pid: brute.classify(t)[:2] for pid, _, t in rows}
    assert got == want
    assert got[1] == ("ok", 1) and got[3] == ("bad_value", 1) and got[6] == ("not_array", None)
    assert got[9] == ("not_json", None) and got[10] == ("ok", 0)


def test_insert_then_delete_golden(spark, warehouse_root):
    a = "{'product_id':71,'visit_date':'2023-04-09','line_size':12.5,'employer_id':23,'shop_id':6}"
    b = "{'product_id':2,'visit_date':'2023-04-10','line_size':1.0,'employer_id':23,'shop_id':6}"
    n = "{'product_id':3,'visit_date':'2022-11-03','employer_id':4,'shop_id':3}"
    wh = Warehouse(spark, warehouse_root)
    V.init_visits(wh, _visits(spark, []))
    ins = V.insert_job(wh, _payloads(spark, [(1, "write", f"[{a},{a},{b},{n}]")]))
    assert ins.count() == 4 and ins.select("id").distinct().count() == 4
    assert [r.line_size for r in ins.filter("product_id = 3").collect()] == [None]
    # a rerun appends nothing more
    assert V.insert_job(wh, _payloads(spark, [(1, "write", f"[{a},{a},{b},{n}]")])).count() == 0
    assert V.current_visits(wh).count() == 4
    removed = V.delete_job(wh, _payloads(spark, [(2, "delete", f"[{a},{a},{n}]")]))
    assert removed.count() == 2
    left = sorted(r.product_id for r in V.current_visits(wh).collect())
    assert left == [2, 3]
    bad = V.insert_job(wh, _payloads(spark, [(3, "write", "[{'product_id':1,'visit_date':'2022-13-01'}]")]))
    assert bad.count() == 0 and V.current_visits(wh).count() == 2


def test_a_delete_joins_the_stored_visits_once(spark, warehouse_root, monkeypatch):
    """Joining visits with delete records shuffles them on large tables, so one join serves the report and the rewrite."""
    joins, mark = [], V.mark_removals
    monkeypatch.setattr(V, "mark_removals", lambda visits, records: joins.append(1) or mark(visits, records))
    wh = Warehouse(spark, warehouse_root)
    V.init_visits(wh, _visits(spark, [(1, 10, D(2023, 1, 1), 1.5, 7, 1), (2, 11, D(2023, 1, 2), 2.0, 7, 1), (3, 11, D(2023, 2, 2), 2.0, 7, 1)]))
    gone = "{'product_id':10,'visit_date':'2023-01-01','line_size':1.5,'employer_id':7,'shop_id':1}"
    none = "{'product_id':10,'visit_date':'2023-02-01','line_size':1.5,'employer_id':7,'shop_id':1}"
    removed = V.delete_job(wh, _payloads(spark, [(4, "delete", f"[{gone},{none}]")]))
    assert [(r.id, r.payload_id) for r in removed.collect()] == [(1, 4)] and len(joins) == 1
    assert sorted(r.id for r in V.current_visits(wh).collect()) == [2, 3]


def test_ordered_application_matches_sequential(spark):
    vis = {1: (10, D(2023, 1, 1), 1.5, 7, 1), 2: (10, D(2023, 1, 1), 1.5, 7, 1), 3: (11, D(2023, 1, 2), 2.0, 7, 1)}
    r1 = "{'product_id':10,'visit_date':'2023-01-01','line_size':1.5,'employer_id':7,'shop_id':1}"
    r2 = "{'product_id':12,'visit_date':'2023-01-03','line_size':3.0,'employer_id':7,'shop_id':1}"
    pays = [(5, "delete", f"[{r1}]"), (3, "write", f"[{r1},{r2}]"), (3, "write", f"[{r1},{r2}]"),
            (8, "write", f"[{r1}]"), (9, "delete", f"[{r2},{r2}]"), (4, "delete", "[{'product_id':1")]
    applied = V.apply_visit_payloads(_visits(spark, [(k, *v) for k, v in vis.items()]), _payloads(spark, pays))
    got = Counter((tuple(r[f] for f in schemas.VISIT_FIELDS), r.payload_id, r.record_no)
                  for r in applied.visits.collect())
    want, deleted = brute.apply_in_order(vis, pays)
    assert got == want
    counts = {r.payload_id: (r.rows_written, r.rows_deleted) for r in V.payload_counts(applied).collect()}
    assert counts == {3: (2, 0), 4: (0, 0), 5: (0, 3), 8: (1, 0), 9: (0, 1)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_apply_on_tables_matches_sequential(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    visits = load_table(spark, f"{root}/visits.parquet", "visits")
    payloads = load_table(spark, f"{root}/visit_payloads.parquet", "visit_payloads")
    applied = V.apply_visit_payloads(visits, payloads)
    got = Counter((tuple(r[f] for f in schemas.VISIT_FIELDS), r.payload_id, r.record_no)
                  for r in applied.visits.collect())
    vis = {r.id: tuple(r[f] for f in schemas.VISIT_FIELDS) for r in visits.collect()}
    pays = [(r.payload_id, r.action, r.visits_data) for r in payloads.collect()]
    want, deleted = brute.apply_in_order(vis, pays)
    assert got == want
    ids = [r.id for r in applied.visits.filter("payload_id is not null").collect()]
    assert len(ids) == len(set(ids)) and min(ids, default=max(vis) + 1) > max(vis)
    counts = {r.payload_id: r.rows_deleted for r in V.payload_counts(applied).collect() if r.rows_deleted}
    assert counts == {k: v for k, v in deleted.items() if v}
    statuses = {r.payload_id: (r.status, r.rows_in) for r in V.validate_visit_payloads(payloads).collect()}
    assert statuses == {pid: brute.classify(t)[:2] for pid, _, t in pays}


def test_duplicates_and_range(spark):
    v = _visits(spark, [(1, 1, D(2023, 1, 1), 2.0, 1, 1), (2, 1, D(2023, 1, 1), 2.0, 1, 1),
                        (3, 1, D(2023, 1, 1), None, 1, 1), (4, 1, D(2023, 1, 1), None, 1, 1),
                        (5, 2, D(2023, 1, 1), 2.0, 1, 1)])
    d = V.visit_duplicates(v).collect()
    assert [(r.copies, r.first_id) for r in d] == [(2, 1)]
    r = V.column_range(v).first()
    assert (r.lo, r.hi) == (2.0, 2.0)


def test_only_visits_that_a_delete_may_name_are_joined(spark):
    """Of 20,000 visits, few equal a delete record; a visit without a product or a day is never removed."""
    visits = spark.range(20000).selectExpr("id", "nullif(id % 5000, 7) product_id", "if(id = 9, null, date_add(date'2023-01-01', int(id % 4))) visit_date",
                                           "double(1.5) line_size", "id % 977 employer_id", "id % 10 shop_id")
    named = visits.filter("id % 500 = 7 or id = 9").selectExpr("'delete' action", "id + 3 payload_id", *schemas.VISIT_FIELDS)
    records = named.unionByName(named.withColumn("payload_id", F.col("payload_id") + 1))
    told = V.tell_named(visits, records)
    want = {i: i + 3 for i in range(7, 20000, 500) if i % 5000 != 7}
    assert set(want) <= {r.id for r in told.filter("named").collect()} and told.filter("named").count() < 200
    marked = V.mark_removals(visits, records).collect()
    assert len(marked) == 20000 and {r.id: r.removed_by for r in marked if r.removed_by is not None} == want
