import datetime as dt
import os
import threading

import pytest

from tillroll import schemas, storage
from tillroll.plans import increments as I
from tillroll.plans import visits as V
from tillroll.sources.tables import load_table
from tillroll.storage import Warehouse

DAY = dt.date(2023, 5, 2)
TS = dt.datetime(2023, 5, 2, 9)
HEADER = "product_id,visit_date,line_size,employer_id,shop_id"
# made-up visits as payload text
ONE = "{'product_id':31,'visit_date':'2023-05-02','line_size':7.5,'employer_id':8,'shop_id':2}"
TWO = "{'product_id':32,'visit_date':'2023-05-02','line_size':9,'employer_id':8,'shop_id':2}"


def _payloads(spark, *rows):
    return spark.createDataFrame([(i, TS, action, text) for i, action, text in rows], schemas.VISIT_PAYLOADS)


def _lines(spark, name, at, *lines):
    return spark.createDataFrame([(name, at, i, line) for i, line in enumerate((HEADER, *lines), 1)], schemas.VISIT_INCR_LINES)


@pytest.fixture
def wh(spark, warehouse_root):
    made = Warehouse(spark, warehouse_root)
    V.init_visits(made, spark.createDataFrame([(5, 31, DAY, 7.5, 8, 2), (6, 40, DAY, 1.0, 8, 2)], schemas.VISITS))
    return made


def test_insert_waits_for_a_delete(spark, wh):
    """An insert that starts during a delete keeps its row, and its rerun adds nothing."""
    insert = threading.Thread(target=V.insert_job, args=(wh, _payloads(spark, (2, "write", f"[{TWO}]"))))
    with wh.lock(V.VISITS):
        insert.start()
        V.change_visits(wh, "delete", {}, left=V.stored_visits(wh).filter("product_id <> 31"))
    insert.join()
    assert sorted(r.product_id for r in V.current_visits(wh).collect()) == [32, 40]
    assert V.insert_job(wh, _payloads(spark, (2, "write", f"[{TWO}]"))).count() == 0


def test_files_stay_loaded_after_a_delete(spark, wh):
    a = _lines(spark, "a.csv", TS, "50,2023-05-03,1,8,2")
    assert I.csv_append_job(wh, a).count() == 1
    assert V.delete_job(wh, _payloads(spark, (1, "delete", f"[{ONE}]"))).count() == 1
    b = _lines(spark, "b.csv", TS, "51,2023-05-03,1,8,2")
    assert [r.product_id for r in I.csv_append_job(wh, a.union(b)).collect()] == [51]
    assert wh.read(V.VISITS, "lines").count() == 2


def test_lock_of_a_dead_run_expires(spark, warehouse_root, monkeypatch):
    wh = Warehouse(spark, warehouse_root)
    folder = warehouse_root.removeprefix("file:") + "/t"
    os.makedirs(folder)
    left = folder + "/_LOCK-000001"
    open(left, "w").close()
    with pytest.raises(RuntimeError), wh.lock("t"):
        pass
    old = os.path.getmtime(left) - storage.LEASE - 5
    os.utime(left, (old, old))
    with wh.lock("t"):
        with pytest.raises(RuntimeError), wh.lock("t"):
            pass
    with wh.lock("t"):
        pass
    assert os.path.exists(left)


def test_match_visits(spark):
    """Payload 1 names visit 5 twice and an unknown visit; equal visits both match, a NULL never does."""
    visits = spark.createDataFrame([(5, 31, DAY, 7.5, 8, 2), (6, 31, DAY, 7.5, 8, 2), (7, 32, DAY, 9.0, 8, 2),
                                    (8, 31, DAY, 7.5, 8, None)], schemas.VISITS)
    payloads = _payloads(spark, (1, "delete", f"[{ONE},{ONE}]"), (2, "delete", f"[{ONE},{TWO}]"), (3, "write", f"[{ONE}]"),
                         (4, "delete", "[{'product_id':31,'visit_date':'2023-05-02','line_size':7.5,'employer_id':8}]"))
    assert sorted(map(tuple, V.match_visits(visits, payloads).collect())) == [(1, 5), (1, 6), (2, 5), (2, 6), (2, 7)]


@pytest.mark.parametrize("change", ["cast(count as int) count", "cast(price_sale_out as float) price_sale_out", ""])
def test_loading_is_strict(spark, warehouse_root, change):
    product = spark.createDataFrame([(1, "x", 1, DAY, 1, 1.0, None)], schemas.PRODUCT)
    column = change.split(" ")[-1] or "price_sale_out"
    others = [c for c in product.columns if c != column]
    product.selectExpr(*others, *filter(None, [change])).write.parquet(warehouse_root + "/p")
    with pytest.raises(ValueError, match=column):
        load_table(spark, warehouse_root + "/p", "product")


@pytest.mark.parametrize("job", [V.delete_job, V.apply_job])
def test_delete_leaves_other_months(spark, wh, job):
    """Only partitions that lose a visit are rewritten; all other rows keep their file."""

    def files():
        return {r.product_id: r.file_name for r in V.stored_visits(wh).select("product_id", "_metadata.file_name").collect()}

    later = TWO.replace("2023-05-02", "2023-06-02")
    V.insert_job(wh, _payloads(spark, (1, "write", f"[{later}]")))
    before = files()
    job(wh, _payloads(spark, (2, "delete", f"[{ONE}]")))
    after = files()
    assert sorted(after) == [32, 40] and after[32] == before[32] and after[40] != before[40]
    # a month that loses all its visits
    job(wh, _payloads(spark, (3, "delete", f"[{later}]")))
    assert files() == {40: after[40]} and V.applied_ledger(wh).count() == 3
    job(wh, _payloads(spark, (2, "delete", f"[{ONE}]"), (3, "delete", f"[{later}]")))
    assert files() == {40: after[40]}


def test_month_report(spark, warehouse_root):
    wh = Warehouse(spark, warehouse_root)
    V.init_visits(wh, spark.createDataFrame([
        (1, 31, DAY, 7.5, 8, 2), (2, 31, DAY, 7.5, 8, 2), (3, 40, DAY, 1.0, 8, 2), (4, 40, dt.date(2023, 6, 1), 1.0, 8, 2),
        (5, 32, dt.date(2023, 7, 1), 9.0, 8, 2), (6, 31, None, 7.5, 8, 2)], schemas.VISITS))
    payloads = _payloads(spark, (1, "delete", f"[{ONE},{ONE}]"), (2, "write", f"[{TWO}]"), (3, "delete", "[1]"),
                         (4, "delete", f"[{TWO.replace('05-02', '07-01')}]"))
    want = [(None, 1, 0, 1, False), (dt.date(2023, 5, 1), 3, 2, 1, True), (dt.date(2023, 6, 1), 1, 0, 1, False), (dt.date(2023, 7, 1), 1, 1, 0, True)]
    got = V.month_partitions_job(wh, payloads).collect()
    assert sorted(map(tuple, got), key=lambda r: (r[0] is not None, r[0])) == want
    assert [r.payload_id for r in V.rejected_payloads(wh).collect()] == [3]
    assert not any(r.rewritten for r in V.month_partitions_job(wh, payloads).collect())


def test_broken_off_changes(spark, wh, monkeypatch):
    """Rows without a committed ledger are not read; a delete that broke off after its commit is done by the next writer."""

    def breaks(*_):
        raise OSError("made-up failure")

    write, delete = _payloads(spark, (1, "write", f"[{TWO}]")), _payloads(spark, (2, "delete", f"[{ONE}]"))
    with monkeypatch.context() as broken, pytest.raises(OSError):
        broken.setattr(wh, "append", breaks)
        V.insert_job(wh, write)
    assert sorted(r.product_id for r in V.current_visits(wh).collect()) == [31, 40]
    assert V.insert_job(wh, write).count() == 1
    with monkeypatch.context() as broken, pytest.raises(OSError):
        broken.setattr(wh, "replace_partitions", breaks)
        V.delete_job(wh, delete)
    assert V.delete_job(wh, delete).count() == 0
    assert sorted(r.product_id for r in V.current_visits(wh).collect()) == [32, 40] and not wh.begun(V.VISITS)
