import datetime as dt

from tests import fixtures as fx
from tillroll import schemas
from tillroll.plans import warehouse as W
from tillroll.storage import Warehouse

D = dt.date(2023, 1, 1)


def _tables(spark):
    shops = spark.createDataFrame([(1, "a" * 51, 1.0, "c"), (1, "b", 1.0, "c"), (None, "x", 1.0, None),
                                   (2, "ok", 2.0, "г. Город")], schemas.SHOPS)
    emp = spark.createDataFrame([(1, "n", 1, 1.0, 1, "d"), (2, None, 1, 1.0, 1, "d")], schemas.EMPLOYERS)
    deliv = spark.createDataFrame([(1, 1, 1, D, 1.0, 1), (1, 1, 1, D, 2.0, 2), (1, 2, 1, D, 1.0, 1)],
                                  schemas.PRODUCT_DELIV)
    visits = spark.createDataFrame([(1, 1, D, 1.0, 1, 1)], schemas.VISITS)
    return {"shops": shops, "employers": emp, "product": fx.product(spark), "product_deliv": deliv,
            "visits": visits}


def test_check_constraints(spark):
    got = {(r.table_name, r.rule): r.violations for r in W.check_constraints(_tables(spark)).collect()}
    assert len(got) == 15
    assert got[("shops", "primary_key")] == 2 and got[("shops", "not_null")] == 1
    assert got[("shops", "too_long")] == 1 and got[("employers", "not_null")] == 1
    assert got[("product_deliv", "primary_key")] == 2 and got[("visits", "primary_key")] == 0


def test_load_warehouse(spark, warehouse_root):
    wh = Warehouse(spark, warehouse_root)
    out = {r.table_name: (r.rows_in, r.rows_loaded, r.rows_quarantined)
           for r in W.load_warehouse_job(wh, _tables(spark)).collect()}
    assert out["shops"] == (4, 1, 3) and out["product_deliv"] == (3, 1, 2) and out["product"] == (7, 7, 0)
    q = {r.market_name: r.broken_rules for r in wh.read("shops_quarantine").collect()}
    assert q["a" * 51] == ["primary_key", "too_long"] and q["x"] == ["not_null"]
    again = {r.table_name: (r.rows_in, r.rows_loaded, r.rows_quarantined)
             for r in W.load_warehouse_job(wh, _tables(spark)).collect()}
    assert again == out


def test_refresh_marts(spark, warehouse_root):
    wh = Warehouse(spark, warehouse_root)
    out = {r.mart: r.rows for r in W.refresh_marts_job(wh, fx.product(spark), fx.deliv(spark)).collect()}
    assert out == {"dm_revizion": 4, "dm_month_profit": 6}
    first = sorted(map(tuple, wh.read("dm_revizion").collect()))
    W.refresh_marts_job(wh, fx.product(spark), fx.deliv(spark))
    assert sorted(map(tuple, wh.read("dm_revizion").collect())) == first


def test_failed_publish_keeps_old_version(spark, warehouse_root):
    wh = Warehouse(spark, warehouse_root)
    wh.publish("t", spark.range(3))
    bad = spark.range(3).selectExpr("1 / (id - id) as x")  # raises under ANSI mode
    try:
        wh.publish("t", bad)
    except Exception:
        pass
    assert wh.read("t").count() == 3


def test_values_are_exact(spark):
    from tillroll.plans import marts as M
    product = spark.createDataFrame([(1, "a", 1, D, 10_000_000, 0.1234567, None), (2, "b", 1, D, 2, 0.2500000000001, None)], schemas.PRODUCT)
    deliv = spark.createDataFrame([(1, 1, 1, D, 0.5000000001, 1), (2, 1, 1, D, 0.5, 1)], schemas.PRODUCT_DELIV)
    got = {r.product_name: (r.total_value, r.nearest_price) for r in M.dm_revizion(product, deliv).collect()}
    assert got == {"a": (1_234_567, 1), "b": (1, 0)}
    assert {r.product_name: r.total_value for r in M.dm_revizion_corrected(product, deliv).collect()} == {"a": 1_234_567, "b": 1}
