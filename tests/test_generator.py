import datetime as dt
import json
import threading

import pytest

from tillroll import schemas
from tillroll.plans import generator as G

D = dt.date(2024, 5, 1)


def _tables(spark, n_emp=3, n_prod=4, n_shop=2, sizes=(4.2, 88.9)):
    emp = spark.createDataFrame([(i, f"e{i}", 1, 1.0, 1, "x") for i in range(1, n_emp + 1)], schemas.EMPLOYERS)
    prod = spark.createDataFrame([(i, "p", 1, D, 1, 1.0, None) for i in range(1, n_prod + 1)], schemas.PRODUCT)
    shops = spark.createDataFrame([(i, "s", 1.0, "c") for i in range(1, n_shop + 1)], schemas.SHOPS)
    vis = spark.createDataFrame([(i, 1, D, s, 1, 1) for i, s in enumerate(sizes, 1)], schemas.VISITS)
    return {"employers": emp, "product": prod, "shops": shops, "visits": vis}


def test_pool_fill_status_counts_checked_days(spark):
    day = dt.date(2025, 3, 1)
    rows = [(1, day), (2, day), (3, day + dt.timedelta(days=1)), (4, None)]
    pool = spark.createDataFrame(rows, "id long, date date")
    got = {r.day: (r.pool_rows, r.refill)
           for r in G.pool_fill_status(pool, [day, day + dt.timedelta(days=1), day - dt.timedelta(days=1)]).collect()}
    assert got == {day: (2, False), day + dt.timedelta(days=1): (1, False), day - dt.timedelta(days=1): (0, True)}
    assert not G.needs_refill(pool, day)
    assert G.needs_refill(pool, day - dt.timedelta(days=1))


def _never(*_):
    raise AssertionError("all pool rows were made")
