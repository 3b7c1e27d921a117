import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests import fixtures as fx
from tillroll.plans import marts

D = dt.date
NI = marts.NO_INFO


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_dm_revizion_golden(spark):
    got = marts.dm_revizion(fx.product(spark), fx.deliv(spark))
    assert rows(got, *marts.MART_COLUMNS) == sorted([
        (1, "Помидоры", D(2023, 1, 10), 20, 50, 4),
        (1, "Помидоры", D(2023, 1, 20), 4, 12, 2),
        (1, "Креветки", D(2023, 1, 10), 5, 2, 3),
        (2, "Зелёный чай", D(2023, 1, 15), 7, 4, 0),
    ])


def test_dm_revizion_corrected_golden(spark):
    got = marts.dm_revizion_corrected(fx.product(spark), fx.deliv(spark))
    assert rows(got, *marts.MART_COLUMNS) == sorted([
        (1, "Помидоры", D(2023, 1, 10), 10, 25, 1),
        (1, "Помидоры", D(2023, 1, 20), 4, 12, 2),
        (1, "Креветки", D(2023, 1, 10), 5, 2, 3),
        (2, "Зелёный чай", D(2023, 1, 15), 7, 4, 0),
    ])


def test_mode_diff_lists_only_differences(spark):
    got = marts.dm_revizion_mode_diff(fx.product(spark), fx.deliv(spark)).collect()
    assert [(r.shop_id, r.product_name, r.revizion_date) for r in got] == [(1, "Помидоры", D(2023, 1, 10))]
    assert (got[0].total_count, got[0].total_count_corrected) == (20, 10)


def _profit(df):
    return {(r.shop_id, r.product_name, r.revizion_month): (r.month_profit, r.info) for r in df.collect()}


def test_month_profit_warehouse_keys_give_all_minus_one(spark):
    got = _profit(marts.dm_month_profit(fx.product(spark), fx.deliv(spark)))
    assert len(got) == 6
    assert set(got.values()) == {(-1.0, NI)}


def test_month_profit_warehouse_keys_general_path_agrees(spark):
    p, d = fx.product(spark), fx.deliv(spark)
    fast = _profit(marts.dm_month_profit(p, d))
    # same keys spelled without id do not short-circuit; id is unique so the
    # general window path must give the same mart
    slow = marts.build_month_profit(p, d, ("shop_id", "revizion_date", "id", "count"))
    assert _profit(slow.mart) == fast


def test_month_profit_rekeyed_golden(spark):
    got = _profit(marts.dm_month_profit_rekeyed(fx.product(spark), fx.deliv(spark)))
    assert got[(1, "Помидоры", D(2023, 1, 1))] == (48.5, "Ok")
    for k in [(1, "Помидоры", D(2023, 2, 1)), (1, "Креветки", D(2023, 1, 1)),
              (2, "Зелёный чай", D(2023, 1, 1)), (2, "Креветки", D(2023, 1, 1)),
              (2, "Креветки", D(2023, 2, 1))]:
        assert got[k] == (-1.0, NI)


def test_month_profit_corrected_golden(spark):
    got = _profit(marts.dm_month_profit_corrected(fx.product(spark), fx.deliv(spark)))
    assert got == {
        (1, "Помидоры", D(2023, 1, 1)): (36.5, "Ok"),
        (1, "Помидоры", D(2023, 2, 1)): (None, NI),
        (1, "Креветки", D(2023, 1, 1)): (None, NI),
        (2, "Зелёный чай", D(2023, 1, 1)): (None, NI),
        (2, "Креветки", D(2023, 1, 1)): (-45.0, "Ok"),
        (2, "Креветки", D(2023, 2, 1)): (None, NI),
    }


def test_next_revision_handles_null_groups_and_ties(spark):
    rows_ = [
        (1, None, None, D(2023, 1, 1), 1, 1.0, None),
        (2, None, None, None, 2, 1.0, None),
        (3, None, None, D(2023, 3, 1), 3, 1.0, None),
        (4, "a", 1, D(2023, 1, 1), 4, 1.0, None),
        (5, "a", 1, D(2023, 1, 1), None, 1.0, None),
        (6, "a", 1, D(2024, 6, 1), 6, 1.0, None),
    ]
    got = {r.id: (r.next_revizion_date, r.next_revizion_count)
           for r in marts.next_revision(fx.product(spark, rows_)).collect()}
    assert got == {
        1: (D(2023, 3, 1), 3), 3: (None, 2), 2: (D(2099, 1, 1), None),
        4: (D(2023, 1, 1), None), 5: (D(2024, 6, 1), 6), 6: (D(2099, 1, 1), None),
    }


def test_long_names_are_left_out(spark):
    long_name = "х" * 51
    p = fx.product(spark, fx.PRODUCT_ROWS + [(9, long_name, 1, D(2023, 1, 10), 1, 1.0, None)])
    d = fx.deliv(spark, fx.DELIV_ROWS + [(9, 1, 1, D(2023, 1, 1), 1.0, 1)])
    res = marts.build_dm_revizion(p, d)
    assert res.mart.filter("product_name = '%s'" % long_name).count() == 0
    assert [r.id for r in res.rejected.collect()] == [9]


def test_unmatched_and_without_delivery(spark):
    p, d = fx.product(spark), fx.deliv(spark)
    um = {(r.product_id, r.delivery_day): r.reason for r in marts.unmatched_deliveries(p, d).collect()}
    assert um == {(1, D(2023, 1, 15)): "after_stock_take", (2, D(2023, 2, 5)): "after_stock_take",
                  (6, D(2023, 1, 1)): "other_shop"}
    wd = sorted(r.id for r in marts.revisions_without_delivery(p, d).collect())
    assert wd == [3, 6, 7]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_month_profit_sums_match_pairwise_profit(spark, data_dir, folder):
    from tillroll.plans.common import source
    root = os.path.join(data_dir, folder)
    p, d = source(spark, root, "product"), source(spark, root, "product_deliv")
    kept, _ = marts.split_long_names(p)
    pairs = marts.interval_deliveries(kept, d, marts.ITEM_KEYS)
    pairwise = pairs.groupBy("shop_id", "product_name", "revizion_month").agg(F.sum("_profit_exact").alias("_s")) \
        .select("shop_id", "product_name", "revizion_month", *marts._status_columns(F.col("_s")))
    assert _profit(marts.build_month_profit(p, d, marts.ITEM_KEYS).mart) == _profit(pairwise)
