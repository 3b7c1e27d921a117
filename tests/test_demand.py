"""City rankings by hand, and forecasts held against later visits and a plain mean."""

import datetime as dt
import os
import random

import pytest

from tillroll import schemas
from tillroll.plans import demand
from tillroll.plans.common import source

D = dt.date


def test_city_rankings_by_hand(spark):
    shops = spark.createDataFrame([(1, "a", 1.0, "г. Орёл"), (2, "b", 1.0, " ОРЁЛ "), (3, "c", 1.0, "г."), (4, "d", 1.0, None),
                                   (5, "e", 1.0, "Нижний  Новгород")], schemas.SHOPS)
    product = spark.createDataFrame([(1, "Чай", 1, None, 1, 1.0, None), (2, "чай ", 9, None, 1, 1.0, None), (3, "Сок", 1, None, 1, 1.0, None),
                                     (4, "Соль", 1, None, 1, 1.0, None), (5, None, 1, None, 1, 1.0, None)], schemas.PRODUCT)
    may, june, august = D(2024, 5, 31), D(2024, 6, 1), D(2024, 8, 1)
    seen = [(1, 1, may), (2, 1, may), (3, 2, may), (4, 1, june), (4, 2, june), (3, 1, june), (1, 1, june), (1, 1, august),
            (1, 5, may), (1, 3, may), (1, 4, may), (5, 1, may), (1, 1, None), (None, 1, may), (1, None, may), (1, 99, may)]
    visits = spark.createDataFrame([(i, p, day, 1.0, 1, s) for i, (p, s, day) in enumerate(seen)], schemas.VISITS)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in demand.city_top_products(visits, shops, product, 1).collect()}
    assert got == {("орёл", D(2024, 5, 1), "Чай"): (2, 1, None), ("орёл", D(2024, 6, 1), "Соль"): (2, 1, None),
                   ("орёл", D(2024, 8, 1), "Чай"): (1, 1, None), ("нижний новгород", D(2024, 5, 1), "Чай"): (1, 1, None)}
    full = {(r.city, r.visit_month.month, r["product"]): (r["rank"], r.prev_rank) for r in demand.city_top_products(visits, shops, product, 2).collect()}
    assert full["орёл", 6, "Сок"] == (2, 2) and full["орёл", 6, "Чай"] == (2, 1) and full["орёл", 5, "Сок"] == (2, None)


def _visits(spark, counts):
    """``counts``: visits of each (shop, day)."""
    rows = [(shop, day) for (shop, day), n in counts.items() for _ in range(n)]
    return spark.createDataFrame([(i, 1, day, 1.0, 1, shop) for i, (shop, day) in enumerate(rows)], schemas.VISITS)


def test_forecast_follows_weekdays_and_new_levels(spark):
    day, rng, counts = D(2024, 6, 30), random.Random(3), {}
    for back in range(400):
        on = day - dt.timedelta(days=back)
        for shop in (1, 2, 3):
            # shop 3 was busier until spring; Saturdays bring twice the visits
            level = 12 if shop == 3 and back > 120 else 4
            counts[shop, on] = level * (2 if on.weekday() == 5 else 1) + rng.randrange(2)
    counts[4, D(2022, 1, 1)] = 1
    visits = _visits(spark, counts)
    later = _visits(spark, {(1, D(2024, 7, 1)): 50, (9, D(2024, 7, 1)): 5, (None, day): 3, (1, None): 3})
    got = {(r.shop_id, r.visit_date): r.expected_visits for r in demand.visits_forecast(visits, day, 14).collect()}
    again = {(r.shop_id, r.visit_date): r.expected_visits for r in demand.visits_forecast(visits.unionByName(later), day, 14).collect()}
    assert got == again
    assert set(got) == {(s, day + dt.timedelta(days=i)) for s in (1, 2, 3, 4) for i in range(1, 15)}
    assert all(abs(got[s, D(2024, 7, 6)] - 8.5) < 1.5 and abs(got[s, D(2024, 7, 3)] - 4.5) < 1 for s in (1, 2, 3))
    assert {v for (s, _), v in got.items() if s == 4} == {0.0}


def test_forecast_without_visits(spark):
    assert demand.visits_forecast(_visits(spark, {(1, None): 1}), D(2024, 6, 30), 28).count() == 0
    first = demand.visits_forecast(_visits(spark, {(1, D(2024, 6, 30)): 3}), D(2024, 6, 30), 7).collect()
    assert len(first) == 7 and all(0 < r.expected_visits < 6 for r in first)


@pytest.mark.parametrize("day", [D(2022, 3, 31), D(2024, 6, 30), D(2024, 12, 1)])
def test_forecast_beats_the_recent_mean(spark, data_dir, day):
    visits = source(spark, os.path.join(data_dir, "sf0.01"), "visits")
    actual, total = {}, {}
    for r in visits.select("shop_id", "visit_date").filter("shop_id IS NOT NULL AND visit_date IS NOT NULL").collect():
        actual[tuple(r)] = actual.get(tuple(r), 0) + 1
        total[r.shop_id] = total.get(r.shop_id, 0) + (0 <= (day - r.visit_date).days < 28)
    rows = demand.visits_forecast(visits, day, 28).collect()
    ours = sum((r.expected_visits - actual.get((r.shop_id, r.visit_date), 0)) ** 2 for r in rows)
    plain = sum((total[r.shop_id] / 28 - actual.get((r.shop_id, r.visit_date), 0)) ** 2 for r in rows)
    assert rows and ours <= plain
