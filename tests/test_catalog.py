"""Product names, reorders and overspending: cases derived by hand, and a comparison of all pairs."""

import datetime as dt
import random

from tillroll import schemas
from tillroll.plans import catalog, purchasing

D = dt.date
TS = dt.datetime(2024, 1, 1)


def _product(spark, rows):
    return spark.createDataFrame([(i, name, shop, day, count, 1.0, None) for i, name, shop, day, count in rows], schemas.PRODUCT)


def test_spellings_of_one_product(spark):
    names = ["Мёд", "Мед", "мед ", "Мёд", " МЁД", "Сыр  50%", "Сыр 50%", "сыр 50%", "Сыр, 50%", "б", "Б", None, "  ", "Й", "Й"]
    got = {r.product_name: (r["product"], r.stock_takes) for r in catalog.product_catalog(
        _product(spark, [(i, n, 1, D(2024, 1, 1), 1) for i, n in enumerate([*names, "Мед"])])).collect()}
    # tidy forms of honey: Мёд twice, Мед twice, мед and МЁД once; е comes before ё
    assert {got[n][0] for n in ("Мёд", "Мед", "мед ", "Мёд", " МЁД")} == {"Мед"} and got["Мед"] == ("Мед", 2)
    assert {got[n][0] for n in ("Сыр  50%", "Сыр 50%", "сыр 50%")} == {"Сыр 50%"} and got["Сыр, 50%"][0] == "Сыр, 50%"
    assert got["б"][0] == got["Б"][0] == "Б" and got["Й"][0] == "Й" and None not in got and "  " not in got


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_suggestions_compare_like_all_pairs(spark):
    rng = random.Random(1)

    def word():
        return "".join(rng.choices("абв🙂", k=rng.randrange(1, 7)))

    names = {*(word() for _ in range(60)), "Зелёный чай", "Хлеб «Белый»", "Е"}
    mart = spark.createDataFrame([(1, n, D(2024, 1, 1), 1, 1, 1) for n in [*names, None]], schemas.DM_REVIZION)
    lists = [",".join(word() for _ in range(rng.randrange(1, 4))) for _ in range(80)] + ["зеленыйчай, ,зеленыйчай", "Зелёный чай", "хлеб" * 900]
    requests = [(i, TS, t, "2024-01-01", "2024-02-01") for i, t in enumerate(lists)]
    requests += [requests[0], (900, TS, "абв", "2024-03-01", "2024-02-01")]
    want = set()
    asked = [{t for t in "".join(c for c in text if c not in ".!?'\" ").split(",") if t} for text in lists]
    for token in set().union(*asked) - names:
        near = {n: edits(token.lower(), "".join(c for c in n if c not in ".!?'\" ").lower()) for n in names}
        least = min(near.values())
        want |= {(token, n, d, sum(token in a for a in asked)) for n, d in near.items() if d == least <= 2}
    got = catalog.lookup_suggestions(mart, spark.createDataFrame(requests, schemas.LOOKUP_REQUESTS)).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want
    assert ("зеленыйчай", "Зелёный чай", 1, 1) in want


def test_orders_by_hand(spark):
    day = D(2024, 6, 30)
    product = _product(spark, [
        (1, "Хлеб", 1, D(2024, 6, 10), 10), (2, "хлеб", 1, D(2024, 6, 10), 20), (3, "Хлеб", 1, D(2024, 6, 20), 6), (4, "Хлеб", 1, D(2024, 7, 9), 99),
        (5, "Соль", 1, D(2024, 6, 1), 7), (6, "Чай", 2, D(2024, 6, 1), 5), (7, "Чай", 2, D(2024, 6, 4), 9),
        (8, "Сок", 2, D(2024, 6, 1), 10), (9, "Сок", 2, D(2024, 6, 8), 3), (10, None, 2, D(2024, 6, 8), 3), (11, "Сок", None, D(2024, 6, 8), 3)])
    deliv = spark.createDataFrame([
        (1, 1, 1, D(2024, 6, 10), 1.0, 5), (4, 1, 1, D(2024, 6, 19), 1.0, 1), (3, 1, 1, D(2024, 6, 20), 1.0, 2), (3, 1, 1, D(2024, 6, 30), 1.0, 3),
        (3, 1, 1, D(2024, 7, 1), 1.0, 50), (3, 1, 2, D(2024, 6, 15), 1.0, 50), (3, 2, 1, D(2024, 6, 15), 1.0, None)], schemas.PRODUCT_DELIV)
    got = {(r.shop_id, r["product"]): tuple(r)[2:] for r in purchasing.replenishment_plan(product, deliv, day, 14).collect()}
    assert got == {
        (1, "Хлеб"): (D(2024, 6, 20), 11, 3.0, 31),   # 30 + 6 - 6 in 10 days; 42 needed
        (1, "Соль"): (D(2024, 6, 1), 7, None, None),
        (2, "Чай"): (D(2024, 6, 4), 9, 0.0, 0),       # more than before without a delivery
        (2, "Сок"): (D(2024, 6, 8), 3, 1.0, 11)}      # 7 in 7 days: exactly 14 needed
    assert {r.order_qty for r in purchasing.replenishment_plan(product, deliv, day, 15).collect() if r["product"] == "Сок"} == {12}


def test_overspend_by_hand(spark):
    product = _product(spark, [(1, "Чай", 1, D(2024, 6, 1), 1), (2, "чай ", 2, None, None), (3, None, 1, D(2024, 6, 1), 1)])
    deliv = spark.createDataFrame([
        (1, 7, 1, D(2024, 6, 2), 1.1, 10), (2, 8, 9, D(2024, 6, 30), 1.0, 5), (1, 7, 1, D(2024, 7, 1), 2.0, 3), (2, 7, 1, D(2024, 6, 5), 1.0, 0),
        (3, 8, 1, D(2024, 6, 2), 0.1, 10), (9, 8, 1, D(2024, 6, 2), 0.1, 10), (1, 8, 1, D(2024, 6, 3), None, 10), (1, 8, 1, D(2024, 6, 4), 0.5, None)], schemas.PRODUCT_DELIV)
    got = sorted(map(tuple, purchasing.vendor_overspend(product, deliv).collect()))
    assert got == [(7, D(2024, 6, 1), 2, 10, 11.0, 1.0), (7, D(2024, 7, 1), 1, 3, 6.0, 0.0), (8, D(2024, 6, 1), 1, 5, 5.0, 0.0)]


def test_cost_of_stock_by_hand(spark):
    day = D(2024, 6, 10)
    product = _product(spark, [
        (1, "Чай", 1, day, 10), (2, "чай ", 1, D(2024, 6, 20), 4), (3, "Чай", 1, D(2024, 6, 20), 1), (4, "Чай", 1, D(2024, 6, 1), 5),
        (5, "Чай", 1, D(2024, 6, 25), 99), (6, "Чай", 1, None, 1), (7, "Сок", 1, day, 3), (8, "Соль", 1, day, 0), (9, None, 1, day, 3), (10, "Мёд", None, day, 3)])
    deliv = spark.createDataFrame([
        (1, 1, 1, day, 5.0, 6), (4, 1, 1, D(2024, 6, 2), 4.0, 8), (6, 1, 1, D(2024, 6, 20), 1.0, 1), (1, 2, 1, D(2024, 6, 20), 4.0, 2),
        (1, 1, 2, day, 5.0, 6), (1, 3, 1, day, None, 6), (1, 4, 1, day, 9.0, 0), (8, 4, 1, day, 9.0, 2), (9, 4, 1, day, 9.0, 2)], schemas.PRODUCT_DELIV)
    got = {(r["product"], r.revizion_date.day): (r.units, r.costed_units, r.cost) for r in purchasing.stock_at_cost(product, deliv).collect()}
    assert got == {("Чай", 1): (5, 0, 0.0), ("Чай", 10): (10, 10, 46.0),   # 6 at 5, 4 at 4
                   ("Чай", 20): (5, 5, 19.0),                               # 3 at an average of 3, 2 at 5
                   ("Чай", 25): (99, 17, 71.0), ("Сок", 10): (3, 0, 0.0), ("Соль", 10): (0, 0, 0.0)}
