"""Small hand-made tables with known answers (invented values)."""

import datetime as dt

from tillroll import schemas

D = dt.date

PRODUCT_ROWS = [
    (1, "Помидоры", 1, D(2023, 1, 10), 10, 2.5, None),
    (2, "Помидоры", 1, D(2023, 1, 20), 4, 3.0, None),
    (3, "Помидоры", 1, D(2023, 2, 5), 6, 3.0, None),
    (4, "Креветки", 1, D(2023, 1, 10), 5, 0.5, None),
    (5, "Зелёный чай", 2, D(2023, 1, 15), 7, 0.5, None),
    (6, "Креветки", 2, D(2023, 1, 15), 3, 9.0, None),
    (7, "Креветки", 2, D(2023, 2, 15), 8, 9.0, None),
]

DELIV_ROWS = [
    (1, 1, 1, D(2023, 1, 2), 4.5, 6),
    (1, 1, 1, D(2023, 1, 10), 1.2, 3),
    (1, 2, 1, D(2023, 1, 15), 9.0, 2),
    (2, 1, 1, D(2023, 1, 20), 1.5, 5),
    (2, 2, 1, D(2023, 2, 5), 2.0, 1),
    (4, 1, 1, D(2023, 1, 9), 2.7, 8),
    (5, 2, 2, D(2023, 1, 1), 0.4, 1),
    (6, 1, 1, D(2023, 1, 1), 5.0, 9),
]


def product(spark, rows=PRODUCT_ROWS):
    return spark.createDataFrame(rows, schemas.PRODUCT)


def deliv(spark, rows=DELIV_ROWS):
    return spark.createDataFrame(rows, schemas.PRODUCT_DELIV)
