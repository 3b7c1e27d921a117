import random

import pytest

from tillroll.operators.sequences import inherit_from_smaller, resolve_chains


@pytest.mark.parametrize("size,ranges,shape", [(90, None, "any"), (90, 1, "any"), (90, 5, "any"), (300, 7, "any"), (90, 6, "up"), (90, 6, "down"), (1, 3, "any"), (0, 3, "any")])
def test_values_from_smaller_ranks_match_a_scan(spark, size, ranges, shape):
    rnd = random.Random(size + (ranges or 0))
    rank = {"any": lambda i: rnd.randint(0, size // 3), "up": lambda i: i, "down": lambda i: -i}[shape]
    # few events have values, so that most chains cross ranges; large ones would suffer from floats
    rows = [(i, rank(i), (1 << 60) + i if rnd.random() < 0.08 else None, rnd.random() < 0.5 if rnd.random() < 0.2 else None) for i in range(size)]
    want = {}
    for i, r, *own in rows:
        base = next((j for j in range(i - 1, -1, -1) if rows[j][1] < r), None)
        want[i] = tuple(want[base][k] if v is None and base is not None else v for k, v in enumerate(own))
    rnd.shuffle(rows)
    df = spark.createDataFrame(rows, "k long, r long, a long, b boolean")
    got = inherit_from_smaller(df, ["k"], "r", ["a", "b"], ["k"], ranges)
    assert {r.k: (r.a, r.b) for r in got.collect()} == want and got.count() == size


def test_resolve_chain(spark):
    rows = [(1, None, True, 10), (2, 1, False, None), (3, 2, True, 30), (4, 3, False, None),
            (5, 4, False, None), (6, 99, False, None), (7, 5, False, None)]
    df = spark.createDataFrame(rows, "n long, p long, h boolean, v long")
    got = {r.n: r.val for r in resolve_chains(df, "n", "p", {"val": ("h", "v")}).collect()}
    assert got == {1: 10, 2: 10, 3: 30, 4: 30, 5: 30, 6: None, 7: 30}


def test_resolve_chains_matches_walk(spark):
    rnd = random.Random(5)
    rows = []
    for n in range(1, 120):
        parent = rnd.randint(0, n - 1) if n > 1 and rnd.random() < 0.95 else None
        if rnd.random() < 0.03:
            parent = 999  # a parent that does not exist
        ha, hb = rnd.random() < 0.2, rnd.random() < 0.1
        # a value may be set to NULL, which still stops the search
        rows.append((n, parent, ha, rnd.randint(0, 9), hb, None if rnd.random() < 0.3 else n))
    by_node = {r[0]: r for r in rows}

    def walk(n, has_i, val_i):
        while n in by_node:
            r = by_node[n]
            if r[has_i]:
                return r[val_i]
            n = r[1]
        return None

    df = spark.createDataFrame(rows, "n long, p long, ha boolean, a long, hb boolean, b long")
    got = {r.n: (r.x, r.y) for r in resolve_chains(df, "n", "p", {"x": ("ha", "a"), "y": ("hb", "b")}).collect()}
    assert got == {n: (walk(n, 2, 3), walk(n, 4, 5)) for n in by_node}
