"""Exact top-k search by inner product with Fagin's threshold algorithm.

Every dimension of a block of vectors has a list of the rows sorted by that component.  A search
reads all lists from both ends at once (the high end serves positive query components, the low
end negative ones) and scores each row when it first turns up.  A row that has not turned up in
any list can score at most the sum of what the lists hold at the present depth.
Once this bound is below the k-th best score, no other row can enter the result.

Rows are dealt into blocks by a hash of their id, and so are the queries; each task searches one
block for one set of queries, so no task grows with the table.  The best k of every block then
compete per query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.frames import corpus_table, written

#: Integers up to this size are exact as doubles.
_EXACT = 2.0 ** 53
_SCHEMA = "query_id long, vec_id long, score long"


def whole_components(vectors: DataFrame) -> DataFrame:
    """(vec_id, v): one vector for each id, its components turned into ``floor(256 * x)``.

    Vectors that are null or hold a null or non-finite component are left out, as are rows
    without an id.  Of several vectors with one id, the first in array order counts.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf)))
    one = vectors.where(F.col("vec_id").isNotNull() & usable).groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.min(F.col("embedding").cast("array<double>")).alias("v"))
    return one.withColumn("v", F.transform("v", lambda x: F.floor(x * 256).cast("double")))


def inner_products(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact integer inner products (queries x rows); those beyond 64 bits stay at the nearest long."""
    if rows.size and np.abs(rows).max() * np.abs(queries).max() * rows.shape[1] >= _EXACT:
        whole = np.array([[int(x) for x in row] for row in rows], object)
        exact = np.array([[int(x) for x in query] for query in queries], object) @ whole.T
        return np.clip(exact, -2 ** 63, 2 ** 63 - 1).astype(np.int64)
    return (queries @ rows.T).astype(np.int64)


class SortedLists:
    """A block of vectors with one sorted list for each dimension, read from both ends.

    Which rows have turned up by some depth is then the same for every query, so rows are kept in
    the order in which they turn up and many queries are scored by one matrix product.
    """

    def __init__(self, ids: np.ndarray, rows: np.ndarray):
        size = len(ids)
        order = np.argsort(rows, axis=0, kind="stable")
        self.lists = np.take_along_axis(rows, order, axis=0)
        place = np.empty_like(order)
        np.put_along_axis(place, order, np.arange(size)[:, None], axis=0)
        turned_up = np.minimum(place, size - 1 - place).min(axis=1, initial=size)
        by_turn = np.argsort(turned_up, kind="stable")
        self.ids, self.rows, self.turned_up = ids[by_turn], rows[by_turn], turned_up[by_turn]

    def top(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(query id, ids, scores) of each query's ``k`` best rows but its own; ties go to smaller ids."""
        size, dims = self.rows.shape
        open_ids, open_queries = query_ids, queries
        found = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(query_ids)
        start, depth = 0, 4 * k
        while len(open_ids):
            end = size if dims == 0 or 2 * depth >= size else int(np.searchsorted(self.turned_up, depth))
            scores = inner_products(open_queries, self.rows[start:end])
            found = [self._better(self.ids[start:end], new, own, old, k) for new, own, old in zip(scores, open_ids, found)]
            if end == size:
                done = np.ones(len(open_ids), bool)
            else:  # a row not yet met lies between the two ends of every list
                bound = np.maximum(open_queries * self.lists[depth - 1], open_queries * self.lists[size - depth]).sum(axis=1)
                done = np.array([len(s) == k and b < s[-1] for b, (_, s) in zip(bound, found)])
            for i in np.flatnonzero(done):
                yield int(open_ids[i]), *found[i]
            found = [f for f, over in zip(found, done) if not over]
            open_ids, open_queries = open_ids[~done], open_queries[~done]
            start, depth = end, 2 * depth

    @staticmethod
    def _better(ids: np.ndarray, scores: np.ndarray, own: int, old: tuple, k: int) -> tuple[np.ndarray, np.ndarray]:
        if len(scores) > k + 1:  # one more than k, as the query's own row may be among them
            near = np.flatnonzero(scores >= np.partition(scores, -k - 1)[-k - 1])
            ids, scores = ids[near], scores[near]
        other = ids != own
        ids, scores = np.concatenate([old[0], ids[other]]), np.concatenate([old[1], scores[other]])
        best = np.lexsort((ids, ~scores))[:k]
        return ids[best], scores[best]


def top_k(vectors: DataFrame, queries: DataFrame, k: int, block: int = 16_384, query_block: int = 2_048) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each row of ``queries``.

    Both hold (vec_id, v) as ``whole_components`` gives them.  Returns query_id, rank (from 1),
    vec_id and score; a query has fewer rows when fewer others exist, and an empty table gives
    none.  A query's own id never answers it.  Only vectors of equal length are compared.
    """
    blocks = max(1, math.ceil(vectors.count() / block))
    query_blocks = max(1, math.ceil(queries.count() / query_block))

    def cells(df: DataFrame, own: str, own_count: int, other: str, other_count: int) -> DataFrame:
        return df.select(
            "vec_id", "v", F.size("v").alias("dims"),
            F.pmod(F.xxhash64("vec_id"), F.lit(own_count)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.lit(other_count - 1))).alias(other))

    def search(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(rows) and len(asked):
            lists = SortedLists(rows["vec_id"].to_numpy(), np.stack(rows["v"].to_numpy()))
            own, components = asked["vec_id"].to_numpy(), np.stack(asked["v"].to_numpy())
            for start in range(0, len(own), 256):
                for query, ids, scores in lists.top(own[start:start + 256], components[start:start + 256], k):
                    out.append(pd.DataFrame({"query_id": query, "vec_id": ids, "score": scores}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    cell = ["dims", "b", "q"]
    near = (cells(vectors, "b", blocks, "q", query_blocks).groupBy(*cell)
            .cogroup(cells(queries, "q", query_blocks, "b", blocks).groupBy(*cell))
            .applyInPandas(search, _SCHEMA))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def run_nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all vectors."""
    vectors = written(whole_components(corpus_table(spark, folder, "embeddings")), "vectors")
    return top_k(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5)
