"""Near-duplicate embeddings: exact cosine links by a tiled comparison along principal axes.

1. Equal vectors form a class, which goes on as one with its number of copies.
2. All vectors are turned to the principal axes of the whole table, which changes no cosine but
   puts most of each vector's length into the leading dimensions.
3. Classes are sorted by their first component and cut into blocks of equal size.  Two vectors
   with a cosine of t are at most sqrt(2 - 2t) apart, so blocks that are farther apart on the
   first axis never meet.
4. Each pair of near blocks is one task's work.  It multiplies tiles of both, leading dimensions
   first.  What the other dimensions can still add is at most the product of the lengths that
   both vectors have left there.  Once this bound is below the threshold for all of a vector's
   pairs, the vector leaves the tile, and an empty tile ends early.
5. Tasks return each class's number of links and no more links than it takes to connect what is
   linked.  Large groups of near copies are thus counted in full but never listed in pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.frames import corpus_table, written
from tillroll.operators.ids import assign_ids

#: Classes in a block, and in the side of a tile.
BLOCK, TILE = 8_192, 1_024
#: Leading dimensions that a tile multiplies first; each later step doubles them.
FIRST = 16
#: Rounding of a sum of products stays well below this; closer calls are decided on the vectors as given.
_SLACK = 1e-9


def vector_classes(vectors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(vec_id, key) for every row, and (class_id, key, copies, v) for every different vector.

    Rows without id, and vectors that are null, empty, all zero or hold a null or non-finite
    component, have no key.  Shorter vectors are filled up with zeros.
    """
    usable = (F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf)))
              & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull())
    dims = vectors.agg(F.max(F.size("embedding"))).first()[0] or 0
    v = F.col("embedding").cast("array<double>")
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.when(usable, F.concat(
        v, F.array_repeat(F.lit(0.0), F.greatest(F.lit(0), F.lit(dims) - F.size("embedding"))))).alias("v"))
    # two independent 64-bit hashes stand for the vector where rows find their class again
    keyed = written(rows.withColumn("key", F.when(
        F.col("v").isNotNull(), F.struct(F.xxhash64("v").alias("x"), F.xxhash64(F.lit("again"), "v").alias("y")))), "vectors")
    classes = keyed.where(F.col("key").isNotNull()).groupBy("key").agg(
        F.min("vec_id").alias("class_id"), F.count_distinct("vec_id").alias("copies"), F.first("v").alias("v"))
    return keyed.select("vec_id", "key"), written(classes, "classes")


def unit_rows(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """The vectors of an Arrow list column, each scaled to length 1."""
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    rows = np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in chunks]).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def principal_axes(classes: DataFrame) -> np.ndarray:
    """Orthogonal axes (columns), longest first; tasks add up products, so only dims x dims numbers are collected."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            if batch.num_rows:
                rows = unit_rows(batch.column(0))
                total = total + rows.T @ rows
        flat = np.ravel(total) if np.ndim(total) else np.empty(0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat)], ["place", "product"])

    sums = classes.select("v").mapInArrow(products, "place long, product double").groupBy("place").agg(F.sum("product")).collect()
    flat = np.array([value for _, value in sorted(sums)])
    size = math.isqrt(len(flat))
    return np.linalg.eigh(flat.reshape(size, size))[1][:, ::-1].copy()


def in_blocks(classes: DataFrame, axes: np.ndarray) -> DataFrame:
    """``classes`` with ``lead``, the component on the first axis, and ``block``, in the order of ``lead``."""

    def lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield batch.append_column("lead", pa.array(unit_rows(batch.column(2)) @ axes[:, 0]))

    led = classes.select("class_id", "copies", "v").mapInArrow(lead, "class_id long, copies long, v array<double>, lead double")
    placed = assign_ids(led, ["lead", "class_id"], id_col="place")
    return placed.withColumn("block", F.floor((F.col("place") - 1) / BLOCK)).drop("place")


def cells(blocks: DataFrame, threshold: float) -> DataFrame:
    """Rows of ``blocks`` once for each cell (low, high), a pair of blocks that may hold links."""
    reach = math.sqrt(max(0.0, 2 - 2 * threshold)) + _SLACK
    ends = written(blocks.groupBy("block").agg(F.min("lead").alias("least"), F.max("lead").alias("most")), "ends")
    last = ends.agg(F.max("block")).first()[0]
    # the blocks are in order, so only the gap between the lower one's end and the higher one's start counts
    pairs = (ends.select(F.col("block").alias("low"), "most", F.explode(F.sequence("block", F.lit(last))).alias("high"))
             .join(ends.select(F.col("block").alias("high"), "least"), "high").where(F.col("least") - F.col("most") <= reach))
    met = (pairs.select("low", "high", F.explode(F.array_distinct(F.array("low", "high"))).alias("block"))
           .groupBy("block").agg(F.collect_list(F.struct("low", "high")).alias("cells")))
    return blocks.join(met, "block").select("class_id", "copies", "v", "block", F.explode("cells").alias("cell")).select(
        "class_id", "copies", "v", "block", "cell.*")


def links_of_tile(left: np.ndarray, right: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(rows, columns, linked): positions with a link, and which of them are linked; unit vectors on principal axes."""
    rows, columns = np.arange(len(left)), np.arange(len(right))
    product = np.zeros((len(left), len(right)))
    start, dims = 0, left.shape[1]
    while start < dims:
        end = min(dims, max(FIRST, 2 * start))
        product += left[rows, start:end] @ right[columns, start:end].T
        rest = np.outer(np.linalg.norm(left[rows, end:], axis=1), np.linalg.norm(right[columns, end:], axis=1))
        possible = product + rest >= threshold - _SLACK
        some_row, some_column = possible.any(axis=1), possible.any(axis=0)
        rows, columns, product = rows[some_row], columns[some_column], product[np.ix_(some_row, some_column)]
        start = end if len(rows) else dims
    return rows, columns, product


def connecting_links(linked: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links (rows, columns) that connect all that the matrix ``linked`` connects, fewer than it has rows and columns."""
    new_rows, new_columns = linked.any(axis=1), linked.any(axis=0)
    while new_rows.any():
        rows = np.array([new_rows.argmax()])
        new_rows[rows] = False
        while len(rows):
            columns = np.flatnonzero(linked[rows].any(axis=0) & new_columns)
            new_columns[columns] = False
            yield rows[linked[np.ix_(rows, columns)].argmax(axis=0)], columns
            reached = np.flatnonzero(linked[:, columns].any(axis=1) & new_rows)
            new_rows[reached] = False
            yield reached, columns[linked[np.ix_(reached, columns)].argmax(axis=1)] if len(reached) else reached
            rows = reached


def near_vectors(vectors: DataFrame, threshold: float = 0.95) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of ``vectors`` (vec_id, embedding).

    Vectors with a cosine of at least ``threshold`` (above 0) are linked.  ``n_links`` counts the
    other ids linked directly, ``component_id`` is the least id that links reach, and the vector
    with that id is kept.  Vectors that are null, zero or hold null or non-finite components are linked with nothing.
    Rows without id are kept and have no component.  A repeated row counts once and shares its
    result.  Other columns are ignored; an empty table gives an empty one.
    """
    rows, classes = vector_classes(vectors)
    if classes.isEmpty():
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    axes = principal_axes(classes)

    def compare(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by([("block", "ascending"), ("class_id", "ascending")])
        ids, copies, block = (cell.column(c).to_numpy() for c in ("class_id", "copies", "block"))
        given = unit_rows(cell.column("v"))
        turned = given @ axes
        split = int(np.searchsorted(block, block[0], "right"))
        alone = cell.column("low")[0] == cell.column("high")[0]
        counts, found = np.zeros(len(ids), np.int64), []
        for i in range(0, len(ids) if alone else split, TILE):
            for j in range(i if alone else split, len(ids), TILE):
                left, right = slice(i, i + TILE if alone else min(i + TILE, split)), slice(j, j + TILE)
                a, b, product = links_of_tile(turned[left], turned[right], threshold)
                if not len(a):
                    continue
                a, b = a + i, b + j
                linked = product >= threshold
                for x, y in np.argwhere(np.abs(product - threshold) <= _SLACK):
                    linked[x, y] = given[a[x]] @ given[b[y]] >= threshold
                linked &= a[:, None] != b
                counts[a] += linked @ copies[b]
                if i != j:
                    counts[b] += copies[a] @ linked
                found += [(a[x], b[y]) for x, y in connecting_links(linked)]
        links = np.concatenate([np.stack(pair) for pair in found], axis=1) if found else np.empty((2, 0), np.int64)
        counted = np.flatnonzero(counts)
        return pa.table({
            "a": np.concatenate([ids[counted], ids[links[0]]]),
            "b": pa.array(np.concatenate([ids[counted], ids[links[1]]])),
            "n": np.concatenate([counts[counted], np.zeros(links.shape[1], np.int64)])})

    found = written(cells(in_blocks(classes, axes), threshold).groupBy("low", "high").applyInArrow(compare, "a long, b long, n long"), "links")
    others = found.groupBy(F.col("a").alias("linked_id")).agg(F.sum("n").alias("others"))
    groups = connected_components(found.where("a != b").select("a", "b"))
    named = (classes.select("key", "class_id", "copies").join(others, F.col("class_id") == F.col("linked_id"), "left")
             .join(groups, F.col("class_id") == F.col("node"), "left")
             .select(F.col("key").alias("of"), (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("links"),
                     F.coalesce("component", "class_id").alias("component")))
    component = F.coalesce("component", "vec_id")
    return rows.join(named, F.col("key") == F.col("of"), "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))


def run_near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.95 or more, labels ignored."""
    return near_vectors(corpus_table(spark, folder, "embeddings"))
