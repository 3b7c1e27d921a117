"""Near-duplicate documents: MinHash bands find candidates, full shingle sets confirm them.

1. Each whole text becomes its set of hashed word shingles, a signature of many universal hash
   minima and one hash for each band of the signature.
2. Texts with equal sets form a class, which goes on as one; copies never meet as pairs.
3. Classes that share a band are linked to the least of them.  The components of these links are
   the groups within which similar texts can lie.
4. Groups are cut into blocks, each compared in a task of its own.  There, signatures rule out
   most pairs, full sets decide on the rest, and only links that join something new are
   returned, fewer than the block has texts.  A few pivots of a large group visit all of its
   blocks, which connects near copies in linear time.  What is then still apart meets again within
   the bands that it shares, or all at once where that means fewer pairs.  So unlike texts that
   chance bands chain together cost no more than these bands.
5. The components of the confirmed links are the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.frames import corpus_table, unused, written

#: Bands and hashes in each.  Texts with a similarity of 0.8 share no band in 1 of 10,000 cases,
#: those with 0.85 in less than 1 of a million; texts below 0.3 meet in less than 1 of 100.
BANDS, ROWS = 40, 7
#: Texts in a block at most, about.
BLOCK = 512
#: Members of a large group, about, that are compared with all others of it at once.
PIVOTS = 16
#: Cells that are broadcast at most, about 50 bytes each.
FEW = 200_000

_random = np.random.default_rng(5)
_FACTORS = _random.integers(0, 2 ** 64, BANDS * ROWS, np.uint64) | np.uint64(1)
_SHIFTS = _random.integers(0, 2 ** 64, BANDS * ROWS, np.uint64)
_MIX = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Likeness:
    """Shingles of ``words`` words; texts are alike if they share ``percent`` of 100 or more."""

    words: int = 5
    percent: int = 80


def shingles(text: str | None, words: int) -> np.ndarray:
    """The sorted distinct hashes of a text's word shingles; A-Z count as lower case.

    A text with fewer words is one shingle, one without words has none.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    width = min(words, len(found))
    joined = np.full(len(found) - width + 1, width, np.uint64)
    for i in range(width):
        joined = (joined ^ (joined >> np.uint64(29))) * _MIX + hashes[i:i + len(joined)]
    return np.unique(joined ^ (joined >> np.uint64(32)))


def signature(hashes: np.ndarray) -> np.ndarray:
    """For each universal hash function, its least value over the set (upper 32 bits)."""
    least = np.full(len(_FACTORS), 2 ** 64 - 1, np.uint64)
    for start in range(0, len(hashes), 1024):
        values = _FACTORS[:, None] * hashes[None, start:start + 1024] + _SHIFTS[:, None]
        np.minimum(least, values.min(axis=1), out=least)
    return (least >> np.uint64(32)).astype(np.uint32)


def band_hashes(minima: np.ndarray) -> list[int]:
    """One signed 64-bit hash for each band, different between bands."""
    return [xxhash.xxh3_64_intdigest(band.tobytes(), seed=i) - 2 ** 63 for i, band in enumerate(minima.reshape(BANDS, ROWS))]


def sketches(docs: DataFrame, words: int) -> DataFrame:
    """(doc_id, n_shingles, set_key, bands) for every row; empty sets and rows without id have no key."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                ids, texts = (c.to_pylist() for c in batch.slice(start, 256).columns)
                sets = [shingles(t, words) for t in texts]
                used = [i is not None and len(s) > 0 for i, s in zip(ids, sets)]
                yield pa.RecordBatch.from_arrays([
                    pa.array(ids, pa.int64()), pa.array(map(len, sets), pa.int64()),
                    pa.array([xxhash.xxh3_128_digest(s.tobytes()) if u else None for s, u in zip(sets, used)], pa.binary()),
                    pa.array([band_hashes(signature(s)) if u else None for s, u in zip(sets, used)], pa.list_(pa.int64())),
                ], ["doc_id", "n_shingles", "set_key", "bands"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sketch, "doc_id long, n_shingles long, set_key binary, bands array<long>")


def candidate_groups(classes: DataFrame) -> DataFrame:
    """(node, component): the classes that a chain of shared bands connects."""
    banded = classes.select("class_id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("class_id").alias("least"), F.max("class_id").alias("most")).where("least < most")
    return connected_components(banded.join(shared, "band").select(F.col("class_id").alias("a"), F.col("least").alias("b")))


def linked(sets: list[np.ndarray], sides: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links (positions) that connect all alike sets; ``sides`` tells which block each is from.

    Sets of one block meet here only if it is the only block.
    """
    minima = np.stack([signature(s) for s in sets])
    sizes = np.array([len(s) for s in sets])
    across = sides.min() != sides.max()
    parent = list(range(len(sets)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    # five standard errors below the wanted similarity
    share = percent / 100
    least = share - 5 * np.sqrt(share * (1 - share) / minima.shape[1])
    links = []
    for i in range(1, len(sets)):
        others = np.flatnonzero(sides[:i] != sides[i]) if across else np.arange(i)
        agree = (minima[others] == minima[i]).mean(axis=1)
        for j in others[np.argsort(-agree, kind="stable")][:np.count_nonzero(agree >= least)]:
            if root(i) == root(j) or 100 * min(sizes[i], sizes[j]) < percent * max(sizes[i], sizes[j]):
                continue
            both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * both >= percent * (sizes[i] + sizes[j] - both):
                parent[root(i)] = root(j)
                links.append((i, int(j)))
    return links


def compared(docs: DataFrame, places: DataFrame, likeness: Likeness) -> DataFrame:
    """(a, b): links between alike classes that share a cell, enough to connect all that are linked.

    ``places`` has node and its cells.  A cell is a pair of blocks to compare, ``low`` and ``high``,
    of one ``team``; ``first`` tells whether the node is in the first of the two.
    """
    kind = "array<struct<team:bigint,low:string,high:string,first:boolean>>"

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                sets = [shingles(t, likeness.words).tobytes() for t in part.column(2).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns[:2], pa.array(sets, pa.binary())], ["node", "cells", "hashes"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    # few cells go to the texts; hashing more of them spares sorting the texts
    cells = places.agg(F.sum(F.size("cells"))).first()[0] or 0
    places = F.broadcast(places) if cells <= FEW else places.hint("shuffle_hash")
    found = texts.join(places, F.col("doc_id") == F.col("node")).select("node", "cells", "text").mapInArrow(
        hashed, f"node long, cells {kind}, hashes binary")

    def compare(cell: pd.DataFrame) -> pd.DataFrame:
        cell = cell.drop_duplicates("node")
        sets = [np.frombuffer(h, np.uint64) for h in cell["hashes"]]
        nodes = cell["node"].to_numpy()
        links = linked(sets, cell["first"].to_numpy(), likeness.percent) if len(sets) > 1 else []
        return pd.DataFrame({"a": [nodes[i] for i, _ in links], "b": [nodes[j] for _, j in links]}, dtype="int64")

    return (found.select("node", F.explode("cells").alias("cell"), "hashes").select("node", "cell.*", "hashes")
            .groupBy("team", "low", "high").applyInPandas(compare, "a long, b long"))


def blocks_with_pivots(groups: DataFrame) -> DataFrame:
    """The places of a first comparison: every block with itself and with its group's pivots.

    Pivots are about ``PIVOTS`` members of each group of several blocks.  Blocks of near copies are
    connected through them, at a cost in proportion to the group.
    """
    sizes = groups.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("long").alias("blocks"))
    blocks = F.col("blocks")
    own = F.pmod(F.xxhash64("node"), blocks)
    pivot = (blocks > 1) & (F.pmod(F.xxhash64(F.lit("pivot"), "node"), blocks * max(1, BLOCK // PIVOTS)) == 0)
    met = F.when(pivot, F.sequence(F.lit(0).cast("long"), blocks - 1)).otherwise(F.array(own))
    cells = F.transform(met, lambda n: F.struct(
        F.col("component").alias("team"), n.cast("string").alias("low"), n.cast("string").alias("high"), F.lit(True).alias("first")))
    return groups.join(sizes, "component").select("component", "node", "blocks", cells.alias("cells"))


def teams_still_apart(classes: DataFrame, places: DataFrame, links: DataFrame) -> DataFrame:
    """(team, node, piece): who must meet again, as ``links`` leave groups of ``places`` in several pieces.

    A team is all that share a band, unless the bands of a group hold more pairs than the whole
    group; then the group is one team.  Of several bands that the same texts share, one is enough.
    """
    pieces = connected_components(links).toDF("member", "piece")
    named = written(places.join(pieces, F.col("node") == F.col("member"), "left")
                    .select("component", "node", F.coalesce("piece", "node").alias("piece")), "pieces")
    banded = classes.join(named, F.col("class_id") == F.col("node")).select("component", F.explode("bands").alias("team"), "node", "piece")
    pairs = F.pow(F.count(F.lit(1)), F.lit(2))
    shared = banded.groupBy("component", "team").agg(
        F.min("piece").alias("least"), F.max("piece").alias("most"), pairs.alias("pairs"), F.bit_xor(F.xxhash64("node")).alias("members"),
        F.bit_xor(F.xxhash64(F.lit("again"), "node")).alias("members_again")).where("least < most")
    bands = written(shared.groupBy("component", "members", "members_again").agg(F.min("team").alias("team"), F.first("pairs").alias("pairs")), "bands")
    costs = bands.groupBy("component").agg(F.sum("pairs").alias("by_band")).join(
        named.groupBy("component").agg(pairs.alias("at_once")), "component")
    by_band = bands.join(costs.where("by_band < at_once"), "component", "left_semi").select("team")
    at_once = named.join(costs.where("by_band >= at_once"), "component", "left_semi")
    return banded.join(by_band, "team").select("team", "node", "piece").union(at_once.select("component", "node", "piece"))


def blocks_of_teams(members: DataFrame) -> DataFrame:
    """The places of a second comparison, within each team of ``members`` (team, node, piece).

    A piece as large as a block has blocks of its own, which don't meet each other again; smaller
    pieces share blocks.  All other blocks of a team meet in pairs.
    """
    sizes = members.groupBy("team", "piece").agg(F.count(F.lit(1)).alias("size"))
    owners = sizes.withColumn("owner", F.when(F.col("size") >= BLOCK, F.col("piece").cast("string")).otherwise("small"))
    counts = owners.groupBy("team", "owner").agg(F.ceil(F.sum("size") / BLOCK).cast("long").alias("blocks"))
    blocks = counts.select("team", "owner", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("n")).select(
        "team", "owner", F.concat_ws("/", "owner", F.col("n").cast("string")).alias("block"))
    # pairs of blocks, not of documents
    pairs = (blocks.toDF("team", "low_owner", "low").join(blocks.toDF("team", "high_owner", "high"), "team")
             .where((F.col("low") <= F.col("high")) & ((F.col("low_owner") != F.col("high_owner")) | (F.col("low_owner") == "small"))))
    cell = F.struct("team", "low", "high", (F.col("block") == F.col("low")).alias("first"))
    cells = (pairs.withColumn("block", F.explode(F.array_distinct(F.array("low", "high"))))
             .groupBy("team", "block").agg(F.collect_list(cell).alias("cells")))
    block = F.concat_ws("/", "owner", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("string"))
    return (members.join(owners.select("team", "piece", "owner"), ["team", "piece"]).join(counts, ["team", "owner"])
            .withColumn("block", block).join(cells, ["team", "block"])
            .groupBy("node").agg(F.flatten(F.collect_list("cells")).alias("cells")))


def confirmed_links(docs: DataFrame, classes: DataFrame, groups: DataFrame, likeness: Likeness) -> DataFrame:
    """(a, b): links between alike classes, enough to connect all that are linked."""
    places = written(blocks_with_pivots(groups), "places")
    links = written(compared(docs, places, likeness), "links")
    large = places.where(F.col("blocks") > 1)
    if large.isEmpty():
        return links
    apart = written(teams_still_apart(classes, large, links), "teams")
    return links if apart.isEmpty() else links.union(compared(docs, written(blocks_of_teams(apart), "places"), likeness))


def near_duplicates(docs: DataFrame, likeness: Likeness = Likeness()) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row of ``docs`` (doc_id, text).

    ``component_id`` is the least doc_id that links reach, and the document with that id is kept.
    Texts without words are linked with nothing.  Rows without an id are kept and have no
    component.  Rows that repeat an id with the same text share one result.
    """
    sketched = written(sketches(docs, likeness.words), "sketches")
    classes = written(sketched.where(F.col("set_key").isNotNull()).groupBy("set_key").agg(
        F.min("doc_id").alias("class_id"), F.first("bands").alias("bands")), "classes")
    groups = written(candidate_groups(classes), "groups")
    found = connected_components(confirmed_links(docs, classes, groups, likeness))
    named = (classes.select("set_key", "class_id").join(found, F.col("class_id") == F.col("node"), "left")
             .select(F.col("set_key").alias("key"), F.coalesce("component", "class_id").alias("component")))
    joined = sketched.drop("bands").join(named, F.col("set_key") == F.col("key"), "left")
    component = F.coalesce("component", "doc_id")
    return joined.select("doc_id", "n_shingles", component.alias("component_id"),
                         F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def without_near_duplicates(docs: DataFrame, likeness: Likeness = Likeness()) -> DataFrame:
    """The rows of ``docs`` but for all documents of each group that are not the one kept."""
    gone = near_duplicates(docs, likeness).where(~F.col("kept")).select("doc_id").distinct()
    key = unused(docs, "gone_id")
    return docs.join(gone.toDF(key).hint("shuffle_hash"), docs["doc_id"] == F.col(key), "left_anti")


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return near_duplicates(corpus_table(spark, folder, "documents"), Likeness(words=3, percent=85))
