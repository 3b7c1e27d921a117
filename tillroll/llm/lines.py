"""Removing lines that many documents share.

Every line long enough becomes a row of hash, document and position.  The rows are
range-partitioned and sorted by all three, larger documents first, so each task streams through
its range and meets the first document of every line before the others.  As the document is part
of the range, even a line that a third of all documents hold is spread over many tasks; for the
few lines that cross from one range into the next, the ranges' ends are compared first.

The result is one compressed bitmap of kept lines for each document that loses any, not text.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.frames import corpus_table, unused
from tillroll.session import ensure_checkpoint_dir

#: Lines of fewer code points always stay, as do lines in fewer documents.
LEAST_LENGTH, LEAST_DOCUMENTS = 20, 3
_BLANKS = " \t\n\x0b\x0c\r"


def line_key(line: str) -> bytes:
    """The line without blanks at its ends and with A-Z in lower case, as UTF-8."""
    return line.strip(_BLANKS).encode().lower()


def line_rows(docs: DataFrame, least_length: int) -> DataFrame:
    """A row for every line of ``docs`` (doc_id, version, text) whose key is long enough."""

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                found: list[tuple] = []
                part = batch.slice(start, 256)
                for doc_id, version, text in zip(*(column.to_pylist() for column in part.columns)):
                    split = (text or "").split("\n")
                    for position, line in enumerate(split):
                        if len(line) >= least_length and len(line.strip(_BLANKS)) >= least_length:
                            key = xxhash.xxh3_128_intdigest(line_key(line))
                            found.append(((key >> 64) - 2 ** 63, (key & 2 ** 64 - 1) - 2 ** 63, doc_id, version, position, len(split)))
                columns = list(zip(*found)) or [()] * 6
                kinds = [pa.int64()] * 4 + [pa.int32()] * 2
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                                 ["high", "low", "doc_id", "version", "position", "n_lines"])

    return docs.mapInArrow(lines, "high long, low long, doc_id long, version long, position int, n_lines int")


def _documents_by_line(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, int | None, list]]:
    """(line, document, rows) of sorted rows; a document's rows of one line come together."""
    now, rows = None, []
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            if row[:3] != now:
                if rows:
                    yield now[:2], now[2], rows
                now, rows = row[:3], []
            rows.append(row[2:])
    if rows:
        yield now[:2], now[2], rows


def _range_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For the first and the last line of a range: its documents there, their number, the first and the last."""
    ends: list[list] = []
    for line, doc_id, _ in _documents_by_line(batches):
        if ends and ends[-1][0] == line:
            ends[-1][1] += 1
            ends[-1][3] = doc_id
        else:
            del ends[1:]
            ends.append([line, 1, doc_id, doc_id])
    yield pa.RecordBatch.from_arrays(
        [pa.array([e[0][0] for e in ends], pa.int64()), pa.array([e[0][1] for e in ends], pa.int64()),
         *(pa.array([e[i] for e in ends], pa.int64()) for i in (1, 2, 3))], ["high", "low", "n", "first", "last"])


def lines_across_ranges(ends: list) -> dict[tuple, tuple[int | None, int]]:
    """(first document, number of documents) of each line that more than one range holds."""
    by_line: dict[tuple, list] = {}
    for end in ends:
        by_line.setdefault((end["high"], end["low"]), []).append(end)
    across = {}
    for line, parts in by_line.items():
        if len(parts) > 1:
            parts.sort(key=lambda p: (p["first"] is None, -(p["first"] or 0), p["last"] is None, -(p["last"] or 0)))
            # a document whose rows are cut by a border counts in both ranges
            twice = sum(a["last"] == b["first"] for a, b in zip(parts, parts[1:]))
            across[line] = parts[0]["first"], sum(p["n"] for p in parts) - twice
    return across


def dropped_lines(rows: DataFrame, least_documents: int) -> DataFrame:
    """The line rows (doc_id, version, position, n_lines) to remove."""
    ensure_checkpoint_dir(rows.sparkSession)
    order = ["high", "low", F.desc_nulls_last("doc_id"), "version", "position"]
    # the checkpoint keeps the ranges as they are, also when a task is run again
    ranges = rows.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint()
    ends = ranges.mapInArrow(_range_ends, "high long, low long, n long, first long, last long")
    across = lines_across_ranges(ends.collect())  # two rows a range

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, first, documents, waiting, out = None, None, 0, [], []

        def emit() -> pa.RecordBatch:
            columns = list(zip(*out)) or [()] * 4
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                              ["doc_id", "version", "position", "n_lines"])

        for line, doc_id, found in _documents_by_line(batches):
            if line != now:
                now, waiting = line, []
                first, documents = across.get(line, (doc_id, 0))
                counted = line in across
            if not counted:
                documents += 1
            if doc_id != first:
                waiting += found
                if documents >= least_documents:
                    out += waiting
                    waiting = []
                elif counted:
                    waiting = []
            if len(out) >= 10_000:
                yield emit()
                out = []
        yield emit()

    return ranges.mapInArrow(stream, "doc_id long, version long, position int, n_lines int")


def keep_bitmap(n_lines: int, dropped: list[int]) -> bytes:
    """One bit a line, set if it stays, compressed."""
    keep = np.ones(n_lines, bool)
    keep[dropped] = False
    return zlib.compress(np.packbits(keep).tobytes(), 1)


def kept_text(text: str, bitmap: bytes | None) -> tuple[str, int, int]:
    """The text without its dropped lines, its number of lines, and how many were dropped."""
    split = text.split("\n")
    if bitmap is None:
        return text, len(split), 0
    keep = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8), count=len(split))
    kept = [line for line, stays in zip(split, keep) if stays]
    return "\n".join(kept), len(split), len(split) - len(kept)


def keep_bitmaps(docs: DataFrame, least_length: int = LEAST_LENGTH, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """(doc_id, version, bitmap) of the texts in ``docs`` (doc_id, text) that lose lines.

    A line in at least ``least_documents`` documents stays only in the one with the largest id,
    as often as it stands there.  ``version`` is the text's hash; rows that repeat an id are one
    document, and a null id is the smallest.
    """
    versions = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("version"), "text")
    dropped = dropped_lines(line_rows(versions, least_length), least_documents)
    lists = dropped.groupBy("doc_id", "version").agg(F.max("n_lines").alias("n_lines"), F.collect_set("position").alias("dropped"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bitmaps = map(keep_bitmap, batch.column(2).to_pylist(), batch.column(3).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(bitmaps, pa.binary())],
                                             ["doc_id", "version", "bitmap"])

    return lists.mapInArrow(pack, "doc_id long, version long, bitmap binary")


def with_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with each text's bitmap, null where every line stays, and that column's name."""
    key, version, name = (unused(docs, n) for n in ("line_doc_id", "line_version", "line_bitmap"))
    # the bitmaps are the small side; hashing them spares sorting the texts
    small = bitmaps.toDF(key, version, name).hint("shuffle_hash")
    same = docs["doc_id"].cast("long").eqNullSafe(F.col(key)) & (F.xxhash64(docs["text"]) == F.col(version))
    return docs.join(small, same, "left").drop(key, version), name


def without_shared_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with its texts freed of shared lines; a text that loses all its words goes."""
    joined, name = with_bitmaps(docs, keep_bitmaps(docs))
    names, at, bitmap_at = docs.columns, joined.columns.index("text"), joined.columns.index(name)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                bitmaps = part.column(bitmap_at).to_pylist()
                texts = [t if b is None else kept_text(t, b)[0] for t, b in zip(part.column(at).to_pylist(), bitmaps)]
                stays = pa.array([b is None or bool(t.strip()) for t, b in zip(texts, bitmaps)], pa.bool_())
                columns = [pa.array(texts, pa.string()) if i == at else c for i, c in enumerate(part.columns) if i != bitmap_at]
                yield pa.RecordBatch.from_arrays(columns, names).filter(stays)

    return joined.mapInArrow(apply, T.StructType(docs.schema.fields))


def run_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its lines, how many go, and the digest of what is left."""
    docs = corpus_table(spark, folder, "documents").select("doc_id", "text")
    joined, name = with_bitmaps(docs, keep_bitmaps(docs))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                kept = [kept_text(t or "", b) for t, b in zip(part.column(1).to_pylist(), part.column(2).to_pylist())]
                yield pa.RecordBatch.from_arrays([
                    part.column(0).cast(pa.int64()), pa.array([n for _, n, _ in kept], pa.int64()),
                    pa.array([n for _, _, n in kept], pa.int64()),
                    pa.array([hashlib.sha256(t.encode()).hexdigest() for t, _, _ in kept], pa.string()),
                ], ["doc_id", "n_lines", "n_dropped", "kept_sha256"])

    return joined.select("doc_id", "text", name).mapInArrow(digest, "doc_id long, n_lines long, n_dropped long, kept_sha256 string")
