"""Packing documents' token ids into rows of equal length, best fit decreasing.

A document longer than a row is split into full rows and a rest; nothing is cut off.  The pieces
are placed from the longest to the shortest, each into the row with the least room that still
holds it.  A segment tree over the possible amounts of room finds that row in logarithmic time.

Every task packs its own documents, a bounded number of tokens at a time, so memory does not
depend on the table or on any one document's neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.bpe import RANK_FILE, loaded, piece_model, read_ranks
from tillroll.llm.frames import corpus_table, tokenizer_folder

ROW_TOKENS = 2_048
#: Tokens that a task gathers before it packs them.
GATHERED = 4_000_000
_SCHEMA = ("pack_id long, n_tokens int, doc_ids array<long>, doc_starts array<long>, "
           "cu_seqlens array<int>, ids binary, position_ids binary")


class RoomTree:
    """Counts rows by the room they have left; finds the least room that is enough."""

    def __init__(self, most: int):
        self.size = 1 << most.bit_length()
        self.count = [0] * (2 * self.size)

    def add(self, room: int, change: int) -> None:
        node = room + self.size
        while node:
            self.count[node] += change
            node >>= 1

    def least_from(self, room: int) -> int | None:
        """The least room of any row that is at least ``room``."""
        node = room + self.size
        if self.count[node]:
            return room
        while node > 1:
            if node % 2 == 0 and self.count[node + 1]:
                node += 1
                while node < self.size:
                    node = 2 * node + (not self.count[2 * node])
                return node - self.size
            node >>= 1
        return None


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Positions of ``lengths`` (each from 1 to ``capacity``) by row, best fit decreasing."""
    tree, with_room, rows = RoomTree(capacity), [[] for _ in range(capacity + 1)], []
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        room = tree.least_from(lengths[i])
        if room is None:
            row, room = len(rows), capacity
            rows.append([])
        else:
            row = with_room[room].pop()
            tree.add(room, -1)
        rows[row].append(i)
        with_room[room - lengths[i]].append(row)
        tree.add(room - lengths[i], 1)
    return rows


def _packed(pieces: list[tuple[int, int, np.ndarray]], first: int, capacity: int, kind: np.dtype) -> pa.RecordBatch:
    """The rows that hold ``pieces`` (doc_id, start, ids), numbered from ``first``."""
    rows = best_fit([len(ids) for _, _, ids in pieces], capacity)
    out = []
    for number, row in enumerate(rows):
        held = [pieces[i] for i in row]
        ends = np.cumsum([0, *(len(ids) for _, _, ids in held)])
        matrix, positions = np.zeros(capacity, kind), np.zeros(capacity, kind)
        matrix[:ends[-1]] = np.concatenate([ids for _, _, ids in held])
        positions[:ends[-1]] = np.arange(ends[-1]) - np.repeat(ends[:-1], np.diff(ends))
        out.append((first + number, int(ends[-1]), [d for d, _, _ in held], [s for _, s, _ in held],
                    ends.tolist(), matrix.tobytes(), positions.tobytes()))
    columns = list(zip(*out)) or [()] * 7
    kinds = [pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                      [part.split()[0] for part in _SCHEMA.split(", ")])


def pack_tokens(docs: DataFrame, tokens: list[bytes], capacity: int = ROW_TOKENS) -> DataFrame:
    """Encode and pack every whole text of ``docs`` (doc_id, text).

    One row for each packed row: pack_id; n_tokens (those in use); doc_ids and doc_starts (the
    document of each segment, and where in it the segment begins); cu_seqlens (segment borders,
    from 0); ids and position_ids, ``capacity`` little-endian unsigned integers each, of 16 bits
    where the vocabulary and ``capacity`` allow, else of 32, with 0 behind the last token.
    Positions start at 0 in every segment.  Null and empty texts have no tokens and so no segment;
    rows without or with a repeated id are packed like any other.
    """
    model = docs.sparkSession.sparkContext.broadcast(piece_model(tokens))
    kind = np.dtype("<u2" if max(len(tokens), capacity) <= 1 << 16 else "<u4")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = loaded(model.value)
        number = TaskContext.get().partitionId() << 40
        pieces, gathered = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                doc_ids, texts = (c.to_pylist() for c in batch.slice(start, 256).columns)
                for doc_id, ids in zip(doc_ids, bpe.encode_all([t or "" for t in texts])):
                    ids = np.frombuffer(ids, "<u4").astype(kind)
                    pieces += [(doc_id, at, ids[at:at + capacity]) for at in range(0, len(ids), capacity)]
                    gathered += len(ids)
                if gathered >= GATHERED:
                    packed = _packed(pieces, number, capacity, kind)
                    number, pieces, gathered = number + packed.num_rows, [], 0
                    yield packed
        yield _packed(pieces, number, capacity, kind)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, _SCHEMA)


def run_packed_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Pack every document with the 50k byte-level vocabulary."""
    tokens = read_ranks(f"{tokenizer_folder(tokenizers)}/{RANK_FILE}")
    return pack_tokens(corpus_table(spark, folder, "documents"), tokens)
