"""Byte-level BPE by a sentencepiece model that is serialised straight from a rank file.

A byte-level vocabulary lists byte strings by rank; the pair of neighbours whose joined bytes
have the lowest rank merges first.  A sentencepiece BPE model merges the pair whose joined piece
has the highest score.  So the vocabulary becomes such a model without any training: every byte
is written as one letter (``chr(0x100 + byte)``), each piece scores minus its rank, and the
normaliser changes nothing.  A piece's id in the model is its rank.

Texts are first cut by a split pattern, and each match is encoded by itself.  A match that is
itself in the vocabulary is that one id.  Decoding looks up each id's bytes and joins them.
"""

from __future__ import annotations

import base64
import hashlib
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import sentencepiece_model_pb2 as proto

from tillroll.llm.frames import corpus_table, tokenizer_folder

RANK_FILE = "byte_bpe_50k.tiktoken"
#: Cuts text before encoding: contractions, words, numbers, other marks, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Letters of ASCII, Latin-1 and Latin Extended; texts of these, digits and ASCII marks are cut by
#: ``re``, whose classes can state the split pattern for them, at more than twice the speed.
_LATIN = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f"
_LATIN_TEXT = re.compile(f"[\\t-\\r -~{_LATIN}]*").fullmatch
_LATIN_MATCHES = re.compile(
    f"'(?:[stmd]|re|ve|ll)| ?[{_LATIN}]+| ?[0-9]+| ?[^\\t-\\r {_LATIN}0-9]+"
    r"|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+").findall
#: Encoded matches that a worker remembers at most; beyond it the memory starts afresh.
REMEMBERED = 500_000

_LETTERS = {b: 0x100 + b for b in range(256)}
_SCHEMA = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


def read_ranks(path: str) -> list[bytes]:
    """The byte strings of a rank file (``base64 rank`` a line), in order of rank."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return [ranks[i] for i in range(len(ranks))]


def letters(token: bytes) -> str:
    """Each byte as the letter that stands for it in the model."""
    return token.decode("latin-1").translate(_LETTERS)


def piece_model(tokens: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model whose piece ``i`` is ``tokens[i]`` with score ``-i``."""
    model = proto.ModelProto()
    for rank, token in enumerate(tokens):
        model.pieces.add(piece=letters(token), score=-rank)
    model.pieces.add(piece="<unk>", score=0, type=proto.ModelProto.SentencePiece.UNKNOWN)
    model.trainer_spec.model_type = proto.TrainerSpec.BPE
    model.trainer_spec.vocab_size = len(model.pieces)
    model.trainer_spec.unk_id = len(tokens)
    model.trainer_spec.bos_id = model.trainer_spec.eos_id = model.trainer_spec.pad_id = -1
    rules = model.normalizer_spec
    rules.name = "identity"
    rules.add_dummy_prefix = rules.remove_extra_whitespaces = rules.escape_whitespaces = False
    return model.SerializeToString()


class ByteBpe:
    """Encodes and decodes whole texts; ids are little-endian unsigned 32-bit integers throughout."""

    def __init__(self, model: bytes, pattern: str = SPLIT_PATTERN):
        self._pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._general = regex.compile(pattern).findall
        self._latin = pattern == SPLIT_PATTERN
        inverse = {letter: byte for byte, letter in _LETTERS.items()}
        self._bytes = [self._pieces.id_to_piece(i).translate(inverse).encode("latin-1")
                       for i in range(self._pieces.get_piece_size() - 1)]
        self._whole = {token: i.to_bytes(4, "little") for i, token in enumerate(self._bytes)}
        self._known: dict[str, bytes] = {}

    def matches(self, text: str) -> list[str]:
        """The text cut by the split pattern."""
        return _LATIN_MATCHES(text) if self._latin and _LATIN_TEXT(text) else self._general(text)

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """The ids of each text; matches not met before are encoded together."""
        cut = [self.matches(text) for text in texts]
        if len(self._known) >= REMEMBERED:
            self._known = {}
        new = list(set().union(*cut).difference(self._known))
        raw = [match.encode() for match in new]
        for match, token, ids in zip(new, raw, self._pieces.encode([letters(t) for t in raw], num_threads=1)):
            self._known[match] = self._whole.get(token) or array("I", ids).tobytes()
        encoded = [b"".join(map(self._known.__getitem__, matches)) for matches in cut]
        for match in new:
            if len(match) > 64:
                del self._known[match]
        return encoded

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self._bytes.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def loaded(model: bytes, pattern: str = SPLIT_PATTERN) -> ByteBpe:
    """One encoder per Python worker and model."""
    return ByteBpe(model, pattern)


def texts_of(batches: Iterable[pa.RecordBatch], rows: int = 256) -> Iterator[tuple[list, list]]:
    """(ids, texts) of at most ``rows`` rows at a time, so few texts are Python strings at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            part = batch.slice(start, rows)
            yield part.column(0).to_pylist(), part.column(1).to_pylist()


def encoded_documents(docs: DataFrame, tokens: list[bytes], pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, the token ids of the whole text, and the text decoded from them.

    A null text counts as empty.  Rows are independent: repeated rows repeat their result, a null
    doc_id stays null, other columns are ignored, and an empty table gives an empty one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(piece_model(tokens))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = loaded(shared.value, pattern)
        for doc_ids, texts in texts_of(batches):
            encoded = bpe.encode_all([t or "" for t in texts])
            ends = np.cumsum([0, *(len(ids) // 4 for ids in encoded)])
            yield pa.RecordBatch.from_arrays([
                pa.array(doc_ids, pa.int64()),
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(encoded), "<i4"))),
                pa.array([bpe.decode(ids) for ids in encoded], pa.string()),
            ], ["doc_id", "ids", "text"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>, text string")


def token_digests(docs: DataFrame, tokens: list[bytes], pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Per row of ``encoded_documents``: number of tokens, digest of the ids, digest of the decoded bytes."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [row.values.to_numpy().astype("<u4", copy=False) for row in batch.column(1)]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([len(row) for row in ids], pa.int64()),
                pa.array([hashlib.sha256(row.tobytes()).hexdigest() for row in ids], pa.string()),
                pa.array([hashlib.sha256(text.as_buffer()).hexdigest() for text in batch.column(2)], pa.string()),
            ], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return encoded_documents(docs, tokens, pattern).mapInArrow(digest, _SCHEMA)


def run_token_digests(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Encode and decode every whole document with the 50k byte-level vocabulary."""
    tokens = read_ranks(f"{tokenizer_folder(tokenizers)}/{RANK_FILE}")
    return token_digests(corpus_table(spark, folder, "documents"), tokens)
