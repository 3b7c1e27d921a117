"""Quality selection by importance resampling with hashed n-gram models.

Two generative models count hashed words and word pairs: one over labelled good texts (the
target), one over all texts (the raw corpus).  A text's log weight is the sum of the log ratios of
its n-grams.  Adding Gumbel noise to the log weights and taking the k greatest draws k texts
without replacement in proportion to their weights.

``k`` is not a free number here: it is how many texts weigh at least as much as the labelled rows
say that a good text should.  So nearly all good texts stay, and the noise only decides near the
border.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.frames import corpus_table, example_labels, unused, written
from tillroll.operators.ids import assign_ids

#: Labelled rows that may teach the target model and the border, chosen by a hash of their id.
EXAMPLES = 20_000
BUCKET_BITS = 16
SMOOTHING = 10.0
SEED = 7

#: Bytes that end a token: 0 for white space and control characters, 2 for ASCII marks, else 1.
_KIND = np.array([0 if b <= 32 else 2 if b < 128 and not chr(b).isalnum() else 1 for b in range(256)], np.int8)
_random = np.random.default_rng(SEED)
_PLACE = _random.integers(0, 2 ** 64, 256, np.uint64) | np.uint64(1)
_FIRST, _SECOND = (_random.integers(0, 2 ** 64, 2, np.uint64) | np.uint64(1))
#: The pair of a token and itself, whatever the token.
_REPEAT = np.uint64(_random.integers(0, 2 ** 63))


def ngram_buckets(text: str) -> np.ndarray:
    """The bucket of every token and of every pair of neighbouring tokens.

    A token is a run of letters and digits or a run of other marks.
    """
    raw = np.frombuffer(text.encode(), np.uint8)
    kind = _KIND[raw]
    starts = np.flatnonzero(np.diff(kind, prepend=np.int8(0)))
    if not len(starts):
        return np.empty(0, np.int64)
    place = np.arange(starts[0], len(raw)) - np.repeat(starts, np.diff(starts, append=len(raw)))
    letters = (raw[starts[0]:] + np.uint64(1)) * _PLACE[place & 255]
    tokens = np.add.reduceat(letters, starts - starts[0])[kind[starts] > 0]
    pairs = tokens[:-1] * _FIRST + tokens[1:]
    pairs[tokens[:-1] == tokens[1:]] = _REPEAT
    grams = np.concatenate([tokens, pairs]) * _SECOND
    return (grams >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def count_ngrams(docs: DataFrame, examples: DataFrame) -> np.ndarray:
    """Counts for each bucket: in texts whose example label is 1, and in all whole texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, 1 << BUCKET_BITS), np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                for text, label in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    found = np.bincount(ngram_buckets(text or ""), minlength=1 << BUCKET_BITS)
                    totals[1] += found
                    if label == 1:
                        totals[0] += found
        held = np.flatnonzero(totals[1])
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(totals[0, held]), pa.array(totals[1, held])],
                                         ["bucket", "target", "raw"])

    # the examples are at most EXAMPLES rows of two numbers
    marked = docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(examples), "doc_id", "left")
    sums = (marked.select("text", "label").mapInArrow(count, "bucket long, target long, raw long")
            .groupBy("bucket").agg(F.sum("target"), F.sum("raw")))
    counts = np.zeros((2, 1 << BUCKET_BITS))
    for bucket, target, raw in sums.collect():  # one row a bucket at most
        counts[:, bucket] = target, raw
    return counts


def log_ratios(counts: np.ndarray) -> np.ndarray:
    """Log of target over raw probability for each bucket.

    The raw counts are scaled to the size of the target, and ``SMOOTHING`` is added to both, so
    that n-grams too rare to tell say next to nothing.
    """
    target, raw = counts
    scaled = raw * (target.sum() / max(raw.sum(), 1))
    return np.log((target + SMOOTHING) / (scaled + SMOOTHING))


def log_weights(docs: DataFrame, ratios: np.ndarray, name: str = "log_weight") -> DataFrame:
    """``docs`` with their log weights in a new column, null for texts without any token."""
    shared = docs.sparkSession.sparkContext.broadcast(ratios)
    at = docs.columns.index("text")

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                grams = [ngram_buckets(text or "") for text in part.column(at).to_pylist()]
                weights = [float(shared.value[g].sum()) if len(g) else None for g in grams]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(weights, pa.float64())],
                                                 [*part.schema.names, name])

    return docs.mapInArrow(weigh, T.StructType([*docs.schema.fields, T.StructField(name, T.DoubleType())]))


def noisy_weight(name: str = "log_weight") -> Column:
    """Log weight plus Gumbel noise that depends on the id alone, so reruns agree."""
    uniform = (F.pmod(F.xxhash64(F.lit(SEED), F.col("doc_id").cast("long")), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return F.col(name) - F.log(-F.log(uniform))


def border(labelled: list[tuple[float, int]]) -> float:
    """The log weight that best parts good (1) from bad (0) examples, halfway between the two sides."""
    weights = np.array([w for w, _ in labelled], float)
    good = np.array([label == 1 for _, label in labelled], bool)
    if not good.any() or good.all():
        return -np.inf
    order = np.argsort(weights, kind="stable")
    weights, good = weights[order], good[order]
    # cutting before position i rejects the first i examples
    right = (np.append(0, np.cumsum(~good)) / (~good).sum() + 1 - np.append(0, np.cumsum(good)) / good.sum())
    cut = int(np.argmax(right))
    return -np.inf if cut == 0 else np.inf if cut == len(weights) else float(weights[cut - 1:cut + 1].mean())


def fit(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, DataFrame, float]:
    """The log ratios, the weight of every document (doc_id, log_weight), and the noisy weight of the last one drawn."""
    examples = written(example_labels(labels, "quality", EXAMPLES), "examples")
    ratios = log_ratios(count_ngrams(docs, examples))
    weights = written(log_weights(docs.select(F.col("doc_id").cast("long"), "text"), ratios).drop("text"), "weights")
    taught = weights.where(F.col("log_weight").isNotNull()).join(F.broadcast(examples), "doc_id")
    least = border([(row["log_weight"], row["label"]) for row in taught.select("log_weight", "label").collect()])
    k = weights.where(F.col("log_weight") >= least).count()
    ranked = assign_ids(weights.where(F.col("log_weight").isNotNull()).select(noisy_weight().alias("noisy")),
                        [F.desc("noisy")], id_col="place")
    last = ranked.where(F.col("place") == k).first()
    return ratios, weights, last["noisy"] if last else float("inf")


def quality_sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, log_weight and kept (whether it is drawn) for every row of ``docs`` (doc_id, text).

    Texts without any token, null ones included, have no weight and are never drawn.  Rows that
    repeat an id share its noise.  Without examples of both kinds every text with a token is drawn.
    """
    _, weights, last = fit(docs, labels)
    return weights.withColumn("kept", F.coalesce(noisy_weight() >= last, F.lit(False)))


def keep_quality_sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are drawn, with all their columns; the texts are not shuffled."""
    ratios, _, last = fit(docs, labels)
    name = unused(docs, "log_weight")
    return log_weights(docs, ratios, name).where(noisy_weight(name) >= last).drop(name)


def run_quality_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Weigh and draw among all documents, with the labelled good ones as the target."""
    return quality_sample(corpus_table(spark, folder, "documents"), corpus_table(spark, folder, "labels"))
