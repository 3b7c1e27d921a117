"""Toxicity scores from the nearest labelled examples by exact TF-IDF cosine of whole texts.

A bounded sample of labelled texts serves as examples.  A text's vector holds all its words.  The
words and word stems (leading 5, 6 and 7 letters) that go with the label most clearly, by a
likelihood-ratio test, are components of their own besides, with extra weight.  Inverse document
frequencies count every document.

The examples form an inverted index in blocks: for each term, a block keeps the greatest weight of
any example in it.  A query adds up these maxima into a bound for each block, scores the blocks
with the highest bounds first and stops when no remaining block can reach the k-th best example.
Words that no example holds cannot change which examples are nearest, only how near they are; so
they stay out of the index, and their weights are added to the text's length afterwards.

The nearer a neighbour, the more it counts: by the square of its cosine over what the square lacks
to 1, so a copy outvotes texts that merely resemble.  The overall rate of the label counts as one weak vote
more, so a score is an estimated probability.  The ids of the neighbours that agree with the
outcome are returned as evidence.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.frames import corpus_table, example_labels, held_out, written

#: Labelled rows used as examples at most, chosen by a hash of their id.
EXAMPLES = 8_192
#: Terms with extra weight at most, and the least likelihood ratio (2 ln) that such a term must reach.
TERMS, LEAST_RATIO = 1_536, 15.0
#: How much more such a term weighs than a word of the same frequency.
EXTRA_WEIGHT = 4.0
NEIGHBOURS = 15
#: Terms in more than this share of the examples have a whole row in the index.
FREQUENT = 1 / 32
_PRIOR_VOTE = 0.5
#: Added to what a squared cosine lacks to 1, so that a copy's vote is finite.
_NEAREST = 0.05
_LEAST_IDF = 1e-3
_BLOCK = 256
_STEMS = (5, 6, 7)
_WORDS = re.compile(r"[^\W\d_]+").findall


def terms_of(word: str) -> list[str]:
    """A lower-case word's terms: itself (marked by ``$``) and its stems."""
    return [word + "$", *(word[:n] for n in _STEMS if len(word) >= n)]


def choose_terms(texts: DataFrame, most: int = TERMS, least: float = LEAST_RATIO) -> list[str]:
    """The terms of ``texts`` (text, label) whose presence depends most on the label."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found = sorted({t for word in set(_WORDS((text or "").lower())) for t in terms_of(word)})
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found, pa.string()), pa.array([label] * len(found), pa.int32())], ["term", "label"])

    size = texts.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("label"), F.lit(0)).alias("n1")).first()
    n, n1 = size["n"], size["n1"]
    if n1 == 0 or n1 == n:
        return []
    seen = (texts.select("text", "label").mapInArrow(spread, "term string, label int")
            .groupBy("term").agg(F.sum("label").cast("double").alias("a"), F.count(F.lit(1)).cast("double").alias("m")))

    def part(observed: Column, expected: Column) -> Column:
        return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0.0)

    a, m, rate = F.col("a"), F.col("m"), n1 / n
    ratio = 2 * (part(a, m * rate) + part(m - a, m * (1 - rate))
                 + part(n1 - a, (n - m) * rate) + part((n - n1) - (m - a), (n - m) * (1 - rate)))
    best = seen.where(m > 2).withColumn("ratio", ratio).where(F.col("ratio") >= least)
    return [row["term"] for row in best.orderBy(F.desc("ratio"), "term").limit(most).collect()]


def word_counts(docs: DataFrame) -> DataFrame:
    """(doc_id, label, words, counts): every word of each whole text of ``docs`` (doc_id, label, text)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [Counter(_WORDS((text or "").lower())) for text in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(1), pa.array([list(f) for f in found], pa.list_(pa.string())),
                pa.array([list(f.values()) for f in found], pa.list_(pa.int32()))], ["doc_id", "label", "words", "counts"])

    return docs.select("doc_id", "label", "text").mapInArrow(count, "doc_id long, label int, words array<string>, counts array<int>")


class Vocabulary:
    """Numbers for the words of the examples and, after them, for the terms with extra weight."""

    def __init__(self, words: list[str], terms: list[str]):
        self.n_words, self.size = len(words), len(words) + len(terms)
        self._words = {word: i for i, word in enumerate(words)}
        self._terms = {term: i for i, term in enumerate(terms, len(words))}
        self._extra = {word: found for word in words if (found := self._terms_in(word))}

    def _terms_in(self, word: str) -> list[int]:
        return [self._terms[term] for term in terms_of(word) if term in self._terms]

    def numbered(self, words: dict[str, int]) -> tuple[list[int], list[int], list[str], list[int]]:
        """The numbers and counts of what is known of a text's ``words``, then the other words and their counts."""
        places, sizes = list(map(self._words.get, words)), list(words.values())
        others = [word for word, place in zip(words, places) if place is None] if None in places else []
        if others:
            sizes = [n for n, place in zip(sizes, places) if place is not None]
            places = [place for place in places if place is not None]
        extra: Counter = Counter()
        for word in words.keys() & self._extra.keys():
            for term in self._extra[word]:
                extra[term] += words[word]
        for word in others:
            for term in self._terms_in(word):
                extra[term] += words[word]
        return [*places, *extra], [*sizes, *extra.values()], others, [words[word] for word in others]


def term_counts(docs: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """(doc_id, terms, counts, others, other_counts) of each whole text, see ``Vocabulary.numbered``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbered, kinds = vocabulary.value.numbered, [pa.int32(), pa.int32(), pa.string(), pa.int32()]
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                found = [numbered(Counter(_WORDS((text or "").lower()))) for text in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *(pa.array([f[i] for f in found], pa.list_(kind)) for i, kind in enumerate(kinds))],
                    ["doc_id", "terms", "counts", "others", "other_counts"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        count, "doc_id long, terms array<int>, counts array<int>, others array<string>, other_counts array<int>")


def documents_with_terms(counts: DataFrame, n_terms: int) -> np.ndarray:
    """How many documents hold each term; every task adds up its own documents first."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(n_terms, np.int64)
        for batch in batches:
            held += np.bincount(batch.column(0).flatten().to_numpy(zero_copy_only=False), minlength=n_terms)
        found = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), pa.array(held[found])], ["term", "held"])

    total = np.zeros(n_terms)
    sums = counts.select("terms").mapInArrow(add_up, "term int, held long").groupBy("term").agg(F.sum("held").alias("held")).toArrow()
    total[sums["term"].to_numpy()] = sums["held"].to_numpy()
    return total


def other_squares(counts: DataFrame, documents: int) -> DataFrame:
    """(of_row, square): what the words that no example holds add to the squared length of a row's vector."""
    words = (counts.select("row", F.explode(F.arrays_zip("others", "other_counts")).alias("other"))
             .select("row", F.col("other.others").alias("word"), F.col("other.other_counts").alias("n")))
    held = words.groupBy("word").agg(F.count(F.lit(1)).alias("held"))
    weight = (1 + F.log("n")) * (F.log((documents + 1) / (F.col("held") + 1)) + _LEAST_IDF)
    return words.join(held, "word").groupBy(F.col("row").alias("of_row")).agg(F.sum(weight * weight).alias("square"))


class ExampleIndex:
    """An inverted index of examples with each term's greatest weight per block.

    ``terms`` and ``counts`` hold those of all examples in turn, ``sizes`` how many each one has.
    """

    def __init__(self, ids: np.ndarray, labels: np.ndarray, sizes: np.ndarray, terms: np.ndarray, counts: np.ndarray, idf: np.ndarray):
        self.idf = idf.astype(np.float32)
        self.rate = float((labels.sum() + 0.5) / (len(labels) + 1))
        #: What a text without any word scores: the rate among examples without any.
        self.bare = float((labels[sizes == 0].sum() + self.rate) / ((sizes == 0).sum() + 1))
        # examples of like common words, mostly of one language, share a block, which keeps the bounds close
        ends = np.cumsum(sizes)
        common = [tuple(np.sort(idf[terms[end - n:end]])[:8]) for n, end in zip(sizes, ends)]
        order = np.array(sorted(range(len(ids)), key=lambda i: (common[i], ids[i])), np.int64)
        place = np.empty(len(ids), np.int64)
        place[order] = np.arange(len(ids))
        self.ids, self.labels = ids[order], labels[order]
        example = np.repeat(place, sizes)
        weight = self.weights(terms, counts)
        length = np.sqrt(np.bincount(example, weight.astype(float) ** 2, minlength=len(ids)))
        weight = (weight / length[example]).astype(np.float32)
        by_term = np.lexsort((example, terms))
        self.held = np.bincount(terms, minlength=len(idf)).astype(np.int32)
        self.example, self.weight = example[by_term].astype(np.uint16), weight[by_term]

    def __setstate__(self, state: dict) -> None:
        """Only the lists of examples travel; the greatest weights and whole rows are laid out where they are used."""
        self.__dict__.update(state)
        terms, example, weight = np.repeat(np.arange(len(self.idf)), self.held), self.example.astype(np.int32), self.weight
        self.blocks = max(1, -(-len(self.ids) // _BLOCK))
        self.greatest = np.zeros((len(self.idf), self.blocks), np.float32)
        np.maximum.at(self.greatest, (terms, example // _BLOCK), weight)
        # terms that many examples hold have a whole row in each block, the others a list of examples
        often = self.held > len(self.ids) * FREQUENT
        self.row = np.where(often, np.cumsum(often) - 1, -1).astype(np.int32)
        self.rows = np.zeros((self.blocks, int(often.sum()), _BLOCK), np.float32)
        whole = often[terms]
        self.rows[example[whole] // _BLOCK, self.row[terms[whole]], example[whole] % _BLOCK] = weight[whole]
        self.example, self.weight = example[~whole], weight[~whole]
        self.starts = np.concatenate([[0], np.cumsum(np.where(often, 0, self.held))]).astype(np.int32)

    def weights(self, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """TF-IDF weights, not yet at unit length."""
        return (1 + np.log(counts, dtype=np.float32)) * self.idf[terms]

    def listed_products(self, query: np.ndarray, terms: np.ndarray, weight: np.ndarray, queries: int) -> np.ndarray:
        """What the terms with lists add to each query's inner product with each example."""
        starts = self.starts[terms]
        sizes = self.starts[terms + 1] - starts
        at = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
        width = self.blocks * _BLOCK
        cells = np.repeat(query * width, sizes) + self.example[at]
        return np.bincount(cells, np.repeat(weight, sizes) * self.weight[at], minlength=queries * width).reshape(queries, width)

    def nearest(self, texts: list[tuple[np.ndarray, np.ndarray]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each of ``texts`` (terms, weights): the ``k`` nearest examples that share a term, and their inner products."""
        sizes = [len(terms) for terms, _ in texts]
        query = np.repeat(np.arange(len(texts)), sizes)
        terms, weight = (np.concatenate(part) for part in zip(*texts))
        bounds = np.array([w @ self.greatest[t] for t, w in texts])
        row = self.row[terms]
        whole = row >= 0
        asked = np.zeros((len(texts), self.rows.shape[1]), np.float32)
        asked[query[whole], row[whole]] = weight[whole]
        listed = self.listed_products(query[~whole], terms[~whole], weight[~whole], len(texts))
        products = np.zeros(listed.shape, np.float32)

        def visit(block: int, some: np.ndarray) -> None:
            part = slice(block * _BLOCK, (block + 1) * _BLOCK)
            products[some, part] = asked[some] @ self.rows[block] + listed[some, part]

        first = bounds.argmax(axis=1)
        for block in np.unique(first):
            visit(block, np.flatnonzero(first == block))
        own = products.reshape(len(texts), self.blocks, _BLOCK)[np.arange(len(texts)), first]
        # the k-th best so far; a block whose bound is lower has none of the k nearest
        least = np.partition(own, _BLOCK - k, axis=1)[:, _BLOCK - k] * (1 - 1e-5)
        for block in range(self.blocks):
            some = np.flatnonzero((bounds[:, block] >= least) & (bounds[:, block] > 0) & (first != block))
            if len(some):
                visit(block, some)
        found = []
        for own, low in zip(products, least):
            near = np.flatnonzero((own > 0) & (own >= low))
            near = near[np.lexsort((near, -own[near]))[:k]]
            found.append((near, own[near].astype(float)))
        return found


def score_by_examples(docs: DataFrame, labels: DataFrame, label: str = "toxic", k: int = NEIGHBOURS) -> DataFrame:
    """Score every whole text of ``docs`` (doc_id, text) for ``label`` (0 or 1) of ``labels``.

    Returns doc_id, held_out, score, predicted and evidence (ids of up to three examples).  Texts
    that are null, empty or hold no word score the rate among examples of that kind.  Without any
    labelled row every score is 0.  Repeated rows repeat their result.
    """
    context = docs.sparkSession.sparkContext
    chosen = written(example_labels(labels, label, EXAMPLES), "examples")
    # at most EXAMPLES rows of two numbers
    taught = written(docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"]), "example-texts")
    examples = word_counts(taught).toArrow().combine_chunks()
    if not examples.num_rows:
        return docs.select(F.col("doc_id").cast("long"), held_out(F.col("doc_id")).alias("held_out"), F.lit(0.0).alias("score"),
                           F.lit(0).alias("predicted"), F.array().cast("array<long>").alias("evidence"))
    words = pc.unique(pc.list_flatten(examples["words"])).to_pylist()
    vocabulary = Vocabulary(words, choose_terms(taught))
    counts = written(term_counts(docs, context.broadcast(vocabulary)).withColumn("row", F.monotonically_increasing_id()), "term-counts")
    documents = counts.count()
    idf = np.log((documents + 1) / (documents_with_terms(counts, vocabulary.size) + 1)) + _LEAST_IDF
    idf[vocabulary.n_words:] *= EXTRA_WEIGHT
    numbered = [[np.array(part, np.int32) for part in vocabulary.numbered(dict(zip(w.as_py(), n.as_py())))[:2]]
                for w, n in zip(examples["words"], examples["counts"])]
    built = ExampleIndex(
        examples["doc_id"].to_numpy(), examples["label"].to_numpy(), np.array([len(terms) for terms, _ in numbered]),
        np.concatenate([terms for terms, _ in numbered]), np.concatenate([sizes for _, sizes in numbered]), idf)
    rate, bare, index = built.rate, built.bare, context.broadcast(built)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = index.value
        for batch in batches:
            for start in range(0, batch.num_rows, 128):
                part = batch.slice(start, 128)
                terms = [t.values.to_numpy() for t in part.column(2)]
                texts = [(t, held.weights(t, n.values.to_numpy())) for t, n in zip(terms, part.column(3))]
                found = held.nearest(texts, k)
                yield pa.RecordBatch.from_arrays([
                    part.column(0), part.column(1), part.column(4), pa.array([float(w @ w) for _, w in texts], pa.float64()),
                    pa.array([p for _, p in found], pa.list_(pa.float64())), pa.array([held.ids[n] for n, _ in found], pa.list_(pa.int64())),
                    pa.array([held.labels[n] for n, _ in found], pa.list_(pa.int32()))],
                    ["row", "doc_id", "bare", "known", "products", "near", "labels"])

    bare_text = (F.size("terms") + F.size("others") == 0).alias("bare")
    found = counts.select("row", "doc_id", "terms", "counts", bare_text).mapInArrow(
        search, "row long, doc_id long, bare boolean, known double, products array<double>, near array<long>, labels array<int>")
    whole = found.join(other_squares(counts, documents), F.col("row") == F.col("of_row"), "left")
    square = F.col("known") + F.coalesce("square", F.lit(0.0))

    def vote(product: Column) -> Column:
        likeness = F.least(F.lit(1.0), product * product / F.col("length"))
        return likeness / (1 + _NEAREST - likeness)

    voted = whole.withColumn("length", square).withColumn("votes", F.transform("products", vote))
    total = F.aggregate("votes", F.lit(0.0), lambda a, v: a + v)
    agreed = F.aggregate(F.zip_with("votes", "labels", lambda v, y: v * y), F.lit(0.0), lambda a, v: a + v)
    scored = voted.withColumn("score", F.when(F.col("bare"), bare).otherwise((agreed + _PRIOR_VOTE * rate) / (total + _PRIOR_VOTE)))
    predicted = (F.col("score") >= 0.5).cast("int")
    evidence = F.slice(F.filter("near", lambda _, i: F.get("labels", i) == predicted), 1, 3)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", predicted.alias("predicted"), evidence.alias("evidence"))


def run_toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled ones outside the held-out fifth."""
    return score_by_examples(corpus_table(spark, folder, "documents"), corpus_table(spark, folder, "labels"))
