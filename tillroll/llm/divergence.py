"""Source divergence audit: how far the sources of a language differ in their words.

Tasks fold whole documents into stripes, one for each language and term: the number of documents
that hold it, and its count in each source.  A task keeps its stripes in a hash table, so frequent
terms leave it as one row, not one for each occurrence; when the table is full, it is spilled.
Stripes of one key are then merged in sorted order, so a task holds few keys at a time.  The merged
stripes directly emit each term's part of every divergence, added up before they are shuffled.

Probabilities are whole billionths and all sums are exact, so the result is the same at every
number of tasks.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.frames import corpus_table, written

#: Terms that a task's hash table holds before it is spilled.
HELD = 400_000
#: Counts that a task gathers before it adds them up.
GATHERED = 2_000_000
#: Counts in the matrix of terms by sources that is compared at once.
COMPARED = 500_000
#: Least documents of a language that hold a term.
LEAST_DOCS = 3

_STRIPE = "lang string, term string, docs long, sources array<string>, counts array<long>"
_SCHEMA = pa.schema([("lang", pa.string()), ("term", pa.string()), ("docs", pa.int64()), ("sources", pa.list_(pa.string())), ("counts", pa.list_(pa.int64()))])
_FOUND = "lang string, source string, part string, item string, value long"
#: ASCII but letters becomes a blank, A-Z lower case; bytes of other letters stay.
_LETTERS = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256)).lower()
_LOW = 2 ** 32


def terms(text: str | None) -> list[bytes]:
    """The runs of ASCII letters and non-ASCII characters in a text, A-Z as lower case."""
    return (text or "").encode().translate(_LETTERS).split()


def summed(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """The distinct keys in order, each with the sums of its values."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[starts], *(np.add.reduceat(v[order], starts) if len(starts) else v for v in values)


def stripes_of(langs: pa.Array, names: pa.Array, docs: np.ndarray, keys: np.ndarray, sources: pa.Array, counts: np.ndarray) -> pa.RecordBatch:
    """Stripes as Arrow rows; the ``keys`` of their counts are row * 2**32 + place in ``sources``, in order."""
    ends = pa.array(np.searchsorted(keys, np.arange(len(names) + 1) * _LOW), pa.int32())
    return pa.RecordBatch.from_arrays([
        langs, names, pa.array(docs), pa.ListArray.from_arrays(ends, sources.take(pa.array(keys % _LOW))),
        pa.ListArray.from_arrays(ends, pa.array(counts))], schema=_SCHEMA)


class StripeTable:
    """A task's stripes: every term of a language has a number, under which its counts add up."""

    def __init__(self):
        self.numbers: dict[str, dict[bytes, int]] = defaultdict(lambda: defaultdict(next_number))
        self.sources: dict[str, int] = {}
        next_number = count().__next__
        self.found = [np.empty(0, np.int64)] * 3
        self.new: list[tuple[np.ndarray, np.ndarray]] = []

    def size(self) -> int:
        return sum(map(len, self.numbers.values()))

    def add(self, langs: list[str], sources: list[str], texts: list[str]) -> None:
        words = [terms(text) for text in texts]
        places = np.array([self.sources.setdefault(s, len(self.sources)) for s in sources])
        lengths = np.array([len(w) for w in words])
        numbers = np.fromiter(chain.from_iterable(map(self.numbers[lang].__getitem__, w) for lang, w in zip(langs, words)), np.int64, lengths.sum())
        # once for each term of each document
        pairs, counts = np.unique(np.repeat(np.arange(len(words)), lengths) * _LOW + numbers, return_counts=True)
        self.new.append((pairs % _LOW * _LOW + places[pairs // _LOW], counts))
        if sum(len(c) for _, c in self.new) >= GATHERED:
            self.add_up()

    def add_up(self) -> None:
        keys, counts = (np.concatenate(part) for part in zip(*self.new, (self.found[0][:0],) * 2))
        old, docs, sums = self.found
        self.found = summed(np.concatenate([old, keys]), np.concatenate([docs, np.ones_like(keys)]), np.concatenate([sums, counts]))
        self.new = []

    def stripes(self) -> pa.RecordBatch:
        self.add_up()
        keys, docs, counts = self.found
        order = pa.array(np.argsort(np.fromiter(chain.from_iterable(n.values() for n in self.numbers.values()), np.int64)))
        names = pa.array(chain.from_iterable(self.numbers.values()), pa.binary()).cast(pa.string()).take(order)
        langs = pa.array(chain.from_iterable([lang] * len(n) for lang, n in self.numbers.items()), pa.string()).take(order)
        return stripes_of(langs, names, summed(keys // _LOW, docs)[1], keys, pa.array(self.sources, pa.string()), counts)


def folded(docs: DataFrame) -> DataFrame:
    """Stripes (lang, term, docs, sources, counts) of each task's documents; a key can have several."""

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = StripeTable()
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                table.add(*(c.to_pylist() for c in batch.slice(start, 256).columns))
                if table.size() >= HELD:
                    yield table.stripes()
                    table = StripeTable()
        if table.size():
            yield table.stripes()

    return docs.select("lang", "source", "text").mapInArrow(fold, _STRIPE)


def combined(stripes: pa.RecordBatch) -> pa.RecordBatch:
    """One stripe for each run of rows with the same language and term."""
    langs, names = stripes.column(0), stripes.column(1)
    changes = pc.or_(pc.not_equal(langs[1:], langs[:-1]), pc.not_equal(names[1:], names[:-1]))
    starts = np.append(0, 1 + np.flatnonzero(changes.to_numpy(zero_copy_only=False)))
    group = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(names)))
    sources = stripes.column(3).flatten().dictionary_encode()
    entries = np.repeat(group, pc.list_value_length(stripes.column(3)).to_numpy())
    keys, counts = summed(entries * _LOW + sources.indices.to_numpy(), stripes.column(4).flatten().to_numpy())
    first = pa.array(starts)
    return stripes_of(langs.take(first), names.take(first), np.add.reduceat(stripes.column(2).to_numpy(), starts), keys, sources.dictionary, counts)


def merged(stripes: DataFrame, least_docs: int) -> DataFrame:
    """One stripe for each key that at least ``least_docs`` documents hold."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = _SCHEMA.empty_table()
        for batch in batches:
            if batch.num_rows:
                rows = pa.concat_tables([last, pa.Table.from_batches([batch]).cast(_SCHEMA)]).combine_chunks()
                done = pa.Table.from_batches([combined(rows.to_batches()[0])])
                # the next batch may go on with the last key
                last = done[-1:]
                yield from done[:-1].filter(pc.field("docs") >= least_docs).to_batches()
        yield from last.filter(pc.field("docs") >= least_docs).to_batches()

    return stripes.repartition("lang", "term").sortWithinPartitions("lang", "term").mapInArrow(merge, _STRIPE)


def billionths(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """``1 + floor(10**9 * (counts + 1) / totals)``, exact for totals up to 10**15."""
    rest, share = counts + 1, np.zeros(np.broadcast(counts, totals).shape, np.int64)
    for _ in range(3):
        rest = rest * 1000
        share = share * 1000 + rest // totals
        rest = rest % totals
    return share + 1


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """``floor((p - q)**2 / q)``."""
    return (p - q) ** 2 // q


class Language:
    """The sources of one language with the sum of their counts, and the number of kept terms."""

    def __init__(self, sources: list[str], sums: list[int], kept: int):
        self.sources = pa.array(sources, pa.string())
        self.totals, self.total = np.array(sums) + kept, np.array([sum(sums) + kept])
        self.between = np.zeros((len(sources), len(sources)), np.int64)

    def add(self, stripes: pa.RecordBatch, top: int) -> tuple[pa.Array, pa.Array, pa.Array]:
        """Adds terms to the distances ``between`` sources.

        Returns (source, term, value) where a source has more of a term than the language; per source, no others
        than the ``top`` of these terms and those tied with them.
        """
        counts = np.zeros((len(stripes), len(self.sources)), np.int64)
        rows = np.repeat(np.arange(len(stripes)), pc.list_value_length(stripes.column("sources")).to_numpy())
        counts[rows, pc.index_in(stripes.column("sources").flatten(), self.sources).to_numpy()] = stripes.column("counts").flatten().to_numpy()
        p = billionths(counts, self.totals)
        for i in range(len(self.sources)):
            self.between[i] += distance(p[:, i:i + 1], p).sum(axis=0)
        q = billionths(counts.sum(axis=1, keepdims=True), self.total)
        values = np.where((counts > 0) & (p > q), distance(p, q), -1)
        least = np.partition(values, -top, axis=0)[-top] if len(values) > top else 0
        term, source = np.nonzero(values >= np.maximum(least, 0))
        return self.sources.take(pa.array(source)), stripes.column("term").take(pa.array(term)), pa.array(values[term, source])


def divergences(docs: DataFrame, least_docs: int = LEAST_DOCS, top: int = 200) -> DataFrame:
    """lang, source, part, item, value and rank for every source of every language in ``docs`` (lang, source, text).

    Kept terms are those in at least ``least_docs`` documents of a language.  A term's share p in
    a source is ``billionths`` of its count there, one added to every count.  Part ``pair`` has the distance
    from each other source of the language, summed over all kept terms.  Part ``term`` has the
    ``top`` terms that stand out most against the whole language.  Ranks start at 1 and go down by value,
    ties by item.  Null texts, languages and sources count as empty.  Rows are
    documents of their own, even if repeated.  Other columns are ignored; an empty table gives an
    empty one.

    Tasks hold the names of all sources and a matrix of their pairs, as large as a language's part of the
    result.
    """
    named = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    stripes = written(merged(folded(named), least_docs), "stripes")
    sums = stripes.select("lang", F.explode(F.arrays_zip("sources", "counts")).alias("of")).select("lang", F.col("of.sources").alias("source"), F.col("of.counts").alias("n")).groupBy("lang", "source").agg(F.sum("n").alias("n"))
    groups = named.groupBy("lang", "source").agg(F.lit(0).cast("long").alias("n")).union(sums).groupBy("lang", "source").agg(F.sum("n").alias("n"))
    kept = dict(stripes.groupBy("lang").count().collect())
    known: dict[str, list[tuple[str, int]]] = {}
    for lang, source, n in groups.orderBy("lang", "source").collect():
        known.setdefault(lang, []).append((source, n))

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages: dict[str, Language] = {}

        def rows(lang: str, part: str, sources: pa.Array, items: pa.Array, values: pa.Array) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([
                pa.repeat(lang, len(values)), sources, pa.repeat(part, len(values)), items, values], ["lang", "source", "part", "item", "value"])

        for batch in batches:
            for lang in batch.column(0).unique().to_pylist():
                if lang not in languages:
                    languages[lang] = Language(*map(list, zip(*known[lang])), kept[lang])
                stripes = batch.filter(pc.equal(batch.column(0), lang))
                step = max(1, COMPARED // len(known[lang]))
                for start in range(0, len(stripes), step):
                    yield rows(lang, "term", *languages[lang].add(stripes[start:start + step], top))
        for lang, language in languages.items():
            one, other = np.nonzero(~np.eye(len(language.sources), dtype=bool))
            yield rows(lang, "pair", language.sources.take(pa.array(one)), language.sources.take(pa.array(other)), pa.array(language.between[one, other]))

    found = written(stripes.select("lang", "term", "sources", "counts").mapInArrow(emit, _FOUND), "divergences")
    names = groups.select("lang", "source")
    # languages without kept terms have pairs too, at no distance
    pairs = names.join(names.withColumnRenamed("source", "item"), "lang").where("source != item").select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.lit(0).cast("long").alias("value"))
    summed = found.where("part = 'pair'").union(pairs).groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = [part.withColumn("rank", F.row_number().over(order)) for part in (summed, found.where("part = 'term'"))]
    return ranked[0].union(ranked[1].where(F.col("rank") <= top))


def run_divergences(spark: SparkSession, folder: str) -> DataFrame:
    """Divergence of all sources within their languages over all documents."""
    return divergences(corpus_table(spark, folder, "documents"))
