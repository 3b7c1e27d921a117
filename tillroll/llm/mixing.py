"""Mixing sources to target weights by weighted fair queueing.

All sources send at once, each in proportion to its weight.  A source sends its documents in
shuffled order and starts over when it is through, up to ``EPOCHS`` times.  A copy of a document has a
virtual finish time: the source's words so far divided by its weight.  All copies of all sources
are range-sorted by it, and the mix ends where the running total reaches the budget, the sum of
all words.  Only whole documents are sent.  A copy counts from the time at which half of it is
sent, so every source ends at the document border next to its target.

No running total is taken in one task.  Within a source, documents fall into slots by a hash of
their id, slots are added up first, and only the order within a slot needs a window.  Over all
copies, sorted partitions are added up, and only the one in which the budget ends needs a window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.frames import corpus_table, unused, written

EPOCHS = 3
SEED = 11
#: Documents in a slot of one source, about.
SLOT_ROWS = 10_000
_WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words between blanks, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """(source, source_size) with weight, target and the virtual time ``level`` at which the budget ends.

    Weights are 1, 2, 3 and so on again, by the code points of the source's name, null last.  The
    sources share the sum of all sizes by weight, none above ``EPOCHS`` times its own size; what
    one cannot use goes to the others by weight.  One row a source, so single-task windows hold.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("limit", F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    most = F.col("source_size") * EPOCHS
    # if all sources with a lower limit are used up, the rest share what is left until this time;
    # the latest such time is the one at which the budget ends
    time = (F.sum("source_size").over(everything) - F.coalesce(F.sum(most).over(before), F.lit(0))) / F.sum("weight").over(onwards)
    return (sizes.withColumn("weight", (F.row_number().over(by_name) - 1) % 3 + 1)
            .withColumn("limit", most / F.col("weight"))
            .withColumn("time", time)
            .withColumn("level", F.max("time").over(everything))
            .withColumn("target", F.least(most.cast("double"), F.col("weight") * F.col("level")))
            .select("source", "source_size", "weight", "target"))


def document_sizes(docs: DataFrame) -> DataFrame:
    """(doc_id, version, source, size, rows): equal rows of ``docs`` once; ``version`` tells texts of one id apart."""
    text, source = F.col("text"), F.col("source").cast("string")
    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(source, text).alias("version"), source.alias("source"), word_count(text).alias("size"))
    return found.groupBy("doc_id", "version", "source", "size").agg(F.count(F.lit(1)).alias("rows"))


def all_copies(sizes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every document ``EPOCHS`` times with its virtual ``time``, and the targets of all sources."""
    slots = max(1, sizes.count() // SLOT_ROWS)
    words = F.col("size") * F.col("rows")
    placed = sizes.withColumn("turn", F.xxhash64(F.lit(SEED), "doc_id", "version")).withColumn("slot", F.pmod("turn", F.lit(slots)))
    by_slot = placed.groupBy("source", "slot").agg(F.sum(words).alias("slot_size"))
    targets = written(source_targets(by_slot.groupBy("source").agg(F.sum("slot_size").alias("source_size"))), "targets")
    earlier = Window.partitionBy("source").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (by_slot.withColumn("before", F.coalesce(F.sum("slot_size").over(earlier), F.lit(0)))
               .select(F.col("source").alias("of"), F.col("slot").alias("at"), "before"))
    offsets = offsets.join(targets, F.col("of").eqNullSafe(F.col("source"))).drop("source")
    in_slot = Window.partitionBy("source", "slot").orderBy("turn", "doc_id", "version").rowsBetween(Window.unboundedPreceding, 0)
    joined = placed.withColumn("through", F.sum(words).over(in_slot)).join(
        offsets, F.col("source").eqNullSafe(F.col("of")) & (F.col("slot") == F.col("at"))).where("size > 0")
    half = F.col("before") + F.col("through") - words / 2
    copies = joined.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(EPOCHS - 1))))
    return copies.select("doc_id", "version", words.alias("words"), ((half + F.col("copy") * F.col("source_size")) / F.col("weight")).alias("time")), targets


def sent_copies(copies: DataFrame, budget: int) -> DataFrame:
    """The first of ``copies`` by time, up to the one in whose middle their words reach ``budget``."""
    order = ["time", "doc_id", "version"]
    ranged = written(copies.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "copies")
    # one row for each partition
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ends = ranged.groupBy("part").agg(F.sum("words").alias("n")).withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
    last = ends.where(F.col("before") < budget).agg(F.max("part").alias("part"), F.max("before").alias("before")).first()
    if last["part"] is None:
        return ranged.limit(0).drop("part")
    running = F.sum("words").over(Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    ending = ranged.where(F.col("part") == last["part"]).withColumn("running", running + last["before"])
    return ranged.where(F.col("part") < last["part"]).drop("part").union(
        ending.where(F.col("running") - F.col("words") / 2 <= budget).drop("part", "running"))


def mixed_sizes(docs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Sizes, targets, and (doc_id, version, times): when the mix takes a document."""
    sizes = written(document_sizes(docs), "sizes")
    copies, targets = all_copies(sizes)
    budget = targets.agg(F.sum("source_size")).first()[0] or 0
    times = sent_copies(copies, budget).groupBy("doc_id", "version").agg(F.collect_list("time").alias("times"))
    return sizes, targets, written(times.toDF("taken_id", "taken_version", "times"), "taken")


def mix(docs: DataFrame) -> DataFrame:
    """What the mix takes of every row of ``docs`` (doc_id, source, text).

    Returns doc_id, source, size (words), source_size, target and taken (words, repeats counted), a multiple of size.
    Empty and null texts have size 0 and nothing taken.  Rows without id count as documents of
    their own, as do rows that repeat an id with another text; equal rows are taken equally often.
    Extra columns are ignored.
    """
    sizes, targets, taken = mixed_sizes(docs)
    rows = sizes.join(taken, F.col("doc_id").eqNullSafe(F.col("taken_id")) & (F.col("version") == F.col("taken_version")), "left")
    targets = targets.withColumnRenamed("source", "of")
    return (rows.join(targets, F.col("source").eqNullSafe(F.col("of")))
            .withColumn("row", F.explode(F.sequence(F.lit(1).cast("long"), "rows")))
            .select("doc_id", "source", "size", "source_size", "target",
                    (F.col("size") * F.coalesce(F.size("times"), F.lit(0))).cast("long").alias("taken")))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: the columns of ``docs``, a whole row for each copy taken, in order of virtual time.

    Texts without words are not in it.  ``mix`` says how odd rows count.
    """
    taken = mixed_sizes(docs)[2]
    key, version, times, time = (unused(docs, name) for name in ("mixed_id", "mixed_version", "times", "time"))
    same = F.col("doc_id").cast("long").eqNullSafe(F.col(key)) & (F.xxhash64(F.col("source").cast("string"), "text") == F.col(version))
    copies = docs.join(taken.toDF(key, version, times), same).select(*docs.columns, F.explode(times).alias(time))
    return copies.repartitionByRange(time, "doc_id").sortWithinPartitions(time, "doc_id").select(*docs.columns)


def run_source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents; one row a document."""
    return mix(corpus_table(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken")
