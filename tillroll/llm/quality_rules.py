"""Rule-based quality filter, with DataFrame functions only.

Some rules look at a text alone: too few words, or too many words in passages that it repeats.
The others look across documents.  Every normalised line is hashed and the different documents of
its host that hold it are counted.  Lines in more of them than the limits allow are boilerplate
and are removed, and a document of which too little is left is rejected.

Copies of one document must not make its lines look like boilerplate.  So documents of equal text
count once, both among those that hold a line and among all of their host.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.frames import corpus_table, unused, written

#: A line is boilerplate if more documents of its host hold it than both of these.
LINE_DOCUMENTS, LINE_SHARE = 10, 0.01
#: A document is depleted if less than this share of its characters is left.
LEAST_LEFT = 0.2
LEAST_WORDS, MOST_REPEATED_PERCENT, WINDOW = 20, 30, 8

_BLANKS = r"[\x20\x09-\x0D]+"
_BLANK_CHARACTERS = " \t\n\x0b\x0c\r"


def line_key(line: Column) -> Column:
    """The hash of a line without the blanks at its ends, in lower case."""
    return F.xxhash64(F.lower(F.btrim(line, F.lit(_BLANK_CHARACTERS))))


def _joined(hashes: Column, distance: int) -> Column:
    """Each hash combined with the one ``distance`` further on."""
    return F.zip_with(hashes, F.slice(hashes, F.lit(distance + 1), F.greatest(F.size(hashes), F.lit(0))), lambda a, b: F.xxhash64(a, b))


def text_measures(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, host, text): the measures of its text and its lines.

    ``lines`` holds the hash and the length of every normalised line.  A null text has no words and no lines.
    """
    text = F.coalesce("text", F.lit(""))
    # a line counts if something is left of it without the blanks at its ends
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(_BLANK_CHARACTERS)) != "")
    split = docs.select(
        F.col("doc_id").cast("long"), "host", F.xxhash64("text").alias("version"),
        F.array_remove(F.split(text, _BLANKS), "").alias("words"), lines.alias("full_lines"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"))
    # windows of eight words: hashes of one, two, four and eight words in turn
    one = split.withColumn("hashes", F.transform("words", lambda word: F.xxhash64(word)))
    two = one.withColumn("hashes", _joined(F.col("hashes"), 1))
    four = two.withColumn("hashes", _joined(F.col("hashes"), 2))
    eight = four.withColumn("hashes", F.slice(_joined(F.col("hashes"), 4), F.lit(1), F.greatest(F.size("words") - (WINDOW - 1), F.lit(0))))
    repeats = F.size(F.array_distinct("hashes")) < F.size("hashes")
    ordered = eight.withColumn("ordered", F.when(repeats, F.sort_array(
        F.transform("hashes", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    # equal windows are neighbours now; what is found twice keeps its place
    before = F.concat(F.array(F.lit(None).cast("struct<h:bigint,i:int>")), F.slice("ordered", F.lit(1), F.size("ordered") - 1))
    after = F.slice("ordered", F.lit(2), F.size("ordered"))
    twice = F.zip_with(F.zip_with("ordered", before, lambda x, y: F.struct(x.alias("x"), (x.h == y.h).alias("same"))), after,
                       lambda x, y: F.when(F.coalesce(x.same, F.lit(False)) | F.coalesce(x.x.h == y.h, F.lit(False)), x.x.i))
    places = ordered.withColumn("places", F.sort_array(F.array_compact(twice)))
    steps = F.zip_with("places", F.slice("places", F.lit(2), F.size("places")),
                       lambda here, there: F.coalesce(F.least(there - here, F.lit(WINDOW)), F.lit(WINDOW)))
    repeated = F.when(F.col("places").isNull(), 0).otherwise(F.aggregate(steps, F.lit(0), lambda total, n: total + n))
    keys = F.transform("full_lines", lambda line: F.struct(line_key(line).alias("key"), F.length(line).alias("chars")))
    return places.select(
        "doc_id", "host", "version", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"), "n_symbols",
        (F.size("full_lines") - F.size(F.array_distinct("full_lines"))).cast("long").alias("n_dup_lines"),
        repeated.cast("long").alias("n_repeat_words"), keys.alias("lines"))


def boilerplate(lines: DataFrame, hosts: DataFrame) -> DataFrame:
    """(line_host, line_key) of the lines in too many documents of their host.

    ``lines`` has host, key and version (the hash of the whole text), ``hosts`` of_host and host_documents.
    """
    # distinct first: one very common line is then counted in many tasks
    once = lines.select("host", "key", "version").distinct()
    held = once.groupBy("host", "key").agg(F.count(F.lit(1)).alias("documents")).where(F.col("documents") > LINE_DOCUMENTS)
    # only the few lines that pass the first limit meet the size of their host
    return (held.join(hosts, F.col("host") == F.col("of_host")).where(F.col("documents") > LINE_SHARE * F.col("host_documents"))
            .select(F.col("host").alias("line_host"), F.col("key").alias("line_key")))


def measured_with_boilerplate(docs: DataFrame) -> DataFrame:
    """``text_measures`` with ``lost`` (characters in boilerplate lines) and ``common`` (the keys of these lines)."""
    measured = written(text_measures(docs.select("doc_id", F.coalesce("host", F.lit("")).alias("host"), "text")), "measures")
    hosts = measured.select("host", "version").distinct().groupBy("host").agg(F.count(F.lit(1)).alias("host_documents")).withColumnRenamed("host", "of_host")
    lines = (measured.dropDuplicates(["doc_id", "host", "version"]).select("doc_id", "version", "host", F.explode("lines").alias("line"))
             .select("doc_id", "version", "host", "line.key", "line.chars"))
    common = boilerplate(lines, hosts)
    lost = (lines.join(common, (F.col("host") == F.col("line_host")) & (F.col("key") == F.col("line_key")))
            .groupBy("doc_id", "version", "host").agg(F.sum("chars").alias("lost"), F.collect_set("key").alias("common"))
            .withColumnsRenamed({"doc_id": "lost_id", "version": "lost_version", "host": "lost_host"}))
    same = (F.col("doc_id").eqNullSafe(F.col("lost_id")) & (F.col("version") == F.col("lost_version")) & (F.col("host") == F.col("lost_host")))
    return measured.join(lost, same, "left").drop("lost_id", "lost_version", "lost_host")


def verdicts(measured: DataFrame) -> DataFrame:
    """``measured`` with base_failed, left and kept, as ``judge`` describes them."""
    chars = F.aggregate("lines", F.lit(0).cast("long"), lambda total, line: total + line.chars)
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    left = 1 - F.coalesce("lost", F.lit(0)) / F.when(chars > 0, chars)
    return measured.withColumns({"base_failed": failed, "left": left}).withColumn(
        "kept", ~F.col("base_failed") & (F.coalesce("left", F.lit(1.0)) >= LEAST_LEFT))


def judge(docs: DataFrame) -> DataFrame:
    """The measures and the verdict for every row of ``docs`` (doc_id, host, text).

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, left
    (share of characters outside boilerplate, null without lines) and kept.  Null hosts are one
    host.  Rows that repeat an id and a text share one result, and extra columns are ignored.
    """
    return verdicts(measured_with_boilerplate(docs)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "left", "kept")


def cleaned_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (doc_id, host, text) that ``judge`` keeps, without the boilerplate lines in their texts.

    All columns stay, and so do all other lines, blank ones included.
    """
    names = [unused(docs, name) for name in ("kept_id", "kept_version", "kept_host", "common")]
    kept_id, version, host, common = names
    kept = verdicts(measured_with_boilerplate(docs)).where("kept").select("doc_id", "version", "host", "common").distinct().toDF(*names)
    same = (F.col("doc_id").cast("long").eqNullSafe(F.col(kept_id)) & (F.xxhash64("text") == F.col(version))
            & (F.coalesce("host", F.lit("")) == F.col(host)))
    rest = F.array_join(F.filter(F.split("text", "\n"), lambda line: ~F.array_contains(common, line_key(line))), "\n")
    text = F.when(F.col(common).isNull(), F.col("text")).otherwise(rest)
    return docs.join(kept, same).select(*[text.alias(c) if c == "text" else F.col(c) for c in docs.columns])


def run_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measure and judge every document; its source is its host."""
    return judge(corpus_table(spark, folder, "documents").select("doc_id", F.col("source").cast("string").alias("host"), "text"))
