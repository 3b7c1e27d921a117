"""The corpus pipeline: from raw documents to token ids, each stage on what the one before kept.

A stage is a function of (spark, docs, folder).  ``folder`` holds the tables besides ``docs``, such as
the labels.  All stages but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm import bpe, lines, mixing, near_duplicates, resampling
from tillroll.llm.frames import corpus_table, tokenizer_folder, written


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Importance resampling towards labelled good texts; what it does not draw goes."""
    return resampling.keep_quality_sample(docs, corpus_table(spark, folder, "labels"))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Lines in three or more documents stay in one of them only."""
    return lines.without_shared_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document stays of each group that shares 80 % of its five-word shingles."""
    return near_duplicates.without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sources by their weights; a document that the mix takes twice is there twice."""
    return mixing.mixed_documents(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of the mixed documents, with the text that they decode to."""
    return bpe.encoded_documents(docs, bpe.read_ranks(f"{tokenizer_folder()}/{bpe.RANK_FILE}"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_shared_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("token ids", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``<folder>/documents.parquet``; each result is written and read again."""
    docs = corpus_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
