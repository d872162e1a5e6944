"""Clean a table of documents and turn it into tokens, stage by stage.

``run(spark, folder)`` reads ``documents.parquet`` and ``benchmark.parquet`` in
the folder.  Each stage's result is written to the cluster's shared checkpoint
folder and read again by the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from snapfold.llm import bpe, decontamination, language_id, line_dedup, simhash
from snapfold.llm.queries import VOCABULARY, table
from snapfold.sources.spool import Spool


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in none of the languages that the labelled ones are in."""
    told, found = language_id.identify(docs, language_id.learn(docs))
    return told.filter(~F.col(found)["rejected"]).drop(found)


def new_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take out lines that an earlier document has, or the same one before."""
    return line_dedup.remove_repeated_lines(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return simhash.keep_one(docs)


def no_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return decontamination.decontaminate(docs, table(spark, folder, "benchmark"))


def as_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, with the text that they decode to."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    encoded, found = bpe.encode(docs.select("doc_id", "lang", "source", "text"), vocabulary)
    # Stored first: decoding in the same tasks would take a second Python process for each core, which executors keep.
    tokens = Spool(spark).write(encoded.select("doc_id", "lang", "source", f"{found}.n_tokens", f"{found}.ids"))
    decoded, text = bpe.decode(tokens, vocabulary)
    return decoded.select(*tokens.columns, F.col(text)["bytes"].cast("string").alias("text"))


STAGES = [
    ("language", known_language),
    ("lines", new_lines),
    ("near duplicates", one_of_each),
    ("benchmarks", no_benchmarks),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    spool, docs = Spool(spark), table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = spool.write(stage(spark, docs, folder))
    return docs
