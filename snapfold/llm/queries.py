"""Reports of the training-text operators over whole tables of a folder.

Each takes (spark, folder) and returns a narrow digest of what the operator
made: counts, and hashes of ids, texts or lists in place of the long values.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from snapfold.llm import bpe, language_id
from snapfold.llm.cover_tree import top_k
from snapfold.llm.decontamination import find_passages
from snapfold.llm.language_model import score_texts
from snapfold.llm.line_dedup import remove_repeated_lines
from snapfold.llm.sharding import shard
from snapfold.llm.simhash import near_duplicates

VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many words lie in passages of benchmark items, and which items."""
    docs = table(spark, folder, "documents").select(F.col("doc_id").cast("long"), "text")
    marked, found = find_passages(docs, table(spark, folder, "benchmark"))
    found = F.col(found)
    names = F.array_join(F.array_sort(found["items"].cast("array<string>")), ",")
    return marked.select(
        "doc_id",
        found["n_words"].alias("n_words"),
        found["n_hit"].alias("n_hit"),
        F.size(found["items"]).cast("long").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"),
        (found["n_hit"] > 0).alias("contaminated"),
    )


def token_round_trip(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Per document: how many tokens it has, and hashes of its ids and of the text decoded from them."""
    vocabulary = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY)
    docs = table(spark, folder, "documents").select(F.col("doc_id").cast("long"), "text")
    encoded, found = bpe.encode(docs, vocabulary)
    decoded, text = bpe.decode(encoded.select("doc_id", f"{found}.n_tokens", f"{found}.ids"), vocabulary)
    return decoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col(text)["bytes"], 256).alias("decoded_sha256"),
    )


def shuffled_shards(spark: SparkSession, folder: str, shards: int = 16) -> DataFrame:
    """Per document: the shard and slot it is dealt to, with its size and checksum."""
    docs = table(spark, folder, "documents").select(F.col("doc_id").cast("long"), "text")
    text = F.coalesce(F.col("record.text"), F.lit(""))
    return shard(docs, shards).select(
        "record.doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def held_out(ids: str, parts: int, part: int):
    """Whether a document is in the part kept for testing: by the checksum of its id as text."""
    return F.coalesce(F.crc32(F.col(ids).cast("string")) % parts == part, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its language as told by models of the labelled documents outside the test part."""
    docs = table(spark, folder, "documents").select(F.col("doc_id").cast("long"), "text", "lang")
    docs = docs.withColumn("held_out", held_out("doc_id", 3, 1))
    models = language_id.learn(docs.filter("not held_out"))
    told, found = language_id.identify(docs.select("doc_id", "held_out", "text"), models)
    found = F.col(found)
    return told.select(
        "doc_id", "held_out", found["lang"].alias("lang_pred"), found["score"].alias("score"), found["rejected"].alias("rejected")
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its fingerprint and the smallest id in its group of near duplicates."""
    found = near_duplicates(table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the lines and bytes left once lines seen before are removed, and a hash of that text."""
    docs = table(spark, folder, "documents").select(F.col("doc_id").cast("long"), "text")
    return remove_repeated_lines(docs).select(
        "doc_id",
        F.size(F.split("text", "\n")).cast("long").alias("n_lines"),
        F.octet_length("text").cast("long").alias("n_bytes"),
        F.sha2("text", 256).alias("text_sha256"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest scores of every fiftieth vector against all others."""
    return top_k(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its probability by a model of the documents outside the test part, beside that by word counts."""
    docs = table(spark, folder, "documents").select(F.col("doc_id").cast("long"), "text")
    scores = score_texts(docs, ~held_out("doc_id", 7, 2))
    return scores.select("doc_id", held_out("doc_id", 7, 2).alias("held_out"), *scores.columns[1:])
