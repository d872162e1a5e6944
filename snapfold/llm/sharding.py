"""Shuffle all records and deal them into equal shards, in two passes over disk.

The first pass scatters the records evenly over buckets that fit in memory, by
a seeded hash of each record's place in the input, shuffles every bucket
(Fisher-Yates) and writes it.  The second pass knows how many records lie in
the buckets before each one, so every record has a place in one long random
order, and that order is cut into shards whose sizes differ by one record at
most.  Neither pass looks at a record's content, so repeated rows, NULLs and
popular keys cannot fill a bucket.

The input must give its rows in the same order each time it is read, as stored
tables do.  All columns are kept whatever their names.  An empty table gives
empty shards; with fewer records than shards some stay empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from snapfold.sources.spool import Spool

BUCKET_BYTES = 24 << 20


def shard(docs: DataFrame, shards: int, text: str = "text", seed: int = 7, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Columns ``shard`` (from 0), ``slot`` (from 0 without gaps in each shard) and ``record``, a struct of the row."""
    spool = Spool(docs.sparkSession)
    held = docs.agg(F.sum(F.coalesce(F.octet_length(text), F.lit(0)) + 64)).first()[0] or 0
    buckets = max(1, -(-int(held) // bucket_bytes))
    place = F.pmod(F.xxhash64(F.lit(seed), F.monotonically_increasing_id()), F.lit(buckets))
    scattered = docs.select(place.alias("bucket"), F.struct("*").alias("record")).repartition(buckets, "bucket")
    shuffled = spool.write(
        scattered.groupBy("bucket")
        .agg(F.shuffle(F.collect_list("record"), seed).alias("records"))
        .select("bucket", F.posexplode("records").alias("position", "record"))
    )
    order = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = shuffled.groupBy("bucket").agg(F.count("*").alias("n"))  # one row per bucket
    before = spool.write(counts.select("bucket", F.coalesce(F.sum("n").over(order), F.lit(0)).alias("before")))
    total = max(1, shuffled.count())
    return (
        shuffled.join(before, "bucket")
        .selectExpr("before + position AS place", "record")
        .selectExpr(f"place * {shards} div {total} AS shard", "place", "record")
        .selectExpr("cast(shard AS int) AS shard", f"place - (shard * {total} + {shards - 1}) div {shards} AS slot", "record")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard's records with their slots under ``path/shard=N``; a file holds a run of slots."""
    sharded.select("shard", "slot", "record").write.partitionBy("shard").parquet(path)
