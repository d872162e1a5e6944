"""Gap-free numbering of rows in a global order, without a single-task window.

A window ``row_number()`` with no partition moves every row into one task.
Instead the rows are range-partitioned and sorted, the sorted result is
checkpointed so that its partitions and their order stay fixed, each
partition's size is counted (one small row per partition), and every row gets
its partition's offset plus its index within the partition.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, functions as F


def number_rows(df: DataFrame, order: list[Column | str], start: int, name: str) -> DataFrame:
    """Add ``name`` = start + 1, start + 2, ... following ``order``.

    ``order`` must be a total order over the rows for the numbering to be
    deterministic.  The sort result is written to the checkpoint directory.
    """
    ordered = df.orderBy(*order).checkpoint(eager=True)
    tagged = ordered.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_row", F.monotonically_increasing_id()
    )
    sizes = {r["_pid"]: r["count"] for r in tagged.groupBy("_pid").count().collect()}
    if not sizes:
        return ordered.withColumn(name, F.lit(None).cast("bigint")).limit(0)
    pids = sorted(sizes)
    offsets = dict(zip(pids, accumulate([0] + [sizes[p] for p in pids[:-1]])))
    offset_of = F.create_map(*[x for p in pids for x in (F.lit(p), F.lit(offsets[p]).cast("bigint"))])
    # monotonically_increasing_id() is (partition index << 33) + index within partition.
    index = F.col("_row") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return tagged.withColumn(name, F.lit(start) + offset_of[F.col("_pid")] + index + 1).drop("_pid", "_row")
