"""Prove by a tree of hashes that a dataset's rows are the ones it was published with.

Each row is a leaf: the SHA-256 of its fields, each with its length before it.
The leaves of a group stand in order, and every ``FAN`` neighbours become one
node above them, level by level, until the group has one hash.  Those hashes
are the leaves of one more tree, whose top is the dataset's root.  A row's
path lists its neighbours on each level, so its hash leads to the root without
any other row, and a changed row leads elsewhere.

On each level a window over a run of neighbours supplies them by fixed lags
and leads, masked by the row's slot and the length of the run, and the row in
the first slot hashes the parent.  No window and no join key holds more than
``FAN`` rows, however large a group is.

Defined results: a NULL field has a mark of its own and differs from an empty
one; rows without a group form the first group, and NULL ids come first in
theirs.  Rows that share an id stand in the order of their hashes; equal rows
are leaves each.  An empty table has no rows to prove.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from snapfold.llm.batches import free_name
from snapfold.operators.sequence import number_rows
from snapfold.sources.spool import Spool

FAN = 16


def record_hash(*fields: Column | str) -> Column:
    """Hash of a row's fields as text: ``-`` for NULL, otherwise the length in bytes, a colon and the value."""
    own = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    marked = [F.coalesce(F.concat(F.octet_length(f).cast("string"), F.lit(":"), f), F.lit("-")) for f in own]
    return F.sha2(F.concat(*marked), 256)


def fold(leaf: Column | str, path: Column | str) -> Column:
    """The root that a leaf's hash leads to by its path."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(path, leaf, lambda own, level: F.sha2(F.concat(level["before"], own, level["after"]), 256))


def path_hash(path: Column | str) -> Column:
    """One hash over all neighbours on a path."""
    return F.sha2(F.array_join(F.transform(path, lambda level: F.concat(level["before"], level["after"])), ""), 256)


def _neighbours(nodes: DataFrame) -> DataFrame:
    """``nodes`` (tree, place, n: nodes on this level of the tree, hash) with ``run`` and the hashes ``before`` and ``after`` in it."""
    nodes = nodes.withColumn("run", F.floor(F.col("place") / FAN))
    slot = F.col("place") - F.col("run") * FAN
    length = F.least(F.lit(FAN), F.col("n") - F.col("run") * FAN)
    run = Window.partitionBy("tree", "run").orderBy("place")
    before = [F.when(slot >= k, F.lag("hash", k).over(run)) for k in range(FAN - 1, 0, -1)]
    after = [F.when(slot + k < length, F.lead("hash", k).over(run)) for k in range(1, FAN)]
    return nodes.withColumns({"before": F.concat_ws("", *before), "after": F.concat_ws("", *after)})


def _parents(nodes: DataFrame) -> DataFrame:
    """The level above; a tree that has come down to one node keeps it."""
    first = _neighbours(nodes).filter(F.col("place") == F.col("run") * FAN)
    above = F.when(F.col("n") > 1, F.sha2(F.concat("hash", "after"), 256)).otherwise(F.col("hash"))
    return first.select("tree", F.col("run").alias("place"), F.ceil(F.col("n") / FAN).alias("n"), above.alias("hash"))


def _levels(leaves: DataFrame, longest: int, spool: Spool) -> list[DataFrame]:
    levels = [leaves]
    while longest > 1:
        levels.append(spool.write(_parents(levels[-1].select("tree", "place", "n", "hash"))))
        longest = -(-longest // FAN)
    return levels


def _paths(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The leaves with the columns of ``above`` (tree, path from the tree's top, others), their path made whole."""
    others = [c for c in above.columns if c not in ("tree", "path")]
    upper = above.withColumn("run", F.lit(0).cast("long"))
    for level in reversed(levels[:-1] or levels):  # ``above`` belongs to the top
        own = _neighbours(level).join(upper, ["tree", "run"])
        path = F.when(F.col("n") > 1, F.concat(F.array(F.struct("before", "after")), "path")).otherwise(F.col("path"))
        carried = [c for c in level.columns if c not in ("tree", "place", "n", "hash")]
        upper = own.select("tree", F.col("place").alias("run"), path.alias("path"), *others, *carried)
    return upper


def prove(leaves: DataFrame, group: str, order: str, leaf: str) -> tuple[DataFrame, str]:
    """``leaves`` with a struct column, and that column's name.

    ``leaf`` holds each row's hash.  The struct's fields: ``subroot``, the hash
    of the row's group; ``root``, that of the dataset; ``path``, for ``fold``.
    """
    spool, name = Spool(leaves.sparkSession), free_name(leaves, "proof")
    rows = leaves.select(
        F.col(group).alias("group"), F.col(order).alias("id"), F.col(leaf).alias("hash"), F.monotonically_increasing_id().alias("tie"), F.struct("*").alias("row")
    )
    placed = number_rows(rows, [F.asc_nulls_first("group"), F.asc_nulls_first("id"), "hash", "tie"], -1, "number")
    groups = placed.groupBy("group").agg(F.min("number").alias("first"), F.count("*").alias("n"))
    groups = spool.write(number_rows(groups, [F.asc_nulls_first("group")], -1, "tree"))
    size = groups.agg(F.count("*").alias("groups"), F.max("n").alias("longest")).first()
    own = placed.join(groups.withColumnRenamed("group", "of"), F.col("group").eqNullSafe(F.col("of")))
    own = own.select("tree", (F.col("number") - F.col("first")).alias("place"), "n", "hash", "row")
    levels = _levels(own, size["longest"] or 0, spool)

    tops = levels[-1].select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), F.lit(size["groups"]).alias("n"), "hash")
    over = _levels(tops, size["groups"], spool)
    root = over[-1].select("hash").first()
    kind = "array<struct<before: string, after: string>>"
    start = leaves.sparkSession.range(1).select(F.col("id").alias("tree"), F.array().cast(kind).alias("path"))
    above = _paths(over, start).select(F.col("run").alias("tree"), "path")
    above = spool.write(above.join(tops.select(F.col("place").alias("tree"), F.col("hash").alias("subroot")), "tree"))
    proof = F.struct("subroot", F.lit(root and root["hash"]).cast("string").alias("root"), "path")
    return _paths(levels, above).select("row.*", proof.alias(name)), name


def manifest(rows: DataFrame, fields: list[str], group: str, order: str) -> DataFrame:
    """``order``, ``group``, ``leaf``, ``subroot``, ``root`` and ``path`` of every row: what to publish beside a dataset."""
    leaves = rows.select(F.col(order).alias("order"), F.col(group).alias("group"), record_hash(*fields).alias("leaf"))
    proved, found = prove(leaves, "group", "order", "leaf")
    return proved.select(F.col("order").alias(order), F.col("group").alias(group), "leaf", f"{found}.*")
