"""Keep a downstream database's copy of the star tables up to date by sending only changed rows.

A sync writes, for each table, the rows that are new or differ from what the copy
holds, whole and ready to apply.  Tables are numbered so that parents come
before the rows that refer to them.  The load that the copy has reached is recorded
last: a sync that stops halfway is done again from the same start.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

from snapfold.sources.warehouse import Warehouse
from snapfold.specs import STAR_ENTITIES, Entity

JOB = "downstream"


def changed_rows(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Rows of ``after`` that are new or differ, with ``change`` and ``changed_columns`` (NULL for a new row).

    Values compare as stored: NULL equals NULL, and NaN equals NaN.
    """
    columns = sorted(c for c in after.columns if c != key)
    held = before.select(F.col(key).alias("held_key"), F.struct(*columns).alias("held"))
    differing = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col("held")[c]), F.lit(c)) for c in columns]))
    new = F.col("held_key").isNull()
    joined = after.join(held, F.col(key) == F.col("held_key"), "left")
    return joined.select(
        *after.columns, F.when(new, "insert").otherwise("update").alias("change"), F.when(~new, differing).alias("changed_columns")
    ).filter("changed_columns IS NULL OR size(changed_columns) > 0")


def _changes_table(place: int, entity: Entity) -> str:
    return f"{place}_{entity.dimension}_changes"


def send_changes(source: Warehouse, copy: Warehouse) -> int | None:
    """Write what brings the copy to the source's newest load; returns that load, or None if the copy has it."""
    reached, newest = copy.last_processed(), source.last_processed()
    if newest is None or newest == reached:
        return None
    frames = {}
    for place, e in enumerate(STAR_ENTITIES):
        before = source.read(e.dimension, e.table_schema(), -1 if reached is None else reached)
        frames[_changes_table(place, e)] = changed_rows(before, source.read(e.dimension, e.table_schema()), e.key)
    copy.commit(newest, [], copy.write_all(frames, newest))
    return newest


def sent_changes(copy: Warehouse, load_no: int) -> DataFrame:
    """One row for each row sent by the sync that reached ``load_no``."""
    parts = []
    for place, e in enumerate(STAR_ENTITIES):
        rows = copy.spark.read.parquet(copy.versions(_changes_table(place, e))[load_no])
        parts.append(rows.select(F.lit(e.dimension).alias("table_name"), F.col(e.key).alias("row_key"), "change", "changed_columns"))
    return reduce(DataFrame.unionByName, parts)
