"""Product loads into a version history (type 2) or a previous-value table (type 3).

Each load is staged first: the load's product pages and lines are checked
(bad responses, missing keys, values the columns cannot hold, a key on two
lines), and only a clean load replaces the staging table.  The staged rows
are then merged into the stored table, which is published as a new version.
A rejected load writes nothing.  A backlog of loads is checked in one Spark job
and merged in one pass: each key's staged rows are folded in load order.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Collection, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from snapfold.operators.checks import (
    bad_status_pages,
    missing_paths_of,
    pages_missing_results,
    repeated_keys,
    type_violations_of,
)
from snapfold.operators.flatten import typed
from snapfold.operators.scd import REFERENCE, latest_per_key, scd2_versions, scd3_versions
from snapfold.plans.star import TOGETHER
from snapfold.sources.landed import load_in, read_objects, read_pages
from snapfold.sources.warehouse import Warehouse
from snapfold.specs import (
    DIM2_PRODUCTS_SCHEMA,
    DIM3_PRODUCTS_SCHEMA,
    PRODUCT_TRACKED,
    PRODUCTS,
)

HISTORY = "dim2_products"
PREVIOUS = "dim3_products"
STAGING = "stg_products"
SCD2_JOB = "scd2"
SCD3_JOB = "scd3"
ACCEPTED, REJECTED = "applied", "rejected"

OUTCOME_SCHEMA = T.StructType(
    [
        T.StructField("load_no", T.IntegerType(), False),
        T.StructField("load_ts", T.StringType(), True),
        T.StructField("outcome", T.StringType(), False),
        T.StructField("rows_after", T.LongType(), False),
    ]
)


def product_load_problems(pages: DataFrame, lines: DataFrame) -> list[tuple[str, DataFrame]]:
    """Checks that reject a product load, each as (name, violating rows)."""
    product_pages = pages.filter(F.col("entity") == PRODUCTS.name)
    return [
        ("status", bad_status_pages(product_pages)),
        ("path", pages_missing_results(product_pages)),
        ("path", missing_paths_of(lines, PRODUCTS)),
        ("type", type_violations_of(lines, PRODUCTS)),
        ("repeated_key", repeated_keys(lines, PRODUCTS, PRODUCT_TRACKED)),
    ]


def staged_rows(lines: DataFrame) -> DataFrame:
    """Each load's typed products, one row per key (repeated lines collapse)."""
    return latest_per_key(typed(lines, PRODUCTS), [PRODUCTS.key, "load_no"], ["page_no", "pos"], list(PRODUCT_TRACKED))


def refused_loads(pages: DataFrame, lines: DataFrame, broken: Mapping[int, Collection[str]]) -> dict[int, str]:
    """Why each load with a problem is refused, found in one Spark job for all loads."""
    found = [df.select("load_no", F.lit(name).alias("problem")).distinct() for name, df in product_load_problems(pages, lines)]
    problems: dict[int, set[str]] = {n: {"path"} for n, names in broken.items() if PRODUCTS.name in names}
    for row in reduce(DataFrame.unionByName, found).collect():  # at most one row per load and check
        problems.setdefault(row["load_no"], set()).add(row["problem"])
    return {n: ", ".join(sorted(names)) for n, names in problems.items()}


def _rows_after(wh: Warehouse) -> int:
    """Row count of the job's table after the last committed load (0 before any)."""
    rows = wh.outcomes([wh.last_processed()])
    return rows[0]["rows_after"] if rows else 0


Broken = Mapping[int, Collection[str]]


def _apply_loads(
    spark: SparkSession,
    landing_root: str,
    wh: Warehouse,
    loads: Collection[int],
    table: str,
    schema: T.StructType,
    merged: Callable[[DataFrame, DataFrame, list[int]], DataFrame],
    load_ts: Mapping[int, dt.datetime],
    broken: Broken,
) -> list[dict]:
    """Stage the loads and write the table as each of them leaves it; a load's staging table and version commit together."""
    wh.create_tables({table: schema})
    new = sorted(n for n in set(loads) if n not in wh.records())
    for n in new:
        wh.refuse_late(n)
    for i in range(0, len(new), TOGETHER):
        part = new[i : i + TOGETHER]
        lines = read_objects(spark, landing_root, PRODUCTS, load_in(part))
        refused = refused_loads(read_pages(spark, landing_root, load_in(part)), lines, {n: broken.get(n, ()) for n in part})
        clean, rows, written = [n for n in part if n not in refused], _rows_after(wh), {}
        if clean:
            staged = staged_rows(lines.filter(load_in(clean)))
            frames = {STAGING: (staged, clean), table: (merged(wh.read(table, schema), staged, clean), clean)}
            written = wh.write_all_versions(frames)
        for n in part:
            rows = written[table][n][1] if n in clean else rows
            row = {
                "load_no": n,
                "load_ts": load_ts[n].isoformat(sep=" ") if n in load_ts else None,
                "outcome": ACCEPTED if n in clean else REJECTED,
                "rows_after": rows,
                "reason": refused.get(n, ""),
            }
            wh.commit(n, [row], {t: versions[n][0] for t, versions in written.items() if n in versions})
    return wh.outcomes(list(loads))


def apply_scd2_loads(
    spark: SparkSession, landing_root: str, warehouse_root: str, load_ts: Mapping[int, dt.datetime], mode: str = REFERENCE, broken: Broken | None = None
) -> list[dict]:
    """Apply product loads to the version history, in load order, each stamped with its time in ``load_ts``.

    A load already processed is skipped; its recorded outcome is returned.
    """
    wh = Warehouse(spark, warehouse_root, SCD2_JOB)

    def merged(current: DataFrame, staged: DataFrame, loads: list[int]) -> DataFrame:
        # Surrogate keys run 1..N without gaps, so the next one follows the row count.
        return scd2_versions(current, staged, PRODUCTS.key, PRODUCT_TRACKED, {n: load_ts[n] for n in loads}, _rows_after(wh), mode)

    return _apply_loads(spark, landing_root, wh, load_ts, HISTORY, DIM2_PRODUCTS_SCHEMA, merged, load_ts, broken or {})


def apply_scd3_loads(
    spark: SparkSession, landing_root: str, warehouse_root: str, loads: Collection[int], mode: str = REFERENCE, broken: Broken | None = None
) -> list[dict]:
    """Apply product loads to the previous-value table, in load order.

    A load number already committed is skipped, so re-running a day does not
    shift the previous values a second time.
    """

    def merged(current: DataFrame, staged: DataFrame, loads: list[int]) -> DataFrame:
        return scd3_versions(current, staged, PRODUCTS.key, PRODUCT_TRACKED, loads, mode)

    wh = Warehouse(spark, warehouse_root, SCD3_JOB)
    return _apply_loads(spark, landing_root, wh, loads, PREVIOUS, DIM3_PRODUCTS_SCHEMA, merged, {}, broken or {})


def apply_scd2_load(
    spark: SparkSession, landing_root: str, warehouse_root: str, load_no: int, load_ts: dt.datetime, mode: str = REFERENCE, broken: Collection[str] = ()
) -> dict:
    """Apply one product load to the version history, stamped ``load_ts``."""
    return apply_scd2_loads(spark, landing_root, warehouse_root, {load_no: load_ts}, mode, {load_no: broken})[0]


def apply_scd3_load(
    spark: SparkSession, landing_root: str, warehouse_root: str, load_no: int, mode: str = REFERENCE, broken: Collection[str] = ()
) -> dict:
    """Apply one product load to the previous-value table."""
    return apply_scd3_loads(spark, landing_root, warehouse_root, [load_no], mode, {load_no: broken})[0]


def history(wh: Warehouse, as_of: int | None = None) -> DataFrame:
    return wh.read(HISTORY, DIM2_PRODUCTS_SCHEMA, as_of)


def previous_values(wh: Warehouse, as_of: int | None = None) -> DataFrame:
    return wh.read(PREVIOUS, DIM3_PRODUCTS_SCHEMA, as_of)


def applied_loads(wh: Warehouse) -> DataFrame:
    """(load_no, load_ts) of the loads the job applied."""
    return (
        wh.outcome_frame(OUTCOME_SCHEMA)
        .filter(F.col("outcome") == ACCEPTED)
        .select("load_no", F.col("load_ts").cast(T.TimestampNTZType()).alias("load_ts"))
    )
