"""Reports on the product version history (type 2) and previous-value table (type 3)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from snapfold.functions.compare import same_null_safe
from snapfold.functions.time import ntz
from snapfold.operators.scd import STANDARD
from snapfold.plans.context import snapshot_time
from snapfold.plans.products import (
    STAGING,
    applied_loads,
    history,
    previous_values,
)
from snapfold.plans.runs import scd2_run, scd3_run
from snapfold.specs import PRODUCT_TRACKED, STG_PRODUCTS_SCHEMA


def scd2_product_history(spark: SparkSession, landing_root: str) -> DataFrame:
    return history(scd2_run(spark, landing_root))


def scd2_standard_history(spark: SparkSession, landing_root: str) -> DataFrame:
    return history(scd2_run(spark, landing_root, STANDARD))


def scd3_product_previous(spark: SparkSession, landing_root: str) -> DataFrame:
    return previous_values(scd3_run(spark, landing_root))


def scd3_on_change(spark: SparkSession, landing_root: str) -> DataFrame:
    return previous_values(scd3_run(spark, landing_root, STANDARD))


def staged_products(spark: SparkSession, landing_root: str) -> DataFrame:
    """The staging table as the last accepted product load left it."""
    wh = scd2_run(spark, landing_root)
    load = wh.version(STAGING)
    staged = wh.read(STAGING, STG_PRODUCTS_SCHEMA)
    return staged.select(F.lit(load).cast("int").alias("load_no"), *staged.columns)


def scd2_versions_to_close(spark: SparkSession, landing_root: str) -> DataFrame:
    """Per applied load, the keys whose open version the load closed."""
    wh = scd2_run(spark, landing_root)
    loads = applied_loads(wh)
    h = history(wh)
    return h.join(loads, h["end_date"] == loads["load_ts"]).select(
        "load_no", "product_id", F.col("surrogate_key").alias("closed_surrogate_key")
    )


def scd2_versions_to_open(spark: SparkSession, landing_root: str) -> DataFrame:
    """Per applied load, the staged rows that became new open versions."""
    wh = scd2_run(spark, landing_root)
    loads = applied_loads(wh)
    h = history(wh)
    return h.join(loads, h["start_date"] == loads["load_ts"]).select(
        "load_no", "product_id", F.col("surrogate_key").alias("new_surrogate_key")
    )


def scd2_open_versions(spark: SparkSession, landing_root: str) -> DataFrame:
    h = history(scd2_run(spark, landing_root))
    return h.filter(F.col("end_date").isNull()).select(
        "product_id", "surrogate_key", "name", "description", "price", "start_date"
    )


def products_without_open_version(spark: SparkSession, landing_root: str) -> DataFrame:
    h = history(scd2_run(spark, landing_root))
    return (
        h.groupBy("product_id")
        .agg(
            F.count("*").alias("versions"),
            F.count_if(F.col("end_date").isNull()).alias("_open"),
            F.max("end_date").alias("last_end_date"),
        )
        .filter(F.col("_open") == 0)
        .drop("_open")
    )


def scd2_missed_changes(spark: SparkSession, landing_root: str) -> DataFrame:
    """Sent rows that the history does not show as current right after their load."""
    wh = scd2_run(spark, landing_root)
    loads = applied_loads(wh).collect()  # one row per applied load
    h = history(wh).alias("h")
    staged = None
    for r in loads:
        part = wh.read(STAGING, STG_PRODUCTS_SCHEMA, r["load_no"]).select(
            F.lit(r["load_no"]).alias("load_no"), ntz(r["load_ts"]).alias("ts"), "*"
        )
        staged = part if staged is None else staged.unionByName(part)
    if staged is None:
        return wh.spark.createDataFrame([], "load_no int, product_id decimal(38,0)")
    s = staged.alias("s")
    current_then = (
        (F.col("h.product_id") == F.col("s.product_id"))
        & (F.col("h.start_date") <= F.col("s.ts"))
        & (F.col("h.end_date").isNull() | (F.col("h.end_date") > F.col("s.ts")))
        & same_null_safe(lambda c: F.col(f"h.{c}"), lambda c: F.col(f"s.{c}"), PRODUCT_TRACKED)
    )
    return s.join(h, current_then, "left_anti").select("load_no", "product_id")


def scd2_integrity_check(spark: SparkSession, landing_root: str) -> DataFrame:
    """Violations of the history's invariants; a correct history gives none."""
    return history_violations(history(scd2_run(spark, landing_root)))


def history_violations(h: DataFrame) -> DataFrame:
    """Keys with two open versions, empty or overlapping intervals, and missing surrogate keys."""
    key_t = T.DecimalType(38, 0)
    two_open = (
        h.filter(F.col("end_date").isNull())
        .groupBy("product_id")
        .count()
        .filter(F.col("count") > 1)
        .select(F.lit("two_open").alias("check_name"), "product_id", F.lit(None).cast("bigint").alias("surrogate_key"))
    )
    empty = h.filter(F.col("end_date").isNotNull() & (F.col("end_date") <= F.col("start_date"))).select(
        F.lit("empty_interval").alias("check_name"), "product_id", "surrogate_key"
    )
    # Versions of one key sorted by start: each must start no earlier than the previous one ends.
    from pyspark.sql import Window

    w = Window.partitionBy("product_id").orderBy("start_date", "surrogate_key")
    prev_end_max = F.max(F.coalesce(F.col("end_date"), ntz(dt.datetime(9999, 12, 31)))).over(
        w.rowsBetween(Window.unboundedPreceding, -1)
    )
    overlap = (
        h.withColumn("_prev_end", prev_end_max)
        .filter(F.col("_prev_end").isNotNull() & (F.col("_prev_end") > F.col("start_date")))
        .select(F.lit("overlap").alias("check_name"), "product_id", "surrogate_key")
    )
    last = h.agg(F.greatest(F.count("*"), F.coalesce(F.max("surrogate_key"), F.lit(0)))).first()[0]
    expected = h.sparkSession.range(1, int(last) + 1).withColumnRenamed("id", "surrogate_key")
    gaps = expected.join(h.select("surrogate_key"), "surrogate_key", "left_anti").select(
        F.lit("surrogate_gap").alias("check_name"), F.lit(None).cast(key_t).alias("product_id"), "surrogate_key"
    )
    return two_open.unionByName(empty).unionByName(overlap).unionByName(gaps)


def as_of_instants(loads: list[int], hour: int = 12) -> list[dt.datetime]:
    return [snapshot_time(n) + dt.timedelta(hours=hour) for n in loads]


def valid_versions_at(h: DataFrame, instants: list[dt.datetime]) -> DataFrame:
    """Each version once per given instant at which it is valid (start <= t < end).

    The instants are a short parameter list, so this is a per-row expression
    (an explode of the matching instants) instead of a join with a time table.
    """
    times = F.array(*[ntz(t) for t in instants])
    valid = F.filter(times, lambda t: (F.col("start_date") <= t) & (F.col("end_date").isNull() | (t < F.col("end_date"))))
    return h.withColumn("as_of", F.explode(valid))


def product_price_as_of(spark: SparkSession, landing_root: str) -> DataFrame:
    from snapfold.plans.star import landed_loads

    h = history(scd2_run(spark, landing_root))
    instants = as_of_instants(landed_loads(spark, landing_root))
    return valid_versions_at(h, instants).select("product_id", "as_of", "surrogate_key", "name", "price")


def scd3_changed_attributes(spark: SparkSession, landing_root: str) -> DataFrame:
    t = previous_values(scd3_run(spark, landing_root))
    parts = [
        F.when(~F.col(f"previous_{a}").eqNullSafe(F.col(a)), F.lit(a)) for a in PRODUCT_TRACKED
    ]
    return t.select("product_id", F.explode(F.filter(F.array(*parts), lambda x: x.isNotNull())).alias("attribute"))
