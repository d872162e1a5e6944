"""Star load that sets bad lines aside instead of failing tables or loads.

Every landed line of a load is either applied or quarantined with the first
reason that applies: its response had a bad status, a required path is
missing, a value cannot be stored, or a foreign key names no parent key after
the parent's remaining lines of the same load were applied.  The five tables,
the load's quarantined lines and a type-2 history of the remaining contacts
commit together.

Tables that grow with the source are joined by merging, never sent whole to
every executor through the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from snapfold.operators.checks import OK_STATUS, missing_path_flag, type_violation_flag
from snapfold.operators.flatten import typed
from snapfold.functions.time import ntz
from snapfold.operators.scd import STANDARD, latest_per_key, scd1_merge, scd2_merge
from snapfold.plans.context import snapshot_time, warehouse_root
from snapfold.plans.star import ARRIVAL, landed_loads
from snapfold.sources.landed import distinct_lines, load_is, read_objects, read_pages
from snapfold.sources.spool import Spool
from snapfold.sources.warehouse import Warehouse
from snapfold.specs import CONTACTS, ENTITIES, STAR_ENTITIES

JOB = "star_quarantine"
QUARANTINE = "quarantine"
CONTACT_HISTORY = "dim_contacts_history"
CONTACT_HISTORY_SCHEMA = T.StructType(
    CONTACTS.table_schema().fields + [T.StructField(c, T.TimestampNTZType(), True) for c in ("start_date", "end_date")]
)
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("entity", T.StringType(), False),
        T.StructField("load_no", T.IntegerType(), False),
        T.StructField("record_id", T.LongType(), False),
        T.StructField("reason", T.StringType(), False),
    ]
)


def _reasoned(lines: DataFrame, pages: DataFrame, entity) -> DataFrame:
    """Typed lines with the first structural reason to set them aside (or NULL)."""
    status = pages.select(F.col("page_id").alias("_page"), F.col("status_code").alias("_status"))
    with_status = lines.join(status, lines["page_id"] == status["_page"], "left")
    missing = missing_path_flag(entity)
    reason = (
        F.when(~F.col("_status").eqNullSafe(OK_STATUS), F.lit("status"))
        .when(missing if missing is not None else F.lit(False), F.lit("path"))
        .when(type_violation_flag(entity), F.lit("type"))
    )
    flagged = with_status.withColumn("_reason", reason)
    return typed(flagged, entity, keep=("record_id", "load_no", "page_no", "pos", "_reason"))


def _contact_versions(wh: Warehouse, rows: DataFrame, load_no: int) -> DataFrame:
    """The contact history after this load's remaining contact lines."""
    sent = latest_per_key(rows, [CONTACTS.key], ARRIVAL, CONTACTS.attributes).hint("merge")
    history = wh.read(CONTACT_HISTORY, CONTACT_HISTORY_SCHEMA)
    return scd2_merge(history, sent, CONTACTS.key, CONTACTS.attributes, ntz(snapshot_time(load_no)), None, STANDARD)[0]


def apply_quarantine_load(spark: SparkSession, landing_root: str, warehouse_root: str, load_no: int) -> None:
    wh = Warehouse(spark, warehouse_root, JOB)
    wh.create_tables({e.dimension: e.table_schema() for e in STAR_ENTITIES})
    if load_no in wh.records():
        return
    wh.refuse_late(load_no)
    only = load_is(load_no)
    pages = read_pages(spark, landing_root, only)
    spool, merged, written, quarantined = Spool(spark), {}, {}, []
    for e in STAR_ENTITIES:
        current = wh.read(e.dimension, e.table_schema())
        rows = _reasoned(distinct_lines(read_objects(spark, landing_root, e, only)), pages, e)
        for fk in e.foreign_keys:
            parent = ENTITIES[fk.parent]
            keys = merged[parent.name].select(F.col(parent.key).alias(f"_pk_{fk.column}")).withColumn(f"_has_{fk.column}", F.lit(True))
            rows = rows.join(keys.hint("merge"), rows[fk.column] == keys[f"_pk_{fk.column}"], "left")
            orphan = F.col(fk.column).isNotNull() & F.col(f"_has_{fk.column}").isNull()
            rows = rows.withColumn("_reason", F.coalesce(F.col("_reason"), F.when(orphan, F.lit("foreign_key"))))
            rows = rows.drop(f"_pk_{fk.column}", f"_has_{fk.column}")
        rows = spool.write(rows)
        remaining = rows.filter(F.col("_reason").isNull()).drop("_reason", "record_id", "load_no")
        written[e.dimension] = wh.write(scd1_merge(current, remaining, e.key, ARRIVAL), e.dimension, load_no)
        merged[e.name] = spark.read.schema(e.table_schema()).parquet(written[e.dimension])
        if e is CONTACTS:
            history = _contact_versions(wh, remaining, load_no)
        quarantined.append(
            rows.filter(F.col("_reason").isNotNull()).select(
                F.lit(e.name).alias("entity"), "load_no", "record_id", F.col("_reason").alias("reason")
            )
        )
    written |= wh.write_all({QUARANTINE: reduce(DataFrame.unionByName, quarantined), CONTACT_HISTORY: history}, load_no)
    wh.commit(load_no, [], written)


def quarantined_lines(wh: Warehouse) -> DataFrame:
    """Every quarantined line of every committed load."""
    paths = list(wh.versions(QUARANTINE).values())
    if not paths:
        return wh.spark.createDataFrame([], QUARANTINE_SCHEMA)
    return wh.spark.read.schema(QUARANTINE_SCHEMA).parquet(*paths)


def quarantine_run(spark: SparkSession, landing_root: str) -> Warehouse:
    """Apply every landed load that is still pending; the warehouse with their tables."""
    root = warehouse_root(spark, landing_root, JOB)
    for n in Warehouse(spark, root, JOB).pending(landed_loads(spark, landing_root)):
        apply_quarantine_load(spark, landing_root, root, n)
    return Warehouse(spark, root, JOB)


def star_load_quarantine(spark: SparkSession, landing_root: str) -> DataFrame:
    return quarantined_lines(quarantine_run(spark, landing_root))


def contact_history(spark: SparkSession, landing_root: str) -> DataFrame:
    """Versions of contacts' names and emails over all loads; a bad line keeps only itself out."""
    return quarantine_run(spark, landing_root).read(CONTACT_HISTORY, CONTACT_HISTORY_SCHEMA)
