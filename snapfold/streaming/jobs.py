"""Streaming jobs: alerts, windowed counts, upserts and load-driven folds.

Every job keeps a streaming checkpoint under its state directory, so a
restart resumes after the last completed micro-batch.  Sinks are exactly
once: file sinks through their own commit log, upserts through a warehouse
commit per micro-batch that a replayed batch finds and skips.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from snapfold.functions.keys import first_element, is_key_text, read_key
from snapfold.functions.rules import is_valid_int, stored_int
from snapfold.operators.checks import OK_STATUS, type_violation_flag
from snapfold.operators.flatten import raw_text, typed
from snapfold.operators.scd import latest_per_key
from snapfold.plans.context import snapshot_time
from snapfold.plans.products import SCD2_JOB, apply_scd2_loads
from snapfold.plans.star import JOB as STAR_JOB, apply_loads
from snapfold.sources.landed import PAGE_SCHEMA, PAGES_TABLE, object_schema
from snapfold.sources.warehouse import Warehouse
from snapfold.specs import CONTACTS, LINE_ITEMS, PRODUCTS, STAR_ENTITIES, Entity
from snapfold.streaming.sources import read_stream

LINE_ORDER = ["load_no", "page_no", "pos"]


def _run(query_builder, checkpoint: str, once: bool = True):
    """Start a streaming query and, with ``once``, process what is available and stop."""
    writer = query_builder.option("checkpointLocation", checkpoint)
    if once:
        writer = writer.trigger(availableNow=True)
    q = writer.start()
    if once:
        q.awaitTermination()
    return q


def bad_pages_stream(spark: SparkSession, landing_root: str) -> DataFrame:
    pages = read_stream(spark, landing_root, PAGES_TABLE, PAGE_SCHEMA)
    bad_status = ~F.col("status_code").eqNullSafe(OK_STATUS)
    return pages.filter(bad_status | ~F.col("has_results")).select(
        "page_id", "entity", "load_no", "status_code", F.when(bad_status, "status").otherwise("results").alias("problem")
    )


def run_bad_page_alerts(spark: SparkSession, landing_root: str, state_root: str, once: bool = True):
    """Append one alert per unusable response to ``<state>/alerts`` (file sink: exactly once)."""
    out = f"{state_root}/alerts"
    builder = bad_pages_stream(spark, landing_root).writeStream.format("parquet").option("path", out)
    return _run(builder, f"{state_root}/checkpoint", once)


def hourly_page_counts_stream(spark: SparkSession, landing_root: str) -> DataFrame:
    """Pages per entity and hour of landing.

    No watermark: a page that lands days late still updates its own window,
    and the state holds one row per (entity, hour).
    """
    pages = read_stream(spark, landing_root, PAGES_TABLE, PAGE_SCHEMA)
    bad = ~F.col("status_code").eqNullSafe(OK_STATUS) | ~F.col("has_results")
    return pages.groupBy("entity", F.window("fetched_at", "1 hour").alias("w")).agg(
        F.count("*").alias("pages"), F.count_if(bad).alias("bad_pages")
    ).select("entity", F.col("w.start").alias("window_start"), "pages", "bad_pages")


def _versioned_sink(wh: Warehouse, table: str, build: Callable[[DataFrame, DataFrame], DataFrame], schema: T.StructType):
    """foreachBatch function that merges a micro-batch into a warehouse table, once per batch id."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        wh.refresh()
        if batch_id + 1 in wh.records():
            return
        current = wh.read(table, schema)
        merged = build(current, batch)
        path = wh.write(merged, table, batch_id + 1)
        wh.commit(batch_id + 1, [], {table: path})

    return sink


HOURLY_SCHEMA = T.StructType(
    [
        T.StructField("entity", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("pages", T.LongType()),
        T.StructField("bad_pages", T.LongType()),
    ]
)


def run_hourly_page_counts(spark: SparkSession, landing_root: str, state_root: str, once: bool = True):
    """Keep ``hourly_page_counts`` current: each batch's updated windows replace their rows."""
    wh = Warehouse(spark, f"{state_root}/tables", "hourly_page_counts")

    def build(current: DataFrame, batch: DataFrame) -> DataFrame:
        return current.join(batch.select("entity", "window_start"), ["entity", "window_start"], "left_anti").unionByName(batch)

    builder = hourly_page_counts_stream(spark, landing_root).writeStream.outputMode("update").foreachBatch(
        _versioned_sink(wh, "hourly_page_counts", build, HOURLY_SCHEMA)
    )
    return _run(builder, f"{state_root}/checkpoint", once)


def _upsert_latest(key: str, columns: list[str]) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Merge: per key keep the line highest in (load_no, page_no, pos), stored or new."""

    def build(current: DataFrame, batch: DataFrame) -> DataFrame:
        both = current.unionByName(batch.select(*current.columns))
        return latest_per_key(both, [key], LINE_ORDER, columns + LINE_ORDER).select(*current.columns)

    return build


def upsert_schema(entity: Entity) -> T.StructType:
    fields = list(entity.table_schema().fields)
    fields += [T.StructField(c, T.IntegerType()) for c in LINE_ORDER]
    return T.StructType(fields)


def run_contacts_upsert(spark: SparkSession, landing_root: str, state_root: str, once: bool = True, files_per_batch=None):
    """Upsert streamed contact lines into ``dim_contacts`` (values as sent)."""
    wh = Warehouse(spark, f"{state_root}/tables", "contacts_upsert")
    lines = read_stream(spark, landing_root, CONTACTS.objects_table, object_schema(CONTACTS), files_per_batch)
    rows = lines.filter(is_key_text(F.col("id"))).select(
        read_key(F.col("id")).alias("contact_id"), *[raw_text(CONTACTS.column(c)).alias(c) for c in CONTACTS.attributes], *LINE_ORDER
    )
    sink = _versioned_sink(wh, "dim_contacts", _upsert_latest("contact_id", CONTACTS.attributes), upsert_schema(CONTACTS))
    return _run(rows.writeStream.foreachBatch(sink), f"{state_root}/checkpoint", once)


REJECT_SCHEMA = T.StructType([T.StructField("record_id", T.LongType()), T.StructField("load_no", T.IntegerType())])


def run_line_items_upsert(spark: SparkSession, landing_root: str, state_root: str, once: bool = True, files_per_batch=None):
    """Upsert streamed line items into ``fact_line_items``; unreadable lines go to ``rejects``."""
    wh = Warehouse(spark, f"{state_root}/tables", "line_items_upsert")
    lines = read_stream(spark, landing_root, LINE_ITEMS.objects_table, object_schema(LINE_ITEMS), files_per_batch)
    bad = F.coalesce(type_violation_flag(LINE_ITEMS), F.lit(False)) | ~is_key_text(F.col("id"))
    bad |= ~F.coalesce(is_key_text(first_element(F.col("deal_ids"))), F.lit(False))  # only the product may be missing
    flagged = lines.withColumn("_bad", bad)
    schema = upsert_schema(LINE_ITEMS)
    merge = _upsert_latest("line_item_id", LINE_ITEMS.attributes)

    def sink(batch: DataFrame, batch_id: int) -> None:
        wh.refresh()
        if batch_id + 1 in wh.records():
            return
        # Both tables read the batch from its files: kept in memory it is many times as large.
        good = typed(batch.filter(~F.col("_bad")), LINE_ITEMS, keep=LINE_ORDER)
        rejected = batch.filter(F.col("_bad")).select("record_id", "load_no").distinct()
        current = wh.read("fact_line_items", schema)
        written = wh.write_all({"fact_line_items": merge(current, good), "rejects": rejected}, batch_id + 1)
        wh.commit(batch_id + 1, [], written)

    return _run(flagged.writeStream.foreachBatch(sink), f"{state_root}/checkpoint", once)


def read_rejects(wh: Warehouse) -> DataFrame:
    paths = list(wh.versions("rejects").values())
    if not paths:
        return wh.spark.createDataFrame([], REJECT_SCHEMA)
    return wh.spark.read.schema(REJECT_SCHEMA).parquet(*paths).distinct()


def land_streams(spark: SparkSession, landing_root: str, state_root: str, entities: list[Entity]) -> str:
    """Copy streamed pages and object lines into a landing area of their own.

    The copies are file sinks (exactly once), laid out like any landing root,
    so the batch load jobs read them unchanged.  Returns that landing root.
    """
    landed = f"{state_root}/landed"
    streams = [(PAGES_TABLE, PAGE_SCHEMA)] + [(e.objects_table, object_schema(e)) for e in entities]
    for table, schema in streams:
        builder = read_stream(spark, landing_root, table, schema).writeStream.format("parquet").option(
            "path", f"{landed}/{table}.parquet"
        )
        _run(builder, f"{state_root}/checkpoints/{table}")
    return landed


def complete_loads(spark: SparkSession, landed_root: str, streams_ended: bool) -> list[int]:
    """Loads that may be applied: those below the highest landed load, or all once streams end."""
    from snapfold.plans.star import landed_loads

    loads = landed_loads(spark, landed_root)
    return loads if streams_ended else loads[:-1]


def run_stream_scd2(spark: SparkSession, landing_root: str, state_root: str, streams_ended: bool = False) -> Warehouse:
    """Type-2 product history fed by streamed landings, each load applied once in order."""
    landed = land_streams(spark, landing_root, state_root, [PRODUCTS])
    root = f"{state_root}/warehouse"
    pending = Warehouse(spark, root, SCD2_JOB).pending(complete_loads(spark, landed, streams_ended))
    apply_scd2_loads(spark, landed, root, {n: snapshot_time(n) for n in pending})
    return Warehouse(spark, root, SCD2_JOB)


def run_stream_star(spark: SparkSession, landing_root: str, state_root: str, streams_ended: bool = False) -> Warehouse:
    """The star load driven by streamed landings, each completed load processed once in order."""
    landed = land_streams(spark, landing_root, state_root, list(STAR_ENTITIES))
    root = f"{state_root}/warehouse"
    apply_loads(spark, landed, root, Warehouse(spark, root, STAR_JOB).pending(complete_loads(spark, landed, streams_ended)))
    return Warehouse(spark, root, STAR_JOB)
