"""Streaming jobs run to completion over everything landed, then read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from snapfold.plans.context import warehouse_root
from snapfold.plans.products import history
from snapfold.plans.star import outcomes
from snapfold.sources.warehouse import Warehouse
from snapfold.streaming import jobs


def stream_bad_pages(spark: SparkSession, landing_root: str) -> DataFrame:
    state = warehouse_root(spark, landing_root, "stream_bad_pages")
    jobs.run_bad_page_alerts(spark, landing_root, state)
    return spark.read.parquet(f"{state}/alerts")


def stream_hourly_page_counts(spark: SparkSession, landing_root: str) -> DataFrame:
    state = warehouse_root(spark, landing_root, "stream_hourly_page_counts")
    jobs.run_hourly_page_counts(spark, landing_root, state)
    return Warehouse(spark, f"{state}/tables", "hourly_page_counts").read("hourly_page_counts", jobs.HOURLY_SCHEMA)


def stream_contacts_upsert(spark: SparkSession, landing_root: str) -> DataFrame:
    state = warehouse_root(spark, landing_root, "stream_contacts_upsert")
    jobs.run_contacts_upsert(spark, landing_root, state)
    wh = Warehouse(spark, f"{state}/tables", "contacts_upsert")
    return wh.read("dim_contacts", jobs.upsert_schema(jobs.CONTACTS)).select("contact_id", "firstname", "lastname", "email")


def stream_line_items_upsert(spark: SparkSession, landing_root: str) -> DataFrame:
    state = warehouse_root(spark, landing_root, "stream_line_items_upsert")
    jobs.run_line_items_upsert(spark, landing_root, state)
    wh = Warehouse(spark, f"{state}/tables", "line_items_upsert")
    table = wh.read("fact_line_items", jobs.upsert_schema(jobs.LINE_ITEMS))
    return table.select("line_item_id", "deal_id", "product_id", "quantity")


def stream_scd2_products(spark: SparkSession, landing_root: str) -> DataFrame:
    state = warehouse_root(spark, landing_root, "stream_scd2_products")
    return history(jobs.run_stream_scd2(spark, landing_root, state, streams_ended=True))


def stream_star_load(spark: SparkSession, landing_root: str) -> DataFrame:
    state = warehouse_root(spark, landing_root, "stream_star_load")
    return outcomes(jobs.run_stream_star(spark, landing_root, state, streams_ended=True)).orderBy("load_no")
