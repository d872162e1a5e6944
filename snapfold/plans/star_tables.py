"""The star tables as the daily star load publishes them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapfold.plans.context import warehouse_root
from snapfold.plans.runs import star_run
from snapfold.plans.star import JOB, apply_pending, apply_star_load, outcomes, read_table
from snapfold.sources.warehouse import Warehouse


def star_load(spark: SparkSession, landing_root: str) -> DataFrame:
    """Outcome and row count of every table for every landed load."""
    return outcomes(star_run(spark, landing_root)).orderBy("load_no")


def dim_contacts_final(spark: SparkSession, landing_root: str) -> DataFrame:
    return read_table(star_run(spark, landing_root), "dim_contacts")


def dim_companies_final(spark: SparkSession, landing_root: str) -> DataFrame:
    return read_table(star_run(spark, landing_root), "dim_companies")


def dim_deals_final(spark: SparkSession, landing_root: str) -> DataFrame:
    return read_table(star_run(spark, landing_root), "dim_deals")


def dim_products_final(spark: SparkSession, landing_root: str) -> DataFrame:
    return read_table(star_run(spark, landing_root), "dim_products")


def fact_line_items_final(spark: SparkSession, landing_root: str) -> DataFrame:
    return read_table(star_run(spark, landing_root), "fact_line_items")


def dim_products_after_load(spark: SparkSession, landing_root: str, load_no: int = 4) -> DataFrame:
    """Time travel: dim_products exactly as committed after ``load_no``."""
    return read_table(star_run(spark, landing_root), "dim_products", as_of=load_no)


def latest_load_only(spark: SparkSession, landing_root: str, caught_up_to: int = 2) -> DataFrame:
    """Daily run without catch-up after a pause.

    The warehouse is current up to load ``caught_up_to``; then only the newest
    landed load is applied.  Returns dim_products afterwards.
    """
    root = warehouse_root(spark, landing_root, f"star_after_pause_{caught_up_to}")
    wh = Warehouse(spark, root, JOB)
    for n in range(1, caught_up_to + 1):
        apply_star_load(spark, landing_root, root, n)
    apply_pending(spark, landing_root, root, latest_only=True)
    return read_table(wh, "dim_products")
