"""The daily run for a source that keeps its API responses as raw JSON.

The responses are landed as tables first.  Each load then goes to the star
tables, the product history and the previous product values, which accept or
refuse it by their own rules and do not affect each other.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from snapfold.plans.context import snapshot_time, warehouse_root
from snapfold.plans.products import ACCEPTED, HISTORY, PREVIOUS, apply_scd2_load, apply_scd3_load
from snapfold.plans.star import FAILED, OUTCOME_SCHEMA, apply_star_load, landed_loads
from snapfold.sources.responses import land_responses, read_responses
from snapfold.sources.spool import Spool


def landed_json_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every object of every raw response with its page's columns, as landed."""
    return land_responses(spark, read_responses(spark, root), Spool(spark).path()).drop("lacks_id")


def apply_daily_load(
    spark: SparkSession, landing_root: str, warehouse: str, load_no: int, load_ts: dt.datetime, broken: Collection[str] = ()
) -> list[dict]:
    """Apply one landed load to all seven tables; returns each table's outcome, row count and reason for a refusal.

    ``broken`` names the entities of which some object lacks its id.
    """

    def products(table: str, row: dict) -> list[dict]:
        return [row | {"table_name": table, "outcome": ACCEPTED if row["outcome"] == ACCEPTED else FAILED}]

    jobs = [
        lambda: apply_star_load(spark, landing_root, f"{warehouse}/star", load_no, broken),
        lambda: products(HISTORY, apply_scd2_load(spark, landing_root, f"{warehouse}/history", load_no, load_ts, broken=broken)),
        lambda: products(PREVIOUS, apply_scd3_load(spark, landing_root, f"{warehouse}/previous", load_no, broken=broken)),
    ]
    with ThreadPoolExecutor(len(jobs)) as pool:
        return [row for rows in pool.map(lambda job: job(), jobs) for row in rows]


def daily_load_from_json(spark: SparkSession, root: str) -> DataFrame:
    """Outcome and row count of all seven tables for every load of raw responses."""
    landed = Spool(spark).path()
    objects = land_responses(spark, read_responses(spark, root), landed)
    lacking = objects.filter("lacks_id").select("load_no", "entity").distinct().collect()  # at most five a load
    tables, rows = warehouse_root(spark, root, "daily_json"), []
    for n in landed_loads(spark, landed):
        rows += apply_daily_load(spark, landed, tables, n, snapshot_time(n), {r.entity for r in lacking if r.load_no == n})
    return spark.createDataFrame([tuple(r[c] for c in OUTCOME_SCHEMA.fieldNames()) for r in rows], OUTCOME_SCHEMA)
