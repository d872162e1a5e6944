"""Account clusters and contact history, built from the landed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from snapfold.functions.compare import differs_null_safe
from snapfold.functions.keys import is_key_text, read_key
from snapfold.functions.time import ntz
from snapfold.operators import checks
from snapfold.operators.components import connected_components
from snapfold.operators.flatten import flatten
from snapfold.operators.scd import latest_per_key
from snapfold.plans.context import snapshot_time
from snapfold.sources.landed import read_objects, read_pages
from snapfold.specs import CONTACTS, DEALS, STAR_ENTITIES

COMPANY, CONTACT = 0, 1


def contact_company_components(spark: SparkSession, root: str) -> DataFrame:
    """Contacts and companies connected through any deal line of any load.

    A node is (type, key) with companies ranked first, so the smallest node
    of a component is its smallest company, or its smallest contact when it
    has no company.
    """
    deals = read_objects(spark, root, DEALS).select("contact_ids", "company_ids")

    def nodes(rank: int, col: str):
        valid = F.filter(F.coalesce(col, F.array()), is_key_text)
        return F.transform(valid, lambda e: F.struct(F.lit(rank).alias("rank"), read_key(e).alias("key")))

    members = deals.select(F.array_union(nodes(COMPANY, "company_ids"), nodes(CONTACT, "contact_ids")).alias("nodes"))
    edges = members.select(F.explode("nodes").alias("a"), F.array_min("nodes").alias("b")).distinct()
    labels = connected_components(edges)

    def kind(c: str):
        return F.when(F.col(c)["rank"] == COMPANY, "company").otherwise("contact")

    return labels.select(
        kind("node").alias("node_type"),
        F.col("node.key").alias("node_key"),
        kind("label").alias("component_type"),
        F.col("label.key").alias("component_key"),
    )


def accepted_loads(spark: SparkSession, root: str) -> list[int]:
    """Loads with no bad response and no structural problem in any entity (one value per load)."""
    pages = read_pages(spark, root)
    lines = {e.name: read_objects(spark, root, e) for e in STAR_ENTITIES}
    bad = checks.bad_status_pages(pages).select("load_no").unionByName(
        checks.missing_required_paths(pages, lines).select("load_no")
    )
    all_loads = {r["load_no"] for r in pages.select("load_no").distinct().collect()}
    rejected = {r["load_no"] for r in bad.distinct().collect()}
    return sorted(all_loads - rejected)


def scd2_contact_history(spark: SparkSession, root: str) -> DataFrame:
    """Textbook type-2 history of contact names and email over the accepted loads.

    With the null-safe rule against the open version, a load opens a version
    for a key exactly when its row differs from the key's previous sent row,
    so the history is one window pass over the per-load rows.
    """
    loads = accepted_loads(spark, root)
    lines = read_objects(spark, root, CONTACTS).filter(F.col("load_no").isin(loads))
    valid = lines.filter(~checks.type_violation_flag(CONTACTS))
    rows = flatten(valid, CONTACTS)
    tracked = list(CONTACTS.attributes)
    per_load = latest_per_key(rows, ["contact_id", "load_no"], ["page_no", "pos"], tracked)
    w = Window.partitionBy("contact_id").orderBy("load_no")
    prev = {c: F.lag(c).over(w) for c in tracked}
    first_seen = F.lag("load_no").over(w).isNull()
    opened = per_load.withColumn(
        "_open", first_seen | differs_null_safe(lambda c: F.col(c), lambda c: prev[c], tracked)
    ).filter("_open")
    start = ntz(snapshot_time(1)) + F.make_dt_interval(F.col("load_no") - 1)
    versions = opened.withColumn("start_date", start)
    return versions.select(
        "contact_id", *tracked, "start_date", F.lead("start_date").over(Window.partitionBy("contact_id").orderBy("load_no")).alias("end_date")
    )
