"""Raw JSON API responses, one body per line, into the landed page and object tables.

``parse_responses`` gives one row per object of a response's ``results`` list.
``land_responses`` writes the tables that every load job and report reads, so a
source that keeps its responses as sent needs no other path through the library.

A body counts only as a whole: one complete JSON object whose ``results`` is a
list.  Any other body (NULL, cut off, an error message) is a page without results.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from snapfold.sources.landed import PAGE_SCHEMA, PAGES_TABLE, object_schema, table_path
from snapfold.specs import STAR_ENTITIES

RESPONSES_TABLE = "raw_responses"
RESPONSE_SCHEMA = T.StructType(
    [f for f in PAGE_SCHEMA.fields if f.name not in ("has_results", "next_after")] + [T.StructField("body", T.StringType(), True)]
)
# Objects stay text until they have a row of their own, so an odd one spoils no other.
BODY_TYPE = "array<struct<results: array<string>, paging: struct<next: struct<after: string>>>>"
KINDS = {"contact_ids": "contacts", "company_ids": "companies", "deal_ids": "deals", "product_ids": "products"}
OBJECT_TYPE = (
    "id string, properties map<string, string>, updatedAt string, associations struct<"
    + ", ".join(f"{kind}: struct<results: array<struct<id: string>>>" for kind in KINDS.values())
    + ">"
)


def read_responses(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(RESPONSE_SCHEMA).parquet(table_path(root, RESPONSES_TABLE))


def _instant(text: Column) -> Column:
    """An ISO time as an instant; without an offset it is UTC, whatever the session's zone."""
    zoned = text.rlike(r"(Z|[+-]\d\d:?\d\d)\z")
    return F.when(zoned, text).otherwise(F.concat(text, F.lit("Z"))).try_cast(T.TimestampType())


def parse_responses(responses: DataFrame) -> DataFrame:
    """One row per object, with its page's columns; a response without objects has one row, NULL from ``pos`` on.

    ``lacks_id`` tells an object without an ``id`` from one whose id is null.
    """
    # In brackets, anything beside the one object makes the whole text unreadable or longer than one.
    parsed = responses.withColumn("_parsed", F.from_json(F.concat(F.lit("["), F.col("body"), F.lit("]")), BODY_TYPE))
    pages = parsed.withColumn("_body", F.when(F.size("_parsed") == 1, F.get("_parsed", F.lit(0)))).select(
        *RESPONSE_SCHEMA.fieldNames()[:-1],
        F.col("_body.results").isNotNull().alias("has_results"),
        F.col("_body.paging.next.after").alias("next_after"),
        F.col("_body.results").alias("_results"),
    )
    objects = pages.select(*PAGE_SCHEMA.fieldNames(), F.posexplode_outer("_results").alias("pos", "_text"))
    sent = objects.withColumn("_o", F.from_json("_text", OBJECT_TYPE))
    lists = [F.transform(F.col(f"_o.associations.{kind}.results"), lambda r: r["id"]).alias(c) for c, kind in KINDS.items()]
    names = F.coalesce(F.json_object_keys("_text"), F.array().cast("array<string>"))
    return sent.select(
        *PAGE_SCHEMA.fieldNames(),
        "pos",
        F.col("_o.id").alias("id"),
        F.transform(F.map_entries("_o.properties"), lambda e: F.struct(e["key"].alias("name"), e["value"].alias("value"))).alias("properties"),
        *lists,
        _instant(F.col("_o.updatedAt")).alias("updated_at"),
        F.when(F.col("pos").isNotNull() & F.col("_o.id").isNull(), ~F.array_contains(names, "id")).otherwise(False).alias("lacks_id"),
    )


def land_responses(spark: SparkSession, responses: DataFrame, root: str) -> DataFrame:
    """Write ``responses`` as landed tables into the new folder ``root``; returns the parsed rows as stored.

    Bodies are dealt out by page before they are parsed, as a single task reads
    all responses that lie in one row group of a file.  They are parsed once.
    Pages and objects are then cut from the stored rows without a shuffle, as concurrent jobs.  A ``record_id`` is given as a row is stored, so it
    is the row's own whatever the page ids are, and every later reading finds the same.
    """
    parsed = parse_responses(responses.repartition("page_id"))
    numbered = parsed.withColumn("record_id", F.monotonically_increasing_id())
    path = f"{root}/parsed_responses"
    numbered.write.partitionBy("entity").parquet(path)
    stored = spark.read.schema(numbered.schema).parquet(path)
    tables = {PAGES_TABLE: stored.filter(F.coalesce("pos", F.lit(0)) == 0).select(PAGE_SCHEMA.fieldNames())}
    for e in STAR_ENTITIES:
        own = stored.filter((F.col("entity") == e.name) & F.col("pos").isNotNull())
        tables[e.objects_table] = own.select(object_schema(e).fieldNames())
    with ThreadPoolExecutor(len(tables)) as pool:
        list(pool.map(lambda table: tables[table].write.partitionBy("load_no").parquet(table_path(root, table)), tables))
    return stored.select(parsed.columns)
