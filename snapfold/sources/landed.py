"""Declared-schema scans of landed CRM responses.

A landing root holds ``crm_pages`` (one row per API response) and one object
table per entity (one row per object on a page, in page order).  Each may be
a single Parquet file or a directory of files, for example partitioned by
``load_no``; filters on ``load_no`` reach the scan either way.  Schemas are
declared, never inferred, so a new or missing column cannot silently change
what a job reads.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from snapfold.specs import ENTITIES, Entity

PAGES_TABLE = "crm_pages"

PAGE_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType(), True),
        T.StructField("entity", T.StringType(), True),
        T.StructField("load_no", T.IntegerType(), True),
        T.StructField("page_no", T.IntegerType(), True),
        T.StructField("status_code", T.IntegerType(), True),
        T.StructField("fetched_at", T.TimestampType(), True),
        T.StructField("has_results", T.BooleanType(), True),
        T.StructField("next_after", T.StringType(), True),
    ]
)

PROPERTIES_TYPE = T.ArrayType(
    T.StructType([T.StructField("name", T.StringType(), True), T.StructField("value", T.StringType(), True)])
)

_COMMON_FIELDS = [
    T.StructField("record_id", T.LongType(), True),
    T.StructField("page_id", T.LongType(), True),
    T.StructField("load_no", T.IntegerType(), True),
    T.StructField("page_no", T.IntegerType(), True),
    T.StructField("pos", T.IntegerType(), True),
    T.StructField("id", T.StringType(), True),
    T.StructField("properties", PROPERTIES_TYPE, True),
]


def object_schema(entity: Entity) -> T.StructType:
    """Schema of an entity's landed object table."""
    lists = [T.StructField(c, T.ArrayType(T.StringType(), True), True) for c in entity.list_columns]
    return T.StructType(_COMMON_FIELDS + lists + [T.StructField("updated_at", T.TimestampType(), True)])


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def read_pages(spark: SparkSession, root: str, loads: Column | None = None) -> DataFrame:
    """The landed responses; ``loads`` is an optional predicate on ``load_no``."""
    df = spark.read.schema(PAGE_SCHEMA).parquet(table_path(root, PAGES_TABLE))
    return df if loads is None else df.filter(loads)


def read_objects(spark: SparkSession, root: str, entity: Entity | str, loads: Column | None = None) -> DataFrame:
    """Every landed line of one entity, repeated lines included."""
    entity = ENTITIES[entity] if isinstance(entity, str) else entity
    df = spark.read.schema(object_schema(entity)).parquet(table_path(root, entity.objects_table))
    return df if loads is None else df.filter(loads)


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per landed line: a repeated line carries the same record_id and equal values."""
    return lines.dropDuplicates(["record_id"])


def load_is(load_no: int) -> Column:
    return F.col("load_no") == F.lit(load_no)


def load_in(loads: Collection[int]) -> Column:
    return F.col("load_no").isin(*loads)


def load_at_most(load_no: int) -> Column:
    return F.col("load_no") <= F.lit(load_no)
