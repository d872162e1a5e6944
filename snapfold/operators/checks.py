"""Checks that decide whether a load, or one table of it, may be written.

Each check returns its violating rows rather than raising, so that it can be
reported, compared with an expectation, or turned into a gate by the caller.
Checks filter first and only then remove repeated lines, so the shuffle that
de-duplicates carries the (rare) violations, not the whole load.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, functions as F

from snapfold.functions.keys import read_key
from snapfold.functions.props import has_property, property_value
from snapfold.functions.rules import violates
from snapfold.operators.flatten import raw_text
from snapfold.specs import ENTITIES, Column, Entity

OK_STATUS = 200


def bad_status_pages(pages: DataFrame) -> DataFrame:
    """Responses whose HTTP status is not 200; a NULL status counts as bad."""
    return pages.filter(~F.col("status_code").eqNullSafe(OK_STATUS)).select(
        "page_id", "entity", "load_no", "page_no", "status_code"
    )


def pages_missing_results(pages: DataFrame) -> DataFrame:
    """Status-200 responses whose body had no ``results`` list."""
    return pages.filter(F.col("status_code").eqNullSafe(OK_STATUS) & ~F.col("has_results")).select(
        "entity", "load_no", "page_id", F.lit(None).cast("bigint").alias("record_id"), F.lit("results").alias("path")
    )


def missing_path_flag(entity: Entity):
    """Per line: true when a required property key or list is missing (None if nothing is required)."""
    checks = [~has_property(F.col("properties"), p) for p in entity.required_properties]
    checks += [F.col(c).isNull() | (F.size(c) == 0) for c in entity.required_lists]
    if not checks:
        return None
    flag = checks[0]
    for c in checks[1:]:
        flag = flag | c
    return flag


def _unstorable(spec: Column):
    """Per line: true when a stored column cannot hold its value; an object's own id must not be NULL either."""
    wrong = violates(spec.kind, raw_text(spec))
    return raw_text(spec).isNull() | wrong if spec.source == ("id",) else wrong


def type_violation_flag(entity: Entity):
    """Per line: true when it has no id or some value cannot be stored in its column type."""
    flag = F.lit(False)
    for spec in entity.columns:
        flag = flag | _unstorable(spec)
    return flag


def missing_paths_of(lines: DataFrame, entity: Entity) -> DataFrame:
    """Lines lacking a required property key, or with a required list NULL or empty."""
    checks = [F.when(~has_property(F.col("properties"), p), F.lit(p)) for p in entity.required_properties]
    checks += [F.when(F.col(c).isNull() | (F.size(c) == 0), F.lit(c)) for c in entity.required_lists]
    if not checks:
        return None
    missing = F.filter(F.array(*checks), lambda p: p.isNotNull())
    return (
        lines.select(F.lit(entity.name).alias("entity"), "load_no", "page_id", "record_id", missing.alias("_m"))
        .filter(F.size("_m") > 0)
        .select("entity", "load_no", "page_id", "record_id", F.explode("_m").alias("path"))
        .distinct()
    )


def missing_required_paths(pages: DataFrame, lines_by_entity: Mapping[str, DataFrame]) -> DataFrame:
    """Structural problems that would stop flattening: one row per violation."""
    out = pages_missing_results(pages)
    for name, lines in lines_by_entity.items():
        part = missing_paths_of(lines, ENTITIES[name])
        if part is not None:
            out = out.unionByName(part)
    return out


def type_violations_of(lines: DataFrame, entity: Entity) -> DataFrame:
    """Values of one entity's lines that its warehouse columns cannot hold."""
    found = F.array(
        *[
            F.when(_unstorable(spec), F.struct(F.lit(spec.name).alias("column_name"), raw_text(spec).alias("raw_value")))
            for spec in entity.columns
        ]
    )
    bad = F.filter(found, lambda v: v.isNotNull())
    return (
        lines.select(F.lit(entity.name).alias("entity"), "load_no", "record_id", bad.alias("_v"))
        .filter(F.size("_v") > 0)
        .select("entity", "load_no", "record_id", F.inline("_v"))
        .distinct()
    )


def type_violations(lines_by_entity: Mapping[str, DataFrame]) -> DataFrame:
    out = None
    for name, lines in lines_by_entity.items():
        part = type_violations_of(lines, ENTITIES[name])
        out = part if out is None else out.unionByName(part)
    return out


def references(lines: DataFrame, entity: Entity) -> DataFrame:
    """One row per well-formed foreign-key reference of a child entity's lines."""
    out = None
    for fk in entity.foreign_keys:
        text = raw_text(entity.column(fk.column))
        part = lines.select(
            F.lit(entity.name).alias("child_entity"),
            "load_no",
            "record_id",
            F.lit(fk.column).alias("fk_name"),
            F.lit(fk.parent).alias("parent_entity"),
            read_key(text).alias("ref_key"),
        ).filter(F.col("ref_key").isNotNull())
        out = part if out is None else out.unionByName(part)
    return out


def first_sent(lines: DataFrame, entity: Entity) -> DataFrame:
    """Per key of an entity, the first load that sent it."""
    return (
        lines.select(read_key(F.col("id")).alias("key"), "load_no")
        .filter(F.col("key").isNotNull())
        .groupBy("key")
        .agg(F.min("load_no").alias("first_load"))
        .select(F.lit(entity.name).alias("parent_entity"), "key", "first_load")
    )


def orphan_references(lines_by_entity: Mapping[str, DataFrame]) -> DataFrame:
    """References to parent keys that no load up to the child's load sent."""
    children = [ENTITIES[n] for n in lines_by_entity if ENTITIES[n].foreign_keys]
    refs = None
    for entity in children:
        part = references(lines_by_entity[entity.name], entity)
        refs = part if refs is None else refs.unionByName(part)
    parents = {fk.parent for e in children for fk in e.foreign_keys}
    firsts = None
    for name in sorted(parents):
        part = first_sent(lines_by_entity[name], ENTITIES[name])
        firsts = part if firsts is None else firsts.unionByName(part)
    # Each key is looked up once a load, however many lines refer to it; only those without a parent return to the lines.
    wanted = ["parent_entity", "ref_key", "load_no"]
    keys = refs.select(*wanted).distinct()
    sent = firsts.withColumnRenamed("key", "ref_key")
    lost = keys.join(sent, ["parent_entity", "ref_key"], "left").filter("first_load IS NULL OR first_load > load_no").select(*wanted)
    return refs.join(lost, wanted, "left_semi").select("child_entity", "load_no", "record_id", "fk_name", "ref_key").distinct()


def orphans(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Child rows whose non-NULL ``fk`` is not a key of ``parent``."""
    keys = parent.select(F.col(pk).alias("_pk"))
    return child.filter(F.col(fk).isNotNull()).join(keys, F.col(fk) == F.col("_pk"), "left_anti")


def repeated_keys(lines: DataFrame, entity: Entity, values: tuple[str, ...]) -> DataFrame:
    """Keys sent on two or more distinct lines of one load.

    ``distinct_values`` counts the distinct tuples of the named properties
    among those lines, NULL and absent both reading as NULL and equal.
    """
    tuple_ = F.struct(*[property_value(F.col("properties"), v).alias(v) for v in values])
    return (
        lines.select("load_no", "record_id", read_key(F.col("id")).alias(entity.key), tuple_.alias("_t"))
        .filter(F.col(entity.key).isNotNull())
        .groupBy("load_no", entity.key)
        .agg(F.count_distinct("record_id").alias("lines"), F.count_distinct("_t").alias("distinct_values"))
        .filter(F.col("lines") >= 2)
    )


def key_violations(df: DataFrame, key: str) -> DataFrame:
    """Primary-key check: NULL keys and keys on more than one row."""
    return df.groupBy(key).count().filter(F.col(key).isNull() | (F.col("count") > 1))
