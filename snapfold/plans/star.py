"""Daily star load: five landed entities into four type-1 dimensions and a fact.

``apply_star_load`` applies one load to the stored tables.  A load with a bad
response or a structural problem is rejected before anything is written.
Otherwise the tables go in order contacts, companies, deals, products, line
items; a table fails when one of its lines cannot be stored in its column
types or references a parent key that the parent table (as this load leaves
it) lacks, and the failing table and all later ones keep their previous
version.

A backlog of loads is settled together.  Whether a parent key is there depends
on which earlier loads were applied, so each key carries a bit for every load
that sent it.  References are reduced to the distinct masks they meet, and from
that small table the outcomes follow load by load.  Then each table is written
once, as every applied load leaves it.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession, functions as F, types as T

from snapfold.operators.checks import OK_STATUS, missing_path_flag, type_violation_flag
from snapfold.operators.flatten import typed
from snapfold.operators.scd import scd1_versions
from snapfold.sources.landed import load_in, read_objects, read_pages
from snapfold.sources.warehouse import Warehouse
from snapfold.specs import ENTITIES, STAR_ENTITIES, Entity

JOB = "star"
APPLIED, FAILED, SKIPPED = "applied", "failed", "skipped"

OUTCOME_SCHEMA = T.StructType(
    [
        T.StructField("load_no", T.IntegerType(), False),
        T.StructField("table_name", T.StringType(), False),
        T.StructField("outcome", T.StringType(), False),
        T.StructField("rows_after", T.LongType(), False),
    ]
)

ARRIVAL = ("page_no", "pos")
TOGETHER = 8  # loads; a reference meets one of 2^9 masks at most


def create_tables(wh: Warehouse) -> None:
    wh.create_tables({e.dimension: e.table_schema() for e in STAR_ENTITIES})


def read_table(wh: Warehouse, name: str, as_of: int | None = None) -> DataFrame:
    """A star table as committed after load ``as_of`` (default: newest)."""
    entity = next(e for e in STAR_ENTITIES if e.dimension == name)
    return wh.read(name, entity.table_schema(), as_of)


def _checks(spark: SparkSession, landing_root: str, current: dict[str, DataFrame], rows: dict[str, DataFrame], loads: list[int]) -> DataFrame:
    """What decides the loads' outcomes, in a small table of (``load_no``, ``fact``, ``mask``).

    A reference's fact has the loads that sent its parent key as bits of
    ``mask``: bit 0 for the stored table, bit i for the i-th load.
    """
    only = load_in(loads)

    def flags(df: DataFrame, checks: dict[str, Column]) -> DataFrame:
        """The checks that some row of a load meets, in one pass for all."""
        found = df.groupBy("load_no").agg(*[F.max(F.coalesce(check, F.lit(False))).alias(name) for name, check in checks.items()])
        held = F.array(*[F.when(F.col(f"`{name}`"), F.lit(name)) for name in checks])
        return found.select("load_no", F.explode(F.array_compact(held)).alias("fact"), F.lit(None).cast("long").alias("mask"))

    ok = F.col("status_code").eqNullSafe(OK_STATUS)
    facts = [flags(read_pages(spark, landing_root, only), {"status": ~ok, "path": ok & ~F.col("has_results")})]
    bit = F.element_at(F.create_map(*[F.lit(x) for i, n in enumerate(loads) for x in (n, 2 << i)]), F.col("load_no")).cast("long")
    for e in STAR_ENTITIES:
        missing = missing_path_flag(e)
        checks = {f"path:{e.name}": F.lit(False) if missing is None else missing, f"{e.name}:type": type_violation_flag(e)}
        facts.append(flags(read_objects(spark, landing_root, e, only), checks))
        for fk in e.foreign_keys:
            parent = ENTITIES[fk.parent]
            sent = rows[parent.name].select(F.col(parent.key).alias("key"), bit.alias("bit"))
            stored = current[parent.name].select(F.col(parent.key).alias("key"), F.lit(1).cast("long").alias("bit"))
            masks = stored.unionByName(sent).groupBy("key").agg(F.bit_or("bit").alias("mask"))
            # Each reference counts once a load, so a popular parent is one row of the join.
            asked = rows[e.name].select("load_no", F.col(fk.column).alias("key")).filter("key IS NOT NULL").distinct()
            met = asked.join(masks, "key", "left").select("load_no", F.coalesce("mask", F.lit(0).cast("long")).alias("mask")).distinct()
            facts.append(met.select("load_no", F.lit(f"{e.name}:fk:{fk.column}").alias("fact"), "mask"))
    return reduce(DataFrame.unionByName, facts)


def _decide(found: list[Row], loads: list[int], broken: Mapping[int, Collection[str]]) -> dict[int, list[tuple[Entity, str, str]]]:
    """(entity, outcome, reason) of every table for each load, one load after the other."""
    facts: dict[int, dict[str, set]] = {n: {f"path:{name}": {None} for name in broken.get(n, ())} for n in loads}
    for row in found:
        facts[row["load_no"]].setdefault(row["fact"], set()).add(row["mask"])
    applied = {e.name: 1 for e in STAR_ENTITIES}
    decided = {}
    for i, n in enumerate(loads):
        stopped = reason = ", ".join(sorted(k for k in facts[n] if k == "status" or k.startswith("path")))
        decided[n] = []
        for e in STAR_ENTITIES:
            parents = {f"{e.name}:fk:{fk.column}": applied[fk.parent] for fk in e.foreign_keys}  # with this load's, if applied
            wrong = [k for k, masks in facts[n].items() if k == f"{e.name}:type" or k in parents and any(not mask & parents[k] for mask in masks)]
            if stopped:
                outcome = SKIPPED
            elif wrong:
                reason, outcome = ", ".join(sorted(wrong)), FAILED
                stopped = reason
            else:
                reason, outcome = "", APPLIED
                applied[e.name] |= 2 << i
            decided[n].append((e, outcome, reason))
    return decided


def apply_loads(
    spark: SparkSession, landing_root: str, warehouse_root: str, loads: Collection[int], broken: Mapping[int, Collection[str]] | None = None
) -> list[dict]:
    """Apply several landed loads, in load order; returns one outcome per load and table.

    The outcomes are those of applying one load after the other, and each
    leaves its own table versions, but up to ``TOGETHER`` loads are checked in one Spark job and each table
    is written by one.  Loads already processed are not applied again; their recorded outcomes are returned.
    ``broken`` names, by load, entities already known to lack a required path.
    """
    wh = Warehouse(spark, warehouse_root, JOB)
    create_tables(wh)
    new = sorted(n for n in set(loads) if n not in wh.records())
    for n in new:
        wh.refuse_late(n)
    for i in range(0, len(new), TOGETHER):
        _apply_together(spark, landing_root, wh, new[i : i + TOGETHER], broken or {})
    return wh.outcomes(list(loads))


def _apply_together(spark: SparkSession, landing_root: str, wh: Warehouse, loads: list[int], broken: Mapping[int, Collection[str]]) -> None:
    rows = {e.name: typed(read_objects(spark, landing_root, e, load_in(loads)), e) for e in STAR_ENTITIES}
    current = {e.name: read_table(wh, e.dimension) for e in STAR_ENTITIES}
    decided = _decide(_checks(spark, landing_root, current, rows, loads).collect(), loads, broken)  # at most 2^TOGETHER masks a load and key

    frames = {}
    for i, e in enumerate(STAR_ENTITIES):
        changed = [n for n in loads if decided[n][i][1] == APPLIED]
        if changed:
            sent = rows[e.name].filter(load_in(changed))
            frames[e.dimension] = scd1_versions(current[e.name], sent, e.key, ARRIVAL, changed), changed
    written = wh.write_all_versions(frames)

    rows_after = {r["table_name"]: r["rows_after"] for r in wh.outcomes([wh.last_processed()])}
    for n in loads:
        tables = {t: versions[n][0] for t, versions in written.items() if n in versions}
        rows_after |= {t: written[t][n][1] for t in tables}
        outcomes = [
            {"load_no": n, "table_name": e.dimension, "outcome": outcome, "rows_after": rows_after.get(e.dimension, 0), "reason": reason}
            for e, outcome, reason in decided[n]
        ]
        wh.commit(n, outcomes, tables)


def apply_star_load(
    spark: SparkSession, landing_root: str, warehouse_root: str, load_no: int, broken: Collection[str] = ()
) -> list[dict]:
    """Apply landed load ``load_no`` to the star tables; returns one outcome per table."""
    return apply_loads(spark, landing_root, warehouse_root, [load_no], {load_no: broken})


def landed_loads(spark: SparkSession, landing_root: str) -> list[int]:
    """Load numbers present among the landed responses, ascending (one row per load)."""
    return sorted(r["load_no"] for r in read_pages(spark, landing_root).select("load_no").distinct().collect())


def apply_pending(spark: SparkSession, landing_root: str, warehouse_root: str, latest_only: bool = False) -> list[dict]:
    """Apply every landed load above the last processed one, in load order.

    With ``latest_only`` only the newest landed load is applied (a daily run
    without catch-up); the loads in between are never applied.
    """
    wh = Warehouse(spark, warehouse_root, JOB)
    pending = wh.pending(landed_loads(spark, landing_root))
    if latest_only:
        pending = pending[-1:]
    return apply_loads(spark, landing_root, warehouse_root, pending)


def outcomes(wh: Warehouse) -> DataFrame:
    return wh.outcome_frame(OUTCOME_SCHEMA)
