"""Bring a job's warehouse up to date with everything landed.

Reports read the tables a load job publishes.  These helpers apply, in load
order, every landed load the job has not processed yet, and return the
warehouse; a second call finds nothing pending and only reads.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from snapfold.operators.scd import REFERENCE
from snapfold.plans.context import snapshot_time, warehouse_root
from snapfold.plans.products import SCD2_JOB, SCD3_JOB, apply_scd2_loads, apply_scd3_loads
from snapfold.plans.star import JOB, apply_pending, landed_loads
from snapfold.sources.warehouse import Warehouse


def star_run(spark: SparkSession, landing_root: str, job: str = "star") -> Warehouse:
    root = warehouse_root(spark, landing_root, job)
    apply_pending(spark, landing_root, root)
    return Warehouse(spark, root, JOB)


def scd2_run(spark: SparkSession, landing_root: str, mode: str = REFERENCE) -> Warehouse:
    root = warehouse_root(spark, landing_root, f"scd2_{mode}")
    pending = Warehouse(spark, root, SCD2_JOB).pending(landed_loads(spark, landing_root))
    apply_scd2_loads(spark, landing_root, root, {n: snapshot_time(n) for n in pending}, mode)
    return Warehouse(spark, root, SCD2_JOB)


def scd3_run(spark: SparkSession, landing_root: str, mode: str = REFERENCE) -> Warehouse:
    root = warehouse_root(spark, landing_root, f"scd3_{mode}")
    apply_scd3_loads(spark, landing_root, root, Warehouse(spark, root, SCD3_JOB).pending(landed_loads(spark, landing_root)), mode)
    return Warehouse(spark, root, SCD3_JOB)
