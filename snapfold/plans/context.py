"""Where jobs keep their state, and the daily snapshot calendar.

Jobs write their warehouses under the cluster's shared checkpoint directory
(``spark.checkpoint.dir``), which every executor can reach and which survives
the loss of any one of them.  A run keeps one warehouse per landing root and
job, so reports that read the same loaded tables share one load run.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os

from pyspark.sql import SparkSession

from snapfold.sources.spool import checkpoint_root

# The source is snapshotted once a day; load n is the snapshot of day n,
# counted from the first snapshot day, at midnight UTC.
FIRST_SNAPSHOT_DAY = dt.date(2026, 6, 1)


def snapshot_time(load_no: int, first_day: dt.date = FIRST_SNAPSHOT_DAY) -> dt.datetime:
    """Start (midnight UTC) of the day the snapshot of ``load_no`` was taken."""
    return dt.datetime.combine(first_day + dt.timedelta(days=load_no - 1), dt.time())


def warehouse_root(spark: SparkSession, landing_root: str, job: str) -> str:
    """Warehouse of ``job`` over ``landing_root`` for this application."""
    tag = hashlib.sha1(os.path.abspath(landing_root).encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/warehouses/{tag}/{job}"
