"""Intermediate tables, written to the folder that the whole cluster shares.

A table written here cuts the plan that led to it, survives the loss of any
executor, and has a known size, so the planner can tell a small table from a
large one when it picks a join.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint directory of this application."""
    opt = spark.sparkContext._jsc.sc().getCheckpointDir()
    if opt.isDefined():
        return opt.get()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext._jsc.sc().getCheckpointDir().get()
    raise RuntimeError("set spark.checkpoint.dir to a directory shared by the cluster")


class Spool:
    """A new folder for the intermediate tables of one computation."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.root = f"{checkpoint_root(spark)}/spool/{uuid.uuid4().hex}"
        self._tables = 0

    def path(self) -> str:
        self._tables += 1
        return f"{self.root}/{self._tables}"

    def write(self, df: DataFrame) -> DataFrame:
        """``df`` as a stored table.

        What was shuffled for it leaves the disks at once, not when the driver
        next collects its garbage, unless the session says otherwise.
        """
        path, conf = self.path(), self.spark.conf
        unset = conf.get(_CLEANUP, None) is None
        if unset:
            conf.set(_CLEANUP, "true")
        try:
            df.write.parquet(path)
        finally:
            if unset:
                conf.unset(_CLEANUP)
        return self.spark.read.schema(df.schema).parquet(path)
