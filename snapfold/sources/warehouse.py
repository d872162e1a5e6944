"""A warehouse of Parquet tables with one immutable version per committed load.

Parquet has no MERGE, and overwriting a path that the same plan reads
destroys it, so a load job writes every table it changes to a new directory
and then commits the load.  Layout under the warehouse root::

    <table>/load_no=<n>/attempt=<id>/   data written by one attempt at load n
    <table>/attempt=<id>/load_no=<n>/   the same, of an attempt at several loads
    _loads/<job>/<n>.json               commit record of load n

The commit record names the directory of each table the load changed and
holds the load's outcome rows.  It is written under a temporary name and
renamed into place, so a load becomes visible whole or not at all.  Readers
resolve a table through the committed records only: an attempt whose load
never committed (a job stopped between writing and committing) is ignored,
and running the load again writes a fresh attempt.  Nothing is ever deleted,
so every committed version stays readable by load number.  One writer per
warehouse at a time is assumed.
"""

from __future__ import annotations

import json
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, types as T

_LOADS = "_loads"


class Warehouse:
    def __init__(self, spark: SparkSession, root: str, job: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.job = job
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._io = jvm.org.apache.commons.io.IOUtils
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._records: dict[int, dict] | None = None

    # -- commit records -------------------------------------------------------

    def _base(self) -> str:
        return f"{self.root}/{_LOADS}/{self.job}"

    def records(self) -> dict[int, dict]:
        """Committed loads: load number -> {"outcomes": [...], "tables": {name: path}}."""
        if self._records is None:
            out = {}
            base = self._Path(self._base())
            if self._fs.exists(base):
                for status in self._fs.listStatus(base):
                    name = status.getPath().getName()
                    if name.endswith(".json") and name[:-5].isdigit():
                        stream = self._fs.open(status.getPath())
                        try:
                            out[int(name[:-5])] = json.loads(self._io.toString(stream, "UTF-8"))
                        finally:
                            stream.close()
            self._records = out
        return self._records

    def refresh(self) -> None:
        """Forget cached commit records, for a long-lived instance."""
        self._records = None

    def processed_loads(self) -> list[int]:
        return sorted(self.records())

    def last_processed(self) -> int | None:
        done = self.processed_loads()
        return done[-1] if done else None

    def pending(self, landed: list[int]) -> list[int]:
        """The landed loads still to apply: those above the last one processed, in order."""
        return sorted(n for n in landed if n > (self.last_processed() or 0))

    def passed_over(self, landed: list[int]) -> list[int]:
        """Landed loads that can no longer be applied, as a later one was processed before they came."""
        return sorted(n for n in landed if n < (self.last_processed() or 0) and n not in self.records())

    def refuse_late(self, load_no: int) -> None:
        """Raise if a later load is in the tables: readers take the newest version, so this one would be lost."""
        if load_no < (self.last_processed() or 0):
            raise ValueError(f"load {load_no} of {self.job} comes after load {self.last_processed()} was processed")

    def outcomes(self, loads: list[int] | None = None) -> list[dict]:
        """Outcome rows of committed loads (all of them by default), in load order."""
        rows = []
        for n in sorted(self.records()):
            if loads is None or n in loads:
                rows.extend(self.records()[n]["outcomes"])
        return rows

    def outcome_frame(self, schema: T.StructType, loads: list[int] | None = None) -> DataFrame:
        rows = [tuple(r[f.name] for f in schema.fields) for r in self.outcomes(loads)]
        return self.spark.createDataFrame(rows, schema)

    def commit(self, load_no: int, outcomes: list[dict], tables: dict[str, str]) -> None:
        """Commit load ``load_no``: its outcome rows and the table versions it wrote."""
        final = self._Path(f"{self._base()}/{load_no:010d}.json")
        if self._fs.exists(final):
            raise RuntimeError(f"load {load_no} of {self.job} is already committed")
        tmp = self._Path(f"{self._base()}/.{load_no:010d}.{uuid.uuid4().hex}.tmp")
        out = self._fs.create(tmp, False)
        try:
            body = json.dumps({"outcomes": outcomes, "tables": tables}, default=str)
            out.write(bytearray(body.encode("utf-8")))
        finally:
            out.close()
        if not self._fs.rename(tmp, final):
            raise RuntimeError(f"load {load_no} of {self.job} was committed concurrently")
        self._records = None

    # -- table versions -------------------------------------------------------

    def versions(self, table: str) -> dict[int, str]:
        """Committed versions of a table: load number -> data directory."""
        return {n: r["tables"][table] for n, r in sorted(self.records().items()) if table in r["tables"]}

    def version(self, table: str, as_of: int | None = None) -> int | None:
        """Load number of the table's newest version at or before ``as_of``."""
        loads = [n for n in self.versions(table) if as_of is None or n <= as_of]
        return max(loads) if loads else None

    def read(self, table: str, schema: T.StructType, as_of: int | None = None) -> DataFrame:
        """The table as committed after load ``as_of`` (default: newest); empty before its first version."""
        load = self.version(table, as_of)
        if load is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.versions(table)[load])

    def write(self, df: DataFrame, table: str, load_no: int) -> str:
        """Write an attempt at the table's version for ``load_no``; invisible until committed."""
        path = f"{self.root}/{table}/load_no={load_no}/attempt={uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(path)
        return path

    def write_all(self, frames: dict[str, DataFrame], load_no: int) -> dict[str, str]:
        """Write several tables as concurrent Spark jobs; returns table -> directory."""
        if not frames:
            return {}
        names = list(frames)
        with ThreadPoolExecutor(max_workers=len(names)) as pool:
            futures = {t: pool.submit(self.write, frames[t], t, load_no) for t in names}
        return {t: futures[t].result() for t in names}

    def write_versions(self, df: DataFrame, table: str, loads: list[int]) -> dict[int, tuple[str, int]]:
        """Write the table as each of ``loads`` leaves it (column ``load_no``); returns load -> (directory, rows)."""
        path = f"{self.root}/{table}/attempt={uuid.uuid4().hex}"
        df.write.partitionBy("load_no").parquet(path)
        rows = {r["load_no"]: r["count"] for r in df.sparkSession.read.schema(df.schema).parquet(path).groupBy("load_no").count().collect()}
        empty = self.spark.createDataFrame([], T.StructType([f for f in df.schema.fields if f.name != "load_no"]))
        return {n: (f"{path}/load_no={n}", rows[n]) if n in rows else (self.write(empty, table, n), 0) for n in loads}

    def write_all_versions(self, frames: dict[str, tuple[DataFrame, list[int]]]) -> dict[str, dict[int, tuple[str, int]]]:
        """``write_versions`` for several tables, as concurrent Spark jobs."""
        with ThreadPoolExecutor(max_workers=max(1, len(frames))) as pool:
            futures = {t: pool.submit(self.write_versions, df, t, loads) for t, (df, loads) in frames.items()}
        return {t: f.result() for t, f in futures.items()}

    def count_all(self, paths: dict[str, str]) -> dict[str, int]:
        """Row counts of written table directories, as concurrent jobs that read only Parquet footers."""
        if not paths:
            return {}
        with ThreadPoolExecutor(max_workers=len(paths)) as pool:
            futures = {t: pool.submit(lambda p: self.spark.read.parquet(p).count(), p) for t, p in paths.items()}
        return {t: f.result() for t, f in futures.items()}

    def create_tables(self, schemas: dict[str, T.StructType]) -> None:
        """On the first run, commit empty versions of the tables as load 0."""
        if not self.records():
            empty = {t: self.spark.createDataFrame([], s) for t, s in schemas.items()}
            self.commit(0, [], self.write_all(empty, 0))
