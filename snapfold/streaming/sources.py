"""Landed tables read as streams with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, types as T

from snapfold.sources.landed import table_path


def read_stream(spark: SparkSession, root: str, table: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """Stream a landed table: a directory of Parquet files, or one Parquet file.

    New files appearing in the directory become new micro-batches.
    """
    path = table_path(root, table)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if fs.exists(p) and fs.getFileStatus(p).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())
