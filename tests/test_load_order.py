"""Loads apply in order, null keys are refused, and history violations are found."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from snapfold.operators.checks import type_violation_flag
from snapfold.plans.context import snapshot_time
from snapfold.plans.product_history import history_violations
from snapfold.plans.products import apply_scd2_load, apply_scd3_load
from snapfold.plans.quarantine import apply_quarantine_load
from snapfold.plans.star import apply_star_load
from snapfold.sources.landed import object_schema
from snapfold.sources.warehouse import Warehouse
from snapfold.specs import PRODUCTS


def test_a_load_below_the_last_one_is_refused_by_every_job(spark, scratch):
    jobs = {
        "star": lambda n: apply_star_load(spark, "unread", f"{scratch}/star", n),
        "scd2": lambda n: apply_scd2_load(spark, "unread", f"{scratch}/scd2", n, snapshot_time(n)),
        "scd3": lambda n: apply_scd3_load(spark, "unread", f"{scratch}/scd3", n),
        "quarantine": lambda n: apply_quarantine_load(spark, "unread", f"{scratch}/quarantine", n),
    }
    names = {"star": "snapfold.plans.star:JOB", "scd2": "snapfold.plans.products:SCD2_JOB", "scd3": "snapfold.plans.products:SCD3_JOB", "quarantine": "snapfold.plans.quarantine:JOB"}
    for job, apply in jobs.items():
        module, name = names[job].split(":")
        wh = Warehouse(spark, f"{scratch}/{job}", getattr(__import__(module, fromlist=[name]), name))
        wh.commit(4, [], {})
        with pytest.raises(ValueError, match="load 3"):
            apply(3)
        assert wh.pending([2, 3, 4, 5, 6]) == [5, 6]
        assert wh.passed_over([2, 3, 4, 5, 6]) == [2, 3]


def test_null_keys_are_violations(spark):
    schema = object_schema(PRODUCTS)
    row = dict.fromkeys(schema.fieldNames())
    lines = spark.createDataFrame([tuple({**row, "id": i, "properties": []}.values()) for i in ("7", None, "x")], schema_of(schema))
    assert [r[0] for r in lines.select(type_violation_flag(PRODUCTS)).collect()] == [False, True, True]


def schema_of(schema):
    """The same fields, all of which may be NULL."""
    for field in schema.fields:
        field.nullable = True
    return schema


def test_history_violations_by_kind(spark):
    kind = "surrogate_key long, product_id decimal(38,0), start_date timestamp_ntz, end_date timestamp_ntz"

    def found(*rows):
        day = [None, *(dt.datetime(2026, 6, d) for d in range(1, 9))]
        df = spark.createDataFrame([(k, p, day[a], day[b or 0]) for k, p, a, b in rows], "k long, p long, a timestamp_ntz, b timestamp_ntz")
        df = df.select(F.col("k").alias("surrogate_key"), F.col("p").cast("decimal(38,0)").alias("product_id"), F.col("a").alias("start_date"), F.col("b").alias("end_date"))
        return sorted({r["check_name"] for r in history_violations(df).collect()})

    assert history_violations(spark.createDataFrame([], kind)).count() == 0
    assert found((1, 1, 1, 2), (2, 1, 2, None), (3, 2, 1, None)) == []
    assert found((1, 1, 2, 2), (2, 1, 3, None)) == ["empty_interval"]
    assert found((1, 1, 1, 4), (2, 1, 3, None)) == ["overlap"]
    assert found((1, 1, 1, None), (2, 1, 3, None)) == ["overlap", "two_open"]
    assert found((1, 1, 1, None), (3, 2, 3, None)) == ["surrogate_gap"]
