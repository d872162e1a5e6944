"""Committed versions, ignored attempts and time travel in the warehouse."""

import pytest

from snapfold.sources.warehouse import Warehouse

SCHEMA = "k int, v string"


def test_uncommitted_attempt_is_invisible_and_redone(spark, scratch):
    wh = Warehouse(spark, scratch, "job")
    wh.create_tables({"t": spark.createDataFrame([], SCHEMA).schema})
    v1 = wh.write(spark.createDataFrame([(1, "a")], SCHEMA), "t", 1)
    wh.commit(1, [{"n": 1}], {"t": v1})
    wh.write(spark.createDataFrame([(1, "stale")], SCHEMA), "t", 2)  # stopped before committing
    assert [r["v"] for r in wh.read("t", spark.createDataFrame([], SCHEMA).schema).collect()] == ["a"]
    v2 = wh.write(spark.createDataFrame([(1, "b")], SCHEMA), "t", 2)
    wh.commit(2, [{"n": 2}], {"t": v2})
    schema = spark.createDataFrame([], SCHEMA).schema
    assert [r["v"] for r in Warehouse(spark, scratch, "job").read("t", schema).collect()] == ["b"]
    assert [r["v"] for r in wh.read("t", schema, as_of=1).collect()] == ["a"]
    assert wh.read("t", schema, as_of=0).count() == 0
    assert wh.outcomes() == [{"n": 1}, {"n": 2}]


def test_a_load_commits_once(spark, scratch):
    wh = Warehouse(spark, scratch, "job")
    wh.commit(1, [], {})
    with pytest.raises(RuntimeError):
        wh.commit(1, [], {})
