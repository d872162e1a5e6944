"""Column rules on edge-case values."""

import pytest
from pyspark.sql import functions as F

from snapfold.functions.keys import read_key
from snapfold.functions.rules import is_valid_int, is_valid_real, is_valid_text, stored_real, stored_text

REALS = [
    ("19.99", True), (" 12.50 ", True), ("12.5", True), ("-3", True), ("+1e3", True), (".5", True),
    ("NaN", True), ("Infinity", True), ("-inf", True), ("0", True), ("0e-999", True),
    ("n/a", False), ("", False), ("1.5f", False), ("1e39", False), ("1e-50", False), ("1,5", False), (None, True),
]
INTS = [("2", True), (" -7 ", True), ("+3", True), ("2147483647", True), ("2147483648", False), ("2.5", False), ("", False), ("two", False), (None, True)]
KEYS = [("101", 101), ("0101", 101), ("1" * 38, int("1" * 38)), ("1" * 39, None), ("12a", None), (" 1", None), ("123\n", None), ("", None)]


@pytest.mark.parametrize("text,ok", REALS)
def test_real_rule(spark, text, ok):
    row = spark.createDataFrame([(text,)], "t string").select(is_valid_real(F.col("t")).alias("ok")).first()
    assert row["ok"] is ok


@pytest.mark.parametrize("text,ok", INTS)
def test_int_rule(spark, text, ok):
    row = spark.createDataFrame([(text,)], "t string").select(is_valid_int(F.col("t")).alias("ok")).first()
    assert row["ok"] is ok


@pytest.mark.parametrize("text,key", KEYS)
def test_key_reading(spark, text, key):
    row = spark.createDataFrame([(text,)], "t string").select(read_key(F.col("t")).alias("k")).first()
    assert (None if row["k"] is None else int(row["k"])) == key


def test_text_rule_allows_only_trailing_spaces_past_255(spark):
    values = ["a" * 255, "a" * 255 + "   ", "a" * 256, "é" * 255, " " + "a" * 254]
    rows = spark.createDataFrame([(v,) for v in values], "t string").select(
        is_valid_text(F.col("t")).alias("ok"), stored_text(F.col("t")).alias("s")
    ).collect()
    assert [r["ok"] for r in rows] == [True, True, False, True, True]
    assert rows[1]["s"] == "a" * 255


def test_prices_equal_in_single_precision(spark):
    rows = spark.createDataFrame([("12.50",), ("12.5",), ("19.99",), ("19.9900001",)], "t string").select(
        stored_real(F.col("t")).alias("f")
    ).collect()
    assert rows[0]["f"] == rows[1]["f"] and rows[2]["f"] == rows[3]["f"]
