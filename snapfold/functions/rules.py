"""Warehouse column rules: when raw text can be stored, and what is stored.

The warehouse columns are varchar(255), single-precision float and 32-bit
integer.  Spark's casts are looser than those types (a decimal cast rounds
``'1.5'``, a float cast reads ``'1.5f'`` and turns ``'1e50'`` into infinity),
so each rule pairs an explicit pattern with a range check.  A NULL value
always passes.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F, types as T

from snapfold.functions.keys import is_key_text, read_key
from snapfold.specs import INT, KEY, REAL, TEXT

MAX_TEXT = 255

# Decimal number with optional sign, fraction and exponent, or NaN / Infinity,
# with surrounding white space.
REAL_PATTERN = (
    r"\A\s*[+-]?(?:(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
    r"|(?i:nan|inf|infinity))\s*\z"
)
SPECIAL_REAL_PATTERN = r"\A\s*[+-]?(?i:nan|inf|infinity)\s*\z"
# A non-zero digit before the exponent: such a number must not read as zero.
NONZERO_MANTISSA_PATTERN = r"\A\s*[+-]?[0-9.]*[1-9]"
INT_PATTERN = r"\A\s*[+-]?[0-9]+\s*\z"


def is_valid_text(text: Column) -> Column:
    """At most 255 characters, or longer only by trailing spaces."""
    return text.isNull() | (F.length(F.rtrim(text)) <= MAX_TEXT)


def stored_text(text: Column) -> Column:
    """The text as stored: trailing spaces beyond 255 characters are cut."""
    return F.when(F.length(text) > MAX_TEXT, F.substring(text, 1, MAX_TEXT)).otherwise(text)


def is_valid_real(text: Column) -> Column:
    """A decimal number that single precision holds: zero, or neither overflowing nor underflowing."""
    value = text.try_cast(T.FloatType())
    infinite = F.abs(value) == F.lit(float("inf"))
    in_range = text.rlike(SPECIAL_REAL_PATTERN) | (
        ~infinite & ((value != F.lit(0.0)) | ~text.rlike(NONZERO_MANTISSA_PATTERN))
    )
    return text.isNull() | (text.rlike(REAL_PATTERN) & value.isNotNull() & in_range)


def stored_real(text: Column) -> Column:
    """The text read as a number and rounded to single precision."""
    return F.when(text.rlike(REAL_PATTERN), text.try_cast(T.FloatType()))


def is_valid_int(text: Column) -> Column:
    """Optional sign and digits within the 32-bit range, surrounding spaces allowed."""
    return text.isNull() | (text.rlike(INT_PATTERN) & text.try_cast(T.IntegerType()).isNotNull())


def stored_int(text: Column) -> Column:
    return F.when(text.rlike(INT_PATTERN), text.try_cast(T.IntegerType()))


def violates(kind: str, text: Column) -> Column:
    """True when the raw text of a column of this kind cannot be stored."""
    if kind == KEY:
        return text.isNotNull() & ~is_key_text(text)
    if kind == TEXT:
        return ~is_valid_text(text)
    if kind == REAL:
        return ~is_valid_real(text)
    if kind == INT:
        return ~is_valid_int(text)
    raise ValueError(kind)


def stored_value(kind: str, text: Column) -> Column:
    """The raw text converted to the column's warehouse type."""
    if kind == KEY:
        return read_key(text)
    if kind == TEXT:
        return stored_text(text)
    if kind == REAL:
        return stored_real(text)
    if kind == INT:
        return stored_int(text)
    raise ValueError(kind)
