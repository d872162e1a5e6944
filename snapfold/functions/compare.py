"""Row comparisons used to detect changes between a stored and a sent row.

``differs`` is the comparison of the type-2 and type-3 loads as originally
written in SQL: a column can only differ when it is non-NULL on both sides, so
a change to or from NULL goes unnoticed.  ``differs_null_safe`` is the textbook
comparison in which NULL equals NULL and differs from any value.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, functions as F

ColumnOf = Callable[[str], Column]


def differs(left: ColumnOf, right: ColumnOf, tracked: Iterable[str]) -> Column:
    """Some tracked column is non-NULL on both sides and unequal; never NULL."""
    result = None
    for name in tracked:
        term = left(name) != right(name)
        result = term if result is None else (result | term)
    return F.coalesce(result, F.lit(False))


def differs_null_safe(left: ColumnOf, right: ColumnOf, tracked: Iterable[str]) -> Column:
    """Some tracked column differs, NULL counting as a value equal only to NULL."""
    return ~same_null_safe(left, right, tracked)


def same_null_safe(left: ColumnOf, right: ColumnOf, tracked: Iterable[str]) -> Column:
    result = None
    for name in tracked:
        term = left(name).eqNullSafe(right(name))
        result = term if result is None else (result & term)
    return result
