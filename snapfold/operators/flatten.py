"""Flattening landed objects into rows of one entity's columns.

``flatten`` keeps property values as text, exactly as sent, and reads keys as
numbers (NULL when a key is not 1 to 38 digits): the form in which landed
lines are inspected and checked.  ``typed`` converts every column to its
warehouse type, which is only meaningful for lines that passed the type check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from snapfold.functions.keys import first_element, read_key
from snapfold.functions.props import property_value
from snapfold.functions.rules import stored_value
from snapfold.specs import KEY, Column as Spec, Entity

LINE_COLUMNS = ("record_id", "load_no", "page_no", "pos")


def raw_text(spec: Spec) -> Column:
    """The text a stored column is read from."""
    kind = spec.source[0]
    if kind == "id":
        return F.col("id")
    if kind == "prop":
        return property_value(F.col("properties"), spec.source[1])
    if kind == "first":
        return first_element(F.col(spec.source[1]))
    raise ValueError(spec.source)


def flatten(lines: DataFrame, entity: Entity, keep=LINE_COLUMNS) -> DataFrame:
    """Keys as DECIMAL(38,0), other columns as the raw text sent."""
    cols = [F.col(c) for c in keep]
    for spec in entity.columns:
        value = read_key(raw_text(spec)) if spec.kind == KEY else raw_text(spec)
        cols.append(value.alias(spec.name))
    return lines.select(*cols)


def typed(lines: DataFrame, entity: Entity, keep=LINE_COLUMNS) -> DataFrame:
    """Every column converted to its warehouse type."""
    cols = [F.col(c) for c in keep]
    for spec in entity.columns:
        cols.append(stored_value(spec.kind, raw_text(spec)).alias(spec.name))
    return lines.select(*cols)
