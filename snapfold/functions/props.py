"""Lookup in the landed ``properties`` list of (name, value) pairs.

The list keeps the difference between a key sent with a NULL value and a key
that is absent, which the structural check needs.  When a name repeats, the
later element counts, as it would when the JSON object is decoded.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def property_value(properties: Column, name: str) -> Column:
    """Value of the last element named ``name``; NULL when absent or NULL."""
    matches = F.filter(properties, lambda p: p["name"] == F.lit(name))
    return F.try_element_at(matches, F.lit(-1))["value"]


def has_property(properties: Column, name: str) -> Column:
    """True when some element is named ``name``, even with a NULL value."""
    return F.coalesce(F.exists(properties, lambda p: p["name"] == F.lit(name)), F.lit(False))
