"""Reading object ids and association references as numeric keys.

Ids arrive as text and compare as numbers, so ``"0101"`` and ``"101"`` name
one key.  A key is 1 to 38 ASCII digits; anything else reads as NULL here and
is reported by the type check.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from snapfold.specs import KEY_TYPE

# \A and \z anchor the whole string: "$" would also accept a trailing newline.
KEY_PATTERN = r"\A[0-9]{1,38}\z"


def is_key_text(text: Column) -> Column:
    """True when ``text`` is 1 to 38 ASCII digits (NULL for NULL input)."""
    return text.rlike(KEY_PATTERN)


def read_key(text: Column) -> Column:
    """The id read as DECIMAL(38,0); NULL when it is not 1 to 38 digits."""
    return F.when(is_key_text(text), text.cast(KEY_TYPE))


def first_element(values: Column) -> Column:
    """First element of a list in the order sent; NULL for a NULL or empty list."""
    return F.get(values, 0)
