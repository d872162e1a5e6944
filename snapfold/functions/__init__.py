"""Column expressions: key reading, property lookup, type rules and comparisons."""

from snapfold.functions.compare import differs, differs_null_safe, same_null_safe
from snapfold.functions.keys import first_element, is_key_text, read_key
from snapfold.functions.props import has_property, property_value
from snapfold.functions.rules import (
    is_valid_int,
    is_valid_real,
    is_valid_text,
    stored_int,
    stored_real,
    stored_text,
    violates,
)

__all__ = [
    "differs",
    "differs_null_safe",
    "same_null_safe",
    "first_element",
    "is_key_text",
    "read_key",
    "has_property",
    "property_value",
    "is_valid_int",
    "is_valid_real",
    "is_valid_text",
    "stored_int",
    "stored_real",
    "stored_text",
    "violates",
]
