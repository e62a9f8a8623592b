"""Text-to-number coercion used when flat listing text meets the table types.

Integer columns accept an optional sign, digits and an optional fraction and
keep the integer part; anything else (spaces, empty text, letters) is NULL, as
is a value out of the column's range.  The rating column keeps the fraction.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from menuflow.layout import LISTING_COLUMNS, LISTING_FIELDS

# Optional sign, digits, optional fraction; group 1 is the integer part.
NUMERIC_TEXT = r"^([+-]?[0-9]+)(\.[0-9]*)?\z"


def to_integral(text: Column, type_name: str) -> Column:
    """Integer part of numeric text as ``int`` or ``bigint``; NULL otherwise."""
    return F.when(text.rlike(NUMERIC_TEXT), F.regexp_extract(text, NUMERIC_TEXT, 1).try_cast(type_name))


def to_double(text: Column) -> Column:
    """Numeric text as ``double``; NULL otherwise."""
    return F.when(text.rlike(NUMERIC_TEXT), text.try_cast("double"))


def to_table_type(text: Column, type_name: str) -> Column:
    """Coerce one text column to a listing table type."""
    if type_name == "string":
        return text
    if type_name == "double":
        return to_double(text)
    return to_integral(text, type_name)


def conform_columns(prefix: str = "", columns: Sequence[str] = LISTING_COLUMNS) -> list[Column]:
    """The listing columns typed (all 20, or those in ``columns``), from text columns of the same names."""
    return [to_table_type(F.col(prefix + n), t).alias(n) for n, _, t in LISTING_FIELDS if n in columns]
