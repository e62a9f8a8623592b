"""Normalised keys for grouping listing text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trimmed_key(text: Column) -> Column:
    """Outer white space removed and lower-cased; NULL when nothing is left."""
    key = F.lower(F.regexp_replace(text, r"^\s+|\s+$", ""))
    return F.when(key != "", key)


def city_key(city: Column) -> Column:
    """Key that merges city names differing only in case and outer spaces."""
    return trimmed_key(city)


def collapsed_key(text: Column) -> Column:
    """Outer spaces removed, inner runs of white space made one space, lower-cased."""
    key = F.lower(F.regexp_replace(F.regexp_replace(text, r"\s+", " "), r"^ | $", ""))
    return F.when(key != "", key)


def strip_outer(text: Column) -> Column:
    """Outer white space removed."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def cuisine_list(cuisines: Column) -> Column:
    """Distinct cuisines of one listing: comma-split, trimmed, lower-cased, non-empty."""
    pieces = F.transform(F.split(cuisines, ","), lambda p: F.lower(strip_outer(p)))
    return F.array_distinct(F.filter(pieces, lambda p: p != ""))


def is_plausible_coordinate(longitude: Column, latitude: Column) -> Column:
    """Both texts are decimal numbers in range and not both zero."""
    lon = decimal_value(longitude)
    lat = decimal_value(latitude)
    return (
        lon.isNotNull()
        & lat.isNotNull()
        & ~((lon == 0) & (lat == 0))
        & lon.between(-180, 180)
        & lat.between(-90, 90)
    )


# A plain decimal number: optional sign, digits, optional fraction.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def decimal_value(text: Column) -> Column:
    """Decimal text as double; NULL if it is not a plain decimal number."""
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))


def row_digest(*columns: str) -> Column:
    """16 bytes that stand for the values of ``columns``, nested ones included: equal only for equal values."""
    options = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    return F.unhex(F.md5(F.to_json(F.struct(*columns), options)))
