"""Flattening nested listing pages into the 20-column flat record.

All steps are narrow: explode, field access and casts fuse into one
whole-stage-codegen span with no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from menuflow.functions.typing import conform_columns
from menuflow.layout import LISTING_COLUMNS, LISTING_FIELDS


def explode_listings(pages: DataFrame, keep: Sequence[str] = ("page_id",), array: str = "restaurants") -> DataFrame:
    """One row per array element with its 0-based ``position`` and the element as ``element``.

    A NULL or empty array gives no row; a NULL element gives a row whose
    element is NULL.  Repeated page rows give repeated rows.
    """
    return pages.select(*keep, F.posexplode(array).alias("position", "element"))


def pluck(array: Column, *path: str) -> Column:
    """One field of every struct in an array, keeping length and order.

    A NULL element or parent gives a NULL entry; a NULL array gives NULL.
    """
    return F.transform(array, lambda e: _walk(e, path))


def _walk(value: Column, path: Sequence[str]) -> Column:
    for key in path:
        value = value.getField(key)
    return value


def listing_text_columns(element: str = "element", columns: Sequence[str] = LISTING_COLUMNS) -> list[Column]:
    """The leaves of ``element.restaurant`` as text, in flat order: all 20, or those in ``columns``."""
    base = F.col(element).getField("restaurant")
    return [_walk(base, path).alias(name) for name, path, _ in LISTING_FIELDS if name in columns]


def flatten_pages(
    pages: DataFrame, keep: Sequence[str] = ("page_id", "source_file"), columns: Sequence[str] = LISTING_COLUMNS
) -> DataFrame:
    """Flat listing text: ``keep`` columns, ``position`` and the leaves in ``columns``, one row per element."""
    exploded = explode_listings(pages, keep=keep)
    return exploded.select(*keep, "position", *listing_text_columns(columns=columns))


def conform(flat: DataFrame, keep: Sequence[str] = (), columns: Sequence[str] = LISTING_COLUMNS) -> DataFrame:
    """Coerce the text columns in ``columns`` to the table types, keeping ``keep`` columns first.

    Columns not in ``keep`` and not listing columns are dropped.
    """
    return flat.select(*keep, *conform_columns(columns=columns))


def typed_listings(
    pages: DataFrame, keep: Sequence[str] = ("page_id", "source_file"), columns: Sequence[str] = LISTING_COLUMNS
) -> DataFrame:
    """Flatten and type in one pass: ``keep``, ``position`` and the typed ``columns``."""
    return conform(flatten_pages(pages, keep=keep, columns=columns), keep=[*keep, "position"], columns=columns)


def all_null_listing(prefix: str = "") -> Column:
    """True when every one of the 20 listing columns is NULL."""
    cond = F.lit(True)
    for name in LISTING_COLUMNS:
        cond = cond & F.col(prefix + name).isNull()
    return cond
