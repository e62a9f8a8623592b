"""Keep the newest row per key: the merge rule of the current-listings table.

The newest row is chosen with a ``max`` over a struct whose leading fields
are the ordering columns.  It is an ordinary aggregate, so Spark combines
rows map-side before the shuffle: a key that holds a third of all rows is
reduced to one row per input partition before it moves, instead of landing
whole in one task as a window over the key would.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from menuflow.layout import LISTING_COLUMNS


def latest_by_key(df: DataFrame, key: str, order: Sequence[Column], columns: Sequence[str] | None = None) -> DataFrame:
    """One row per non-NULL ``key``: the row with the greatest ``order`` tuple.

    ``columns`` (default: all) are returned after the key.  Rows equal in
    ``order`` must be equal in ``columns`` for the result to be determined.
    """
    columns = [c for c in (columns or df.columns) if c != key]
    packed = F.struct(
        *[o.alias(f"_o{i}") for i, o in enumerate(order)],
        F.struct(*columns).alias("_row"),
    )
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max(packed).alias("_best"))
        .select(key, *[F.col("_best._row").getField(c).alias(c) for c in columns])
    )


def newest_listing_order() -> list[Column]:
    """Latest fetch first; ties to the larger page id, then the smaller position."""
    return [F.col("fetched_at"), F.col("page_id"), -F.col("position")]


CURRENT_COLUMNS = [*LISTING_COLUMNS, "fetched_at", "page_id", "position"]


def merge_current(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Newest listing per res_id over a table of current listings and a batch of typed rows."""
    rows = batch.select(*CURRENT_COLUMNS)
    if current is not None:
        rows = current.select(*CURRENT_COLUMNS).unionByName(rows)
    return latest_by_key(rows, "res_id", newest_listing_order(), columns=CURRENT_COLUMNS)


def merge_newest(current: DataFrame | None, newest: DataFrame) -> DataFrame:
    """Newest listing per res_id of two tables that hold one row per res_id each.

    They are joined, so a ``newest`` that is already partitioned by res_id stays
    where it is and only ``current`` moves.
    """
    if current is None:
        return newest.select(*CURRENT_COLUMNS)
    sides = [rows.select("res_id", F.struct(*CURRENT_COLUMNS).alias(name)) for rows, name in ((current, "_old"), (newest, "_new"))]

    def ranked(row: str) -> Column:
        order = [F.col(row).getField("fetched_at"), F.col(row).getField("page_id"), -F.col(row).getField("position")]
        return F.when(F.col(row).isNotNull(), F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], F.col(row).alias("_row")))

    best = sides[0].join(sides[1], "res_id", "full").select(F.greatest(ranked("_old"), ranked("_new")).alias("_best"))
    return best.select("_best._row.*")
