"""Ordinals over distinct values, and running sums over ordered rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from menuflow.session import ensure_checkpoint_dir, sent_whole

#: Distinct values whose ranks are sent to every task, so that rows joined with them stay where they are.
SENT_WHOLE = 200_000


def value_ordinals(df: DataFrame, column: str, out: str = "ordinal") -> DataFrame:
    """Distinct values of ``column`` with their 0-based rank in ascending byte order.

    Byte order of UTF-8 text is code point order.  The distinct values are
    range-partitioned; each partition's rank offset is the count of values in
    earlier partitions (a table with one row per partition), and ranks inside
    a partition come from a window over that partition alone.  The partition
    each value lands in is fixed by a checkpoint, so every branch of the plan
    sees the same blocks.
    """
    ensure_checkpoint_dir(df.sparkSession)
    distinct = df.select(column).where(F.col(column).isNotNull()).distinct()
    ranged = distinct.repartitionByRange(column).withColumn("_vo_block", F.spark_partition_id()).checkpoint()
    counts = ranged.groupBy("_vo_block").agg(F.count("*").alias("_vo_n"))
    offsets = counts.select(
        "_vo_block",
        F.coalesce(
            F.sum("_vo_n").over(Window.orderBy("_vo_block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_vo_offset"),
    )
    local = F.row_number().over(Window.partitionBy("_vo_block").orderBy(column)) - 1
    ranks = ranged.join(offsets, "_vo_block").select(column, (F.col("_vo_offset") + local).cast("int").alias(out))
    return sent_whole(ranks, SENT_WHOLE)


def running_sum(df: DataFrame, group: str, order: list[str], value: str, out: str, block_rows: int = 4096,
                block_of: str | None = None) -> DataFrame:
    """Inclusive running sum of ``value`` per ``group`` in ``order``, without one task per group.

    Rows are cut into blocks by ``block_of`` (an integer column, default the
    first order column divided by ``block_rows``).  Block totals are summed
    with a window over the small table of blocks, then each block adds its
    offset to a running sum inside the block.  A group that holds a third of
    all rows is thus spread over many tasks.
    """
    first = order[0]
    block = F.col(block_of) if block_of else F.floor(F.col(first) / F.lit(block_rows))
    with_block = df.withColumn("_rs_block", block)
    totals = with_block.groupBy(group, "_rs_block").agg(F.sum(value).alias("_rs_block_sum"))
    offsets = totals.select(
        group,
        "_rs_block",
        F.coalesce(
            F.sum("_rs_block_sum").over(
                Window.partitionBy(group).orderBy("_rs_block").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_rs_offset"),
    )
    inner = Window.partitionBy(group, "_rs_block").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (
        with_block.join(offsets, [group, "_rs_block"], "inner")
        .withColumn(out, F.col("_rs_offset") + F.sum(value).over(inner))
        .drop("_rs_block", "_rs_offset")
    )


def running_max(df: DataFrame, group: str | None, order: list[str], value: str, out: str, block_of: str) -> DataFrame:
    """Inclusive running maximum of ``value`` in ``order`` (per ``group`` if given), over blocks.

    ``block_of`` names an integer column whose blocks follow ``order``; each
    block's maximum of earlier blocks comes from a window over the small
    table of block maxima.
    """
    keys = [group] if group else []
    totals = df.groupBy(*keys, block_of).agg(F.max(value).alias("_rm_block_max"))
    w = Window.partitionBy(*keys).orderBy(block_of) if keys else Window.orderBy(block_of)
    earlier = totals.select(
        *keys, block_of, F.max("_rm_block_max").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("_rm_before")
    )
    inner = Window.partitionBy(*keys, block_of).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (
        df.join(earlier, [*keys, block_of])
        .withColumn(out, F.greatest(F.col("_rm_before"), F.max(value).over(inner)))
        .drop("_rm_before")
    )
