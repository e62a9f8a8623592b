"""Marking exact copies, with the most copied texts kept out of the shuffle.

A Misra-Gries sketch (Spark's ``approx_top_k``) finds the digests that a
noticeable share of all rows have.  Their winners and sizes are counted exactly,
with map-side combining, and broadcast, so rows of large groups are decided
where they are read.  Every other group is small and shuffled by digest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from llm.stages import documents, settle

#: Digests that one sketch tracks: a digest of more than about one row in 18,000 is never missed.
TRACKED = 1 << 16
#: The most digests whose winners are broadcast.
MOST_FREQUENT = 20_000
#: Sketches are merged in so many tasks first, then in one.
MERGING_TASKS = 64

EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def frequent_digests(digests: DataFrame) -> DataFrame:
    """Hashes (``mark``) of the digests that most rows have, at most ``MOST_FREQUENT``."""
    return (
        digests.groupBy(F.pmod(F.spark_partition_id(), F.lit(MERGING_TASKS)))
        .agg(F.expr(f"approx_top_k_accumulate(xxhash64(digest), {TRACKED})").alias("sketch"))
        .groupBy(F.lit("all"))  # so that no rows give no group
        .agg(F.expr(f"approx_top_k_combine(sketch, {TRACKED})").alias("sketch"))
        .select(F.explode(F.expr(f"approx_top_k_estimate(sketch, {MOST_FREQUENT})")).alias("found"))
        .select(F.col("found.item").alias("mark"))
    )


def mark_copies(docs: DataFrame) -> DataFrame:
    """For every row of ``docs`` the row of the same text that stays.

    Gives ``doc_id, keep_id, group_size, kept, text_sha256``.  Texts are equal
    if they are identical; a null text is an empty one.  Of equal texts the row
    with the largest ``doc_id`` stays (a null id only if all are null).  Exactly
    one row of each group is ``kept``, also where rows repeat with their ids.
    """
    text = F.coalesce("text", F.lit(""))
    digests = settle(docs.select("doc_id", F.unhex(F.sha2(text, 256)).alias("digest"), F.monotonically_increasing_id().alias("row")), "digests")
    newest, size = F.max(F.struct("doc_id", "row")), F.count("*")
    frequent = digests.join(F.broadcast(frequent_digests(digests)), F.xxhash64("digest") == F.col("mark"), "left_semi")
    winners = settle(frequent.groupBy("digest").agg(newest.alias("winner"), size.alias("group_size")), "copied-most")

    known = digests.join(F.broadcast(winners), "digest")
    same = Window.partitionBy("digest")
    others = digests.join(F.broadcast(winners), "digest", "left_anti").select(
        "digest", "doc_id", "row", newest.over(same).alias("winner"), size.over(same).alias("group_size")
    )
    return known.select(others.columns).unionAll(others).select(
        "doc_id",
        F.col("winner.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("winner.row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each text; ``doc_id`` must be unique."""
    return docs.join(mark_copies(docs).where("NOT kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def marked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the exact copy that stays in its place."""
    return mark_copies(documents(spark, folder))
